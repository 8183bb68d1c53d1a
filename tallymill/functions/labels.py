"""Expressions for recoding, binning and categorising values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tallymill.functions.names import ColumnLike, column
from tallymill.functions.predicates import any_of


def case_label(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule, or ``default`` if none matches."""
    case_expr = None
    for condition, label in rules:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_values(
    value: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Recode values using a small mapping. Unmapped values become ``default``."""
    return case_label(
        ((column(value) == old, new) for old, new in mapping.items()), default
    )


def canonicalize(value: ColumnLike, synonyms: Mapping[Any, Sequence[Any]]) -> Column:
    """Replace each variant in ``synonyms`` with its canonical key, leaving other values unchanged."""
    value = column(value)
    return case_label(
        (
            (value.isin(list(variants)), canonical)
            for canonical, variants in synonyms.items()
        ),
        value,
    )


def nullify(
    value: ColumnLike,
    sentinels: Sequence[Any] = (),
    valid_range: tuple[Any, Any] | None = None,
) -> Column:
    """Replace sentinels and values outside the inclusive ``valid_range`` with null."""
    value = column(value)
    is_valid = ~value.isin(list(sentinels))
    return when(
        is_valid & value.between(*valid_range) if valid_range else is_valid, value
    )


def band(
    value: ColumnLike,
    thresholds: Sequence[Any],
    labels: Sequence[Any],
    missing: Any = None,
) -> Column:
    """Return the label of the left-closed bin containing the value. Requires one more label than thresholds."""
    value = column(value)
    rules = [
        (value < threshold, label)
        for threshold, label in zip(thresholds, labels[:-1], strict=True)
    ]
    return case_label([(value.isNull(), missing), *rules], labels[-1])


def keyword_category(
    text: ColumnLike,
    keywords: Mapping[str, Sequence[str]],
    default: str,
    missing: str | None = None,
) -> Column:
    """Return the first category with a keyword in the text, using case-sensitive substring matching."""
    text = column(text)
    rules = [
        (any_of(text.contains(stem) for stem in stems), category)
        for category, stems in keywords.items()
    ]
    return case_label([(text.isNull(), missing), *rules], default)
