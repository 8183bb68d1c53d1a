"""Expressions for tokenising text and for parsing and formatting numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    transform,
    when,
)

from tallymill.functions.names import ColumnLike, column
from tallymill.functions.numeric import round_even

ASCII_WORD = "[A-Za-z]{2,}"
UNICODE_WORD = r"\p{L}+"


def extract_words(text: ColumnLike, pattern: str = ASCII_WORD) -> Column:
    """Extract all matches of ``pattern``, preserving case and order. Null text returns an empty array."""
    return regexp_extract_all(coalesce(column(text), lit("")), lit(pattern), 0)


def words(text: ColumnLike, pattern: str = ASCII_WORD) -> Column:
    """Lowercase the result of :func:`extract_words`. Match first, since lowercasing maps some symbols to ASCII."""
    return transform(extract_words(text, pattern), lambda word: lower(word))


def count_occurrences(text: ColumnLike, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring."""
    return regexp_count(column(text), lit(re.escape(substring)))


def parse_unsigned(text: ColumnLike) -> Column:
    """Parse digits with an optional fractional part as a double, returning null for any other format."""
    return when(
        column(text).rlike(r"\A[0-9]+(\.[0-9]+)?\z"), column(text).try_cast("double")
    )


def format_metric(value: ColumnLike, digits: int, unit: str = "") -> Column:
    """Format the value with fixed decimal places and a unit suffix, or as ``n/a`` if it is null."""
    formatted = concat(
        format_string(f"%.{digits}f", round_even(value, digits)), lit(unit)
    )
    return when(column(value).isNotNull(), formatted).otherwise("n/a")
