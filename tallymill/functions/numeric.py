"""Arithmetic expressions that return null instead of raising an error when the result is undefined."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from tallymill.functions.names import ColumnLike, column, columns


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def round_even(value: ColumnLike, digits: int = 0) -> Column:
    """Round half to even on the scaled double, matching NumPy. ``bround`` rounds in decimal and can differ."""
    scale = 10.0**digits
    return rint(column(value) * scale) / scale


def pct_diff(value: ColumnLike, base: ColumnLike, digits: int = 2) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    return round_even(safe_divide(column(value) - column(base), base) * 100, digits)


def overage(usage: ColumnLike, allowance: ColumnLike) -> Column:
    """Return the amount by which ``usage`` exceeds ``allowance``, floored at 0."""
    return greatest(column(usage) - column(allowance), lit(0))


def tolerance_flag(
    estimate: ColumnLike, actual: ColumnLike, tolerance: float = 0.2
) -> Column:
    """Return 0 if ``estimate`` is within the relative ``tolerance`` of ``actual``, else 1. Null inputs return 1."""
    actual = column(actual)
    return when(
        column(estimate).between(actual * (1 - tolerance), actual * (1 + tolerance)), 0
    ).otherwise(1)


def cut(value: ColumnLike, bin_width: float, start: Column | float = 0) -> Column:
    """Return the 1-based index of the value's right-closed bin. Bin 1 includes ``start``; lower values return null."""
    offset = column(value) - start
    return when(offset >= 0, greatest(ceil(offset / bin_width), lit(1)))


def equal_width_bin(
    value: ColumnLike, low: ColumnLike, high: ColumnLike, n_bins: int
) -> Column:
    """Return the 1-based equal-width bin index. The last bin includes ``high``; a zero-width range has one bin."""
    value, low, high = columns([value, low, high])
    bin_index = zero_if_null(floor(try_divide((value - low) * n_bins, high - low))) + 1
    return when(value.isNotNull(), least(bin_index, lit(n_bins))).cast("int")


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right, returning null if any term is null."""
    return reduce(operator.add, terms)


def row_sum(values: Iterable[ColumnLike]) -> Column:
    """Sum across columns, treating nulls as 0."""
    return total(zero_if_null(value) for value in values)


def row_count(values: Iterable[ColumnLike]) -> Column:
    """Count the non-null values across columns."""
    return total(value.isNotNull().cast("int") for value in columns(values))


def weighted_sum(
    values: Sequence[ColumnLike], weights: Sequence[Column | float]
) -> Column:
    """Return the dot product of the columns and weights."""
    return total(
        value * weight for value, weight in zip(columns(values), weights, strict=True)
    )
