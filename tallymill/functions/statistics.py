"""Aggregate expressions and tail probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    java_method,
    lit,
    struct,
    try_divide,
    when,
)

from tallymill.functions.names import ColumnLike, column

_VARIANCE_TOLERANCE = 1e-15


def has_variance(value: ColumnLike) -> Column:
    """Return an aggregate that checks whether values differ by more than floating-point error.

    Uses the range because a variance merged across partitions may not be exactly 0 for constant values.
    """
    low = F.min(column(value).cast("double"))
    high = F.max(column(value).cast("double"))
    return coalesce(
        high - low > greatest(F.abs(low), F.abs(high)) * _VARIANCE_TOLERANCE, lit(False)
    )


def first_last(
    value: ColumnLike, order_by: ColumnLike
) -> tuple[Column, Column, Column]:
    """Return first, last and count aggregates over rows where both inputs are non-null. Break ties by value."""
    value, order_by = column(value), column(order_by)
    sort_key = when(
        value.isNotNull() & order_by.isNotNull(),
        struct(order_by.alias("order"), value.alias("value")),
    )
    return F.min(sort_key)["value"], F.max(sort_key)["value"], count(sort_key)


def student_two_sided_p(t: ColumnLike, dof: ColumnLike) -> Column:
    """Return the two-sided p-value for a Student's t-statistic with ``dof`` degrees of freedom.

    Uses the regularised incomplete beta function from the Commons Math library that ships with Spark.
    """
    t, dof = column(t), column(dof).cast("double")
    x = try_divide(dof, dof + t * t)
    method = lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")
    return when(
        x.isNotNull(), java_method(*method, x, dof / 2, lit(0.5)).cast("double")
    )
