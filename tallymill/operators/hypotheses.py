"""Two-sample t-tests. All comparisons are computed in a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tallymill.functions.names import ColumnLike, column
from tallymill.functions.statistics import student_two_sided_p, has_variance
from tallymill.operators.reshape import build_summary_rows

Comparisons = Mapping[str, tuple[Column, Column]]
Alternative = Literal["two-sided", "greater", "less"]

_NEGLIGIBLE_P = 1e-12


def _sample_moments(
    df: DataFrame, value: ColumnLike, comparisons: Comparisons
) -> DataFrame:
    def aggregate_moments(in_group: Column) -> Column:
        observed = when(in_group, column(value).cast("double"))
        variance = when(has_variance(observed), var_samp(observed)).otherwise(0.0)
        return struct(
            count(observed).alias("n"),
            avg(observed).alias("mean"),
            variance.alias("variance"),
        )

    rows = [
        {"comparison": name, "a": aggregate_moments(in_a), "b": aggregate_moments(in_b)}
        for name, (in_a, in_b) in comparisons.items()
    ]
    return build_summary_rows(df, rows)


def _evaluate_t_test(
    moments: DataFrame,
    squared_std_error: Column,
    dof: Column,
    min_sample_size: int,
    alternative: Alternative,
    alpha: float,
) -> DataFrame:
    is_defined = (least("a.n", "b.n") >= min_sample_size) & (
        greatest("a.variance", "b.variance") > 0
    )
    results = moments.select(
        "comparison",
        *(
            col(f"{group}.{moment}").alias(f"{moment}_{group}")
            for moment in ("n", "mean")
            for group in "ab"
        ),
        when(
            is_defined,
            try_divide(col("a.mean") - col("b.mean"), sqrt(squared_std_error)),
        ).alias("t"),
        when(is_defined, dof).alias("df"),
    ).withColumn("p_value", student_two_sided_p("t", "df"))
    two_sided_p = col("p_value")
    p = {
        "two-sided": two_sided_p,
        "greater": when(col("t") > 0, two_sided_p / 2).otherwise(1 - two_sided_p / 2),
        "less": when(col("t") < 0, two_sided_p / 2).otherwise(1 - two_sided_p / 2),
    }[alternative]
    return results.withColumns(
        {"p_value": when(p < _NEGLIGIBLE_P, 0.0).otherwise(p), "reject": p < alpha}
    )


def welch_ttest(
    df: DataFrame,
    value: ColumnLike,
    comparisons: Comparisons,
    alternative: Alternative = "two-sided",
    alpha: float = 0.05,
) -> DataFrame:
    """Run Welch's unequal-variance t-test for each named pair of group predicates ``(in_a, in_b)``.

    The test result columns are null if either group has fewer than two observations or both groups are constant.
    """
    variance_of_mean = {
        group: try_divide(f"{group}.variance", f"{group}.n") for group in "ab"
    }
    dof_terms = {
        group: try_divide(variance_of_mean[group] ** 2, col(f"{group}.n") - 1)
        for group in "ab"
    }
    squared_std_error = variance_of_mean["a"] + variance_of_mean["b"]
    dof = try_divide(squared_std_error**2, dof_terms["a"] + dof_terms["b"])
    return _evaluate_t_test(
        _sample_moments(df, value, comparisons),
        squared_std_error,
        dof,
        2,
        alternative,
        alpha,
    )


def student_ttest(
    df: DataFrame,
    value: ColumnLike,
    comparisons: Comparisons,
    alternative: Alternative = "two-sided",
    alpha: float = 0.05,
) -> DataFrame:
    """Run Student's pooled-variance t-test. Unlike :func:`welch_ttest`, it allows a group with one observation."""
    sum_of_squares = {
        group: col(f"{group}.variance") * (col(f"{group}.n") - 1) for group in "ab"
    }
    dof = col("a.n") + col("b.n") - 2
    pooled_variance = try_divide(sum_of_squares["a"] + sum_of_squares["b"], dof)
    squared_std_error = try_divide(pooled_variance, col("a.n")) + try_divide(
        pooled_variance, col("b.n")
    )
    return _evaluate_t_test(
        _sample_moments(df, value, comparisons),
        squared_std_error,
        dof,
        1,
        alternative,
        alpha,
    )
