"""Association between columns: correlations, trend lines and pruning of redundant features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    covar_pop,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallymill.functions.names import ColumnLike, column, columns
from tallymill.functions.predicates import all_present, is_true
from tallymill.functions.statistics import has_variance


def correlation(
    df: DataFrame, x: ColumnLike, y: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` and the ``slope`` and ``intercept`` of y on x over each group's ``n`` complete pairs.

    All three are null if x is constant. ``r`` is also null if y is constant.
    """
    is_complete = all_present([x, y])
    pairs = df.select(
        *columns(by),
        when(is_complete, column(x).cast("double")).alias("_x"),
        when(is_complete, column(y).cast("double")).alias("_y"),
    )
    covariance = covar_pop("_x", "_y")
    x_variance = var_pop("_x")
    y_variance = var_pop("_y")
    r = try_divide(covariance, sqrt(x_variance) * sqrt(y_variance))
    slope = when(
        has_variance("_x"),
        when(has_variance("_y"), try_divide(covariance, x_variance)).otherwise(0.0),
    )
    return pairs.groupBy(*columns(by)).agg(
        count("_x").alias("n"),
        when(has_variance("_x") & has_variance("_y"), r).alias("r"),
        slope.alias("slope"),
        (avg("_y") - slope * avg("_x")).alias("intercept"),
    )


def corr_matrix(
    df: DataFrame, col_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``r`` for each column pair, where ``column_a`` precedes ``column_b`` in ``col_names``.

    Nulls are excluded pairwise. Each task pre-aggregates its rows to one set of moments per pair before the shuffle.
    """
    index_a, index_b = (
        lit(list(indices))[col("_pair")]
        for indices in zip(*combinations(range(len(col_names)), 2))
    )
    n_pairs = len(col_names) * (len(col_names) - 1) // 2
    values_df = df.select(
        *columns(by),
        array(*(value.cast("double") for value in columns(col_names))).alias("_values"),
    )
    exploded = values_df.withColumn(
        "_pair", explode(sequence(lit(0), lit(n_pairs - 1)))
    )
    matrix = correlation(
        exploded, col("_values")[index_a], col("_values")[index_b], [*by, "_pair"]
    )
    if not by:
        all_pairs = df.sparkSession.range(n_pairs, numPartitions=1).select(
            col("id").cast("int").alias("_pair")
        )
        matrix = all_pairs.join(matrix, "_pair", "left").fillna({"n": 0})
    labels = lit(list(col_names))
    return matrix.select(
        *columns(by),
        labels[index_a].alias("column_a"),
        labels[index_b].alias("column_b"),
        "n",
        "r",
    )


def mark_redundant(matrix: DataFrame, threshold: float) -> DataFrame:
    """Add ``b_dropped``, which is true if ``column_b`` has ``abs(r) > threshold`` with any earlier column."""
    exceeds_threshold = is_true(F.abs("r") > threshold)
    return matrix.withColumn(
        "b_dropped", bool_or(exceeds_threshold).over(Window.partitionBy("column_b"))
    )


def prune_correlated(df: DataFrame, marked_matrix: DataFrame) -> DataFrame:
    """Drop the columns flagged by :func:`mark_redundant`."""
    redundant = (
        marked_matrix.filter("b_dropped").select("column_b").distinct().collect()
    )
    return df.drop(*(row.column_b for row in redundant))
