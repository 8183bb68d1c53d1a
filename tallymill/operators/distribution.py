"""Exact quantiles and summary tables for box plots, histograms and density charts.

Spark's exact ``percentile`` holds all of a group's values in one task. This module counts each distinct value first
and computes cumulative counts in parallel, so a quantile is a plain aggregate that selects the value at its rank.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallymill.functions.names import ColumnLike, column, columns
from tallymill.functions.numeric import equal_width_bin, zero_if_null
from tallymill.functions.predicates import all_present
from tallymill.operators.ordering import running_totals
from tallymill.operators.skew import add_group_aggregates, skew_join

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Beyond this many bandwidths the Gaussian kernel underflows to exactly 0.
_KERNEL_CUTOFF = 39
_NEGLIGIBLE_DENSITY = 1e-12


def _value_counts(df: DataFrame, value: ColumnLike, by: Sequence[str]) -> DataFrame:
    non_null_df = df.filter(column(value).isNotNull())
    return non_null_df.groupBy(*columns(by), column(value).alias("_value")).agg(
        count("*").alias("_n")
    )


def _ranked_values(df: DataFrame, value: ColumnLike, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their inclusive cumulative count as ``_rank``."""
    increments = {"_rank": col("_n"), "_mass": col("_n") * col("_value").cast("double")}
    return running_totals(_value_counts(df, value, by), increments, ["_value"], by)


def _value_at(position: Column) -> Column:
    return F.min(when(col("_rank") > position, col("_value")))


def _quantile_aggregates(probabilities: Mapping[str, float]) -> list[Column]:
    aggregates = []
    for name, probability in probabilities.items():
        position = (col("_rank_total") - 1) * probability
        lower = _value_at(floor(position))
        upper = _value_at(ceil(position))
        aggregates.append(
            (lower + (upper - lower) * F.max(position - floor(position))).alias(name)
        )
    return aggregates


def quantiles(
    df: DataFrame,
    value: ColumnLike,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n`` and the named quantiles for each non-empty group. Quantiles are exact and linearly interpolated."""
    groups = _ranked_values(df, value, by).groupBy(*columns(by))
    return groups.agg(F.sum("_n").alias("n"), *_quantile_aggregates(probabilities))


def approx_quantiles(
    df: DataFrame,
    value: ColumnLike,
    percents: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles in a single pass.

    Returns one row per non-empty group and ``pct``, with ``n`` and an ``estimate`` within ``rank_error * n`` ranks.
    """
    estimates = percentile_approx(
        column(value), [percent / 100 for percent in percents], round(1 / rank_error)
    )
    groups = df.filter(column(value).isNotNull()).groupBy(*columns(by))
    aggregated = groups.agg(
        count("*").alias("n"),
        map_from_arrays(lit(list(percents)), estimates).alias("estimates"),
    )
    exploded = aggregated.select(
        *columns(by), "n", explode("estimates").alias("pct", "estimate")
    )
    return exploded.select(*columns(by), "pct", "n", "estimate")


def order_statistic(
    df: DataFrame, value: ColumnLike, fraction: Fraction, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``value`` at zero-based sorted position ``floor(n * fraction)`` in each group."""
    position = expr(f"_rank_total * {fraction.numerator} div {fraction.denominator}")
    return (
        _ranked_values(df, value, by)
        .groupBy(*columns(by))
        .agg(_value_at(position).alias("value"))
    )


def describe(df: DataFrame, value: ColumnLike, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each non-empty group."""
    n = F.sum("_n")
    min_value = F.min("_value")
    max_value = F.max("_value")
    mean = col("_mass_total") / col("_rank_total")
    sum_of_squares = when(min_value == max_value, 0.0).otherwise(
        F.sum(col("_n") * (col("_value") - mean) ** 2)
    )
    return (
        _ranked_values(df, column(value).cast("double"), by)
        .groupBy(*columns(by))
        .agg(
            n.alias("n"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
            min_value.alias("minimum"),
            *_quantile_aggregates(QUARTILES),
            max_value.alias("maximum"),
        )
    )


def box_stats(
    df: DataFrame, value: ColumnLike, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot quartiles, whiskers and the outlier count for each group.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    values_df = df.select(
        struct(*columns(by)).alias("_group"),
        column(value).cast("double").alias("value"),
    )
    quartiles_df = quantiles(values_df, "value", QUARTILES, ["_group"])
    margin = (col("q75") - col("q25")) * iqr_multiplier
    is_inlier = col("value").between(col("q25") - margin, col("q75") + margin)
    return (
        skew_join(values_df, quartiles_df, ["_group"], "inner", key_rows="n")
        .groupBy("_group", "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
        .select("_group.*", "n", *QUARTILES, "whisker_low", "whisker_high", "outliers")
    )


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str]) -> DataFrame:
    """Count values in ``bins`` equal-width bins over each non-empty group's range, including empty bins.

    If all values in a group are equal, its range is widened by 0.5 on each side.
    """
    min_value = F.min(column(value).cast("double"))
    max_value = F.max(column(value).cast("double"))
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    non_null_df = df.select(*columns(by), column(value)).filter(
        column(value).isNotNull()
    )
    with_bounds = add_group_aggregates(
        non_null_df, by, {"_low": min_value - padding, "_high": max_value + padding}
    )
    group_cols = [*columns(by), "_low", "_high"]
    counts = with_bounds.groupBy(
        *group_cols, equal_width_bin(value, "_low", "_high", bins).alias("bin")
    ).count()
    count_maps = counts.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("_n")
    )

    def bin_edge(index: Column) -> Column:
        return col("_low") + index * (col("_high") - col("_low")) / bins

    return count_maps.withColumn("bin", explode(sequence(lit(1), lit(bins)))).select(
        *columns(by),
        "bin",
        bin_edge(col("bin") - 1).alias("bin_low"),
        bin_edge(col("bin")).alias("bin_high"),
        zero_if_null(try_element_at("_n", "bin")).alias("n"),
    )


def pair_density(df: DataFrame, x: ColumnLike, y: ColumnLike, bins: int) -> DataFrame:
    """Compute a 2D histogram of complete pairs with ``bins`` equal-width bins per axis. Empty bins are omitted."""
    points = df.select(column(x).alias("x"), column(y).alias("y")).filter(
        all_present("xy")
    )
    ranges = points.agg(
        struct(*(array(F.min(axis), F.max(axis)).alias(axis) for axis in "xy"))
    ).scalar()
    bin_cols = (
        equal_width_bin(
            axis, col("ranges")[axis][0], col("ranges")[axis][1], bins
        ).alias(f"{axis}_bin")
        for axis in "xy"
    )
    return (
        points.withColumn("ranges", ranges)
        .groupBy(*bin_cols)
        .agg(count("*").alias("n"))
    )


def density(
    df: DataFrame, value: str, n_points: int = 200, margin: float = 3.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a grid extending ``margin`` bandwidths beyond the data range.

    The bandwidth follows Scott's rule. Each distinct value is evaluated once. Returns no rows for constant input.
    """
    numeric_value = column(value).cast("double")
    n, stddev, min_value, max_value = df.agg(
        count(numeric_value),
        stddev_samp(numeric_value),
        F.min(numeric_value),
        F.max(numeric_value),
    ).first()
    grid = df.sparkSession.range(n_points, numPartitions=1).select(
        col("id").cast("int").alias("point")
    )
    if min_value == max_value:
        return grid.withColumns({"x": lit(0.0), "density": lit(0.0)}).limit(0)

    bandwidth = stddev * n**-0.2
    start = min_value - margin * bandwidth
    step = (max_value + margin * bandwidth - start) / (n_points - 1)
    x = col("point") * step + start
    nearest_point = F.round((col("_value") - start) / step).cast("int")
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)
    nearby_points = sequence(
        greatest(nearest_point - radius, lit(0)),
        least(nearest_point + radius, lit(n_points - 1)),
    )
    distance = (x - col("_value")) / bandwidth
    kernel_mean = F.sum(col("_n") * exp(-distance * distance / 2)) / (
        n * bandwidth * math.sqrt(2 * math.pi)
    )
    exploded = _value_counts(df, numeric_value, ()).withColumn(
        "point", explode(nearby_points)
    )
    estimates = exploded.groupBy("point").agg(kernel_mean.alias("density"))
    thresholded_density = when(
        col("density") >= _NEGLIGIBLE_DENSITY, col("density")
    ).otherwise(0.0)
    return grid.join(estimates, "point", "left").select(
        "point", x.alias("x"), thresholded_density.alias("density")
    )
