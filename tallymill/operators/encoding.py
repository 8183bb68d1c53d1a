"""Feature scaling and categorical encoding. Fitted parameters are DataFrames, so they can be stored and reused."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    lit,
    stddev_pop,
    transform,
    when,
)

from tallymill.functions.names import column, columns
from tallymill.functions.predicates import is_true
from tallymill.functions.statistics import has_variance
from tallymill.operators.ordering import rank_rows
from tallymill.operators.reshape import fill_missing_combinations, melt
from tallymill.operators.skew import skew_join


def fit_scaling(train: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute ``mean`` and ``scale`` (the population standard deviation, or 1 if that is 0) per ``column_name``."""
    melted = melt(
        train, {name: column(name).cast("double") for name in col_names}, "column_name"
    )
    stddev = when(has_variance("value"), stddev_pop("value"))
    statistics = melted.groupBy("column_name").agg(
        avg("value").alias("mean"), stddev.alias("scale")
    )
    return fill_missing_combinations(statistics, {"column_name": col_names}).fillna(
        {"scale": 1.0}
    )


def standardize(df: DataFrame, scaling: DataFrame, suffix: str = "_z") -> DataFrame:
    """Add a z-score for each column fitted by :func:`fit_scaling`. Nulls are preserved."""
    z_scores = {
        row.column_name
        + suffix: (column(row.column_name) - lit(row.mean).cast("double")) / row.scale
        for row in scaling.collect()
    }
    return df.withColumns(z_scores)


def fit_levels(train: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Assign a zero-based ``code`` to each distinct non-null ``value`` per ``column_name``, in code point order.

    Ranking is distributed, so it supports high-cardinality columns with up to one level per row.
    """
    values = (
        melt(
            train,
            {name: column(name).cast("string") for name in col_names},
            "column_name",
        )
        .dropna()
        .distinct()
    )
    ranked = rank_rows(values, ["value"], keys=["column_name"])
    return ranked.select("column_name", "value", (col("position") - 1).alias("code"))


def ordinal_encode(
    df: DataFrame, levels: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add the ordinal code of each column in ``output_cols`` under its output name. Null and unseen values get null."""
    encoded = df
    for input_col, output_col in output_cols.items():
        codes = levels.filter(col("column_name") == input_col)
        codes = codes.select(
            col("value").alias("_level"), col("code").alias(output_col)
        )
        level = column(input_col).cast("string").alias("_level")
        encoded = skew_join(
            encoded.withColumn("_level", level),
            codes,
            ["_level"],
            key_source=df.select(level),
        )
    return encoded.select(*columns([*df.columns, *output_cols.values()]))


def one_hot(
    df: DataFrame, levels: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a one-hot array for each listed column, dropping the first level. Null and unseen values get all zeros."""
    max_codes = dict(levels.groupBy("column_name").agg(F.max("code")).collect())

    def build_indicators(input_col: str, output_col: str) -> Column:
        zeros = array_repeat(lit(0), max_codes.get(input_col, 0))
        return transform(
            zeros, lambda _, index: is_true(column(output_col) == index + 1).cast("int")
        )

    return ordinal_encode(df, levels, output_cols).withColumns(
        {
            output_col: build_indicators(input_col, output_col)
            for input_col, output_col in output_cols.items()
        }
    )
