"""Reshape DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline, lit, struct

from tallymill.functions.names import ColumnLike, column, columns, alias_columns, quoted
from tallymill.functions.numeric import zero_if_null
from tallymill.functions.predicates import all_of
from tallymill.sources.catalog import lookup_table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    values: Sequence[str] | Mapping[str, ColumnLike],
    variable_col: str,
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the given columns or named expressions into rows, with their names in ``variable_col``."""
    expressions = (
        alias_columns(values) if isinstance(values, Mapping) else columns(values)
    )
    return df.unpivot(columns(keep), expressions, variable_col, value_col)


def _row_array(rows: Iterable[Mapping[str, Any]]) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def stack_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Any]], keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Explode each input row into the given rows, whose values are expressions or literals."""
    return df.select(*columns(keep), inline(_row_array(rows)))


def build_summary_rows(df: DataFrame, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Compute the given rows, whose values are literals or global aggregates, in a single pass."""
    return df.agg(_row_array(rows).alias("rows")).select(inline("rows"))


def fill_missing_combinations(
    df: DataFrame, levels: Mapping[str, Iterable[Any]], zeros: Sequence[str] = ()
) -> DataFrame:
    """Reindex an aggregate to exactly one row per combination of the key values in ``levels``.

    Added rows are filled with null, or 0 in the ``zeros`` columns. The broadcast has at most one row per combination.
    """
    schema = ", ".join(
        f"{quoted(name)} {df.schema[name].dataType.simpleString()}" for name in levels
    )
    grid_df = lookup_table(df.sparkSession, product(*levels.values()), schema)
    filtered_df = df.filter(
        all_of(column(name).isin(list(values)) for name, values in levels.items())
    )
    return grid_df.join(broadcast(filtered_df), list(levels), "left").withColumns(
        {name: zero_if_null(name) for name in zeros}
    )


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: ColumnLike,
    aliases: Mapping[Any, str],
    aggregate: Column,
) -> DataFrame:
    """Pivot on ``pivot_col``, with ``aliases`` mapping its values to output column names. Empty cells are null."""
    pivoted = (
        df.withColumn("_across", column(pivot_col))
        .groupBy(*columns(index))
        .pivot("_across", list(aliases))
    )
    return pivoted.agg(aggregate).toDF(*index, *aliases.values())
