"""Grouped summaries: aggregates by dimension, frequencies, rates and contingency tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tallymill.functions.names import ColumnLike, column, columns, alias_columns
from tallymill.functions.numeric import safe_divide
from tallymill.operators.reshape import melt, stack_rows, build_summary_rows
from tallymill.sources.workspace import checkpoint


def aggregate_by_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, ColumnLike],
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
    value: str = "dimension_value",
) -> DataFrame:
    """Aggregate by each dimension separately in one pass, returning ``dimension`` and its value in long format."""
    long_df = melt(df, dimensions, "dimension", value, keep=df.columns)
    return long_df.groupBy(*columns(keys), "dimension", column(value)).agg(
        *alias_columns(measures)
    )


def value_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, with ``n``, ``share`` and ``is_top`` for the mode."""
    long_df = melt(
        df, {name: column(name).cast("string") for name in col_names}, "column_name"
    )
    counts_df = (
        long_df.filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    column_stats_df = counts_df.groupBy("column_name").agg(
        F.sum("n").alias("filled"),
        min_by("value", struct(-col("n"), "value")).alias("top"),
    )
    metrics = {
        "share": safe_divide("n", "filled"),
        "is_top": col("value") == col("top"),
    }
    return counts_df.join(broadcast(column_stats_df), "column_name").select(
        *counts_df.columns, *alias_columns(metrics)
    )


def target_rate(
    df: DataFrame, is_positive: Column, dimensions: Mapping[str, ColumnLike]
) -> DataFrame:
    """Return ``n``, ``positives``, their ``rate`` and ``share`` of all positives per ``dimension`` and ``segment``."""
    measures = {"n": count("*"), "positives": count_if(is_positive)}
    segments_df = checkpoint(
        aggregate_by_dimensions(df, dimensions, measures, value="segment")
    )
    dimension_totals_df = segments_df.groupBy("dimension").agg(
        F.sum("positives").alias("all_positives")
    )
    rates = {
        "rate": safe_divide("positives", "n"),
        "share": safe_divide("positives", "all_positives"),
    }
    return (
        segments_df.join(broadcast(dimension_totals_df), "dimension")
        .withColumns(rates)
        .drop("all_positives")
    )


def crosstab_share(
    df: DataFrame, row_keys: Sequence[str], category_col: str, levels: Sequence[Any]
) -> DataFrame:
    """Build a long-format contingency table with ``n`` per level, including 0, and its ``share`` of the row total."""
    level_counts = array(*(count_if(column(category_col) == level) for level in levels))
    grouped = df.filter(column(category_col).isin(list(levels))).groupBy(
        *columns(row_keys)
    )
    counts_df = grouped.agg(level_counts.alias("_cells"), count("*").alias("_total"))
    level_rows = [
        {
            category_col: level,
            "n": col("_cells")[i],
            "share": safe_divide(col("_cells")[i], "_total"),
        }
        for i, level in enumerate(levels)
    ]
    return stack_rows(counts_df, level_rows, keep=row_keys)


def filter_funnel(
    df: DataFrame, stages: Mapping[str, Column], weight: ColumnLike | None = None
) -> DataFrame:
    """Count the rows dropped and remaining after each successive filter. A null condition drops the row."""
    row_weight = lit(1) if weight is None else column(weight)
    passes_filters, counts = lit(True), []
    for condition in [lit(True), *stages.values()]:
        passes_filters = passes_filters & condition
        counts.append(coalesce(F.sum(when(passes_filters, row_weight)), lit(0)))
    steps = [
        {
            "step": step,
            "stage": stage,
            "dropped": counts[step - 1] - counts[step],
            "remaining": counts[step],
        }
        for step, stage in enumerate(stages, start=1)
    ]
    return build_summary_rows(df, steps)
