"""Helpers for counting lines across a host's documents and removing lines from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    count,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from tallymill.functions.arrays import let


def count_documents(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct documents (``n_documents``) and total rows (``n_rows``) per group. Requires a ``key`` column.

    Exact duplicates count once; otherwise a heavily duplicated text would have all its lines removed everywhere.
    Both steps use partial aggregation before the shuffle, so frequent lines and large hosts do not cause skew.
    """
    content_counts = df.groupBy(*group_cols, "key.content").count()
    return content_counts.groupBy(*group_cols).agg(
        count("*").alias("n_documents"), F.sum("count").alias("n_rows")
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the 0-based ``line_numbers``. A null or empty array leaves the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
