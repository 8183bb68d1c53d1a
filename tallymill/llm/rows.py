"""Join decisions back to their rows by key, so they can be computed without shuffling the document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tallymill.functions.names import column, unique_column_name


def content_hash(source_col: str) -> Column:
    """Return a 64-bit hash of a row's ``text`` and its host or source."""
    return xxhash64(column(source_col), column(source_col).isNull(), "text")


def row_key(source_col: str) -> Column:
    """Build the ``key`` struct from a row's ID and content hash. It is never null, and only duplicate rows share it."""
    return struct("doc_id", content_hash(source_col).alias("content")).alias("key")


def join_decisions(
    docs: DataFrame, source_col: str, decisions: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join decisions on :func:`row_key`. Return the result and the uniquely named struct column that holds them."""
    col_name = unique_column_name("decision", docs)
    decision = col(col_name)
    return (
        docs.join(
            decisions.select(struct("*").alias(col_name)),
            row_key(source_col) == decision["key"],
            how,
        ),
        decision,
    )
