"""Remove boilerplate: lines that appear on too large a fraction of a host's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    lit,
    nvl,
    posexplode,
    split,
    when,
    xxhash64,
)

from tallymill.functions.names import column
from tallymill.llm.lines import count_documents, remove_lines
from tallymill.llm.rows import join_decisions, row_key
from tallymill.operators.skew import skew_join
from tallymill.sources.workspace import checkpoint_to_parquet


def remove_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the host's pages.

    A line must also appear on at least ``min_pages`` pages, or small hosts would lose all their content. Lines are
    trimmed before comparison. Returns every row and column of ``docs``, plus ``n_lines_removed``.

    - Blank lines and lines exactly at the ratio are kept. Null and empty texts are unchanged and count as pages.
    - Rows with a null host are treated as one host. ``doc_id`` may be null.
    - A line counts once per page, and identical pages count once. Duplicate rows are kept and cleaned identically.
    - Texts are never truncated. Empty input produces empty output.
    - Other columns are preserved, but an existing ``n_lines_removed`` column is overwritten.
    """
    lines = checkpoint_to_parquet(_hash_lines(docs, host_col))
    host_counts = count_documents(lines.filter("line_no = 0"), "host").toDF(
        "host", "site_pages", "site_rows"
    )
    frequent_lines = count_documents(
        lines.dropna(subset="line"), "host", "line"
    ).filter(col("n_documents") >= min_pages)
    boilerplate = (
        skew_join(frequent_lines, host_counts, ["host"], "inner", key_rows="site_rows")
        .filter(col("n_documents") / col("site_pages") > max_ratio)
        .select("host", "line", "n_rows")
    )
    matched_lines = skew_join(
        lines, boilerplate, ["host", "line"], "inner", key_rows="n_rows"
    )
    joined, removals = join_decisions(
        docs,
        host_col,
        matched_lines.groupBy("key").agg(collect_set("line_no").alias("lines")),
        "left",
    )
    n_removed = coalesce(array_size(removals["lines"]), lit(0)).cast("long")
    cleaned = joined.withColumns(
        {
            "text": remove_lines(col("text"), removals["lines"]),
            "n_lines_removed": n_removed,
        }
    )
    return cleaned.drop(removals)


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Explode pages into one narrow row per line, at least one per page. ``line`` is a hash, or null if blank."""
    pages = docs.select(
        row_key(host_col),
        xxhash64(column(host_col)).alias("host"),
        nvl("text", lit("")).alias("text"),
    )
    lines = pages.select(
        "key", "host", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(" \t\v\f\r"))
    return lines.withColumn("line", when(trimmed != "", xxhash64(trimmed)))
