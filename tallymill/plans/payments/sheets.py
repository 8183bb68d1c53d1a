"""Ingestion of transaction sheet CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallymill.parallel import run_concurrently
from tallymill.sources.delimited import (
    UNPARSED_COLUMN,
    parse_failures,
    read_sheet_export,
)
from tallymill.sources.sinks import JobOutput

TRANSFER_COLUMNS = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "amount_gbp": "decimal(14,2)",
    "currency_route": "string",
    "transaction_date": "date",
}

# One empty leading column, five data columns and one trailing notes column.
SHEET_WIDTH = 7


def load_transfer_sheets(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load exported transaction sheets into a typed table, and report skipped lines and parse failures.

    If there are no multiline cells, set ``line_breaks=False`` so that large files can be split across tasks.
    """
    output = JobOutput(spark, "load_transfer_sheets", output_dir)
    parsed, n_lines = read_sheet_export(
        spark, export_dir, TRANSFER_COLUMNS, "transaction_id", SHEET_WIDTH, line_breaks
    )
    transfers = output.table("transfers", parsed)
    line_counts = transfers.agg(
        lit(n_lines).alias("n_lines"), (n_lines - count("*")).alias("skipped_lines")
    )
    run_concurrently(
        spark,
        lambda: output.report("skipped_lines", line_counts),
        lambda: output.report("parse_failures", parse_failures(transfers)),
    )
    return transfers.drop(UNPARSED_COLUMN)
