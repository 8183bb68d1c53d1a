"""Load listings from a tab-separated export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.temporal import parse_iso_timestamp
from tallymill.sources.delimited import UNPARSED_COLUMN, parse_failures, read_delimited
from tallymill.sources.sinks import JobOutput

# Maps each header, in file order, to its data type or parser. The first column is an unnamed index.
EXPORT_LAYOUT = {
    "": None,
    "RowNo": "bigint",
    " Locality Name ": "string",
    "lastPrice": lambda text: text.try_cast("double").try_cast("bigint"),
    "total.area": "double",
    "Is_Apartment": "boolean",
    "Дата": parse_iso_timestamp,
}
EXPORT_RENAMES = {"Дата": "posted_at"}


def load_listing_export(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load an export into a typed table with normalised column names, keeping all rows and reporting parse failures.

    If no value contains a line break, disable ``line_breaks`` so that large files can be split across tasks.
    """
    output = JobOutput(spark, "load_listing_export", output_dir)
    parsed = read_delimited(
        spark, export_dir, EXPORT_LAYOUT, "\t", EXPORT_RENAMES, line_breaks
    )
    listings = output.table("listings", parsed)
    output.report("parse_failures", parse_failures(listings))
    return listings.drop(UNPARSED_COLUMN)
