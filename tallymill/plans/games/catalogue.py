"""Cleaning, reporting and ordinal encoding for the game release catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.functions.names import columns
from tallymill.functions.numeric import total
from tallymill.functions.predicates import not_in
from tallymill.functions.text import parse_unsigned
from tallymill.operators.cleaning import patch_from_lookup
from tallymill.operators.encoding import fit_levels, ordinal_encode
from tallymill.sources.catalog import lookup_table, read_table
from tallymill.sources.sinks import JobOutput

SALES_COLUMNS = ["na_sales", "eu_sales", "jp_sales", "other_sales"]
SALES_TYPE = "decimal(38,2)"

# Manual release year corrections, in entry order.
YEAR_CORRECTIONS = [
    ("Quorvan Rally", 2007),
    ("Zelmith Saga", 2011),
    ("Oskwyn Derby", 2014),
    ("Quorvan Rally", 2008),
]

# Filter criteria that define the current market.
FIRST_CURRENT_YEAR = 2014
RETIRED_PLATFORMS = ["Lumq", "Wuvo"]


def clean_catalogue(
    releases: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Apply year corrections, drop releases without a title or year, parse user scores and add ``total_sales``.

    ``corrections`` has the columns ``entry``, ``title`` and ``year_of_release``; the latest entry per title is used.
    """
    if corrections is None:
        entries = [(index, *entry) for index, entry in enumerate(YEAR_CORRECTIONS)]
        corrections = lookup_table(
            releases.sparkSession,
            entries,
            "entry int, title string, year_of_release int",
        )
    corrected = patch_from_lookup(
        releases,
        corrections,
        ["title"],
        "year_of_release",
        "overwrite",
        entry_order="entry",
    )
    return (
        corrected.filter(col("title").isNotNull() & (col("year_of_release") != 0))
        .withColumns(
            {
                "user_score": parse_unsigned("user_score"),
                "total_sales": total(columns(SALES_COLUMNS)),
            }
        )
        .fillna({"rating": "other"})
    )


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``game_releases`` table and apply :func:`clean_catalogue`."""
    return clean_catalogue(read_table(spark, data_dir, "game_releases"))


def filter_current_releases(catalogue: DataFrame) -> DataFrame:
    """Filter to recent releases on active platforms, which are representative of next year's market."""
    return catalogue.filter(
        (col("year_of_release") >= FIRST_CURRENT_YEAR)
        & not_in("platform", RETIRED_PLATFORMS)
    )


def game_market_report(
    spark: SparkSession,
    data_dir: str,
    corrections: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned catalogue and return release counts and sales by platform and year, with platform totals."""
    catalogue = clean_catalogue(
        read_table(spark, data_dir, "game_releases"), corrections
    )
    catalogue = JobOutput(spark, "game_market_report", output_dir).table(
        "catalogue", catalogue
    )
    yearly_sales = catalogue.groupBy("platform", "year_of_release").agg(
        count("*").alias("releases"),
        F.sum("total_sales").cast(SALES_TYPE).alias("total_sales"),
    )
    return yearly_sales.withColumn(
        "platform_sales", F.sum("total_sales").over(Window.partitionBy("platform"))
    )


def ordinal_category_codes(
    spark: SparkSession,
    data_dir: str,
    last_training_year: int = 2013,
    output_dir: str | None = None,
) -> DataFrame:
    """Ordinal-encode title, platform, genre and rating using levels fitted on older releases, and save the mapping."""
    code_columns = {
        name: f"{name}_code" for name in ("title", "platform", "genre", "rating")
    }
    releases = read_table(spark, data_dir, "game_releases")
    levels = fit_levels(
        releases.filter(col("year_of_release").between(1, last_training_year)),
        list(code_columns),
    )
    levels = JobOutput(spark, "ordinal_category_codes", output_dir).table(
        "category_codes", levels
    )
    return ordinal_encode(releases, levels, code_columns).select(
        "row_no", *code_columns.values()
    )
