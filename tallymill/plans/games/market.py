"""Platform lifespans and game sales by platform, genre, rating and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallymill.operators.distribution import box_stats
from tallymill.operators.ranking import top_k_with_other
from tallymill.operators.reshape import melt, pivot_table
from tallymill.plans.games.catalogue import (
    SALES_TYPE,
    filter_current_releases,
    read_catalogue,
)
from tallymill.sources.workspace import checkpoint

REGIONS = ("na", "eu", "jp")
COPIES_PER_SALES_UNIT = 1_000_000


def platform_lifespans(
    spark: SparkSession, data_dir: str, leaders: int = 5
) -> DataFrame:
    """Return each platform's lifespan in years, from first to last release, and flag the best-selling platforms."""
    first_year = F.min("year_of_release")
    last_year = F.max("year_of_release")
    platforms = checkpoint(
        read_catalogue(spark, data_dir)
        .groupBy("platform")
        .agg(
            first_year.alias("first_year"),
            last_year.alias("last_year"),
            (1 + last_year - first_year).alias("years_of_life"),
            F.sum("total_sales").alias("sales"),
        )
    )
    top_platforms = [
        row.platform
        for row in platforms.orderBy(desc("sales"), "platform").take(leaders)
    ]
    return platforms.withColumn("is_leader", col("platform").isin(top_platforms)).drop(
        "sales"
    )


def regional_top_shares(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return current sales shares of the top ``k`` platforms, genres and ratings per region, plus an "other" bucket."""
    sales_cols = {region: f"{region}_sales" for region in REGIONS}
    releases = filter_current_releases(read_catalogue(spark, data_dir))
    unpivoted = melt(
        releases,
        ["platform", "genre", "rating"],
        "dimension",
        "label",
        keep=list(sales_cols.values()),
    )
    regional = melt(
        unpivoted.dropna(subset="label"),
        sales_cols,
        "region",
        "total_sales",
        keep=["dimension", "label"],
    )
    shares = top_k_with_other(
        regional, ["region", "dimension"], "label", "total_sales", k
    )
    return shares.withColumn("total_sales", col("total_sales").cast(SALES_TYPE))


def platform_sales_by_year(
    spark: SparkSession, data_dir: str, first_year: int = 2011, last_year: int = 2016
) -> DataFrame:
    """Pivot each platform's sales by release year to show recent growth or decline."""
    year_columns = {year: f"sales_{year}" for year in range(first_year, last_year + 1)}
    releases = read_catalogue(spark, data_dir).filter(
        col("year_of_release").between(first_year, last_year)
    )
    return pivot_table(
        releases,
        ["platform"],
        "year_of_release",
        year_columns,
        F.sum("total_sales").cast(SALES_TYPE),
    )


def game_sales_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of copies sold per current release by platform and genre, as outliers skew totals."""
    releases = filter_current_releases(read_catalogue(spark, data_dir))
    unpivoted = melt(
        releases, ["platform", "genre"], "dimension", "label", keep=["total_sales"]
    )
    return box_stats(
        unpivoted.dropna(),
        col("total_sales") * COPIES_PER_SALES_UNIT,
        by=["dimension", "label"],
    )
