"""Profiling jobs for any source table. Each defaults to the tables it is most often run on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when

from tallymill.functions.names import column
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.operators import quality
from tallymill.operators.distribution import describe
from tallymill.operators.reshape import fill_missing_combinations, melt, union_all
from tallymill.operators.sampling import sample_rows
from tallymill.operators.summaries import value_counts
from tallymill.sources.catalog import read_table

MANUALLY_MAINTAINED_TABLES = (
    "account_holders",
    "borrowers",
    "game_releases",
    "listings",
    "subscribers",
    "transfers",
)
RIDE_CATEGORIES = (
    "entered_by",
    "prediction_price_type",
    "change_reason_pricing",
    "device_name",
    "eu_indicator",
    "gps_confidence",
)
LISTING_COLUMNS_WITH_NULLS = (
    "living_area",
    "kitchen_area",
    "ceiling_height",
    "city_centers_nearest",
    "parks_around3000",
    "parks_nearest",
    "ponds_nearest",
)

# Maps each check name to (table, key column). A key of None compares entire rows, excluding row_no.
DUPLICATE_CHECKS = {
    "feed_rows": ("feed_actions", None),
    "transaction_ids": ("transfers", "transaction_id"),
    "customer_ids": ("account_holders", "customer_id"),
    "ride_orders": ("rides", "order_id_new"),
    "listing_rows": ("listings", None),
}


def numeric_profile(
    spark: SparkSession, data_dir: str, table: str = "listings"
) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles per numeric column, skipping bigint (ID) columns."""
    df = read_table(spark, data_dir, table)
    numeric_cols = [
        name
        for name, data_type in df.dtypes
        if data_type.startswith(("int", "float", "double", "decimal"))
    ]
    measures = {name: column(name).cast("double") for name in numeric_cols} or {
        "none": lit(None).cast("double")
    }
    profile = describe(melt(df, measures, "column_name"), "value", by=["column_name"])
    return fill_missing_combinations(
        profile, {"column_name": numeric_cols}, zeros=["n"]
    )


def text_profile(
    spark: SparkSession, data_dir: str, table: str = "account_holders"
) -> DataFrame:
    """Return count, distinct count, mode, min, max and maximum length for each string and date column."""
    df = read_table(spark, data_dir, table)
    text_cols = [
        name for name, data_type in df.dtypes if data_type in ("string", "date")
    ]
    profile = (
        value_counts(df, text_cols or df.columns[:1])
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_distinct"),
            F.max(when(col("is_top"), col("value"))).alias("top"),
            F.max("n").alias("top_count"),
            F.min("value").alias("first_value"),
            F.max("value").alias("last_value"),
            F.max(length("value")).alias("max_length"),
        )
    )
    return fill_missing_combinations(
        profile, {"column_name": text_cols}, zeros=["n", "n_distinct"]
    )


def missing_value_report(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = MANUALLY_MAINTAINED_TABLES,
) -> DataFrame:
    """Count nulls per column in the manually maintained tables to help decide how to handle missing values."""
    return union_all(
        quality.profile_nulls(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in tables
    )


def column_roles(spark: SparkSession, data_dir: str, table: str = "rides") -> DataFrame:
    """Count each column's nulls and distinct values, and classify it as empty, constant, sparse, binary or regular."""
    return quality.column_roles(read_table(spark, data_dir, table))


def category_frequencies(
    spark: SparkSession,
    data_dir: str,
    table: str = "rides",
    columns: Sequence[str] = RIDE_CATEGORIES,
) -> DataFrame:
    """Return value counts and shares for categorical columns, flagging each column's most frequent value."""
    return value_counts(read_table(spark, data_dir, table), columns)


def co_missing_pairs(
    spark: SparkSession,
    data_dir: str,
    table: str = "listings",
    columns: Sequence[str] = LISTING_COLUMNS_WITH_NULLS,
) -> DataFrame:
    """Report for each column pair whether a null in one implies a null in the other, suggesting a common cause."""
    return quality.null_cooccurrence(read_table(spark, data_dir, table), columns)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys or rows for each entry in ``DUPLICATE_CHECKS``."""

    def run_check(check_name: str, table: str, key_col: str | None) -> DataFrame:
        df = read_table(spark, data_dir, table).drop("row_no")
        counts = quality.count_duplicates(df, [key_col] if key_col else df.columns)
        return counts.select(lit(check_name).alias("subject"), "*")

    return union_all(
        run_check(check_name, *source)
        for check_name, source in DUPLICATE_CHECKS.items()
    )


def exact_random_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample of ride tickets for manual review."""
    output_cols = ["ticket_id_new", "order_id_new", "calc_created", "pickup_zone"]
    return sample_rows(
        read_table(spark, data_dir, "rides").select(output_cols),
        size,
        ["ticket_id_new"],
        seed,
    )
