"""Transfer validation against account holder data, and regulatory volume reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallymill.functions.labels import map_values
from tallymill.functions.predicates import any_of
from tallymill.functions.text import count_occurrences
from tallymill.operators.cleaning import filter_unique_keys
from tallymill.operators.quality import (
    flag_rule_violations,
    flag_duplicate_keys,
    find_duplicate_keys,
)
from tallymill.operators.reshape import fill_missing_combinations, melt
from tallymill.operators.skew import skew_join
from tallymill.operators.summaries import filter_funnel
from tallymill.parallel import run_concurrently
from tallymill.sources.catalog import read_table
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint

VIOLATION_FLAGS = ("reused_id", "bad_amount", "no_holder", "bad_date")

# A route is cross-currency if the home currency appears once, and same-currency if it appears twice.
ROUTE_CLASSES = {1: "cross", 2: "same"}


def validate_transfers(
    transfers: DataFrame, holders: DataFrame, duplicate_ids: DataFrame | None = None
) -> DataFrame:
    """Enrich each transfer with its account holder's country and type, and add one violation flag per rule.

    Holders with a duplicate customer ID are excluded from the join, and all transfers with a duplicate
    transaction ID are flagged, because there is no way to determine which row is correct.
    """
    holder_details = holders.select(
        "customer_id", "current_address_country", "customer_type", "customer_since_date"
    )
    unique_holders = filter_unique_keys(holder_details, ["customer_id"]).withColumn(
        "has_holder", lit(True)
    )
    enriched = flag_duplicate_keys(
        transfers, ["transaction_id"], "reused_id", duplicate_ids
    )
    enriched = skew_join(
        enriched, unique_holders, ["customer_id"], key_source=transfers
    )
    rules = {
        "bad_amount": col("amount_gbp") > 0,
        "no_holder": col("has_holder"),
        "bad_date": col("has_holder").isNull()
        | (col("transaction_date") >= col("customer_since_date")),
    }
    return flag_rule_violations(enriched, rules).select(
        *transfers.columns, "current_address_country", "customer_type", *VIOLATION_FLAGS
    )


def transfer_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split transfers into an accepted table and a quarantine table with violation flags, and return the latter."""
    output = JobOutput(spark, "transfer_quarantine", output_dir)
    transfers = read_table(spark, data_dir, "transfers")
    flagged = checkpoint(
        validate_transfers(transfers, read_table(spark, data_dir, "account_holders"))
    )
    accepted = (
        flagged.filter(~any_of(VIOLATION_FLAGS))
        .drop(*VIOLATION_FLAGS)
        .fillna({"customer_type": "Unknown"})
    )
    quarantine, _ = run_concurrently(
        spark,
        lambda: output.table(
            "quarantine",
            flagged.filter(any_of(VIOLATION_FLAGS)).select(
                *transfers.columns, *VIOLATION_FLAGS
            ),
        ),
        lambda: output.table("accepted", accepted),
    )
    return quarantine


def regulatory_volume_report(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 4, 1),
    end_date: date = date(2023, 8, 1),
    currency: str = "GBP",
    entities: Sequence[str] = ("UK", "USA"),
    output_dir: str | None = None,
) -> DataFrame:
    """Report each legal entity's cross-currency and same-currency volume for both validated and raw transfers.

    Transfers are validated once and pre-aggregated to a few hundred rows, which feed both the volumes and the
    exclusion counts per rule. Duplicate transaction and customer IDs are written to separate tables.
    """
    output = JobOutput(spark, "regulatory_volume_report", output_dir)
    transfers = read_table(spark, data_dir, "transfers")
    holders = read_table(spark, data_dir, "account_holders")
    country = col("current_address_country")
    entity = when(
        col("transaction_date").between(start_date, end_date)
        & country.isin(list(entities)),
        country,
    )
    route_class = map_values(
        count_occurrences("currency_route", currency), ROUTE_CLASSES, default="other"
    )
    duplicate_ids, _ = run_concurrently(
        spark,
        lambda: output.table(
            "repeated_transaction_ids",
            find_duplicate_keys(transfers, ["transaction_id"]),
        ),
        lambda: output.table(
            "repeated_customer_ids", find_duplicate_keys(holders, ["customer_id"])
        ),
    )
    totals = checkpoint(
        validate_transfers(transfers, holders, duplicate_ids)
        .groupBy(
            entity.alias("entity"), route_class.alias("route_class"), *VIOLATION_FLAGS
        )
        .agg(count("*").alias("n"), F.sum("amount_gbp").alias("volume"))
    )

    basis_filters = {"raw": lit(True), "validated": ~any_of(VIOLATION_FLAGS)}
    dimensions = {
        "basis": basis_filters,
        "entity": entities,
        "route_class": [*ROUTE_CLASSES.values(), "other"],
    }
    volumes = (
        melt(
            totals,
            basis_filters,
            "basis",
            "counts",
            keep=["entity", "route_class", "n", "volume"],
        )
        .filter("counts")
        .groupBy(*dimensions)
        .agg(
            F.sum("n").alias("n_transfers"),
            F.sum("volume").cast("decimal(38,2)").alias("volume_gbp"),
        )
    )
    report, _ = run_concurrently(
        spark,
        lambda: output.table(
            "volumes",
            fill_missing_combinations(
                volumes, dimensions, zeros=["n_transfers", "volume_gbp"]
            ),
        ),
        lambda: output.report(
            "exclusions",
            filter_funnel(
                totals, {flag: ~col(flag) for flag in VIOLATION_FLAGS}, weight="n"
            ),
        ),
    )
    return report
