"""Default rates by client segment."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallymill.functions.numeric import zero_if_null, safe_divide
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.operators import sampling
from tallymill.operators.distribution import order_statistic
from tallymill.operators.reshape import fill_missing_combinations
from tallymill.operators.summaries import target_rate
from tallymill.plans.lending.loan_book import (
    INCOME_BANDS,
    clean_borrowers,
    income_band,
    is_valid_record,
)
from tallymill.sources.catalog import read_table
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint


def loan_default_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return default rates by children, family status, income and purpose, and report dropped row counts."""
    borrowers = read_table(spark, data_dir, "borrowers")
    dimensions = {
        "children": "children_band",
        "family_status": coalesce("family_status", lit("unknown")),
        "income": col("income_band").cast("string"),
        "purpose": "purpose_category",
    }
    rates = target_rate(clean_borrowers(borrowers), col("debt") == 1, dimensions)

    n_retained = (
        rates.filter(col("dimension") == "income")
        .agg(zero_if_null(F.sum("n")))
        .first()[0]
    )
    cleaning_summary = borrowers.agg(
        count("*").alias("n_rows"),
        count_if(~is_valid_record()).alias("invalid"),
        (count_if(is_valid_record()) - n_retained).alias("repeats"),
        lit(n_retained).alias("kept"),
    )
    JobOutput(spark, "loan_default_report", output_dir).report(
        "dropped_rows", cleaning_summary
    )
    return rates.toDF(
        "dimension", "segment", "n_clients", "debtors", "default_rate", "debtor_share"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the records 60/20/20, stratified by ``debt``, for default risk modelling."""
    records = read_table(spark, data_dir, "borrowers").select("row_no", "debt")
    return sampling.stratified_split(records, "debt", ["row_no"], seed=seed)


def income_band_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates for five income bands, using the 20th percentile of income as the band width."""
    clients = checkpoint(
        clean_borrowers(read_table(spark, data_dir, "borrowers")).select(
            "total_income", "debt"
        )
    )
    band_width = lit(
        order_statistic(clients, "total_income", Fraction(1, 5)).first().value
    ).cast("long")
    band_counts = clients.groupBy(income_band(band_width).alias("band")).agg(
        count("*").alias("n_clients"), count_if(col("debt") == 1).alias("debtors")
    )
    return fill_missing_combinations(
        band_counts, {"band": INCOME_BANDS}, zeros=["n_clients", "debtors"]
    ).select(
        "band",
        band_width.alias("unit"),
        "n_clients",
        "debtors",
        safe_divide("debtors", "n_clients").alias("default_rate"),
    )
