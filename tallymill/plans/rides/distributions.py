"""Distributions of ride distance, duration and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallymill.operators.cleaning import dedupe
from tallymill.operators.distribution import approx_quantiles, box_stats, quantiles
from tallymill.operators.reshape import melt
from tallymill.sources.catalog import read_table
from tallymill.sources.workspace import checkpoint


def ride_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of ride distance and duration per pickup zone."""
    measures = melt(
        read_table(spark, data_dir, "rides"),
        ["distance", "duration"],
        "measure",
        keep=["pickup_zone"],
    )
    return box_stats(measures, "value", by=["pickup_zone", "measure"])


def approx_ride_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of distance, duration and price in one pass."""
    measures = melt(
        read_table(spark, data_dir, "rides"),
        ["distance", "duration", "metered_price"],
        "measure",
    )
    return approx_quantiles(
        measures, "value", percents=[25, 50, 75, 99], by=["measure"]
    )


def long_rides(
    spark: SparkSession, data_dir: str, probability: float = 0.99
) -> DataFrame:
    """Return outlier orders whose distance or duration exceeds the exact ``probability`` quantile."""
    measure_cols = ["distance", "duration"]
    tickets = read_table(spark, data_dir, "rides").select(
        "order_id_new", "ticket_id_new", *measure_cols
    )
    orders = checkpoint(dedupe(tickets, ["order_id_new"], order="ticket_id_new"))
    measures = melt(orders, measure_cols, "measure", keep=["order_id_new"])
    thresholds = quantiles(
        measures, "value", {"threshold": probability}, by=["measure"]
    ).drop("n")
    return measures.join(broadcast(thresholds), "measure").filter(
        col("value") > col("threshold")
    )
