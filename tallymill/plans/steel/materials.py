"""Additive amounts and usage frequency across steel batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, posexplode

from tallymill.functions.numeric import safe_divide
from tallymill.operators.distribution import histogram
from tallymill.plans.steel.batches import MATERIALS
from tallymill.sources.catalog import read_table


def explode_additive_amounts(ladle_log: DataFrame) -> DataFrame:
    """Explode bulk and wire records into one row per ``material`` (1-based); ``amount`` is null if unused."""
    additions = ladle_log.filter(col("record_type").isin(list(MATERIALS)))
    amounts = additions.select(
        "batch_id", "record_type", posexplode("amounts").alias("material", "amount")
    )
    return amounts.withColumn("material", col("material") + 1)


def additive_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of amounts for each material."""
    amounts = explode_additive_amounts(read_table(spark, data_dir, "ladle_log"))
    return histogram(amounts, "amount", bins, by=["record_type", "material"])


def additive_usage(
    spark: SparkSession, data_dir: str, rare_below: float = 0.001
) -> DataFrame:
    """Count the batches that use each material, and flag materials too rare to use as features."""
    amounts = explode_additive_amounts(read_table(spark, data_dir, "ladle_log"))
    batches = amounts.groupBy("record_type", "material", "batch_id").agg(
        (count("amount") > 0).alias("used")
    )
    usage = batches.groupBy("record_type", "material").agg(
        count("*").alias("n_batches"), count_if("used").alias("used_in")
    )
    share = safe_divide("used_in", "n_batches")
    return usage.withColumns({"share": share, "is_rare": share < rare_below})
