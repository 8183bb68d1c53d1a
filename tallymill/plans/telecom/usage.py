"""Usage aggregations and data quality checks for call, message and internet records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    trunc,
    var_samp,
    when,
)

from tallymill.functions.labels import map_values
from tallymill.functions.numeric import zero_if_null, safe_divide
from tallymill.functions.predicates import is_true
from tallymill.operators.association import corr_matrix, mark_redundant
from tallymill.operators.distribution import histogram
from tallymill.operators.ordering import check_monotonic
from tallymill.operators.reshape import melt
from tallymill.operators.skew import add_group_aggregates
from tallymill.sources.catalog import read_table
from tallymill.sources.workspace import checkpoint_to_parquet

SERVICES = ("call", "message", "internet")
EMPTY_SESSION_MB = Decimal("0.1")


def _is_service(kind: str) -> Column:
    return col("kind") == kind


def aggregate_monthly_usage(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Aggregate billable usage per user and month, adding ``tariff`` and ``city`` (null for unknown users).

    Resent records are deduplicated. Minutes are rounded up per call, but megabytes only once per month. The join
    runs after the aggregation, so even a hot key such as a gateway has only one row per month.
    """
    by_user_month = records.distinct().groupBy(
        "user_id", trunc("usage_date", "month").alias("month_start")
    )
    usage = by_user_month.agg(
        count_if(_is_service("call")).alias("calls"),
        zero_if_null(F.sum(when(_is_service("call"), ceil("duration")))).alias(
            "minutes"
        ),
        count_if(_is_service("message")).alias("messages"),
        count_if(_is_service("internet")).alias("sessions"),
        zero_if_null(ceil(F.sum(when(_is_service("internet"), col("mb_used")))))
        .cast("long")
        .alias("mb"),
    )
    return usage.join(
        subscribers.select("user_id", "tariff", "city"), "user_id", "left"
    )


def read_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source tables and apply :func:`aggregate_monthly_usage`."""
    return aggregate_monthly_usage(
        read_table(spark, data_dir, "usage_records"),
        read_table(spark, data_dir, "subscribers"),
    )


def unpivot_service_usage(usage: DataFrame) -> DataFrame:
    """Unpivot usage to one (``tariff``, ``kind``, ``value``) row per subscriber, month and service used."""
    measures = {
        "call": when(col("calls") > 0, col("minutes")),
        "message": when(col("messages") > 0, col("messages")),
        "internet": when(col("sessions") > 0, col("mb")),
    }
    return melt(usage, measures, "kind", keep=["tariff"]).filter(
        col("tariff").isNotNull() & col("value").isNotNull()
    )


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's calls, minutes, messages and megabytes per calendar month."""
    return read_monthly_usage(spark, data_dir).drop("sessions")


def plan_usage_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance and standard deviation of monthly usage per plan and service."""
    return (
        unpivot_service_usage(read_monthly_usage(spark, data_dir))
        .groupBy("tariff", "kind")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_samp("value").alias("variance"),
            stddev_samp("value").alias("std"),
        )
    )


def plan_usage_histograms(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute histograms of monthly usage per plan and service, for comparison with the plan's allowances."""
    service_usage = checkpoint_to_parquet(
        unpivot_service_usage(read_monthly_usage(spark, data_dir))
    )
    return histogram(service_usage, "value", bins, by=["tariff", "kind"])


def usage_correlations(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Compute correlations between subscribers' monthly usage measures, and flag redundant features."""
    usage = read_monthly_usage(spark, data_dir).filter(col("tariff").isNotNull())
    return mark_redundant(
        corr_matrix(usage, ["calls", "minutes", "messages", "mb"]), threshold
    )


def usage_with_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's billable quantity with the user's totals for that service and month."""
    quantity = zero_if_null(
        map_values(
            "kind", {"call": ceil("duration"), "internet": col("mb_used")}, default=1
        )
    )
    records = checkpoint_to_parquet(
        read_table(spark, data_dir, "usage_records").distinct()
    )
    items = records.withColumns(
        {
            "quantity": quantity.cast("decimal(38,2)"),
            "month": trunc("usage_date", "month"),
        }
    )
    totals = {"month_records": count("*"), "month_quantity": F.sum("quantity")}
    return add_group_aggregates(items, ["user_id", "kind", "month"], totals).drop(
        "duration", "mb_used", "month"
    )


def idle_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscriber and unused service, plus an ``any`` row for subscribers with no usage records."""
    records = read_table(spark, data_dir, "usage_records")
    usage_flags = records.groupBy("user_id").agg(
        *(bool_or(_is_service(kind)).alias(kind) for kind in SERVICES)
    )
    usage_flags = usage_flags.withColumn("any", lit(True))
    subscribers = read_table(spark, data_dir, "subscribers").join(
        usage_flags, "user_id", "left"
    )
    services = melt(
        subscribers,
        [*SERVICES, "any"],
        "service",
        "used",
        keep=["user_id", "tariff", "reg_date"],
    )
    return services.filter(~is_true("used")).select(
        "user_id", "service", "tariff", "reg_date"
    )


def empty_session_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's percentage of near-empty internet sessions, a sign of faulty metering."""
    sessions = read_table(spark, data_dir, "usage_records").filter(
        _is_service("internet")
    )
    counts = (
        sessions.select("record_id", "user_id", "mb_used")
        .distinct()
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            count_if(col("mb_used") < EMPTY_SESSION_MB).alias("empty_sessions"),
        )
    )
    subscribers = read_table(spark, data_dir, "subscribers").select("user_id")
    empty_pct = zero_if_null(safe_divide(col("empty_sessions") * 100, "sessions"))
    return (
        subscribers.join(counts, "user_id", "left")
        .fillna(0)
        .withColumn("empty_pct", empty_pct)
    )


def usage_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's out-of-order records: those dated earlier than the previous record by ``record_id``."""
    records = (
        read_table(spark, data_dir, "usage_records")
        .select("user_id", "record_id", "usage_date")
        .distinct()
    )
    return check_monotonic(records, "usage_date", order="record_id", keys=["user_id"])
