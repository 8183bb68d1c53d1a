"""15-minute metrics and IQR-based anomaly alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, format_string, struct, when

from tallymill.functions.numeric import zero_if_null, safe_divide
from tallymill.functions.predicates import any_of
from tallymill.functions.temporal import DAY, QUARTER_HOUR, floor_time, time_window
from tallymill.functions.text import format_metric
from tallymill.operators.anomalies import iqr_anomalies
from tallymill.operators.reshape import melt
from tallymill.operators.timeseries import fill_gaps
from tallymill.plans.app.events import (
    DEFAULT_NOW,
    FEED,
    MESSENGER,
    read_events,
    read_recent_events,
    sum_aggregates,
)
from tallymill.sources.partitioned import PartitionedTable
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint

MONITORED_METRICS = {
    FEED: ["users", "views", "likes", "ctr"],
    MESSENGER: ["users", "messages_sent"],
}
SERIES_KEY = ["product", "metric"]
ALERT_KEY = [*SERIES_KEY, "bucket_start"]


def add_time_bucket(events: DataFrame) -> DataFrame:
    """Add ``bucket_start``, the start of the event's 15-minute window."""
    return events.withColumn(
        "bucket_start", time_window("event_time", QUARTER_HOUR).start
    )


def finalize_product_metrics(counts: DataFrame) -> DataFrame:
    """Add ``ctr`` to the per-bucket counts and set metrics that do not apply to the product to null."""
    metric_exprs = {
        "users": col("users"),
        "views": col("views"),
        "likes": col("likes"),
        "ctr": safe_divide("likes", "views"),
        "messages_sent": col("messages_sent"),
    }

    def is_monitored(metric: str) -> Column:
        return col("product").isin(
            [
                product
                for product, metrics in MONITORED_METRICS.items()
                if metric in metrics
            ]
        )

    return counts.select(
        "product",
        "bucket_start",
        *(
            when(is_monitored(name), expr).alias(name)
            for name, expr in metric_exprs.items()
        ),
    )


def aggregate_interval_metrics(bucketed_events: DataFrame) -> DataFrame:
    """Aggregate events to one row per product and non-empty bucket, with exact distinct user counts."""
    buckets = bucketed_events.groupBy("product", "bucket_start")
    return finalize_product_metrics(
        buckets.agg(count_distinct("user_id").alias("users"), *sum_aggregates())
    )


def unpivot_metrics(buckets: DataFrame) -> DataFrame:
    """Unpivot :func:`aggregate_interval_metrics` output to one row per product, monitored ``metric`` and bucket."""
    metrics = list(
        dict.fromkeys(
            metric for monitored in MONITORED_METRICS.values() for metric in monitored
        )
    )
    is_monitored = any_of(
        (col("product") == p) & col("metric").isin(m)
        for p, m in MONITORED_METRICS.items()
    )
    return melt(buckets, metrics, "metric", keep=["product", "bucket_start"]).filter(
        is_monitored
    )


def add_alert_bands(series: DataFrame) -> DataFrame:
    """Add IQR bands and alert flags to each metric series."""
    return iqr_anomalies(series, "value", SERIES_KEY, "bucket_start")


def alert_message() -> Column:
    """Build the alert message for a row flagged by :func:`add_alert_bands`."""
    return format_string(
        "Alert: %s %s at %s\nValue %s, usually %s to %s\nDeviation from the previous value: %s",
        "product",
        "metric",
        col("bucket_start").cast("string"),
        *(format_metric(name, 2) for name in ("value", "low", "up")),
        format_metric(col("deviation") * 100, 2, "%"),
    )


def metric_alert_check(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Check each metric's latest complete 15-minute bucket against its band and publish alerts.

    Only events since the start of yesterday are read. Alert messages and their series are keyed by product,
    metric and bucket, so a retry or the next check overwrites them instead of sending duplicates.
    """
    output = JobOutput(spark, "metric_alert_check", output_dir)
    recent_events = read_recent_events(
        spark, data_dir, now.date() - DAY, floor_time(now, QUARTER_HOUR)
    )
    latest = F.max(struct("bucket_start", "is_alert")).over(
        Window.partitionBy(*SERIES_KEY)
    )
    series = checkpoint(
        add_alert_bands(
            unpivot_metrics(aggregate_interval_metrics(add_time_bucket(recent_events)))
        ).withColumn("latest", latest)
    )
    latest_metrics = series.filter(col("bucket_start") == col("latest.bucket_start"))

    alert_series = (
        series.filter("latest.is_alert")
        .withColumn("alert_bucket", col("latest.bucket_start"))
        .drop("latest")
    )
    PartitionedTable(
        spark,
        output.path("alert_series"),
        alert_series.schema,
        [*SERIES_KEY, "alert_bucket"],
    ).replace(alert_series)
    output.publish(latest_metrics.filter("is_alert"), alert_message(), ALERT_KEY)
    return latest_metrics.select(
        *ALERT_KEY, "value", "low", "up", "is_alert", "deviation"
    )


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert check over the full feed history. Empty buckets get zero counts so outages are visible."""
    feed = read_events(spark, data_dir).filter(col("product") == FEED)
    series = fill_gaps(
        unpivot_metrics(aggregate_interval_metrics(add_time_bucket(feed))),
        SERIES_KEY,
        "bucket_start",
        QUARTER_HOUR,
    )
    series = series.withColumn(
        "value",
        when(col("metric") == "ctr", col("value")).otherwise(zero_if_null("value")),
    )
    return add_alert_bands(series).select(
        "metric",
        "bucket_start",
        "value",
        "q25",
        "q75",
        "low",
        "up",
        "chart_low",
        "chart_up",
        "is_alert",
    )
