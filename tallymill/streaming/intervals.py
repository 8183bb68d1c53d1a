"""Incrementally updated 15-minute metrics and alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, desc, hour

from tallymill.functions.labels import map_values
from tallymill.functions.temporal import (
    format_time_of_day,
    date_range,
    timestamp_literal,
)
from tallymill.operators.anomalies import required_lookback
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.skew import skew_join
from tallymill.plans.app.alerts import (
    ALERT_KEY,
    alert_message,
    add_alert_bands,
    unpivot_metrics,
    finalize_product_metrics,
    add_time_bucket,
)
from tallymill.plans.app.events import EVENT_COUNTS
from tallymill.sources.catalog import lookup_table
from tallymill.sources.partitioned import PartitionedTable
from tallymill.sources.sinks import JobOutput
from tallymill.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    process_available,
    stream_events,
)
from tallymill.streaming.ledger import TieredStateStore

# Filters on timestamp_ntz are not pushed down to Parquet, so sort counts by the bucket's minute of day for pruning.
_COUNT_KEY = ["event_date", "minute", "product", "bucket_start", "user_id"]
_BUCKET_SCHEMA = "product string, bucket_start timestamp_ntz, users bigint, views bigint, likes bigint, messages_sent bigint"


def _stream_bucketed_events(
    spark: SparkSession, data_dir: str, max_bytes_per_batch: int
) -> DataFrame:
    events = add_time_bucket(stream_events(spark, data_dir, max_bytes_per_batch))
    minute_of_day = hour("bucket_start") * 60 + F.minute("bucket_start")
    return events.withColumn("minute", minute_of_day).select(*_COUNT_KEY, *EVENT_COUNTS)


def _detect_alerts(buckets: DataFrame, start_date: date) -> DataFrame:
    """Detect alerts from ``start_date`` onward, using only as much history as the alert bands require."""
    bucket_date = col("bucket_start").cast("date")
    lookback_df = top_k_per_group(
        buckets.filter(bucket_date < start_date),
        ["product"],
        [desc("bucket_start")],
        required_lookback(),
    )
    input_df = buckets.filter(bucket_date >= start_date).union(
        lookback_df.select(*buckets.columns)
    )
    alerts = add_alert_bands(unpivot_metrics(input_df)).filter(
        col("is_alert") & (bucket_date >= start_date)
    )
    measure_cols = ("value", "low", "up", "deviation")
    return alerts.select(
        *ALERT_KEY,
        *measure_cols,
        alert_message().alias("message"),
        bucket_date.alias("event_date"),
    )


class ClosedBucketTable:
    """Metrics for closed time buckets. A product's latest bucket stays open until a later one receives an event."""

    def __init__(self, output: JobOutput, events: DataFrame):
        """Set up the per-user and per-bucket state stores under ``output``."""
        self._spark = output.spark
        sums = dict.fromkeys(EVENT_COUNTS, F.sum)
        schema = lookup_table(
            self._spark, [], f"{_BUCKET_SCHEMA}, is_closed boolean"
        ).schema
        self._tallies = TieredStateStore(
            output, "tallies", events.schema, sums, by_day=True
        )
        self._buckets = TieredStateStore(
            output, "buckets", schema, {"users": F.sum, **sums, "is_closed": bool_or}
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        """Merge a batch into the event and distinct user counts. Return the dates of updated or closed buckets."""
        incoming_df = self._tallies.record(batch_df, batch_id)
        latest_start = F.max("bucket_start").alias("last")
        batch_stats = (
            incoming_df.groupBy("product", "event_date")
            .agg(collect_set("minute").alias("minutes"), latest_start)
            .collect()
        )
        previously_open = (
            self._buckets.entries(batch_id)
            .groupBy("product")
            .agg(latest_start)
            .collect()
        )
        open_bucket_starts = {
            row.product: timestamp_literal(row.last)
            for row in sorted(batch_stats + previously_open, key=lambda row: row.last)
        }

        minutes = sorted({minute for row in batch_stats for minute in row.minutes})
        prior_counts = self._tallies.entries(
            batch_id, {row.event_date for row in batch_stats}
        )
        existing_df = skew_join(
            prior_counts.filter(col("minute").isin(minutes)),
            incoming_df,
            _COUNT_KEY,
            "left_semi",
        )
        user_corrections = (
            existing_df.select(*_COUNT_KEY)
            .distinct()
            .selectExpr("product", "bucket_start", "-1", "0", "0", "0")
        )
        close_candidates = lookup_table(
            self._spark, [(*row, 0, 0, 0, 0) for row in previously_open], _BUCKET_SCHEMA
        )
        deltas = close_candidates.union(
            incoming_df.selectExpr("product", "bucket_start", "1", *EVENT_COUNTS)
        ).union(user_corrections)
        is_closed = col("bucket_start") < map_values("product", open_bucket_starts)
        self._buckets.record(
            deltas.withColumn("is_closed", is_closed).filter("is_closed OR users != 0"),
            batch_id,
        )
        return {row.last.date() for row in batch_stats + previously_open}

    def read(self, n_batches: int) -> DataFrame:
        """Return metrics for all buckets that are closed after the first ``n_batches`` batches."""
        return finalize_product_metrics(
            self._buckets.totals(n_batches).filter("is_closed")
        )


def stream_interval_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain exact metrics for every closed 15-minute bucket. Late events update their event-time bucket."""
    output = JobOutput(spark, "stream_interval_metrics", output_dir)
    events = _stream_bucketed_events(spark, data_dir, max_bytes_per_batch)
    bucket_table = ClosedBucketTable(output, events)
    metrics = bucket_table.read(process_available(events, output, bucket_table.absorb))
    time_label = format_time_of_day("bucket_start").alias("hm")
    return metrics.select(
        "product",
        "bucket_start",
        time_label,
        "users",
        "views",
        "likes",
        "ctr",
        "messages_sent",
    )


def stream_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain an outbox with one message for each closed-bucket metric outside its alert band.

    Late events change the bands of subsequent buckets, so alerts may be updated or retracted. Each batch overwrites
    the outbox partitions from the earliest affected date onward.
    """
    output = JobOutput(spark, "stream_metric_alerts", output_dir)
    events = _stream_bucketed_events(spark, data_dir, max_bytes_per_batch)
    bucket_table = ClosedBucketTable(output, events)
    outbox = PartitionedTable(
        spark,
        output.path("outbox"),
        _detect_alerts(bucket_table.read(0), date.max).schema,
        ["event_date"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if changed_dates := bucket_table.absorb(batch_df, batch_id):
            outbox.refresh(
                date_range(min(changed_dates), max(changed_dates)),
                _detect_alerts(bucket_table.read(batch_id + 1), min(changed_dates)),
            )

    process_available(events, output, process_batch)
    return outbox.read().drop("message", "event_date")
