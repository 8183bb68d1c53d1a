"""Append-only 15-minute metrics, finalized by a watermark."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.temporal import (
    QUARTER_HOUR,
    from_utc_instant,
    time_window,
    to_utc_instant,
)
from tallymill.parallel import map_concurrently
from tallymill.plans.app.alerts import finalize_product_metrics
from tallymill.plans.app.events import (
    FEED,
    MESSENGER,
    feed_events,
    message_events,
    sum_aggregates,
)
from tallymill.sources.catalog import lookup_table, stream_table
from tallymill.sources.partitioned import read_if_exists
from tallymill.sources.sinks import JobOutput
from tallymill.streaming.batches import MAX_BYTES_PER_BATCH

log = logging.getLogger(__name__)

_SOURCES = {
    FEED: ("feed_actions", feed_events),
    MESSENGER: ("message_actions", message_events),
}


def finalized_interval_metrics(events: DataFrame, lateness: str) -> DataFrame:
    """Emit each bucket once, when event time passes its end by ``lateness``. Rows arriving after that are dropped.

    Distinct user counts are exact. Two chained aggregations, first per user and then per bucket, distribute each
    bucket's state across all partitions instead of holding its entire user set in one.
    """
    watermarked_df = events.withColumn(
        "instant", to_utc_instant("event_time")
    ).withWatermark("instant", lateness)
    user_counts = watermarked_df.groupBy(
        time_window("instant", QUARTER_HOUR), "product", "user_id"
    ).agg(*sum_aggregates())
    buckets = user_counts.groupBy(time_window("window", QUARTER_HOUR), "product")
    bucket_counts = buckets.agg(count("*").alias("users"), *sum_aggregates())
    return finalize_product_metrics(
        bucket_counts.withColumn("bucket_start", from_utc_instant(col("window.start")))
    )


def _await_and_count_dropped_rows(query: StreamingQuery) -> int:
    """Await the query and count rows dropped by the watermark. Polls because Spark retains only recent progress."""
    dropped_by_batch, terminated = {}, False
    while not terminated:
        terminated = query.awaitTermination(5)
        for progress in query.recentProgress:
            dropped_by_batch[progress.batchId] = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
    return sum(dropped_by_batch.values())


def stream_live_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    lateness: str = "72 hours",
) -> DataFrame:
    """Write 15-minute metrics to an append-only table for consumers that cannot handle updates.

    Each event log has its own query and watermark, so a fast or idle source does not affect the other.
    A row is dropped only if it lags its own log by more than ``lateness``. The ``late_rows`` report counts this
    run's dropped rows, once per user, bucket and batch. If no rows may be dropped, use
    :func:`tallymill.streaming.intervals.stream_interval_metrics`.
    """
    output = JobOutput(spark, "stream_live_metrics", output_dir)

    def run_query(product: str) -> tuple[DataFrame, int]:
        (table_name, to_events), output_path = _SOURCES[product], output.path(
            f"live_metrics/{product}"
        )
        metrics = finalized_interval_metrics(
            to_events(stream_table(spark, data_dir, table_name, max_bytes_per_batch)),
            lateness,
        )
        writer = metrics.writeStream.format("parquet").option(
            "checkpointLocation", output.path(f"progress/{product}")
        )
        if n_dropped := _await_and_count_dropped_rows(
            writer.trigger(availableNow=True).start(output_path)
        ):
            log.warning(
                "%d tallies of the %s came more than %s late and were dropped",
                n_dropped,
                product,
                lateness,
            )
        return read_if_exists(spark, output_path, metrics.schema), n_dropped

    (feed_metrics, messenger_metrics), dropped_counts = zip(
        *map_concurrently(spark, run_query, _SOURCES)
    )
    output.report(
        "late_rows",
        lookup_table(
            spark, zip(_SOURCES, dropped_counts), "product string, dropped bigint"
        ),
    )
    return feed_metrics.union(messenger_metrics)
