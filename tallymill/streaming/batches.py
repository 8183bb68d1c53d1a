"""Helpers for streaming the event logs and processing micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.app.events import LOGS, union_event_logs
from tallymill.sources.catalog import stream_table
from tallymill.sources.partitioned import glob_paths
from tallymill.sources.sinks import JobOutput

# Split backfills into micro-batches of this input size to limit the work lost on failure.
MAX_BYTES_PER_BATCH = 256 * 2**30


def stream_events(
    spark: SparkSession, data_dir: str, max_bytes_per_batch: int
) -> DataFrame:
    """Union the feed and message logs into a single event stream."""
    return union_event_logs(
        *(
            stream_table(spark, data_dir, table_name, max_bytes_per_batch)
            for table_name in LOGS
        )
    )


def process_available(
    stream: DataFrame, output: JobOutput, on_batch: Callable[[DataFrame, int], object]
) -> int:
    """Call ``on_batch`` for each available micro-batch, then return the committed batch count across all runs.

    A failed batch is replayed on restart.
    """
    checkpoint_dir = output.path("progress")
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    commits = glob_paths(output.spark, f"{checkpoint_dir}/commits/[0-9]*")
    return max((int(path.rpartition("/")[2]) + 1 for path in commits), default=0)
