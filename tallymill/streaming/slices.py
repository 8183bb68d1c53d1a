"""Streaming job that incrementally updates the daily slice table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit

from tallymill.operators.reshape import stack_rows
from tallymill.operators.skew import skew_join
from tallymill.operators.summaries import aggregate_by_dimensions
from tallymill.plans.app.activity import SLICE_MEASURES, slice_dimensions
from tallymill.plans.app.events import EVENT_COUNTS, USER_ATTRIBUTES, sum_aggregates
from tallymill.sources.partitioned import PartitionedTable
from tallymill.sources.sinks import JobOutput
from tallymill.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    process_available,
    stream_events,
)
from tallymill.streaming.ledger import TieredStateStore, collect_distinct_dates

_USER_DAY = ["event_date", "user_id"]
_COUNT_COLUMNS = (*EVENT_COUNTS, "messages_received")


def _key_events_by_user(events: DataFrame) -> DataFrame:
    """Emit each message for both its sender and its receiver, so all of a user's activity is keyed by their ID."""
    sender_columns = {name: col(name) for name in (*USER_ATTRIBUTES, *EVENT_COUNTS)} | {
        "messages_received": 0
    }
    defaults = dict.fromkeys(USER_ATTRIBUTES) | dict.fromkeys(EVENT_COUNTS, 0)
    receiver_columns = defaults | {"messages_received": col("messages_sent")}
    projections = [
        {"user_id": col("user_id"), "partner_id": col("receiver_id"), **sender_columns},
        {
            "user_id": col("receiver_id"),
            "partner_id": col("user_id"),
            **receiver_columns,
        },
    ]
    return stack_rows(events, projections, keep=["event_date"]).dropna(subset="user_id")


def _compute_slice_deltas(previous: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute per-slice deltas: the users' contribution including the incoming counts, minus their previous one."""
    signed = previous.withColumn("sign", explode(lit([-1, 1]))).unionByName(
        incoming.withColumn("sign", lit(1))
    )
    user_aggs = [
        *sum_aggregates(_COUNT_COLUMNS),
        *(F.max(name).alias(name) for name in USER_ATTRIBUTES),
    ]
    partner_aggs = (
        count_if(col(f"messages_{direction}") > 0).alias(f"users_{direction}")
        for direction in ("sent", "received")
    )
    by_user = (
        signed.groupBy("sign", *_USER_DAY, "partner_id")
        .agg(*user_aggs)
        .groupBy("sign", *_USER_DAY)
    )
    deltas = {name: F.sum(col(name) * col("sign")) for name in SLICE_MEASURES} | {
        "n_users": F.sum("sign")
    }
    return aggregate_by_dimensions(
        by_user.agg(*user_aggs, *partner_aggs),
        slice_dimensions(),
        deltas,
        keys=["event_date"],
    )


def stream_daily_slices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Update activity by operating system, gender and age, overwriting only the date partitions that receive rows.

    Only the users in a batch are recomputed: their old contribution is subtracted from the slices and the new one is
    added. A late row can therefore move a user to another slice, and a slice with no remaining users is dropped.
    """
    output = JobOutput(spark, "stream_daily_slices", output_dir)
    events = _key_events_by_user(stream_events(spark, data_dir, max_bytes_per_batch))
    user_state = TieredStateStore(
        output,
        "tallies",
        events.schema,
        dict.fromkeys(_COUNT_COLUMNS, F.sum),
        by_day=True,
    )
    template_df = _compute_slice_deltas(events, events)
    slice_state = TieredStateStore(
        output,
        "slice_totals",
        template_df.schema,
        dict.fromkeys([*SLICE_MEASURES, "n_users"], F.sum),
    )
    slices = PartitionedTable(
        spark,
        output.path("daily_slices"),
        template_df.drop("n_users").schema,
        ["event_date"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = user_state.record(batch, batch_id)
        dates = collect_distinct_dates(incoming)
        affected_keys = incoming.select(*_USER_DAY).distinct()
        previous = skew_join(
            user_state.entries(batch_id, dates), affected_keys, _USER_DAY, "left_semi"
        )
        slice_state.record(_compute_slice_deltas(previous, incoming), batch_id)
        current = slice_state.totals(batch_id + 1).filter(
            col("event_date").isin(dates) & (col("n_users") > 0)
        )
        slices.replace(current.drop("n_users"))

    process_available(events, output, process_batch)
    return slices.read()
