"""Each user's first and last active day, maintained by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.skew import skew_join
from tallymill.sources.sinks import JobOutput
from tallymill.streaming.batches import (
    MAX_BYTES_PER_BATCH,
    process_available,
    stream_events,
)
from tallymill.streaming.ledger import TieredStateStore, collect_distinct_dates

_USER_DAY = ["event_date", "product", "user_id"]
_USER_MERGE_AGGREGATES = {"first_day": F.min, "last_day": F.max, "active_days": F.sum}


def _compute_user_deltas(new_user_days: DataFrame) -> DataFrame:
    delta_exprs = (
        "event_date AS first_day",
        "event_date AS last_day",
        "1L AS active_days",
    )
    return new_user_days.selectExpr("product", "user_id", *delta_exprs)


def stream_user_first_seen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain each user's first day, last day and active day count per product, avoiding full history scans.

    Each batch deduplicates its user-days against the matching date partitions and upserts only users with a new day.
    """
    output = JobOutput(spark, "stream_user_first_seen", output_dir)
    events = stream_events(spark, data_dir, max_bytes_per_batch).select(*_USER_DAY)
    user_day_store = TieredStateStore(
        output, "user_days", events.schema, {}, by_day=True
    )
    user_store = TieredStateStore(
        output, "users", _compute_user_deltas(events).schema, _USER_MERGE_AGGREGATES
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = user_day_store.record(batch_df, batch_id)
        existing_df = skew_join(
            user_day_store.entries(batch_id, collect_distinct_dates(incoming_df)),
            incoming_df,
            _USER_DAY,
            "left_semi",
        )
        user_store.record(
            _compute_user_deltas(incoming_df.join(existing_df, _USER_DAY, "left_anti")),
            batch_id,
        )

    return user_store.totals(process_available(events, output, upsert_batch))
