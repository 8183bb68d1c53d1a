"""Daily activity per user, and the daily table that aggregates it by user attribute."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallymill.functions.temporal import DAY
from tallymill.operators.reshape import stack_rows
from tallymill.operators.summaries import aggregate_by_dimensions
from tallymill.plans.app.events import (
    DEFAULT_RUN_DATE,
    USER_ATTRIBUTES,
    read_events,
    read_recent_events,
    sum_aggregates,
)
from tallymill.sources.partitioned import PartitionedTable
from tallymill.sources.workspace import unique_scratch_path

MEASURES = (
    "views",
    "likes",
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)
SLICE_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def count_events_by_contact(
    events_df: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Count events per day, user and receiver (null for feed events), keeping the maximum of each attribute.

    ``max`` on strings needs a sort aggregate, so events are first hash-aggregated with the attributes in the key.
    """
    group_keys = ("event_date", "user_id", "receiver_id")
    max_attributes = (F.max(name).alias(name) for name in attributes)
    counts_df = events_df.groupBy(*group_keys, *attributes).agg(*sum_aggregates())
    return (
        counts_df.groupBy(*group_keys).agg(*sum_aggregates(), *max_attributes)
        if attributes
        else counts_df
    )


def aggregate_user_activity(
    contact_counts_df: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the six activity measures per user and day.

    Each input row is expanded into a sender row and a receiver row, which are summed in a single aggregation. This
    replaces three aggregations and two outer joins, and hot keys such as a crawler or a help desk are partially
    aggregated before every shuffle.
    """
    zero_measures = dict.fromkeys(MEASURES, 0)
    sender_measures = {
        **zero_measures,
        "views": col("views"),
        "likes": col("likes"),
        "messages_sent": col("messages_sent"),
        "users_sent": col("receiver_id").isNotNull().cast("int"),
    }
    receiver_measures = {
        **zero_measures,
        "messages_received": col("messages_sent"),
        "users_received": 1,
    }
    participant_rows = [
        {
            "user_id": col("user_id"),
            **sender_measures,
            **{name: col(name) for name in attributes},
        },
        {
            "user_id": col("receiver_id"),
            **receiver_measures,
            **dict.fromkeys(attributes),
        },
    ]
    return (
        stack_rows(contact_counts_df, participant_rows, keep=["event_date"])
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(
            *sum_aggregates(MEASURES), *(F.max(name).alias(name) for name in attributes)
        )
    )


def slice_dimensions() -> dict[str, Column]:
    """Return each user attribute as a string dimension, with nulls replaced by ``unknown``."""
    return {
        name: coalesce(col(name).cast("string"), lit("unknown"))
        for name in USER_ATTRIBUTES
    }


def daily_slices(events_df: DataFrame) -> DataFrame:
    """Sum the users' measures per day by operating system, by gender and by age."""
    user_activity_df = aggregate_user_activity(
        count_events_by_contact(events_df, USER_ATTRIBUTES), USER_ATTRIBUTES
    )
    sums = {name: F.sum(name) for name in SLICE_MEASURES}
    return aggregate_by_dimensions(
        user_activity_df, slice_dimensions(), sums, keys=["event_date"]
    )


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, likes, messages and distinct contacts per user, including receive-only users."""
    return aggregate_user_activity(
        count_events_by_contact(read_events(spark, data_dir))
    )


def daily_slices_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Load the day before the run date into the daily table of activity by operating system, gender and age.

    ``target`` is the table's directory, created if missing. Only that day's partition is overwritten, then read
    back and returned. A user whose attributes changed during the day is counted once, under the maximum value, so
    every dimension sums to the same totals.
    """
    event_date = run_date - DAY
    slices_df = daily_slices(read_recent_events(spark, data_dir, event_date, run_date))
    table = PartitionedTable(
        spark,
        target or unique_scratch_path(spark, "daily_slices"),
        slices_df.schema,
        ["event_date"],
    )
    table.refresh([event_date], slices_df)
    return table.read([event_date])
