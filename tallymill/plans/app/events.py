"""Normalize the feed and messenger logs to a common event schema, for batch or streaming."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallymill.functions.numeric import safe_divide
from tallymill.sources.catalog import read_period, read_table

FEED, MESSENGER = "feed", "messenger"
LOGS = ("feed_actions", "message_actions")
USER_ATTRIBUTES = ("os", "gender", "age")
EVENT_COUNTS = ("views", "likes", "messages_sent")

# The scheduler passes its logical time; jobs never read the system clock, so every run is reproducible.
DEFAULT_RUN_DATE = date(2024, 5, 1)
DEFAULT_NOW = datetime(2024, 5, 1, 11, 7)


def _to_events(
    log: DataFrame, product: str, receiver_id: Column, counts: Sequence[Column]
) -> DataFrame:
    return log.select(
        lit(product).alias("product"),
        "user_id",
        "event_time",
        col("event_time").cast("date").alias("event_date"),
        *USER_ATTRIBUTES,
        receiver_id.cast("long").alias("receiver_id"),
        *(
            count.cast("long").alias(name)
            for name, count in zip(EVENT_COUNTS, counts, strict=True)
        ),
    )


def feed_events(feed: DataFrame) -> DataFrame:
    """Convert each feed row to an event with ``product``, ``event_date`` and a 0/1 indicator per event count."""
    return _to_events(
        feed,
        FEED,
        lit(None),
        [col("action") == "view", col("action") == "like", lit(0)],
    )


def message_events(messages: DataFrame) -> DataFrame:
    """Convert messages to events with the same schema as :func:`feed_events`."""
    return _to_events(messages, MESSENGER, col("receiver_id"), [lit(0), lit(0), lit(1)])


def union_event_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Convert the feed and messenger logs to events and union them."""
    return feed_events(feed).unionByName(message_events(messages))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both logs as events. Predicate pushdown and column pruning apply to both scans."""
    return union_event_logs(*(read_table(spark, data_dir, log) for log in LOGS))


def read_recent_events(
    spark: SparkSession, data_dir: str, start: date, end: date | datetime
) -> DataFrame:
    """Read events from ``start`` (inclusive) to ``end`` (exclusive)."""
    return union_event_logs(
        *(read_period(spark, data_dir, log, start, end) for log in LOGS)
    )


def sum_aggregates(columns: tuple[str, ...] = EVENT_COUNTS) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def engagement_aggregates() -> list[Column]:
    """Return feed aggregates for ``views``, ``likes`` and the click-through rate ``ctr``."""
    views = count_if(col("action") == "view")
    likes = count_if(col("action") == "like")
    return [
        views.alias("views"),
        likes.alias("likes"),
        safe_divide(likes, views).alias("ctr"),
    ]
