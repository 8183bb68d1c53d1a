"""Audience metrics: daily active, core and cross-product users, cohorts and reach."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tallymill.functions.names import alias_columns
from tallymill.functions.temporal import DAY
from tallymill.operators.reshape import stack_rows
from tallymill.plans.app.events import (
    DEFAULT_RUN_DATE,
    FEED,
    MESSENGER,
    read_events,
    sum_aggregates,
)
from tallymill.sources.catalog import read_table

CORE_TENURE_DAYS = 14
COHORT_LOOKBACK_DAYS = 16

# Sketches of 2^13 hashes are exact up to that many users and have a standard error of 1.1% beyond.
_SKETCH_SIZE_LOG2 = 13


def user_days(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user and active day.

    Each row has event counts, ``in_PRODUCT`` activity flags and the user's first active dates as ``PRODUCT_since``.
    The window runs after the aggregation, so it processes at most one row per user and calendar day.
    """
    products = (FEED, MESSENGER)
    user_window = Window.partitionBy("user_id")
    activity_flags = (
        bool_or(col("product") == product).alias(f"in_{product}")
        for product in products
    )
    first_active_dates = {
        f"{product}_since": F.min(when(col(f"in_{product}"), col("event_date"))).over(
            user_window
        )
        for product in products
    }
    return (
        events.groupBy("user_id", "event_date")
        .agg(*activity_flags, *sum_aggregates())
        .withColumns(first_active_dates)
    )


def audience_size_aggregates(tenure_days: int = CORE_TENURE_DAYS) -> dict[str, Column]:
    """Return audience size aggregates for one day of :func:`user_days` rows.

    Core users are active users who first used the product at least ``tenure_days`` earlier.
    """

    def count_core_users(product: str) -> Column:
        return count_if(
            col(f"in_{product}")
            & (datediff("event_date", f"{product}_since") >= tenure_days)
        )

    return {
        "feed_dau": count_if("in_feed"),
        "feed_core": count_core_users(FEED),
        "message_dau": count_if("in_messenger"),
        "message_core": count_core_users(MESSENGER),
        "shared_dau": count_if(col("in_feed") & col("in_messenger")),
    }


def cohorts(daily_activity: DataFrame, since: date) -> DataFrame:
    """Count :func:`user_days` rows by product, cohort start date (on or after ``since``) and activity date."""
    per_product = [
        {
            "product": product,
            "start_date": when(col(f"in_{product}"), col(f"{product}_since")),
        }
        for product in (FEED, MESSENGER)
    ]
    return (
        stack_rows(
            daily_activity, per_product, keep=[col("event_date").alias("activity_date")]
        )
        .filter(col("start_date") >= since)
        .groupBy("product", "start_date", "activity_date")
        .agg(count("*").alias("active_users"))
    )


def audience_history(
    spark: SparkSession, data_dir: str, tenure_days: int = CORE_TENURE_DAYS
) -> DataFrame:
    """Count daily active and core users of the feed and messenger, and users active in both."""
    return (
        user_days(read_events(spark, data_dir))
        .groupBy("event_date")
        .agg(*alias_columns(audience_size_aggregates(tenure_days)))
    )


def cohort_activity(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    lookback_days: int = COHORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count daily active users for each recent cohort, defined by the user's first active date."""
    return cohorts(
        user_days(read_events(spark, data_dir)), since=run_date - lookback_days * DAY
    )


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct feed users per day, per post and overall, shuffling sketches instead of user IDs.

    A theta sketch retains the smallest hashes. It stays small for the many low-reach posts, its estimate is
    independent of duplicates and row order, and the daily sketches can be merged into the overall one.
    """
    feed = read_table(spark, data_dir, "feed_actions")
    sketch_aggs = count("*").alias("n_rows"), theta_sketch_agg(
        "user_id", _SKETCH_SIZE_LOG2
    ).alias("sketch")
    merge_aggs = F.sum("n_rows").alias("n_rows"), theta_union_agg(
        "sketch", _SKETCH_SIZE_LOG2
    ).alias("sketch")
    post_sketches = feed.groupBy(col("post_id").alias("item")).agg(*sketch_aggs)
    daily_sketches = (
        feed.groupBy(col("event_time").cast("date").alias("item"))
        .agg(*sketch_aggs)
        .rollup("item")
        .agg(*merge_aggs)
    )

    def estimate_reach(sketches: DataFrame, grain: str) -> DataFrame:
        return sketches.select(
            when(col("item").isNull(), "all").otherwise(grain).alias("grain"),
            coalesce(col("item").cast("string"), lit("all")).alias("item"),
            "n_rows",
            theta_sketch_estimate("sketch").alias("approx_users"),
        )

    return estimate_reach(daily_sketches, "day").unionByName(
        estimate_reach(post_sketches, "post")
    )
