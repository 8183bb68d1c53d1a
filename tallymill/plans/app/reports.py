"""Human-readable daily reports. Messages go to an outbox table keyed by run date, for any sender to deliver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    desc,
    format_string,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)

from tallymill.functions.names import alias_columns
from tallymill.functions.numeric import safe_divide, round_even
from tallymill.functions.temporal import DAY
from tallymill.functions.text import format_metric
from tallymill.operators.ranking import top_k
from tallymill.operators.reshape import fill_missing_combinations, melt, pivot_table
from tallymill.parallel import run_concurrently
from tallymill.plans.app.audience import (
    COHORT_LOOKBACK_DAYS,
    audience_size_aggregates,
    cohorts,
    user_days,
)
from tallymill.plans.app.events import (
    DEFAULT_RUN_DATE,
    engagement_aggregates,
    read_events,
)
from tallymill.sources.catalog import read_period, read_query, read_table
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint

TOP_POSTS = 20

# The summary's comparison dates, in days before the run date.
SUMMARY_OFFSETS = {"yesterday": 1, "week_ago": 7, "month_ago": 30}
SUMMARY_TITLES = {
    "feed_dau": "Feed users",
    "views": "Views",
    "likes": "Likes",
    "ctr": "CTR",
    "feed_core": "Core feed users",
    "message_dau": "Senders",
    "messages": "Messages",
    "message_core": "Core senders",
    "shared_dau": "Users of both",
}


def compute_daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute distinct users, views, likes and click-through rate for each day."""
    by_date = feed.groupBy(col("event_time").cast("date").alias("event_date"))
    return by_date.agg(count_distinct("user_id").alias("dau"), *engagement_aggregates())


def top_posts(feed: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """Return the top ``k`` posts by distinct users, with their engagement metrics."""
    posts = feed.groupBy("post_id").agg(
        count_distinct("user_id").alias("coverage"), *engagement_aggregates()
    )
    return top_k(posts, [desc("coverage"), "post_id"], k)


def compare_periods(daily_activity: DataFrame, run_date: date) -> DataFrame:
    """Compute each summary metric on the comparison dates. Changes are a percentage of yesterday's value."""
    period_labels = {
        run_date - offset * DAY: name for name, offset in SUMMARY_OFFSETS.items()
    }
    count_aggs = {
        **audience_size_aggregates(),
        "views": F.sum("views"),
        "likes": F.sum("likes"),
        "messages": F.sum("messages_sent"),
    }
    daily_metrics = (
        daily_activity.filter(col("event_date").isin(list(period_labels)))
        .groupBy("event_date")
        .agg(*alias_columns(count_aggs))
    )
    daily_metrics = fill_missing_combinations(
        daily_metrics, {"event_date": period_labels}, zeros=list(count_aggs)
    )
    daily_metrics = daily_metrics.withColumn(
        "ctr", round_even(safe_divide("likes", "views"), 4)
    )
    metric_values = melt(
        daily_metrics, list(SUMMARY_TITLES), "metric", keep=["event_date"]
    )

    def percent_change(prior_period: str) -> Column:
        return round_even(
            safe_divide((col("yesterday") - col(prior_period)) * 100, "yesterday"), 1
        )

    return (
        pivot_table(
            metric_values, ["metric"], "event_date", period_labels, F.max("value")
        )
        .withColumns(
            {
                "week_change": percent_change("week_ago"),
                "month_change": percent_change("month_ago"),
            }
        )
        .withColumn("trend", when(col("month_change") > 0, "up").otherwise("down"))
    )


def _format_summary(comparison: DataFrame, run_date: date) -> DataFrame:
    def format_value(period: str) -> Column:
        return when(col("metric") == "ctr", format_metric(period, 4)).otherwise(
            format_metric(period, 0)
        )

    line = format_string(
        "%s (%s) | a week before: %s, change %s | a month before: %s, change %s",
        format_value("yesterday"),
        "trend",
        format_value("week_ago"),
        format_metric("week_change", 1, "%"),
        format_value("month_ago"),
        format_metric("month_change", 1, "%"),
    )
    lines = comparison.agg(
        map_from_entries(collect_list(struct("metric", line))).alias("lines")
    )
    titled_lines = (
        concat(lit(f"{title}: "), col("lines")[metric])
        for metric, title in SUMMARY_TITLES.items()
    )
    text = concat_ws("\n", lit(f"App summary for {run_date - DAY}"), *titled_lines)
    return lines.select(lit(run_date).alias("run_date"), text.alias("text"))


def feed_daily_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish yesterday's feed metrics as a message, with the last seven days attached as a table."""
    output = JobOutput(spark, "feed_daily_report", output_dir)
    yesterday = run_date - DAY
    text = format_string(
        f"Feed on {yesterday}\nDAU: %d\nViews: %d\nLikes: %d\nCTR: %s",
        "dau",
        "views",
        "likes",
        format_metric("ctr", 4),
    )
    daily_kpis = compute_daily_kpis(
        read_period(spark, data_dir, "feed_actions", run_date - 7 * DAY, run_date)
    )
    daily_kpis = daily_kpis.withColumn(
        "message", when(col("event_date") == yesterday, text)
    )
    daily_kpis = output.table(f"attachments/{run_date}/last_seven_days", daily_kpis)
    message = daily_kpis.agg(
        lit(run_date).alias("run_date"), F.max("message").alias("text")
    )
    output.publish(
        message,
        coalesce("text", lit(f"Feed on {yesterday}\nNo activity was logged.")),
        ["run_date"],
    )
    return daily_kpis


def messenger_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 30,
) -> DataFrame:
    """Compute daily senders, messages and messages per sender for the ``days`` days before ``run_date``."""
    return read_query(
        spark,
        data_dir,
        """
        SELECT date(event_time) AS event_date, count(DISTINCT user_id) AS dau, count(*) AS messages,
               count(*) / count(DISTINCT user_id) AS messages_per_user
        FROM {message_actions}
        GROUP BY 1
        """,
        period=(run_date - days * DAY, run_date),
    )


def top_posts_export(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_POSTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the top ``k`` posts by reach to a single CSV file, in rank order."""
    posts = checkpoint(top_posts(read_table(spark, data_dir, "feed_actions"), k))
    JobOutput(spark, "top_posts_export", output_dir).csv_file(
        "top_posts", posts, order=["place"]
    )
    return posts


def get_summary_user_days(events: DataFrame, run_date: date) -> DataFrame:
    """Return the user-days that fall on a summary comparison date or belong to a recent cohort."""
    is_comparison_date = col("event_date").isin(
        [run_date - offset * DAY for offset in SUMMARY_OFFSETS.values()]
    )
    in_cohort = (
        greatest("feed_since", "messenger_since")
        >= run_date - COHORT_LOOKBACK_DAYS * DAY
    )
    return user_days(events).filter(is_comparison_date | in_cohort)


def app_summary_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish yesterday's feed and messenger metrics and audience sizes, compared with a week and a month ago.

    Both products' cohort tables and the top posts are attached. Metrics and cohorts share one user-day table,
    so the event history is aggregated only once. The message is published last, after its attachments are written.
    """
    output = JobOutput(spark, "app_summary_report", output_dir)
    attachments_dir = f"attachments/{run_date}"
    posts = top_posts(read_table(spark, data_dir, "feed_actions"))
    daily_activity, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            get_summary_user_days(read_events(spark, data_dir), run_date)
        ),
        lambda: output.csv_file(f"{attachments_dir}/top_posts", posts, order=["place"]),
    )
    comparison, _ = run_concurrently(
        spark,
        lambda: output.table(
            f"{attachments_dir}/metrics", compare_periods(daily_activity, run_date)
        ),
        lambda: output.table(
            f"{attachments_dir}/cohorts",
            cohorts(daily_activity, since=run_date - COHORT_LOOKBACK_DAYS * DAY),
        ),
    )
    output.publish(_format_summary(comparison, run_date), col("text"), ["run_date"])
    return comparison
