import csv
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallymill.plans import app
from tallymill.plans.app import sql
from tallymill.plans.app.reports import SUMMARY_TITLES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    read_report,
    run_sql,
    get_test_data_dir,
    to_sorted_tuples,
    write_table,
)

NOON = datetime(2024, 4, 30, 12)


def view(user_id, event_time=NOON, **fields):
    return {
        "user_id": user_id,
        "post_id": 1,
        "action": "view",
        "event_time": event_time,
        **fields,
    }


def test_activity_counts_receive_only_users_and_self_messages(spark, tmp_path):
    write_table(tmp_path, "feed_actions", [view(4, action="share")])
    messages = [
        {"user_id": 1, "receiver_id": receiver, "event_time": NOON}
        for receiver in (2, 2, 3, 1)
    ]
    activity = app.user_daily_activity(
        spark, write_table(tmp_path, "message_actions", messages)
    )
    expected = [
        (1, 0, 0, 4, 3, 1, 1),
        (2, 0, 0, 0, 0, 2, 1),
        (3, 0, 0, 0, 0, 1, 1),
        (4, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(activity.drop("event_date"), expected)


def test_activity_plan_avoids_joins_and_prunes_columns(spark):
    plan = get_physical_plan(
        app.user_daily_activity(spark, get_test_data_dir("sf0.001"))
    )
    assert "Join" not in plan
    assert (
        "ReadSchema: struct<user_id:bigint,action:string,event_time:timestamp_ntz>"
        in plan
    )


def test_daily_load_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    for run_date in (
        date(2024, 4, 30),
        date(2024, 5, 1),
        date(2024, 5, 1),
        date(2020, 1, 1),
    ):
        loaded = app.daily_slices_load(
            spark, get_test_data_dir("sf0.001"), run_date, str(tmp_path)
        )
    assert loaded.isEmpty()
    expected_sql = f"SELECT * FROM ({sql.DAILY_SLICES}) WHERE event_date IN ('2024-04-29', '2024-04-30')"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)).select(loaded.columns),
        expected_sql,
        get_test_data_dir("sf0.001"),
    )


def test_feed_report_writes_one_message_per_run_date(spark, tmp_path):
    data_dir = write_table(tmp_path, "feed_actions", [view(1, action="like")])
    for run_date in (date(2024, 5, 1), date(2024, 5, 2), date(2024, 5, 1)):
        app.feed_daily_report(spark, data_dir, run_date, str(tmp_path / "out"))
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/outbox"), "run_date", "message"
    ) == [
        (date(2024, 5, 1), "Feed on 2024-04-30\nDAU: 1\nViews: 0\nLikes: 1\nCTR: n/a"),
        (date(2024, 5, 2), "Feed on 2024-05-01\nNo activity was logged."),
    ]


def test_summary_report_includes_all_metrics_and_attachments(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    for _ in range(2):
        app.app_summary_report(spark, data_dir, output_dir=str(tmp_path))
    (message,) = pq.read_table(tmp_path / "outbox")["message"].to_pylist()
    titles = [line.split(":")[0] for line in message.splitlines()]
    assert titles == ["App summary for 2024-04-30", *SUMMARY_TITLES.values()]

    attachments_dir = tmp_path / "attachments" / "2024-05-01"
    assert_matches_sql(
        pq.read_table(attachments_dir / "cohorts"), sql.COHORT_ACTIVITY, data_dir
    )
    (csv_path,) = attachments_dir.glob("top_posts/*.csv")
    exported = [
        (int(row["place"]), int(row["post_id"]))
        for row in csv.DictReader(csv_path.read_text().splitlines())
    ]
    assert exported == to_sorted_tuples(
        run_sql(sql.TOP_POSTS_EXPORT, data_dir), "place", "post_id"
    )


def test_alert_check_retry_does_not_duplicate_alerts_or_series(spark, tmp_path):
    buckets = [NOON + timedelta(minutes=15 * i) for i in range(8)]
    spike_views = [view(1, buckets[6])] * 9
    open_bucket_views = [view(user, buckets[7]) for user in range(50)]
    write_table(tmp_path, "message_actions", [])
    data_dir = write_table(
        tmp_path,
        "feed_actions",
        [view(1, start) for start in buckets] + spike_views + open_bucket_views,
    )
    for minutes in (2, 9):
        result = app.metric_alert_check(
            spark,
            data_dir,
            buckets[7] + timedelta(minutes=minutes),
            str(tmp_path / "out"),
        )
    assert to_sorted_tuples(
        result.filter("is_alert"), "metric", "bucket_start", "value"
    ) == [("views", buckets[6], 10.0)]
    (message,) = pq.read_table(tmp_path / "out" / "outbox")["message"].to_pylist()
    assert all(part in message for part in ("feed views", "Value 10.00", "900.00%"))
    assert pq.read_table(tmp_path / "out" / "alert_series").num_rows == 7


def test_plays_are_deduplicated_before_genres_are_merged(spark, tmp_path):
    plays = [
        view(1, city="A", genre=genre)
        for genre in ("hip", "hop", "hop", None, "unknown")
    ]
    report = app.listening_habits_report(
        spark, write_table(tmp_path, "feed_actions", plays), output_dir=str(tmp_path)
    )
    assert_rows(report, [("A", "all", 1, "hiphop", 2), ("A", "all", 2, "unknown", 1)])
    assert read_report(tmp_path, "cleaning") == [
        {"stage": "raw", "n_rows": 5, "missing_genres": 1, "repeated_rows": 2},
        {"stage": "cleaned", "n_rows": 3, "missing_genres": 0, "repeated_rows": 0},
    ]


def test_approx_reach_is_within_tolerance_and_ignores_duplicates_and_row_order(
    spark, tmp_path
):
    actions = spark.range(100_000).selectExpr(
        "id AS user_id",
        "if(id < 3, 2L, 1L) AS post_id",
        "timestamp_ntz'2024-04-30 12:00:00' AS event_time",
    )
    actions.write.parquet(f"{tmp_path}/once/feed_actions.parquet")
    actions.union(actions).repartition(5).write.parquet(
        f"{tmp_path}/twice/feed_actions.parquet"
    )
    baseline, duplicated = (
        to_sorted_tuples(app.approx_audience_reach(spark, f"{tmp_path}/{name}"))
        for name in ("once", "twice")
    )
    assert [row[:3] for row in baseline] == [
        ("all", "all", 100_000),
        ("day", "2024-04-30", 100_000),
        ("post", "1", 99_997),
        ("post", "2", 3),
    ]
    assert [users for *_, users in baseline] == pytest.approx(
        [n for _, _, n, _ in baseline], rel=0.04
    )
    assert duplicated == [
        (grain, item, 2 * n, users) for grain, item, n, users in baseline
    ]
