"""Test report boundaries, ties and empty inputs on small datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tallymill.plans import app, games, lending, profiling, rides, telecom
from tallymill.plans.app.events import read_events
from tallymill.plans.app.reports import get_summary_user_days
from tests.support import (
    assert_rows,
    get_physical_plan,
    get_test_data_dir,
    to_sorted_tuples,
    write_table,
)

FIRST_OF_APRIL = datetime(2024, 4, 1)


def april_date(day):
    return date(2024, 4, day)


def write_logs(data_dir, views, messages=()):
    """Write the feed and message logs from (user ID, days since April 1) pairs."""

    def build_rows(events, **fields):
        return [
            {"user_id": user, "event_time": FIRST_OF_APRIL + timedelta(days), **fields}
            for user, days in events
        ]

    write_table(data_dir, "message_actions", build_rows(messages, receiver_id=99))
    return write_table(
        data_dir, "feed_actions", build_rows(views, post_id=1, action="view")
    )


def test_core_audience_starts_on_day_14_of_each_product(spark, tmp_path):
    data_dir = write_logs(
        tmp_path,
        views=[(1, 0.99), (1, 13.99), (1, 14), (2, 14)],
        messages=[(1, 14), (3, 14)],
    )
    history = app.audience_history(spark, data_dir)
    assert_rows(
        history,
        [
            (april_date(1), 1, 0, 0, 0, 0),
            (april_date(14), 1, 0, 0, 0, 0),
            (april_date(15), 2, 1, 2, 0, 1),
        ],
    )


def test_cohorts_use_16_day_lookback_and_count_distinct_daily_users(spark, tmp_path):
    data_dir = write_logs(
        tmp_path,
        views=[(1, 13.9), (1, 14), (2, 14), (2, 14.5), (2, 20)],
        messages=[(1, 20)],
    )
    expected = [
        ("feed", april_date(15), april_date(15), 1),
        ("feed", april_date(15), april_date(21), 1),
    ]
    assert_rows(
        app.cohort_activity(spark, data_dir),
        [*expected, ("messenger", april_date(21), april_date(21), 1)],
    )


def test_summary_filters_to_comparison_dates_and_recent_cohorts(spark, tmp_path):
    data_dir = write_logs(
        tmp_path, views=[*((1, day) for day in range(-20, 30)), (2, 25)]
    )
    user_days = get_summary_user_days(read_events(spark, data_dir), date(2024, 5, 1))
    assert to_sorted_tuples(user_days, "user_id", "event_date") == [
        (1, april_date(1)),
        (1, april_date(24)),
        (1, april_date(30)),
        (2, april_date(26)),
    ]


def test_messenger_report_prunes_partitions_outside_date_range(spark, tmp_path):
    write_logs(tmp_path, [], messages=[(1, -1), (1, 0), (1, 0.5), (2, 29.9), (2, 30)])
    events = pq.read_table(tmp_path / "message_actions.parquet")
    log_dir = tmp_path / "by_day" / "message_actions.parquet"
    pq.write_to_dataset(
        events.append_column("event_date", events["event_time"].cast("date32")),
        log_dir,
        ["event_date"],
    )
    for day in ("2024-03-31", "2024-05-01"):
        (log_dir / f"event_date={day}" / "broken.parquet").write_text(
            "a damaged file, made up for the test"
        )
    assert_rows(
        app.messenger_daily_kpis(spark, str(log_dir.parent)),
        [(april_date(1), 1, 2, 2.0), (april_date(30), 1, 1, 1.0)],
    )


def test_daily_load_preaggregates_events_with_hash_aggregate(spark):
    plan = get_physical_plan(
        app.activity.daily_slices(read_events(spark, get_test_data_dir("sf0.001")))
    ).split("\n\n")[0]
    assert plan.rindex("HashAggregate") > plan.rindex("SortAggregate")


def test_alert_replay_flags_outage(spark, tmp_path):
    data_dir = write_logs(
        tmp_path, views=[(1, bucket / 96) for bucket in (0, 1, 2, 3, 4, 6)]
    )
    outage = app.alert_replay(spark, data_dir).filter(
        "minute(bucket_start) = 15 AND hour(bucket_start) = 1"
    )
    non_alerts = [("ctr", None, 0.0, False), ("likes", 0.0, 0.0, False)]
    expected = [*non_alerts, ("users", 0.0, 1.0, True), ("views", 0.0, 1.0, True)]
    assert_rows(outage.select("metric", "value", "low", "is_alert"), expected)


def test_income_bands_are_multiples_of_20th_percentile(spark, tmp_path):
    incomes = [50, 99, 100, 199, 200, 400, 401, 402, 403, 9000]
    defaults = {"children": 0, "dob_years": 30, "gender": "F", "days_employed": -100.0}
    rows = [
        {**defaults, "row_no": n, "total_income": float(income), "debt": n % 2}
        for n, income in enumerate(incomes)
    ]
    bands = lending.income_band_risk(spark, write_table(tmp_path, "borrowers", rows))
    expected = [
        (1, 2, 1, 0.5),
        (2, 2, 1, 0.5),
        (3, 1, 0, 0.0),
        (4, 0, 0, None),
        (5, 5, 3, 0.6),
    ]
    assert_rows(bands, [(band, 100, *metrics) for band, *metrics in expected])


def test_error_bins_start_below_minimum_and_are_right_closed(spark, tmp_path):
    defaults = {
        "prediction_price_type": "upfront",
        "dest_change_number": 1,
        "predicted_distance": 10_000.0,
    }
    tickets = [
        {
            **defaults,
            "ticket_id_new": n,
            "order_id_new": n,
            "order_try_id_new": n,
            "distance": distance,
            "gps_confidence": gps,
        }
        for n, (distance, gps) in enumerate(
            [(10_000.0, 1), (14_900.0, 0), (14_901.0, 0)]
        )
    ]
    crosstab = rides.ride_mismatch_crosstab(
        spark, write_table(tmp_path, "rides", tickets)
    )
    shares = crosstab.filter("flag = 'gps_confidence'").select(
        "bin", "flag_value", "share"
    )
    assert_rows(shares, [(1, 0, 0.5), (1, 1, 0.5), (2, 0, 1.0), (2, 1, 0.0)])


def test_long_rides_strictly_exceed_percentile_of_first_ticket_per_order(
    spark, tmp_path
):
    tickets = [
        {"ticket_id_new": n, "order_id_new": n, "distance": float(n), "duration": 5.0}
        for n in range(101)
    ]
    data_dir = write_table(
        tmp_path,
        "rides",
        [*tickets, {"ticket_id_new": 200, "order_id_new": 0, "distance": 1e9}],
    )
    assert_rows(rides.long_rides(spark, data_dir), [("distance", 100, 100.0, 99.0)])


def test_reports_idle_services_and_empty_sessions(spark, tmp_path):
    write_table(tmp_path, "subscribers", [{"user_id": user} for user in (1, 2)])
    mb_used = [Decimal("0.09"), Decimal("0.10"), None, Decimal(5)]
    sessions = [
        {"record_id": n, "user_id": 1, "kind": "internet", "mb_used": mb}
        for n, mb in enumerate(mb_used)
    ]
    duplicate_record = sessions[0]
    orphan_record = {**sessions[0], "record_id": 9, "user_id": 3}
    data_dir = write_table(
        tmp_path, "usage_records", [*sessions, duplicate_record, orphan_record]
    )
    expected_idle = [
        (1, "call"),
        (1, "message"),
        (2, "any"),
        (2, "call"),
        (2, "internet"),
        (2, "message"),
    ]
    assert (
        to_sorted_tuples(
            telecom.idle_subscribers(spark, data_dir), "user_id", "service"
        )
        == expected_idle
    )
    assert_rows(
        telecom.empty_session_share(spark, data_dir), [(1, 4, 1, 25.0), (2, 0, 0, 0.0)]
    )


def test_same_day_records_are_not_out_of_order(spark, tmp_path):
    days = [3, 1, 2, 1, 5, 5]
    records = [
        {"record_id": n, "user_id": n // 4, "usage_date": april_date(day)}
        for n, day in enumerate(days)
    ]
    result = telecom.usage_order_check(
        spark, write_table(tmp_path, "usage_records", records * 2)
    )
    assert_rows(result, [(0, 4, 2, False), (1, 2, 0, True)])


def test_platform_lifespan_is_inclusive_and_leader_ties_break_by_name(spark, tmp_path):
    sales = dict.fromkeys(
        ("na_sales", "eu_sales", "jp_sales", "other_sales"), Decimal(1)
    )
    releases = [
        {
            "row_no": n,
            "title": f"game {n}",
            "genre": "Puzzle",
            "platform": platform,
            "year_of_release": year,
            **sales,
        }
        for n, (platform, year) in enumerate(
            [("B", 2000), ("B", 2004), ("A", 2010), ("A", 2010)]
        )
    ]
    lifespans = games.platform_lifespans(
        spark, write_table(tmp_path, "game_releases", releases), leaders=1
    )
    assert_rows(lifespans, [("A", 2010, 2010, 1, True), ("B", 2000, 2004, 5, False)])


def test_profiles_handle_decimal_and_all_null_columns(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "transfers",
        [{"amount_gbp": Decimal(amount)} for amount in (1, 2, 3, 4)],
    )
    numeric_stats = profiling.numeric_profile(spark, data_dir, "transfers")
    assert to_sorted_tuples(numeric_stats, "column_name", "n", "q25", "maximum") == [
        ("amount_gbp", 4, 1.75, 4.0)
    ]
    text_stats = profiling.text_profile(spark, data_dir, "transfers")
    assert to_sorted_tuples(text_stats, "column_name", "n", "top") == [
        ("currency_route", 0, None),
        ("transaction_date", 0, None),
    ]
    assert profiling.numeric_profile(
        spark, get_test_data_dir("sf0.001"), "documents"
    ).isEmpty()
    assert profiling.text_profile(
        spark, get_test_data_dir("sf0.001"), "labels"
    ).isEmpty()
