from datetime import datetime, time, timedelta

from tallymill.functions.temporal import (
    QUARTER_HOUR,
    format_time_of_day,
    duration_seconds,
    floor_time,
    from_utc_instant,
    in_weekly_slot,
    parse_iso_timestamp,
    time_window,
    to_utc_instant,
)
from tests.support import values

# This local time does not exist in New York because of the daylight saving time transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 44, 59, 999999)


def test_results_are_independent_of_session_time_zone(spark, large_scale_paths):
    pre_epoch = datetime(1969, 12, 31, 23, 50)
    buckets = values(
        spark,
        time_window("t", QUARTER_HOUR).start,
        "t timestamp_ntz",
        DST_GAP_TIMESTAMP,
        pre_epoch,
    )
    assert buckets == [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 45)]
    assert buckets == [
        floor_time(DST_GAP_TIMESTAMP, QUARTER_HOUR),
        floor_time(pre_epoch, QUARTER_HOUR),
    ]
    assert values(
        spark, format_time_of_day("t"), "t timestamp_ntz", DST_GAP_TIMESTAMP
    ) == ["02:44"]
    assert values(
        spark,
        from_utc_instant(to_utc_instant("t")),
        "t timestamp_ntz",
        DST_GAP_TIMESTAMP,
    ) == [DST_GAP_TIMESTAMP]
    span = (
        DST_GAP_TIMESTAMP - timedelta(hours=2, seconds=0.5),
        DST_GAP_TIMESTAMP + timedelta(hours=1),
    )
    assert values(
        spark, duration_seconds("a", "b"), "a timestamp_ntz, b timestamp_ntz", span
    ) == [10800.5]


def test_time_window_supports_arbitrary_intervals(spark):
    interval = timedelta(minutes=7)
    assert values(
        spark, time_window("t", interval).start, "t timestamp_ntz", DST_GAP_TIMESTAMP
    ) == [floor_time(DST_GAP_TIMESTAMP, interval)]


def test_parse_iso_timestamp_returns_null_for_invalid_input(spark):
    invalid = [
        "2021-02-30T00:00:00",
        "2021-06-14 00:00:00",
        "2021-6-14T00:00:00",
        "2021-06-14T24:00:00",
        "",
    ]
    parsed = values(
        spark,
        parse_iso_timestamp("x"),
        "x string",
        "2021-06-14T01:02:03",
        "2021-06-14T01:02:03\n",
        *invalid
    )
    assert parsed == [datetime(2021, 6, 14, 1, 2, 3), *[None] * 6]


def test_weekly_slot_end_is_exclusive(spark):
    timestamps = [
        datetime(2024, 4, 1, 7),
        datetime(2024, 4, 1, 10, 59, 59),
        datetime(2024, 4, 1, 11),
        datetime(2024, 4, 2, 8),
    ]
    in_slot = in_weekly_slot("t", "monday", time(7), time(11))
    assert values(spark, in_slot, "t timestamp_ntz", *timestamps) == [
        True,
        True,
        False,
        False,
    ]
