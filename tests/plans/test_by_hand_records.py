"""Test boundaries, ties and missing values in the client, game and plant record jobs against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymill.plans import app, churn, games, lending, profiling, telecom
from tests.support import assert_rows, write_table

ZERO_SALES = dict.fromkeys(
    ("na_sales", "eu_sales", "jp_sales", "other_sales"), Decimal(0)
)
DEFAULT_RELEASE = {"title": "T", "platform": "P", "year_of_release": 2014, **ZERO_SALES}


@pytest.fixture
def write(tmp_path):
    """Return a function that writes the given columns to a source table with shared defaults and a 0-based row_no."""

    def write_rows(table_name, columns, *rows, **defaults):
        records = [
            defaults | dict(zip(columns.split(), row), row_no=n)
            for n, row in enumerate(rows)
        ]
        return write_table(tmp_path, table_name, records)

    return write_rows


@pytest.fixture
def usage(write):
    """Write two months of usage for one subscriber, including a duplicate, plus a message from an unknown user."""
    december = date(2023, 12, 31)
    january = date(2024, 1, 1)
    calls = [
        (n, 1, "call", december, minutes, None)
        for n, minutes in [(1, 0.0), (2, 0.1), (3, 1.1), (3, 1.1)]
    ]
    sessions = [(n, 1, "internet", december, None, Decimal("0.30")) for n in (4, 5)]
    january_rows = [
        (6, 1, "call", january, None, None),
        (7, 9, "message", january, None, None),
    ]
    write("subscribers", "user_id tariff city", (1, "smart", "Velmora"))
    return write(
        "usage_records",
        "record_id user_id kind usage_date duration mb_used",
        *calls,
        *sessions,
        *january_rows
    )


def test_rounds_minutes_per_call_and_megabytes_per_month(spark, usage):
    subscriber_months = [
        (1, date(2023, 12, 1), 3, 3, 0, 1),
        (1, date(2024, 1, 1), 1, 0, 0, 0),
    ]
    expected = [
        *((*month, "smart", "Velmora") for month in subscriber_months),
        (9, date(2024, 1, 1), 0, 0, 1, 0, None, None),
    ]
    assert_rows(telecom.monthly_usage(spark, usage), expected)


def test_adds_monthly_totals_to_deduplicated_records(spark, usage):
    result = telecom.usage_with_month_totals(spark, usage).drop(
        "user_id", "kind", "usage_date"
    )
    sessions = [(n, Decimal("0.3"), 2, Decimal("0.6")) for n in (4, 5)]
    assert_rows(
        result,
        [
            (1, 0, 3, 3),
            (2, 1, 3, 3),
            (3, 2, 3, 3),
            *sessions,
            (6, 0, 1, 0),
            (7, 1, 1, 1),
        ],
    )


def test_usage_stats_include_only_known_subscribers_and_active_months(spark, usage):
    expected = [
        ("smart", "call", 2, 1.5, 4.5, 4.5**0.5),
        ("smart", "internet", 1, 1, None, None),
    ]
    assert_rows(telecom.plan_usage_dispersion(spark, usage), expected)
    bins = [
        ("call", 1, 0, 1.5, 1),
        ("call", 2, 1.5, 3, 1),
        ("internet", 1, 0.5, 1, 0),
        ("internet", 2, 1, 1.5, 1),
    ]
    assert_rows(
        telecom.plan_usage_histograms(spark, usage, bins=2).drop("tariff"), bins
    )
    redundant_pairs = telecom.usage_correlations(spark, usage).filter(
        "column_a = 'calls' AND b_dropped"
    )
    assert_rows(
        redundant_pairs.select("column_b", "n", "r"), [("mb", 2, 1), ("minutes", 2, 1)]
    )


def test_weekday_pivot_deduplicates_plays_and_groups_by_case_sensitive_city(
    spark, write
):
    monday = datetime(2024, 4, 1)
    sunday = datetime(2024, 4, 7, 23, 59)
    rows = [
        ("view", "A", None, monday),
        ("view", "A", "unknown", monday),
        ("view", "A", "pop", sunday),
    ]
    rows += [
        ("View", "A", "pop", monday),
        ("view", None, "pop", monday),
        ("view", "a", "pop", monday),
    ]
    data_dir = write(
        "feed_actions", "action city genre event_time", *rows, user_id=1, post_id=1
    )
    assert_rows(
        app.city_weekday_pivot(spark, data_dir),
        [("A", 1, 0, 0, 0, 0, 0, 1, 2), ("a", 1, 0, 0, 0, 0, 0, 0, 1)],
    )


def test_ranks_posts_by_distinct_users_across_actions_then_by_id(spark, write):
    rows = [
        (30, 1, "like"),
        (30, 2, "share"),
        *((post, 1, "view") for post in [1, *range(1, 25)]),
    ]
    data_dir = write(
        "feed_actions", "post_id user_id action", *rows, event_time=datetime(2024, 4, 1)
    )
    expected = [
        (1, 30, 2, 0, 1, None),
        (2, 1, 1, 2, 0, 0),
        *((post + 1, post, 1, 1, 0, 0) for post in range(2, 20)),
    ]
    assert_rows(app.top_posts_export(spark, data_dir), expected)


def test_churn_encoding_is_fitted_on_training_period_only(spark, write):
    train_date = date(2021, 12, 31)
    holdout_date = date(2022, 1, 1)
    rows = [
        (train_date, 20, 5, "a"),
        (train_date, 40, 5, "Z"),
        (holdout_date, 90, 7, "new"),
        (None, None, None, None),
    ]
    data_dir = write("account_holders", "customer_since_date age tenure gender", *rows)
    encoded = churn.churn_feature_encoding(spark, data_dir)
    expected = [
        (0, True, -1, 0, [1]),
        (1, True, 1, 0, [0]),
        (2, False, 6, 2, [0]),
        (3, False, None, None, [0]),
    ]
    assert_rows(
        encoded.select("row_no", "is_train", "age_z", "tenure_z", "gender_flags"),
        expected,
    )


def test_ordinal_encoding_uses_code_point_order_and_fits_on_early_releases(
    spark, write
):
    rows = [("b", 2013), ("b", 2014), ("Z", 1), ("a", 0), ("a", None), (None, 2000)]
    codes = games.ordinal_category_codes(
        spark, write("game_releases", "title year_of_release", *rows, **DEFAULT_RELEASE)
    )
    assert_rows(
        codes.select("row_no", "title_code"), enumerate([1, 1, 0, None, None, None])
    )


def test_regional_shares_report_top_five_plus_other_and_exclude_retired_platforms(
    spark, write
):
    rows = [
        *((platform, Decimal(1)) for platform in "abcdef"),
        ("z", Decimal(4)),
        ("Lumq", Decimal(9)),
    ]
    shares = games.regional_top_shares(
        spark, write("game_releases", "platform na_sales", *rows, **DEFAULT_RELEASE)
    )
    expected = [
        (1, "z", 4, 0.4),
        *((n, label, 1, 0.1) for n, label in enumerate("abcd", 2)),
        (6, "other", 2, 0.2),
    ]
    assert_rows(
        shares.filter("region = 'na' AND dimension = 'platform'").drop(
            "region", "dimension"
        ),
        expected,
    )


def test_averages_reviews_per_title_before_computing_correlation(spark, write):
    rows = [
        ("a", 10.0, "9"),
        ("a", 90.0, "tbd"),
        ("b", 60.0, "8.0"),
        ("c", 70.0, "7"),
        ("d", 5.0, "-1"),
    ]
    data_dir = write(
        "game_releases", "title critic_score user_score", *rows, **DEFAULT_RELEASE
    )
    correlations = games.review_sales_correlation(spark, data_dir).filter(
        "variable_a = 'critic_score'"
    )
    expected = [("min_age", 0, None), ("total_sales", 4, None), ("user_score", 3, -1)]
    assert_rows(correlations.select("variable_b", "n", "r"), expected)


def test_sales_use_corrected_release_year(spark, write):
    rows = [
        ("Oskwyn Derby", 1999, Decimal(1)),
        ("a", 2014, Decimal(3)),
        ("b", 2013, Decimal(7)),
    ]
    data_dir = write(
        "game_releases", "title year_of_release jp_sales", *rows, **DEFAULT_RELEASE
    )
    assert_rows(
        games.platform_sales_by_year(spark, data_dir, 2013, 2014), [("P", 7, 4)]
    )
    assert_rows(
        games.game_sales_spread(spark, data_dir),
        [("platform", "P", 2, 1.5e6, 2e6, 2.5e6, 1e6, 3e6, 0)],
    )


def test_deduplicates_borrowers_after_cleaning_and_uses_first_matching_purpose(
    spark, write
):
    rows = [
        (2, 79158.9, "ÉCOLE", "car for a wedding"),
        (2, 79158.1, "école", "car for a wedding"),
    ]
    rows += [(-1, 1.0, "x", "x"), (None, 79159.0, None, None), (4, None, " x", "CAR")]
    cleaned = lending.borrower_cleaning(
        spark, write("borrowers", "children total_income education purpose", *rows)
    )
    expected = [
        (0, 0, 79158, "école", 1, "2-3", "wedding"),
        (3, 0, 79159, None, 2, "unknown", "unknown"),
    ]
    assert_rows(cleaned, [*expected, (4, 0, 0, " x", 1, "4+", "other")])


def test_audit_total_counts_borrower_with_multiple_violations_once(spark, write):
    rows = [(-1, "XNA", 1.0), (None, None, None), (0, "xna", 0.0), (0, "F", 1.0)]
    audit = lending.borrower_rule_audit(
        spark, write("borrowers", "children gender total_income", *rows)
    )
    violation_counts = {
        "negative_children": 1,
        "unknown_gender": 1,
        "missing_income": 1,
        "any": 2,
    }
    violation_counts |= dict.fromkeys(
        ("zero_age", "negative_income", "negative_employment"), 0
    )
    assert_rows(
        audit, [(rule, n, 4, n / 4, 4 - n) for rule, n in violation_counts.items()]
    )


def test_duplicate_report_treats_nulls_as_equal_and_returns_zeros_for_empty_tables(
    spark, write
):
    write("feed_actions", "user_id city", (1, None), (1, None), (1, None), (1, ""))
    write("transfers", "transaction_id customer_id", (1, 1), (1, 2))
    write("account_holders", "customer_id", (1,), (2,))
    write("rides", "order_id_new")
    report = profiling.duplicate_report(
        spark, write("listings", "locality_name", ("a",), ("a",), ("A",))
    )
    expected_by_row = [("feed_rows", 4, 2, 1, 3, 2), ("listing_rows", 3, 2, 1, 2, 1)]
    expected_by_key = [
        ("transaction_ids", 2, 1, 1, 2, 1),
        ("customer_ids", 2, 2, 0, 0, 0),
        ("ride_orders", 0, 0, 0, 0, 0),
    ]
    assert_rows(report, expected_by_row + expected_by_key)
