import pytest

from tallymill.functions.names import column, snake_case
from tallymill.functions.text import (
    UNICODE_WORD,
    count_occurrences,
    format_metric,
    parse_unsigned,
    words,
)
from tests.support import values


def test_words_tokenizes_ascii_and_unicode(spark):
    text = "A Café2go \N{KELVIN SIGN}elvin"
    assert values(spark, words("x"), "x string", text, None) == [
        ["caf", "go", "elvin"],
        [],
    ]
    assert values(spark, words("x", UNICODE_WORD), "x string", text) == [
        ["a", "café", "go", "kelvin"]
    ]


def test_count_occurrences_matches_literal_substrings(spark):
    assert values(
        spark, count_occurrences("x", "a.b"), "x string", "a.b a.b axb", "", None
    ) == [2, 0, None]


def test_parse_unsigned_accepts_only_plain_decimals(spark):
    assert values(spark, parse_unsigned("x"), "x string", "7", "7.5") == [7, 7.5]
    assert (
        values(spark, parse_unsigned("x"), "x string", "tbd", "-1", "1e3", " 7", "7.")
        == [None] * 5
    )


def test_format_metric_rounds_appends_unit_and_handles_null(spark):
    assert values(spark, format_metric("x", 1, "%"), "x double", 16.66, 0.25, None) == [
        "16.7%",
        "0.2%",
        "n/a",
    ]


@pytest.mark.parametrize(
    ("name", "tidy"),
    [
        ("  City  ", "city"),
        ("userID", "user_id"),
        ("NA_sales", "na_sales"),
        ("a.b", "a_b"),
        ("Газ 1", "газ_1"),
    ],
)
def test_nonstandard_column_names_can_be_selected_and_normalized(spark, name, tidy):
    assert spark.range(1).toDF(name).select(column(name)).columns == [name]
    assert snake_case(name) == tidy
