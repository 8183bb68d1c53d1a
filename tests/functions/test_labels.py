from tallymill.functions.labels import (
    band,
    canonicalize,
    keyword_category,
    map_values,
    nullify,
)
from tallymill.functions.predicates import not_in, within_bounds
from tests.support import values


def test_bands_are_left_closed(spark):
    bands = band("x", [1, 4], ["low", "middle", "high"], missing="?")
    assert values(spark, bands, "x int", 0, 1, 3, 4, None) == [
        "low",
        "middle",
        "middle",
        "high",
        "?",
    ]


def test_keyword_category_returns_first_match(spark):
    category = keyword_category(
        "x", {"realty": ["hous"], "car": ["car"]}, default="other"
    )
    assert values(spark, category, "x string", "car or house", "car", "CAR", None) == [
        "realty",
        "car",
        "other",
        None,
    ]


def test_map_values_nullifies_unmapped_values_and_canonicalize_keeps_them(spark):
    assert values(spark, map_values("x", {"E": 6}), "x string", "E", "RP", None) == [
        6,
        None,
        None,
    ]
    canonical = canonicalize("x", {"hiphop": ["hip"]})
    assert values(spark, canonical, "x string", "hip", "pop", None) == [
        "hiphop",
        "pop",
        None,
    ]


def test_sentinels_and_values_out_of_range_become_null(spark):
    assert values(
        spark, nullify("x", [3], valid_range=(2, 5)), "x int", 1, 2, 3, 5, 6
    ) == [None, 2, None, 5, None]


def test_not_in_returns_true_for_null(spark):
    assert values(spark, not_in("x", [-1]), "x int", -1, 0, None) == [False, True, True]


def test_bounds_are_exclusive(spark):
    assert values(spark, within_bounds({"x": (0, 2)}), "x int", 0, 1, 2, None) == [
        False,
        True,
        False,
        None,
    ]
