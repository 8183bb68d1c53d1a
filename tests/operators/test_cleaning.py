import pytest

from tallymill.operators.cleaning import (
    dedupe,
    impute_by_ratio,
    normalize_names,
    patch_from_lookup,
    filter_unique_keys,
)
from tests.support import assert_rows


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.range(1).selectExpr("1", "2", "3")
    assert normalize_names(
        df.toDF(" City ", "a.b", "Дата"), {"Дата": "day"}
    ).columns == ["city", "a_b", "day"]
    with pytest.raises(ValueError, match="share names"):
        normalize_names(df.toDF("a.b", "A B", "c"))


def test_dedupe_keeps_whole_rows_and_treats_null_keys_as_equal(table):
    df = table(
        [(1, None, None), (2, None, "late"), (3, "a", "only")],
        "line int, key string, note string",
    )
    assert_rows(dedupe(df, ["key"], "line"), [(1, None, None), (3, "a", "only")])
    assert_rows(
        dedupe(df, ["key"], "line", keep="last"), [(2, None, "late"), (3, "a", "only")]
    )


def test_filter_unique_keys_drops_all_rows_with_duplicate_keys(table):
    assert_rows(
        filter_unique_keys(
            table([(1, "a"), (1, "a"), (2, "b")], "id int, x string"), ["id"]
        ),
        [(2, "b")],
    )


@pytest.mark.parametrize(("mode", "known_year"), [("overwrite", 2008), ("fill", 1999)])
def test_patch_from_lookup_applies_latest_correction_without_adding_rows(
    table, large_scale_paths, mode, known_year
):
    games_df = table(
        [("a", 1999), ("a", None), ("b", None), (None, 2001)], "title string, year int"
    )
    corrections_df = table(
        [(2, "a", 2008), (1, "a", 2007), (3, "z", 2010)],
        "entry int, title string, year int",
    )
    patched_df = patch_from_lookup(
        games_df, corrections_df, ["title"], "year", mode, "entry"
    )
    assert_rows(patched_df, [("a", known_year), ("a", 2008), ("b", None), (None, 2001)])


def test_imputation_uses_the_mean_of_ratios(table):
    complete_rows = [(1, 40.0, 20.0), (2, 90.0, 30.0)]
    df = table(
        [*complete_rows, (1, 50.0, None), (3, 50.0, 0.0), (1, 0.0, None)],
        "rooms int, total double, part double",
    )
    unchanged = [(*row, False) for row in complete_rows] + [(1, 0.0, None, False)]
    overall_df = impute_by_ratio(df, "part", "total", "filled")
    assert_rows(overall_df, [*unchanged, (1, 50.0, 20.0, True), (3, 50.0, 20.0, True)])
    by_rooms_df = impute_by_ratio(df, "part", "total", "filled", by="rooms")
    assert_rows(
        by_rooms_df, [*unchanged, (1, 50.0, 25.0, True), (3, 50.0, None, False)]
    )
