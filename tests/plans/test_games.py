import pandas as pd

from tallymill.plans import games
from tallymill.plans.games import sql
from tests.brute_force import student_t_p_value
from tests.support import assert_rows, run_sql, get_test_data_dir, write_table


def test_output_catalogue_is_cleaned_and_applies_supplied_corrections(
    spark, table, tmp_path
):
    raw = pd.read_parquet(
        f"{get_test_data_dir('sf0.001')}/game_releases.parquet"
    ).dropna(subset="title")
    tbd_release = raw[raw.user_score == "tbd"].iloc[0]
    corrections = table(
        [(1, tbd_release.title, 1970)], "entry int, title string, year_of_release int"
    )
    games.game_market_report(
        spark, get_test_data_dir("sf0.001"), corrections, str(tmp_path)
    )
    catalogue = pd.read_parquet(tmp_path / "catalogue").set_index("row_no")
    assert catalogue.year_of_release[tbd_release.row_no] == 1970
    assert pd.isna(catalogue.user_score[tbd_release.row_no])
    assert catalogue.rating.notna().all() and "other" in set(catalogue.rating)


def test_user_score_tests_match_reference_student_t_test(spark):
    scored = (
        run_sql(sql.CLEAN_CATALOGUE, get_test_data_dir("sf0.01"))
        .to_pandas()
        .dropna(subset="user_score")
    )

    def compute_t_test(column, *groups):
        a, b = (scored.user_score[scored[column] == group] for group in groups)
        dof = len(a) + len(b) - 2
        pooled_variance = (a.var() * (len(a) - 1) + b.var() * (len(b) - 1)) / dof
        t = (a.mean() - b.mean()) / (
            pooled_variance / len(a) + pooled_variance / len(b)
        ) ** 0.5
        return (
            column,
            len(a),
            len(b),
            a.mean(),
            b.mean(),
            t,
            dof,
            student_t_p_value(t, dof),
            student_t_p_value(t, dof) < 0.05,
        )

    expected = [
        compute_t_test("platform", "ZebUno", "Deskar"),
        compute_t_test("genre", "Action", "Sports"),
    ]
    assert_rows(games.user_score_tests(spark, get_test_data_dir("sf0.01")), expected)


def test_user_score_tests_exclude_unparseable_scores(spark, tmp_path):
    release = {"title": "a", "platform": "ZebUno", "year_of_release": 2015}
    scored = [
        {**release, "user_score": score}
        for score in ("7", "8.0", "tbd", " 9", "-1", None)
    ]
    data_dir = write_table(
        tmp_path,
        "game_releases",
        [*scored, {**release, "user_score": "1", "year_of_release": 0}],
    )
    null_stats = [None] * 5
    assert_rows(
        games.user_score_tests(spark, data_dir),
        [("platform", 2, 0, 7.5, *null_stats), ("genre", 0, 0, None, *null_stats)],
    )
