from pyspark.sql.functions import col, count

from tallymill.operators.quality import (
    align_columns,
    column_roles,
    flag_rule_violations,
)
from tallymill.operators.ranking import top_k_per_group, top_k_with_other
from tallymill.operators.reshape import fill_missing_combinations, pivot_table
from tallymill.operators.summaries import crosstab_share, filter_funnel, value_counts
from tests.support import assert_rows, get_physical_plan, to_sorted_tuples


def test_value_counts_breaks_ties_by_code_point_order(table):
    counts_df = value_counts(table([("a",), ("B",), (None,)], "x string"), ["x"])
    assert_rows(counts_df, [("x", "B", 1, 0.5, True), ("x", "a", 1, 0.5, False)])


def test_missing_combinations_are_zero_in_crosstab_and_null_in_pivot(table):
    df = table([("a", 0), ("a", 0), ("a", 7), ("b", 1)], "key string, flag int")
    crosstab_df = crosstab_share(df, ["key"], "flag", [0, 1])
    assert_rows(
        crosstab_df,
        [("a", 0, 2, 1.0), ("a", 1, 0, 0.0), ("b", 0, 0, 0.0), ("b", 1, 1, 1.0)],
    )
    assert_rows(
        pivot_table(df, ["key"], "flag", {0: "no", 1: "yes"}, count("key")),
        [("a", 2, None), ("b", None, 1)],
    )


def test_fill_missing_combinations_adds_missing_rows(table):
    counts_df = table([("a", 3, 1.5)], "key string, n int, mean double")
    assert_rows(
        fill_missing_combinations(counts_df, {"key": ["a", "b"]}, zeros=["n"]),
        [("a", 3, 1.5), ("b", 0, None)],
    )


def test_filter_funnel_attributes_dropped_rows_to_first_failed_stage(table):
    df = table([(-1,), (None,), (3,), (4,)], "x int")
    stages = {"positive": col("x") > 0, "even": col("x") % 2 == 0}
    assert_rows(filter_funnel(df, stages), [(1, "positive", 2, 2), (2, "even", 1, 1)])
    assert_rows(
        flag_rule_violations(df, {"bad": col("x") > 0}),
        [(-1, True), (None, True), (3, False), (4, False)],
    )


def test_other_bucket_appears_only_beyond_top_k_and_is_distinct_from_item_named_other(
    table,
):
    df = table(
        [("x", "other", 5), ("x", "b", 2), ("x", "a", 2), ("x", "c", 1), ("y", "a", 0)],
        "g string, item string, n int",
    )
    expected = [
        ("x", 1, "other", 5, 0.5),
        ("x", 2, "a", 2, 0.2),
        ("x", 3, "other", 3, 0.3),
        ("y", 1, "a", 0, None),
    ]
    assert_rows(top_k_with_other(df, ["g"], "item", "n", k=2), expected)


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(df, ["key"], ["id"], 3)
    )


def test_column_roles(spark):
    df = spark.range(30).selectExpr(
        "id AS regular",
        "string(NULL) AS empty",
        "if(id = 0, -0.0D, 0.0D) AS constant",
        "if(id < 2, id, NULL) AS sparse",
        "if(id < 3, if(id = 0, '', ' '), NULL) AS binary",
    )
    assert to_sorted_tuples(column_roles(df), "column_name", "role") == sorted(
        zip(df.columns, df.columns)
    )


def test_align_columns_reports_columns_unavailable_at_scoring_time(table):
    aligned_df, dropped_cols = align_columns(table([], "a int, `b.c` int"), ["a", "z"])
    assert (aligned_df.columns, dropped_cols) == (["a"], ["b.c"])
