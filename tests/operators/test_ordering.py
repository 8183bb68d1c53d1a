"""Block-wise operators must match the equivalent window functions, which process each group in a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    last,
    lit,
)

from tallymill.operators.ordering import (
    check_monotonic,
    forward_fill,
    rank_randomly,
    running_totals,
)
from tests.support import assert_rows, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("large_scale_paths")
parametrize_block_modes = pytest.mark.parametrize(
    "block", [None, "t div 50"], ids=["range blocks", "given blocks"]
)


@pytest.fixture
def readings(spark):
    """Return readings with one hot key, a null key, small groups, and runs of nulls much longer than a block."""
    return spark.range(3000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 40 END AS key",
        "id AS t",
        "CASE WHEN id NOT BETWEEN 700 AND 2200 AND hash(id) % 3 = 0 THEN hash(id, 1) % 100 END AS x",
    )


def so_far(order_by="t"):
    return Window.partitionBy("key").orderBy(order_by)


@parametrize_block_modes
def test_running_totals(readings, block):
    x = coalesce("x", lit(0))
    expected_df = readings.select(
        "key", "t", F.sum(x).over(so_far()), F.sum(x).over(Window.partitionBy("key"))
    )
    actual_df = running_totals(
        readings, {"sum": "x"}, ["t"], ["key"], block and expr(block)
    )
    assert_rows(
        actual_df.select("key", "t", "sum", "sum_total"), to_sorted_tuples(expected_df)
    )


def test_running_totals_accumulate_across_blocks_within_a_partition(spark):
    n = 400_000
    counts_df = running_totals(spark.range(n), {"seen": lit(1)}, [desc("id")])
    assert (
        counts_df.where(
            (col("seen") == n - col("id")) & (col("seen_total") == n)
        ).count()
        == n
    )


@parametrize_block_modes
def test_forward_fill(readings, block):
    expected_df = readings.withColumn("x", last("x", ignorenulls=True).over(so_far()))
    assert_rows(
        forward_fill(readings, ["x"], "t", ["key"], block and expr(block)),
        to_sorted_tuples(expected_df),
    )


def test_check_monotonic(readings):
    flagged_df = readings.withColumn("fell", col("x") < lag("x").over(so_far()))
    expected_df = flagged_df.groupBy("key").agg(
        count("*"), count_if("fell"), count_if("fell") == 0
    )
    assert_rows(
        check_monotonic(readings, "x", "t", ["key"]), to_sorted_tuples(expected_df)
    )


def test_random_ranks_are_consecutive(readings):
    ranked = rank_randomly(
        readings, ["t"], seed=1, purpose="test", keys=["key"]
    ).toPandas()
    for _, group in ranked.groupby("key", dropna=False):
        assert sorted(group.position) == list(range(1, len(group) + 1))
        assert set(group.group_size) == {len(group)}
