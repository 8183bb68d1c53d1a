import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from tallymill.operators import skew
from tallymill.operators.skew import can_broadcast, add_group_aggregates, skew_join
from tests.support import assert_rows, get_physical_plan, settings, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates with key 0 and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(6000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def partners(spark):
    return spark.range(400).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("double")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, partners, large_scale_paths, how):
    assert_rows(
        skew_join(skewed, partners, ["key"], how),
        to_sorted_tuples(skewed.join(partners, "key", how)),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    skewed, partners, large_scale_paths
):
    joined_df = skew_join(skewed, partners, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partitions_per_key = dict(
        to_sorted_tuples(joined_df.groupBy("key").agg(count_distinct("task")))
    )
    assert min(partitions_per_key[0], partitions_per_key[None]) >= 6
    assert partitions_per_key[1] == 1


def test_skew_join_preserves_rows_when_hot_keys_exceed_limit(
    skewed, partners, large_scale_paths, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert_rows(
        skew_join(skewed, partners, ["key"]),
        to_sorted_tuples(skewed.join(partners, "key", "left")),
    )


def test_skew_join_broadcasts_only_when_actual_size_is_below_threshold(
    spark, skewed, partners
):
    large_df = spark.range(200_000).toDF("key")
    overestimated_df = large_df.groupBy((col("key") % 5).alias("key")).count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert (
            can_broadcast(partners)
            and not can_broadcast(large_df)
            and not can_broadcast(overestimated_df)
        )
        assert "SortMergeJoin" not in get_physical_plan(
            skew_join(skewed, partners, ["key"])
        )
        assert "SortMergeJoin" not in get_physical_plan(
            skew_join(skewed, overestimated_df, ["key"])
        )
        assert "SortMergeJoin" in get_physical_plan(
            skew_join(skewed, large_df, ["key"])
        )


def test_rejects_join_types_that_would_duplicate_replicated_rows(skewed, partners):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, partners, ["key"], "full")


def test_group_aggregates_treat_null_as_a_key(table, large_scale_paths):
    df = table([("a", 1), ("a", 2), (None, 4), (None, 8)], "key string, x int")
    assert_rows(
        add_group_aggregates(df, ["key"], {"sum": F.sum("x")}),
        [("a", 1, 3), ("a", 2, 3), (None, 4, 12), (None, 8, 12)],
    )
