from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc

from tallymill.operators.sampling import (
    TRAIN_VALID_TEST,
    contiguous_fold,
    downsample,
    expanding_window_fold,
    assign_kfolds,
    random_split,
    sample_rows,
    shuffle_rows,
    split_by_position,
    stratified_split,
)
from tests.support import settings, to_sorted_tuples, values

SAMPLERS = {
    "split": lambda df, seed: df.withColumn(
        "split", random_split(["id"], TRAIN_VALID_TEST, seed)
    ),
    "stratified": lambda df, seed: stratified_split(df, "rare", ["id"], seed=seed),
    "folds": lambda df, seed: assign_kfolds(df, ["id"], 5, 2, seed),
    "sample": lambda df, seed: sample_rows(df, 50, ["id"], seed),
    "shuffle": lambda df, seed: shuffle_rows(df, ["id"], seed=seed),
    "downsample": lambda df, seed: downsample(df, col("rare"), 0.25, ["id"], seed),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_depends_on_seed_but_not_on_partitioning(spark, draw):
    df = spark.range(500).withColumn("rare", col("id") % 9 == 0)
    baseline = to_sorted_tuples(draw(df, 1))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            to_sorted_tuples(
                draw(df.repartition(5).sortWithinPartitions(desc("id")), 1)
            )
            == baseline
        )
    assert to_sorted_tuples(draw(df, 2)) != baseline


def test_random_split_approximates_requested_fractions(spark):
    sizes = dict(
        spark.range(50_000)
        .groupBy(random_split(["id"], TRAIN_VALID_TEST))
        .count()
        .collect()
    )
    assert {split: n / 50_000 for split, n in sizes.items()} == pytest.approx(
        TRAIN_VALID_TEST, abs=0.01
    )


@pytest.mark.parametrize(("others", "kept"), [(2, 0), (6, 2), (10, 2), (11, 3)])
def test_downsample_size_is_rounded_half_to_even(spark, others, kept):
    df = spark.range(others + 2).withColumn("rare", col("id") < 2)
    assert (
        to_sorted_tuples(downsample(df, col("rare"), 0.25, ["id"]), "rare")
        == [(False,)] * kept + [(True,)] * 2
    )


def test_assigns_folds_and_splits_by_position(spark):
    def evaluate(expression, n):
        return values(
            spark,
            expression,
            "position bigint, group_size bigint",
            *((i + 1, n) for i in range(n)),
        )

    assert evaluate(contiguous_fold(3), 8) == [1, 1, 1, 2, 2, 2, 3, 3]
    assert evaluate(contiguous_fold(5), 2) == [1, 2]
    assert evaluate(expanding_window_fold(2), 8) == [0, 0, 0, 0, 1, 1, 2, 2]
    assert evaluate(expanding_window_fold(5), 5) == [0] * 5
    assert evaluate(split_by_position(Fraction(4, 5)), 11) == ["train"] * 8 + [
        "valid",
        "test",
        "test",
    ]
    assert evaluate(split_by_position(Fraction(4, 5)), 1) == ["test"]
