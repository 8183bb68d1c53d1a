"""Splits, folds, samples and class rebalancing. The same seed gives the same result under any partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    rint,
    sequence,
    shiftright,
    try_divide,
    when,
)

from tallymill.functions.labels import band
from tallymill.functions.names import column, columns
from tallymill.functions.randomness import DEFAULT_SEED, random_fraction, random_key
from tallymill.operators.ordering import rank_randomly
from tallymill.operators.ranking import top_k
from tallymill.operators.skew import skew_join

TRAIN_VALID_TEST = {"train": 0.6, "valid": 0.2, "test": 0.2}
TRAIN_TEST = {"train": 0.75, "test": 0.25}


def random_split(
    identity: Sequence[str], weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> Column:
    """Return each row's split name. Sizes are approximate, but assignment is deterministic and needs no shuffle."""
    boundaries = [
        cumulative / sum(weights.values())
        for cumulative in accumulate(weights.values())
    ]
    return band(
        random_fraction(identity, seed, "split"), boundaries[:-1], list(weights)
    )


def split_by_position(
    train_fraction: Fraction, split_names: Sequence[str] = ("train", "valid", "test")
) -> Column:
    """Assign three splits by ``position`` within ``group_size``: ``train_fraction``, then each half of the rest."""
    first_cutoff = expr(
        f"group_size * {train_fraction.numerator} div {train_fraction.denominator}"
    )
    second_cutoff = first_cutoff + shiftright(col("group_size") - first_cutoff, 1)
    return band(col("position") - 1, [first_cutoff, second_cutoff], split_names)


def contiguous_fold(k: int) -> Column:
    """Assign contiguous folds 1 to ``k`` by ``position`` within ``group_size``. The first folds get any extra rows."""
    fold_size = expr(f"group_size div {k}")
    remainder = col("group_size") % k
    index = col("position") - 1
    in_larger_fold = index < remainder * (fold_size + 1)
    fold_index = when(in_larger_fold, index / (fold_size + 1)).otherwise(
        try_divide(index - remainder, fold_size)
    )
    return fold_index.cast("int") + 1


def expanding_window_fold(k: int) -> Column:
    """Assign test folds 1 to ``k`` to the latest rows in time order, and 0 to the initial training-only rows."""
    n_later_folds = try_divide(
        col("group_size") - col("position"), expr(f"group_size div {k + 1}")
    )
    return greatest(k - floor(n_later_folds), lit(0)).cast("int")


def stratified_split(
    df: DataFrame,
    label_col: str,
    identity: Sequence[str],
    train_fraction: Fraction = Fraction(3, 5),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` with exact sizes per class: ``train``, with the rest halved between ``test`` and ``valid``."""
    ranked_df = rank_randomly(df, identity, seed, "stratified split", keys=[label_col])
    split = split_by_position(train_fraction, ("train", "test", "valid"))
    return ranked_df.select(*columns(df.columns), split.alias("split"))


def random_fold(identity: Sequence[str], k: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign folds 0 to ``k - 1`` of approximately equal size, without a shuffle."""
    return pmod(random_key(identity, seed, "fold"), lit(k)).cast("int")


def assign_kfolds(
    df: DataFrame,
    identity: Sequence[str],
    k: int,
    n_repeats: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per input row and ``repetition``, with a 0-based ``fold``. Fold sizes differ by at most one."""
    repeated_df = df.withColumn("repetition", explode(sequence(lit(1), lit(n_repeats))))
    ranked_df = rank_randomly(
        repeated_df, ["repetition", *identity], seed, "folds", keys=["repetition"]
    )
    return ranked_df.select(
        *columns(repeated_df.columns),
        ((col("position") - 1) % k).cast("int").alias("fold"),
    )


def sample_rows(
    df: DataFrame, n: int, identity: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer, numbered by ``draw_no``."""
    return top_k(
        df, [random_key(identity, seed, "sample"), *identity], n
    ).withColumnRenamed("place", "draw_no")


def shuffle_rows(
    df: DataFrame,
    identity: Sequence[str],
    keys: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group in random order."""
    return (
        rank_randomly(df, identity, seed, "shuffle", keys)
        .withColumnRenamed("position", "place")
        .drop("group_size")
    )


def add_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``weight`` so that every class has the same total weight and all weights sum to the row count."""
    counts_df = df.groupBy(column(label_col)).agg(count("*").alias("_size"))
    weights_df = counts_df.withColumn(
        "weight", counts_df.agg(avg("_size")).scalar() / col("_size")
    )
    return skew_join(df, weights_df, [label_col], key_rows="_size").select(
        *columns(df.columns), "weight"
    )


def upsample(df: DataFrame, is_minority: Column, n_copies: int) -> DataFrame:
    """Return each minority-class row ``n_copies`` times and every other row once, numbered by ``copy_no``."""
    return df.withColumn(
        "copy_no", explode(sequence(lit(1), when(is_minority, n_copies).otherwise(1)))
    )


def downsample(
    df: DataFrame,
    is_minority: Column,
    fraction: float,
    identity: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all minority-class rows and randomly sample exactly ``fraction`` of the rest, rounded half to even."""
    ranked_df = rank_randomly(df.filter(~is_minority), identity, seed, "downsample")
    sampled_df = ranked_df.filter(col("position") <= rint(col("group_size") * fraction))
    return df.filter(is_minority).unionByName(sampled_df.select(*columns(df.columns)))
