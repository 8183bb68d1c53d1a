"""Distribute exact quotas across shards using a tree of multivariate hypergeometric draws in Spark expressions.

Each block is categorized by its source. Each tree node represents a range of shards and samples, without replacement,
the blocks for the first half of that range. The leaves have the same distribution as a global shuffle followed by an
even split, but only counts are processed. Sampling is hash-based, so reruns are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    log2,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallymill.functions.arrays import array_sum, let
from tallymill.functions.randomness import random_key

# By Hoeffding's inequality, n draws deviate from the mean by more than sqrt(20 n) with probability below 1e-17.
_TAIL = 20
_LEVELS_PER_STAGE = 6


def hypergeometric(
    n_successes: Column, n_failures: Column, n_draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` draws without replacement, seeded by ``key``.

    Uses the Gumbel-max trick: add Gumbel noise to each outcome's log probability and take the argmax. Each log
    probability is computed incrementally from the previous one.
    """
    mean = coalesce(try_divide(n_successes, n_successes + n_failures), lit(0)) * n_draws
    max_deviation = sqrt(least(n_successes, n_failures, n_draws) * _TAIL)
    low = greatest(lit(0), n_draws - n_failures, floor(mean - max_deviation))
    high = least(n_successes, n_draws, ceil(mean + max_deviation))

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        return struct(
            log_prob.alias("log_chance"), score.alias("score"), outcome.alias("outcome")
        )

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, count), 12) + 0.5) / float(2**52)
        score = acc["log_chance"] - ln(-ln(uniform))
        log_ratio = ln(
            (n_successes - count)
            / (count + 1)
            * (n_draws - count)
            / (n_failures - n_draws + count + 1)
        )
        outcome = when(score > acc["score"], count).otherwise(acc["outcome"])
        return make_state(
            acc["log_chance"] + log_ratio, greatest(score, acc["score"]), outcome
        )

    return aggregate(
        sequence(low, high), make_state(lit(0.0), lit(float("-inf")), low), update_state
    )["outcome"]


def multivariate_hypergeometric(counts: Column, n_draws: Column, key: Column) -> Column:
    """Sample per-category counts for ``n_draws`` draws by repeatedly bisecting the categories, sampling once per split."""

    def make_group(category_counts: Column, sample_size: Column) -> Column:
        return struct(category_counts.alias("counts"), sample_size.alias("drawn"))

    def split_group(group: Column, split_key: Column) -> Column:
        category_counts = group["counts"]
        size = F.size(group["counts"])
        left = F.slice(category_counts, 1, shiftright(size, 1))
        right = F.slice(category_counts, shiftright(size, 1) + 1, size)
        sums = array(array_sum(left), array_sum(right))
        left_draws = let(
            sums,
            lambda totals: hypergeometric(
                totals[0], totals[1], group["drawn"], split_key
            ),
        )
        halves = let(
            left_draws,
            lambda n_left: array(
                make_group(left, n_left), make_group(right, group["drawn"] - n_left)
            ),
        )
        return when(size > 1, halves).otherwise(array(group))

    def split_groups(groups: Column, depth: Column) -> Column:
        return flatten(
            transform(
                groups,
                lambda group, index: split_group(group, xxhash64(key, depth, index)),
            )
        )

    depths = sequence(lit(0), floor(log2(F.size(counts) + 0.5)))
    return aggregate(depths, array(make_group(counts, n_draws)), split_groups)["drawn"]


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each ``block`` in ``[0, n_blocks)`` for every ``source_no`` in ``quotas``.

    Every block is assigned to exactly one shard, and shard sizes differ by at most one block. Each tree node is a
    single row with one count per source.
    """
    aggregated_quotas = quotas.agg(
        array_sort(collect_list(struct("source_no", "n_blocks"))).alias("quotas")
    )
    nodes = aggregated_quotas.filter(F.size("quotas") > 0).select(
        col("quotas.source_no").alias("sources"),
        lit(0).alias("shard"),
        lit(n_shards).alias("n_shards"),
        transform("quotas", lambda _: lit(0).cast("long")).alias("firsts"),
        col("quotas.n_blocks").alias("counts"),
    )
    node_key = random_key(["shard", "n_shards"], seed, "splitting tree")
    left_counts = multivariate_hypergeometric(
        col("counts"), expr("n_blocks * (n_shards div 2) div n_shards"), node_key
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        sampled = nodes.withColumn("n_blocks", array_sum(col("counts"))).withColumn(
            "drawn", left_counts
        )
        nodes = sampled.select("sources", inline(_split_node())).filter("n_shards > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("shard")
    ranges = nodes.select(
        "shard", inline(arrays_zip("sources", "firsts", "counts"))
    ).filter("counts > 0")
    return ranges.selectExpr(
        "sources AS source_no",
        "explode(sequence(firsts, firsts + counts - 1)) AS block",
        "shard",
    )


def _split_node() -> Column:
    """Bisect a node's shards. The left child gets each source's first ``drawn`` blocks and the right gets the rest."""
    half = shiftright("n_shards", 1)
    left = struct(
        "shard", half.alias("n_shards"), "firsts", col("drawn").alias("counts")
    )
    right = struct(
        (col("shard") + half).alias("shard"),
        (col("n_shards") - half).alias("n_shards"),
        zip_with("firsts", "drawn", lambda start, n_left: start + n_left).alias(
            "firsts"
        ),
        zip_with("counts", "drawn", lambda count, n_left: count - n_left).alias(
            "counts"
        ),
    )
    return array(left, right)
