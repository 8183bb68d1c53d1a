"""Mix sources according to target weights and partition the result into shuffled shards.

Each source's documents are permuted and repeated until the source reaches its target size. That sequence is split
into blocks, a splitting tree assigns the blocks to shards, and each shard is shuffled independently. Planning uses
only document sizes; the text is joined in at the end.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tallymill.functions.names import column
from tallymill.functions.predicates import is_true
from tallymill.functions.randomness import DEFAULT_SEED, random_key
from tallymill.llm.rows import join_decisions, row_key
from tallymill.llm.splitting_tree import assign_blocks_to_shards
from tallymill.operators.ordering import random_block, rank_rows, running_totals
from tallymill.operators.skew import skew_join
from tallymill.sources.workspace import checkpoint_to_parquet

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing and sharding. Sizes are in words.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get 0, or a sequence that is
    cycled over all sources in code point order, nulls last. The total target is ``budget`` times the corpus size. No
    source is read more than ``max_epochs`` times; any shortfall is redistributed by weight among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    block_rows: int = 16
    shard_words: int = 16_000_000
    min_shards: int = 256
    seed: int = DEFAULT_SEED


def plan_mix(
    docs: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns each row's ``key``, ``size`` and ``copies``, along with its source's ``source_size`` and ``target``. A row
    is uniquely identified by ``source_no`` and ``position``, its rank in the source's permutation. The last document
    of each source is chosen to get closest to the target. The same seed produces the same plan on any cluster.

    Null and empty texts have size 0, and sources of size 0 are not sampled. Rows with a null source are treated as
    one source. Every row counts, including duplicates and rows with a null ``doc_id``. Texts are counted in full and
    never truncated. Other columns are ignored. Empty input produces empty output.
    """
    word_count = (
        coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long").alias("size")
    )
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            row_key(source_col),
            struct(column(source_col).alias("name")).alias("source"),
            word_count,
        )
    )
    plan = skew_join(
        doc_sizes,
        checkpoint_to_parquet(_compute_source_targets(doc_sizes, config)),
        ["source"],
        "inner",
        key_rows="source_rows",
    )
    sort_key = random_key(["key"], config.seed, "permutation")
    sum_cols = {"position": lit(1), "words_so_far": "size"}
    permuted = running_totals(
        plan,
        sum_cols,
        [sort_key, "key"],
        ["source_no"],
        block=random_block(plan, sort_key),
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = (
        col("target")
        - full_epochs * col("source_size")
        - col("words_so_far")
        + col("size")
    )
    output_cols = (
        "key",
        "source_no",
        "position",
        "size",
        "source_rows",
        "source_size",
        "target",
    )
    plan = checkpoint_to_parquet(
        permuted.select(
            *output_cols, full_epochs.alias("epochs"), remaining_budget.alias("room")
        )
    )
    return checkpoint_to_parquet(_allocate_copies(plan).select(*output_cols, "copies"))


def expand_mix_plan(plan: DataFrame, config: MixConfig) -> DataFrame:
    """Explode a plan into one row per copy, with a 0-based ``epoch``, a ``shard`` and a 1-based ``place`` in it."""
    total_words = plan.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    n_shards = max(config.min_shards, math.ceil(total_words / config.shard_words))
    sampled = plan.filter("copies > 0")
    block_counts = sampled.groupBy("source_no").agg(
        ceil(F.sum("copies") / config.block_rows).alias("n_blocks")
    )
    copies = sampled.withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))
    blocks = copies.withColumn(
        "block", expr(f"(epoch * source_rows + position - 1) div {config.block_rows}")
    )
    key_cols = ["source_no", "position", "epoch"]
    shard_window = Window.partitionBy("shard").orderBy(
        random_key(key_cols, config.seed, "shard order"), *key_cols
    )
    sharded = blocks.join(
        checkpoint_to_parquet(
            assign_blocks_to_shards(block_counts, n_shards, config.seed)
        ),
        ["source_no", "block"],
    )
    return sharded.withColumn("place", row_number().over(shard_window))


def mix_sources(
    docs: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Repeat each row as planned by :func:`plan_mix`, adding ``shard`` and ``place`` and sorting partitions by them.

    Other columns are preserved, but existing ``shard`` and ``place`` columns are overwritten. If several rows have
    the same ID, source and text, one is used to represent them all.
    """
    assignments = expand_mix_plan(plan_mix(docs, config, source_col), config).select(
        "key", "shard", "place"
    )
    joined, assignment = join_decisions(docs, source_col, assignments, "inner")
    mixed = joined.withColumns(
        {"shard": assignment["shard"], "place": assignment["place"]}
    ).drop(assignment)
    return (
        mixed.repartition("shard")
        .dropDuplicates(["shard", "place"])
        .sortWithinPartitions("shard", "place")
    )


def _allocate_copies(plan: DataFrame) -> DataFrame:
    """Add ``copies``: the number of full ``epochs``, plus one for rows included in the final partial epoch.

    The first row that exceeds the remaining budget (``room``) swaps positions with the row, at or after it, whose
    size is closest to that budget.
    """
    position = col("position")
    size = col("size")
    gap = col("gap")
    over_budget = plan.filter(size > col("room"))
    cutoffs = over_budget.groupBy("source_no").agg(
        F.min(position).alias("stop"),
        F.max("room").alias("gap"),
        F.max("source_rows").alias("n"),
    )
    best_fits = (
        skew_join(over_budget, cutoffs, ["source_no"], "inner", key_rows="n")
        .groupBy(*cutoffs.columns)
        .agg(F.min(struct(F.abs(size - gap), position))["position"].alias("filler"))
    )
    swapped_position = when(position == col("stop"), col("filler")).when(
        position == col("filler"), col("stop")
    )
    reordered = skew_join(plan, best_fits, ["source_no"], key_rows="n").withColumn(
        "position", swapped_position.otherwise(position)
    )
    in_partial_epoch = (position < col("stop")) | (
        (position == col("stop")) & (size < 2 * gap)
    )
    return reordered.withColumn(
        "copies", col("epochs") + is_true(in_partial_epoch).cast("int")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return get(
        lit([float(weight) for weight in weights]),
        ((col("source_no") - 1) % len(weights)).cast("int"),
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by water-filling: each source's target is ``min(capacity, weight * scale)``.

    All sources share one scale, chosen to use up the budget. Sources are exhausted in order of capacity per unit of
    weight. For each source, assuming that all earlier ones are exhausted gives a lower bound on the scale. The bound
    is exact for the first source that is not exhausted, so the scale is the maximum of these bounds.
    """
    source_stats = doc_sizes.groupBy("source").agg(
        count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    numbered = rank_rows(
        source_stats, [isnull("source.name"), "source"]
    ).withColumnRenamed("position", "source_no")
    capacity = col("source_size") * config.max_epochs
    weighted = numbered.withColumns(
        {"weight": _source_weight(config.weights), "supply": capacity}
    )
    sum_cols = {
        "weights": "weight",
        "supplied": when(col("weight") > 0, capacity),
        "corpus": "source_size",
    }
    totals = running_totals(
        weighted, sum_cols, [try_divide("supply", "weight"), "source_no"]
    )
    remaining_budget = col("corpus_total") * float(config.budget) - (
        col("supplied") - capacity
    )
    scale_bounds = try_divide(
        remaining_budget, col("weights_total") - col("weights") + col("weight")
    )
    scale = coalesce(
        totals.filter("weight > 0").agg(F.max(scale_bounds)).scalar(), lit(0.0)
    )
    target = least(capacity, scale * col("weight")).alias("target")
    return weighted.select("source", "source_no", "source_rows", "source_size", target)
