"""Ordered operations over groups of any size: running totals, ranking, forward fill and monotonicity checks.

A window over a whole group runs in one task. These operators split each group into consecutive blocks, process
the blocks in parallel, and combine the results using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from tallymill.functions.names import ColumnLike, column, columns
from tallymill.functions.numeric import zero_if_null
from tallymill.functions.randomness import random_key
from tallymill.sources.workspace import checkpoint

_BLOCK = "_block"
_BLOCK_ROWS_LOG2 = 15
_RANDOM_BLOCKS_PER_PARTITION = 8


def _tag_blocks(df: DataFrame, keys: Sequence[str], block_number: Column) -> DataFrame:
    """Tag rows with their group and block number, wrapped in a struct to make joins on it null-safe."""
    group = struct(*columns(keys)) if keys else lit(0)
    return df.withColumn(
        _BLOCK, struct(group.alias("group"), block_number.alias("number"))
    )


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition rows into blocks of bounded size, regardless of key or value skew."""
    sort_cols = columns([*keys, *order])
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return _tag_blocks(
        sorted_df, keys, shiftright(monotonically_increasing_id(), _BLOCK_ROWS_LOG2)
    )


def _assign_stable_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    block: Column | None,
) -> DataFrame:
    """Assign blocks that are stable across reads. Range blocks are checkpointed because their bounds are sampled."""
    return (
        checkpoint(_assign_range_blocks(df, keys, order))
        if block is None
        else _tag_blocks(df, keys, block)
    )


def _group_blocks_window() -> WindowSpec:
    return Window.partitionBy(f"{_BLOCK}.group").orderBy(f"{_BLOCK}.number")


def _preceding_blocks_window() -> WindowSpec:
    return _group_blocks_window().rowsBetween(Window.unboundedPreceding, -1)


def _running_block_window(order: Sequence[ColumnLike]) -> WindowSpec:
    return (
        Window.partitionBy(_BLOCK)
        .orderBy(*columns(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def running_totals(
    df: DataFrame,
    amounts: Mapping[str, ColumnLike],
    order: Sequence[ColumnLike],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``NAME`` (the cumulative sum through the current row) and ``NAME_total`` (the group total) per amount.

    ``order`` must be unique within a group. ``block`` is an optional coarser version of it, such as the date of a
    timestamp; providing one avoids a range shuffle and a checkpoint.
    """
    tagged_df = _assign_stable_blocks(df, keys, order, block)
    group_window = _group_blocks_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {name: F.sum(zero_if_null(amount)) for name, amount in amounts.items()}
    offsets_df = (
        tagged_df.groupBy(_BLOCK)
        .agg(*(expr.alias(name) for name, expr in sums.items()))
        .select(
            _BLOCK,
            struct(
                *(
                    zero_if_null(F.sum(name).over(_preceding_blocks_window())).alias(
                        name
                    )
                    for name in sums
                )
            ).alias("_before"),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
        )
    )
    running_sums = {
        name: F.col("_before")[name] + expr.over(_running_block_window(order))
        for name, expr in sums.items()
    }
    return (
        tagged_df.join(offsets_df, _BLOCK, "left")
        .withColumns(running_sums)
        .drop(_BLOCK, "_before")
    )


def rank_rows(
    df: DataFrame,
    order: Sequence[ColumnLike],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    ranked_df = running_totals(df, {"position": lit(1)}, order, keys, block)
    return ranked_df.withColumnRenamed("position_total", "group_size")


def random_block(df: DataFrame, sort_key: Column) -> Column:
    """Derive evenly distributed block numbers from the leading bits of a random 64-bit sort key."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(
        sort_key, 64 - (num_partitions * _RANDOM_BLOCKS_PER_PARTITION - 1).bit_length()
    )


def rank_randomly(
    df: DataFrame,
    identity: Sequence[str],
    seed: int,
    purpose: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`rank_rows` in a reproducible random order."""
    sort_key = random_key(identity, seed, purpose)
    return rank_rows(df, [sort_key, *identity], keys, block=random_block(df, sort_key))


def forward_fill(
    df: DataFrame,
    col_names: Sequence[str],
    order: str,
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Fill nulls with the last preceding non-null value in the group, across any gap. Leading nulls remain null.

    See :func:`running_totals` for ``order`` and ``block``.
    """
    tagged_df = _assign_stable_blocks(df, keys, [order], block)
    value_cols = {name: column(name) for name in col_names}
    last_values_df = tagged_df.groupBy(_BLOCK).agg(
        *(
            max_by(col, when(col.isNotNull(), column(order))).alias(name)
            for name, col in value_cols.items()
        )
    )
    preceding_window = _preceding_blocks_window()
    running_window = _running_block_window([order])
    prior_values = (
        last(col, ignorenulls=True).over(preceding_window).alias(name)
        for name, col in value_cols.items()
    )
    prior_values_df = last_values_df.select(
        _BLOCK, struct(*prior_values).alias("_before")
    )
    filled_cols = {
        name: coalesce(
            last(col, ignorenulls=True).over(running_window), F.col("_before")[name]
        )
        for name, col in value_cols.items()
    }
    return (
        tagged_df.join(prior_values_df, _BLOCK, "left")
        .withColumns(filled_cols)
        .select(*columns(df.columns))
    )


def check_monotonic(
    df: DataFrame, value_col: str, order: str, keys: Sequence[str]
) -> DataFrame:
    """Return ``n_records``, ``steps_back`` (the number of row-to-row decreases) and ``is_monotonic`` per group."""
    values_df = df.select(
        *columns(keys), column(order).alias("_order"), column(value_col).alias("_value")
    )
    previous_value = lag("_value").over(Window.partitionBy(_BLOCK).orderBy("_order"))
    block_stats_df = (
        _assign_range_blocks(values_df, keys, ["_order"])
        .withColumn("fell", F.col("_value") < previous_value)
        .groupBy(_BLOCK)
        .agg(
            count("*").alias("n"),
            count_if("fell").alias("falls"),
            min_by("_value", "_order").alias("opening"),
            max_by("_value", "_order").alias("closing"),
        )
        .withColumn(
            "fell_at_start",
            F.col("opening") < lag("closing").over(_group_blocks_window()),
        )
    )
    group_stats_df = block_stats_df.groupBy(
        F.col(f"{_BLOCK}.group").alias("group")
    ).agg(
        F.sum("n").alias("n_records"),
        (F.sum("falls") + count_if("fell_at_start")).alias("steps_back"),
    )
    key_cols = (F.col("group")[key].alias(key) for key in keys)
    return group_stats_df.select(
        *key_cols,
        "n_records",
        "steps_back",
        (F.col("steps_back") == 0).alias("is_monotonic"),
    )
