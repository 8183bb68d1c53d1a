"""Pack token chunks into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the length histogram, whose size depends on the sequence length rather than the
corpus size. Chunks are then assigned by rank: the n-th chunk of a given length gets the n-th slot for that length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.names import columns
from tallymill.llm.tokens import TOKEN_DTYPE, tokenize_and_chunk
from tallymill.operators.ordering import random_block, rank_rows
from tallymill.sources.catalog import lookup_table
from tallymill.sources.workspace import checkpoint_to_parquet

SEQUENCE_TOKENS = 4096
END_ID = 2

_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, per_pack long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences: chunks of the given ``lengths``, totaling ``used`` tokens."""

    used: int
    lengths: tuple[int, ...]
    packs: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs, creating new packs only when none has room.

    Identical packs are updated as a group, so each length adds at most two patterns regardless of its chunk count.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                n_packs = min(shortest.packs, remaining)
                if n_packs < shortest.packs:
                    heapq.heappush(
                        patterns, shortest._replace(packs=shortest.packs - n_packs)
                    )
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        shortest.used + length, (*shortest.lengths, length), n_packs
                    ),
                )
                remaining -= n_packs
            else:
                per_pack = min(capacity // length, remaining)
                n_packs, remaining = divmod(remaining, per_pack)
                heapq.heappush(
                    patterns,
                    PackingPattern(per_pack * length, (length,) * per_pack, n_packs),
                )
    return sorted(patterns, reverse=True)


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``. Both are zero-based and contiguous.

    Chunks of equal length are ranked by a hash of their columns, so the result is independent of partitioning.
    Duplicate rows each get their own slot. Existing ``sequence_id`` and ``offset`` columns are replaced; all other
    columns pass through, including nulls. Empty input returns an empty DataFrame. Raises ``ValueError`` if a length
    is not between 1 and ``capacity``.
    """
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    length = when(col("length").between(1, capacity), col("length")).alias("length")
    checkpointed = checkpoint_to_parquet(
        chunks.select(length, struct(*columns(passthrough_cols)).alias("piece"))
    )
    histogram = dict(checkpointed.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    # Safe to broadcast: at most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = broadcast(
        lookup_table(
            chunks.sparkSession,
            _generate_slots(shortest_pack_first(histogram, capacity)),
            _SLOT_SCHEMA,
        )
    )
    hashed = checkpointed.withColumn("draw", xxhash64("piece"))
    ranked = rank_rows(
        hashed, ["draw"], ["length"], block=random_block(hashed, col("draw"))
    )
    rank = col("position") - 1
    join_condition = (
        (col("length") == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    assigned = ranked.join(slots, join_condition).withColumn(
        "slot", rank - col("first_rank")
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + slot div per_pack AS sequence_id",
        "first_offset + slot % per_pack * length AS offset",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Chunk documents with :func:`tokenize_and_chunk` and pack them with :func:`pack_pieces`, keeping the token IDs.

    Only documents longer than one sequence are split. See those two functions for edge-case handling.
    """
    return pack_pieces(
        tokenize_and_chunk(docs, tokenizer_file, eos_id, capacity), capacity
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Build training rows from packed chunks: ``sequence_id``, ``ids``, ``n_tokens``, ``doc_ids``, ``offsets``.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which already batches efficiently.
    """
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("n_tokens")
    )
    n_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
        * TOKEN_DTYPE.itemsize
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        rpad(
            ids, padded_bytes, lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
        ).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _generate_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, starting sequence and offset for each distinct length in each pattern."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_pack * pattern.packs
            yield length, first_rank, next_rank[
                length
            ], per_pack, first_sequence, offset
            offset += length * per_pack
        first_sequence += pattern.packs
