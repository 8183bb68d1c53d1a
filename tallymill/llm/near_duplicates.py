"""Cluster near-duplicate documents with MinHash LSH.

Candidate pairs are filtered with odd sketches, then verified on their full shingle sets. LSH buckets are never
capped or exploded into pairs:

1. Documents with identical shingle sets are deduplicated to one representative, however many there are.
2. Documents that share a bucket are grouped by the smallest ID in any of their buckets (``family``). Each group is
   split into blocks of bounded size, which are searched exhaustively. A few documents are replicated to all blocks
   of their group to connect them, so runtime stays linear even for very large groups.
3. If a bucket still spans multiple blocks and multiple components, its members are assigned to new blocks, which are
   compared pairwise. Sketches are compared first, and text is joined in only for documents that pass this filter.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.functions.names import columns
from tallymill.llm.components import connected_components
from tallymill.llm.odd_sketches import SIGNATURE_SCHEMA, SimilarityConfig, signatures
from tallymill.llm.scratch import Scratch
from tallymill.llm.tiles import verify_links, filter_candidate_rows
from tallymill.llm.words import apply_text_udf
from tallymill.sources.workspace import checkpoint_to_parquet

BLOCK_DOCUMENTS = 500
# Longer documents count as several toward the block size, which bounds a block's text volume as well as its rows.
SHINGLES_PER_DOCUMENT = 2_000
MAX_REPLICATED_DOCUMENTS = 8


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    docs_per_block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the component) and ``kept`` (whether
    ``doc_id`` equals ``component_id``).

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the shingle width forms a
    single shingle. Every match is verified on the full shingle sets, and the threshold is inclusive.
    ``docs_per_block`` controls task size and does not affect the result.

    Null texts and texts with no words never match. Neither do rows with a null ``doc_id``, which are kept and have
    no component. Duplicate rows get the same result. Texts are never truncated, and other columns are ignored. Empty
    input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    signature = apply_text_udf(
        partial(signatures, likeness=likeness), col("text"), SIGNATURE_SCHEMA
    )
    doc_signatures = checkpoint_to_parquet(
        texts.select(col("id").alias("doc_id"), signature.alias("own")).select(
            "doc_id", "own.*"
        )
    )
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    distinct_sets = (
        doc_signatures.filter(is_matchable)
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("id"), count("*").alias("n"), *signature_aggs)
    )
    scratch = Scratch.sized_like(doc_signatures)
    distinct_sets = scratch.table(distinct_sets)

    components = _find_components(
        distinct_sets, texts, likeness, docs_per_block, scratch
    )
    roots = distinct_sets.join(components, "id", "left").select(
        "set_hash", "n", coalesce("root", "id").alias("root")
    )
    component_id = when(is_matchable, col("root")).otherwise(col("doc_id"))
    return scratch.join(
        doc_signatures.select("doc_id", "n_shingles", "set_hash"),
        roots,
        ["set_hash"],
        key_rows="n",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, with all columns, deduplicated on ID and text."""
    duplicate_ids = checkpoint_to_parquet(
        near_duplicate_groups(docs, likeness).filter("NOT kept").select("doc_id")
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .select(*columns(docs.columns))
    )


def _find_components(
    distinct_sets: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    docs_per_block: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the component ``root`` of each distinct shingle set that is connected to a smaller ID."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        return filter_candidate_rows(tile, likeness)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return verify_links(tile, likeness)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return (
            tiles.join(candidate_texts, "id")
            .groupBy("tile")
            .applyInArrow(verify_tile, "id long, root long")
        )

    members = scratch.table(_find_candidate_buckets(distinct_sets, scratch))
    grouped_docs = (
        members.groupBy("id")
        .agg(F.min("leader").alias("family"))
        .join(distinct_sets, "id")
    )
    candidates = scratch.table(
        _assign_blocks(grouped_docs, docs_per_block, scratch).drop("set_hash", "n")
    )
    candidate_texts = checkpoint_to_parquet(
        texts.join(candidates.select("id"), "id", "left_semi").distinct()
    )

    initial_tiles = candidates.select(
        _target_blocks().alias("tile"), "id", "bands", "sketch", col("id").alias("root")
    )
    components = connected_components(find_edges(initial_tiles))
    unresolved = scratch.table(
        _find_unresolved_members(members, candidates, components, scratch)
    )
    if unresolved.isEmpty():
        return components
    tiles = _assign_comparison_tiles(unresolved, docs_per_block, scratch).join(
        candidates.select("id", "bands", "sketch"), "id"
    )
    new_edges = checkpoint_to_parquet(
        find_edges(
            tiles.groupBy("tile").applyInArrow(filter_tile, tiles.schema.toNullable())
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _find_candidate_buckets(distinct_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``bucket``, ``id`` and ``leader`` (the bucket's smallest ID) for buckets with multiple members."""
    members = distinct_sets.select("id", explode("bands").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.min("id").alias("leader"), count("*").alias("n"))
        .filter("n > 1")
    )
    return scratch.join(members, buckets, ["bucket"], "inner", key_rows="n").drop("n")


def _assign_blocks(docs: DataFrame, docs_per_block: int, scratch: Scratch) -> DataFrame:
    """Hash-partition each ``family`` into blocks of bounded size, adding ``n_members``, ``n_blocks`` and ``block``."""
    doc_weight = ceil(col("n_shingles") / SHINGLES_PER_DOCUMENT)
    group_sizes = docs.groupBy("family").agg(
        count("*").alias("n_members"),
        ceil(F.sum(doc_weight) / docs_per_block).alias("n_blocks"),
    )
    with_sizes = scratch.join(
        docs, group_sizes, ["family"], "inner", key_rows="n_members"
    )
    return with_sizes.withColumn(
        "block", xxhash64("family", pmod(xxhash64("id"), "n_blocks"))
    )


def _target_blocks() -> Column:
    """Explode to a document's own block or, for the few replicated documents, to every block of its ``family``."""
    all_blocks = transform(
        sequence(lit(0), col("n_blocks") - 1),
        lambda block_index: xxhash64("family", block_index),
    )
    is_replicated = (
        pmod(xxhash64("family", "id"), "n_members") < MAX_REPLICATED_DOCUMENTS
    )
    return explode(when(is_replicated, all_blocks).otherwise(array("block")))


def _find_unresolved_members(
    members: DataFrame, candidates: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the members of buckets that span multiple blocks and multiple components.

    ``is_stray`` flags members outside the largest of the bucket's components.
    """
    with_sizes = scratch.join(
        components,
        components.groupBy("root").agg(count("*").alias("linked")),
        ["root"],
        key_rows="linked",
    )
    assignments = candidates.join(with_sizes, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    assignments = assignments.select(
        "id", "n_shingles", "family", "block", "root", "linked"
    )
    members = scratch.table(members.select("bucket", "id").join(assignments, "id"))
    buckets = members.groupBy("bucket").agg(
        ((F.min("root") < F.max("root")) & (F.min("block") < F.max("block"))).alias(
            "is_open"
        ),
        F.max(struct("linked", "root"))["root"].alias("main"),
        F.min("family").alias("clan"),
        count("*").alias("n"),
    )
    unresolved = scratch.join(
        members, buckets.filter("is_open"), ["bucket"], "inner", key_rows="n"
    )
    return unresolved.selectExpr(
        "bucket", "id", "n_shingles", "clan", "root", "root != main AS is_stray"
    )


def _assign_comparison_tiles(
    unresolved: DataFrame, docs_per_block: int, scratch: Scratch
) -> DataFrame:
    """Return ``tile``, ``id`` and ``root`` such that any two members of a bucket with different roots share a tile.

    At least one document in each such pair is flagged ``is_stray``. Groups that share buckets are merged, and their
    flagged documents are placed in separate blocks. The other documents are then replicated once per flagged block,
    and their blocks are never paired with each other.
    """
    group_key = xxhash64(F.min("clan"), bool_or("is_stray")).alias("family")
    docs = unresolved.groupBy("id", "n_shingles", "root").agg(group_key)
    docs = scratch.table(_assign_blocks(docs, docs_per_block, scratch))
    with_blocks = unresolved.join(docs.select("id", "block"), "id")
    bucket_blocks = scratch.table(
        with_blocks.groupBy("bucket", "block").agg(
            bool_or("is_stray").alias("has_strays")
        )
    )
    flagged_blocks = bucket_blocks.filter("has_strays").select(
        "bucket", col("block").alias("host")
    )
    block_pair = array_distinct(sort_array(array("block", "host"))).alias("pair")
    block_pairs = (
        scratch.join(bucket_blocks, flagged_blocks, ["bucket"], "inner")
        .select(block_pair)
        .distinct()
    )
    tile_blocks = block_pairs.select(
        xxhash64("pair").alias("tile"), explode("pair").alias("block")
    )
    return scratch.join(
        tile_blocks, docs.select("block", "id", "root"), ["block"], "inner"
    ).drop("block")
