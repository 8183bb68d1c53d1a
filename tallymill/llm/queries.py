"""Jobs that run the corpus operators on the source tables. Each reads a full table and returns results for all of it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallymill.llm.extraction import extract_main_text
from tallymill.llm.language_id import fit_language_model, identify_languages
from tallymill.llm.line_dedup import remove_boilerplate_lines
from tallymill.llm.mixing import MixConfig, expand_mix_plan, plan_mix
from tallymill.llm.near_duplicates import near_duplicate_groups
from tallymill.llm.odd_sketches import SimilarityConfig
from tallymill.llm.packing import END_ID, SEQUENCE_TOKENS, pack_pieces
from tallymill.llm.quality import evaluate_quality
from tallymill.llm.secret_scan import BASE_PATTERNS, scan_secrets
from tallymill.llm.tokens import tokenize_and_chunk
from tallymill.llm.toxicity import fit_toxicity
from tallymill.llm.vector_search import quantise, top_inner_products
from tallymill.sources.catalog import read_table

__all__ = [
    "boilerplate_free_texts",
    "closest_embeddings",
    "document_languages",
    "near_duplicate_report",
    "packing_layout",
    "page_texts",
    "quality_verdicts",
    "secret_report",
    "source_mix",
    "toxicity_scores",
]

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file in the directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packing_layout(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position and token ID checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, tokenizer_file or default_tokenizer(), END_ID, capacity
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens"), capacity
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One of five folds is marked ``held_out`` and reserved for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: tuple[float, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Mix sources, cycling through ``weights``, and return each document's sampled word count and shard assignments."""
    config = MixConfig(weights)
    join_keys = ["source_no", "position"]
    plan = plan_mix(read_table(spark, data_dir, "documents"), config)
    shard_positions = array_sort(collect_list(struct("shard", "place")))
    sampled = (
        expand_mix_plan(plan, config)
        .groupBy(*join_keys)
        .agg(F.sum("size").alias("taken"), shard_positions.alias("places"))
    )
    return plan.join(sampled, join_keys, "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        coalesce("places", array()).alias("places"),
    )


def closest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` inner-product neighbors of every ``query_step``-th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantise(col("embedding"), 256)
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are too short, too repetitive or mostly source boilerplate."""
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("key", "removed_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One of four folds is marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def boilerplate_free_texts(
    spark: SparkSession, data_dir: str, max_ratio: float = 0.01
) -> DataFrame:
    """Remove lines that appear in too many documents from the same source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs, max_ratio=max_ratio)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials, treating the document as a repository and its source as the owner.

    ``spans`` contains the full match of every base pattern regardless of verdict. It also contains, as kind ``live``,
    every value from any pattern that is owner-specific and looks real. Rows with the same ID get the same report.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = [pattern.kind for pattern in BASE_PATTERNS]

    def collect_spans(kind: Column, start_col: str, condition: Column) -> Column:
        order = array_position(lit([*kinds, "live"]), kind).alias("order")
        return collect_set(
            when(
                condition,
                struct(col(start_col).alias("start"), order, "end", kind.alias("kind")),
            )
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            sort_array(spans),
            lambda span: concat_ws(":", span.kind, span.start, span.end),
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    reports = (
        scan_secrets(docs)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(
            collect_spans(col("kind"), "start", col("kind").isin(kinds)).alias("base"),
            *(
                collect_spans(lit(name), "value_start", col("verdict") == name).alias(
                    name
                )
                for name in ("live", "example")
            ),
        )
    )
    base_spans, live_spans, example_spans = (
        coalesce(name, array()) for name in ("base", "live", "example")
    )
    return docs.join(reports, col("doc_id").eqNullSafe(col("found_in")), "left").select(
        "doc_id",
        *map(count_matches, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, live_spans)).alias("spans"),
        size(live_spans).cast("long").alias("n_live"),
        size(example_spans).cast("long").alias("n_examples"),
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents and keep the one with the smallest ID in each cluster."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, min_percent),
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its ID, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
