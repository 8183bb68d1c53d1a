"""Quality filters that reject documents that are too short, too repetitive or mostly host-level boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.arrays import array_sum
from tallymill.functions.names import column
from tallymill.llm.lines import count_documents, remove_lines
from tallymill.llm.near_duplicates import near_duplicate_groups
from tallymill.llm.rows import join_decisions, content_hash, row_key
from tallymill.llm.words import (
    EncodedWords,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    to_struct_array,
    reduce_segments,
    mix_hashes,
)
from tallymill.operators.skew import skew_join
from tallymill.sources.workspace import checkpoint_to_parquet

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

_PROFILE_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in METRICS),
        "lines array<struct<line: long, words: long>>",
    ]
)
_LINE_KEYS = ["host", "line", "is_short"]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A value equal to its threshold passes.

    A line is boilerplate if its document frequency within a host exceeds the threshold for its length. For long lines,
    near-duplicates count as one document; otherwise every version of an article would lose its paragraphs. A line in
    more than ``max_versions`` distinct texts is treated as template content regardless of their similarity.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    short_line_words: int = 25
    max_short_line_documents: int = 10
    max_long_line_documents: int = 10
    max_removed_percent: int = 50
    max_versions: int = 200


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a verdict per row. Only texts that share a frequent long line are compared in full.

    Returns ``doc_id``, the row ``key`` and:

    - ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram);
    - ``base_failed``: whether the document is too short or too repetitive before boilerplate removal;
    - ``removed_lines`` and ``n_removed_words``: the zero-based indices and total word count of its boilerplate lines.
      Matching ignores case, punctuation, spacing and numeric values. Lines with no letter or digit are never removed;
    - ``kept``: whether it passes the base checks and does not lose too many words to boilerplate removal.

    Null or empty text has no words and fails. Null hosts form one group, and ``doc_id`` may be null. Identical texts
    count as one document, and duplicate rows each get the same verdict. Texts are never truncated, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    profile = apply_text_udf(_profile_texts, col("text"), _PROFILE_SCHEMA).alias(
        "profile"
    )
    profiles = docs.select(
        row_key(host_col), xxhash64(column(host_col)).alias("host"), profile
    )
    profiles = checkpoint_to_parquet(profiles.select("key", "host", "profile.*"))
    boilerplate = coalesce("stock", array())
    n_words = col("n_words")
    n_removed_words = array_sum(boilerplate["words"])
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return profiles.join(
        _find_boilerplate_lines(docs, host_col, profiles, rules), "key", "left"
    ).select(
        "key.doc_id",
        *METRICS,
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & (100 * n_removed_words <= rules.max_removed_percent * n_words)
        ).alias("kept"),
        n_removed_words.alias("n_removed_words"),
        sort_array(boilerplate["line_no"]).alias("removed_lines"),
        "key",
    )


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns kept and boilerplate lines removed."""
    passed = (
        evaluate_quality(docs, host_col, rules)
        .where("kept")
        .select("key", "removed_lines")
        .distinct()
    )
    joined, verdict = join_decisions(docs, host_col, passed, "inner")
    return joined.withColumn(
        "text", remove_lines(col("text"), verdict["removed_lines"])
    ).drop(verdict)


def _find_boilerplate_lines(
    docs: DataFrame, host_col: str, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """For each row key, return the indices and word counts of lines above their document frequency threshold."""
    lines = profiles.select(
        "key", "host", posexplode("lines").alias("line_no", "entry")
    )
    lines = lines.select("key", "host", "line_no", "entry.*").dropna(subset="line")
    lines = lines.withColumn("is_short", col("words") <= rules.short_line_words)
    threshold = when(col("is_short"), rules.max_short_line_documents).otherwise(
        rules.max_long_line_documents
    )
    frequent_lines = count_documents(lines, *_LINE_KEYS).where(
        col("n_documents") > threshold
    )
    candidates = checkpoint_to_parquet(
        skew_join(lines, frequent_lines, _LINE_KEYS, "inner", key_rows="n_rows")
    )
    is_confirmed = col("is_short") | (col("n_documents") > rules.max_versions)
    boilerplate = candidates.where(is_confirmed)
    unconfirmed = candidates.where(~is_confirmed)
    if not unconfirmed.isEmpty():
        shared_lines = (
            _count_duplicate_clusters(docs, host_col, unconfirmed)
            .where(col("n_families") > threshold)
            .select(*_LINE_KEYS)
        )
        boilerplate = boilerplate.unionByName(
            skew_join(unconfirmed, shared_lines, _LINE_KEYS, "inner")
        )
    return boilerplate.groupBy("key").agg(
        collect_set(struct("line_no", "words")).alias("stock")
    )


def _count_duplicate_clusters(
    docs: DataFrame, host_col: str, lines: DataFrame
) -> DataFrame:
    """Count the documents containing each line as ``n_families``, counting each near-duplicate cluster once."""
    line_docs = checkpoint_to_parquet(
        lines.select(*_LINE_KEYS, col("key.content").alias("doc_id")).distinct()
    )
    texts = docs.select(content_hash(host_col).alias("doc_id"), "text").join(
        line_docs, "doc_id", "left_semi"
    )
    clusters = near_duplicate_groups(checkpoint_to_parquet(texts.distinct()))
    n_clusters = count_distinct("component_id").alias("n_families")
    return checkpoint_to_parquet(
        line_docs.join(clusters, "doc_id").groupBy(*_LINE_KEYS).agg(n_clusters)
    )


def _profile_texts(texts: pa.Array) -> pa.Array:
    split_lines = pc.split_pattern(texts, "\n")
    line_offsets = split_lines.offsets.to_numpy()
    line_words = EncodedWords.of(split_lines.values)
    words = line_words._replace(offsets=line_words.offsets[line_offsets])
    line_codes = (
        split_lines.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    is_duplicate = pd.Index(
        line_codes * len(texts) + split_lines.value_parent_indices().to_numpy()
    ).duplicated()
    metric_values = (
        words.counts(),
        words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        words.totals(pc.count_substring_regex(words.vocabulary, SYMBOL).to_numpy()),
        reduce_segments(is_duplicate & (line_words.counts() > 0), line_offsets),
        _count_repeated_words(words),
    )
    lines = to_struct_array(
        {"line": _hash_normalized_lines(line_words), "words": line_words.counts()}
    )
    return to_struct_array(
        {
            **dict(zip(METRICS, metric_values)),
            "lines": to_list_array(lines, line_offsets),
        }
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    ngram_hashes, is_complete = words.windows(REPEAT_NGRAM_SIZE)
    is_repeat_start = is_complete & pd.Index(
        ngram_hashes + words.owners().view(np.uint64)
    ).duplicated(keep=False)
    is_repeated = is_repeat_start.copy()
    for shift in range(1, REPEAT_NGRAM_SIZE):
        is_repeated[shift:] |= is_repeat_start[:-shift]
    return reduce_segments(is_repeated, words.offsets)


def _hash_normalized_lines(lines: EncodedWords) -> pa.Array:
    """Hash each line's words in order, after lowercasing, stripping punctuation and replacing numbers with 0."""
    stripped = pc.replace_substring_regex(
        pc.utf8_lower(lines.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    normalized = pc.replace_substring_regex(stripped, r"\pN+", "0")
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[lines.codes]
    offsets = lengths_to_offsets(is_nonempty)[lines.offsets]
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    positional_hashes = mix_hashes(
        hash_strings(normalized)[lines.codes[is_nonempty]]
        + mix_hashes(positions.view(np.uint64))
    )
    return pa.array(
        reduce_segments(positional_hashes, offsets).view(np.int64),
        mask=np.diff(offsets) == 0,
    )
