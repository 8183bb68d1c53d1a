"""Learn a lexicon of abusive word stems from labeled texts in any language."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    ln,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.near_duplicates import near_duplicate_groups
from tallymill.llm.words import (
    EncodedWords,
    normalize_letters,
    to_list_array,
    regex_mask,
    lengths_to_offsets,
    apply_text_udf,
    iter_slices,
)
from tallymill.operators.skew import skew_join
from tallymill.sources.workspace import checkpoint_to_parquet

# A stem is a word prefix. A trailing space marks the end of the word, so a stem can also match a whole word.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 12)

# Stem selection thresholds: toxic document frequency, toxic-to-clean rate ratio, and G statistic for significance.
MIN_TEXTS = 3
MIN_RATE_RATIO = 5.0
MIN_EVIDENCE = 20.0
MAX_OCCURRENCES_PER_TEXT = 4

# Leetspeak substitutions, and a pattern for words obfuscated with symbols, digits or repeated letters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL|^[0-9@$]\pL{3}|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)

_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_COUNT_COLUMNS = ("texts", "toxic", "clean")


class Lexicon(NamedTuple):
    """Stems in descending order of G statistic, each weighted by its log toxic-to-clean rate ratio."""

    stems: list[str]
    weights: list[float]

    def places(self, normalized_words: pa.Array) -> np.ndarray:
        """Return the index of each word's top-ranked stem, or the number of stems if none matches."""
        known_stems = pa.array(self.stems, pa.string())
        return np.min(
            [
                pc.index_in(stems, known_stems).fill_null(len(known_stems)).to_numpy()
                for stems in _extract_stems(normalized_words)
            ],
            axis=0,
        )


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words as lowercase letters (``St00000pid!`` becomes ``stopid``) and a mask of the obfuscated ones."""
    lowercased = pc.utf8_lower(words.cast(pa.string()))
    is_obfuscated = regex_mask(lowercased, OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_CHARS.sub(r"\1", word.rstrip("!").translate(LEETSPEAK_TABLE))
        for word in lowercased.filter(is_obfuscated).tolist()
    ]
    return (
        normalize_letters(
            pc.replace_with_mask(
                lowercased, pa.array(is_obfuscated), pa.array(deobfuscated, pa.string())
            )
        ),
        is_obfuscated,
    )


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn the stems that distinguish toxic rows (``label`` 1) from clean ones. ``text`` values must be unique.

    Many near-duplicates of one toxic text would make all its words look toxic, so each near-duplicate cluster counts
    as a single text with the union of its members' stems. For each word in a toxic text, the top-ranked stem that
    meets the selection thresholds, if any, is added to the lexicon.
    """
    clustered = _assign_duplicate_clusters(examples)
    partial_counts = clustered.mapInArrow(
        _compute_partial_counts,
        "family long, stem string, texts long, toxic long, clean long",
    )
    cluster_aggs = (
        when(isnull("family"), F.sum(name)).otherwise(F.max(name)).alias(name)
        for name in _COUNT_COLUMNS
    )
    cluster_counts = partial_counts.groupBy("family", "stem").agg(*cluster_aggs)
    stem_counts = checkpoint_to_parquet(
        cluster_counts.groupBy("stem").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )
    total_toxic, total_clean = stem_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return Lexicon([], [])

    def g_test_term(observed: Column, class_total: int) -> Column:
        expected = (
            (col("toxic") + col("clean")) * class_total / (total_toxic + total_clean)
        )
        return coalesce(2 * observed * ln(observed / expected), lit(0.0))

    g_statistic = g_test_term(col("toxic"), total_toxic) + g_test_term(
        col("clean"), total_clean
    )
    rate_ratio = col("toxic") / total_toxic * total_clean / (col("clean") + 1)
    significant_stems = stem_counts.filter(
        (col("texts") >= MIN_TEXTS)
        & (rate_ratio >= MIN_RATE_RATIO)
        & (g_statistic >= MIN_EVIDENCE)
    )
    sort_key = struct(
        (-g_statistic).alias("doubt"), (-F.length("stem")).alias("brevity"), "stem"
    ).alias("standing")
    candidates = significant_stems.select(
        "stem", ln(rate_ratio).alias("weight"), sort_key
    )
    entries = sorted(
        _select_best_stems(examples.filter("label = 1"), candidates).collect()
    )
    return Lexicon(
        [entry.stem for entry in entries], [entry.weight for entry in entries]
    )


def _extract_stems(normalized_words: pa.Array) -> Iterator[pa.Array]:
    """Yield an array of word prefixes for each stem length, with null where the word is too short."""
    terminated_words = pc.binary_join_element_wise(normalized_words, "", " ")
    lengths = pc.utf8_length(terminated_words)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(terminated_words, 0, length),
            None,
        )


def _assign_duplicate_clusters(examples: DataFrame) -> DataFrame:
    """Return ``text``, ``label`` and the cluster ID ``family``, which is null for texts with no near-duplicates."""
    docs = examples.select(xxhash64("text").alias("doc_id"), "text", "label")
    duplicates = (
        near_duplicate_groups(docs)
        .filter("NOT kept")
        .withColumnRenamed("component_id", "family")
    )
    members = duplicates.select(
        explode(array("doc_id", "family")).alias("doc_id"), "family"
    ).distinct()
    return docs.join(checkpoint_to_parquet(members), "doc_id", "left").drop("doc_id")


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per cluster and stem: toxic document frequency and occurrences in each class."""
    for batch in batches:
        for label in (0, 1):
            for cluster_ids, stems, n_texts, n_occurrences in _count_stems(
                batch.filter(pc.equal(batch["label"], label))
            ):
                counts = {
                    "texts": n_texts * label,
                    "toxic": n_occurrences * label,
                    "clean": n_occurrences * (1 - label),
                }
                yield pa.record_batch(
                    {"family": cluster_ids, "stem": stems, **counts}
                ).filter(stems.is_valid())


def _count_stems(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Yield cluster IDs, stems, document frequencies and occurrence counts. Only unclustered texts are aggregated.

    Each text contributes at most ``MAX_OCCURRENCES_PER_TEXT`` occurrences of a stem.
    """
    start = 0
    for texts in iter_slices(batch["text"]):
        words = EncodedWords.of(texts)
        cluster_ids = batch["family"].slice(start, len(texts))
        start += len(texts)
        is_clustered = cluster_ids.is_valid().to_numpy(zero_copy_only=False)
        group_ids = np.cumsum(is_clustered) * is_clustered
        group_cluster_ids = pa.array([None, *cluster_ids.drop_null()], pa.int64())
        text_indices = words.owners()
        for stems in _extract_stems(normalize_words(words.vocabulary)[0]):
            encoded = stems.dictionary_encode("encode")
            n_stems = len(encoded.dictionary)
            text_stem_keys, counts = np.unique(
                text_indices * n_stems + encoded.indices.to_numpy()[words.codes],
                return_counts=True,
            )
            group_stem_keys, inverse = np.unique(
                group_ids[text_stem_keys // n_stems] * n_stems
                + text_stem_keys % n_stems,
                return_inverse=True,
            )
            n_texts = np.bincount(inverse)
            n_occurrences = np.bincount(
                inverse, np.minimum(counts, MAX_OCCURRENCES_PER_TEXT)
            )
            key_arrays = group_cluster_ids.take(
                group_stem_keys // n_stems
            ), encoded.dictionary.take(group_stem_keys % n_stems)
            yield *key_arrays, n_texts, n_occurrences.astype(np.int64)


def _select_best_stems(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that are the top-ranked stem of at least one word in ``texts``."""
    stems = apply_text_udf(_word_stems, col("text"), "array<array<string>>").alias(
        "words"
    )
    words = texts.select(stems).select(explode("words").alias("word")).distinct()
    matches = skew_join(
        words.select("word", explode("word").alias("stem")),
        candidates,
        ["stem"],
        "inner",
    )
    best_stems = matches.groupBy("word").agg(
        F.min(struct("standing", "stem", "weight")).alias("best")
    )
    return best_stems.select("best.*").distinct()


def _word_stems(texts: pa.Array) -> pa.Array:
    """Return the stems of each distinct word in each text."""
    words = EncodedWords.of(texts)
    vocab_size = len(words.vocabulary)
    stems_per_word = len(STEM_LENGTHS)
    text_indices, codes = np.divmod(
        np.unique(words.owners() * vocab_size + words.codes), max(vocab_size, 1)
    )
    stems_by_length = pa.concat_arrays(
        list(_extract_stems(normalize_words(words.vocabulary)[0]))
    )
    stems = stems_by_length.take(
        (codes[:, None] + vocab_size * np.arange(stems_per_word)).ravel()
    )
    return to_list_array(
        to_list_array(stems, stems_per_word * np.arange(len(codes) + 1)),
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
    )
