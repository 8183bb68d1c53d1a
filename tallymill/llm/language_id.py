"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one logistic regression per bit is trained on character n-grams. The
predicted language is the one with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva,
2010), which weights each bit's loss by the reliability of its classifier for that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, posexplode, row_number
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.functions.names import column, unique_column_name
from tallymill.functions.randomness import DEFAULT_SEED, random_fraction
from tallymill.llm.words import (
    HASH_MULTIPLIER,
    EncodedWords,
    normalize_letters,
    to_list_array,
    regex_mask,
    matrix_to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    to_struct_array,
    reduce_segments,
    mix_hashes,
    iter_slices,
)
from tallymill.sources.catalog import lookup_table
from tallymill.sources.workspace import checkpoint_to_parquet

UNDETERMINED = "und"
MAX_GRAM = 4
BUCKETS = 1 << 14
MAX_LANGUAGES = 1_000
ROWS_PER_FITTING_TASK = 2_000

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``code`` and ``reliability`` have shape (languages, bits); ``weights``, (buckets, bits)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted logistic loss between each text's margins and each codeword."""
        positive_weights = self.reliability * self.code
        negative_weights = self.reliability * ~self.code
        return (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )

    def decode(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        """Return a prediction struct for each text. See :func:`identify_languages` for the fields."""
        margins, has_letters = _compute_margins(texts, self.weights)
        is_classifiable = has_letters & bool(self.languages)
        n_languages = len(self.languages)
        # Pad with two zero-probability classes so that every text has a top prediction and a runner-up.
        probabilities = np.zeros((len(texts), n_languages + 2))
        if self.languages:
            losses = self.distances(margins[is_classifiable]) * self.code.shape[1]
            likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
            probabilities[is_classifiable, :n_languages] = (
                likelihoods / likelihoods.sum(axis=1, keepdims=True)
            )
        top_indices = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
        top_scores, runner_up_scores = np.take_along_axis(
            probabilities, top_indices, axis=1
        ).T
        labels = pa.array([*self.languages, None, UNDETERMINED], pa.string())
        return to_struct_array(
            {
                "lang_pred": labels.take(
                    np.where(is_classifiable, top_indices[:, 0], n_languages + 1)
                ),
                "score": top_scores,
                "runner_up": labels.take(
                    np.where(is_classifiable, top_indices[:, 1], n_languages)
                ),
                "ambiguous": top_scores - runner_up_scores < min_score_gap,
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns without a shuffle.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``. Exact ties are
    broken by language label in code point order. Null, empty and letterless texts get ``und`` with score 0, as do all
    texts if the model has no languages. Predictions depend only on the text, which is never truncated, so duplicate
    rows get the same result. Empty input produces empty output. Other columns are preserved, including their nulls,
    but existing columns with the output names are overwritten.
    """
    temp_col = unique_column_name("verdict", docs)
    decoded = docs.withColumn(
        temp_col,
        apply_text_udf(
            lambda texts: model.decode(texts, min_score_gap),
            col("text"),
            _PREDICTION_SCHEMA,
        ),
    )
    return decoded.withColumns(
        {
            field: col(temp_col)[field]
            for field in decoded.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    rows_per_language: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit a model on a random sample of up to ``rows_per_language`` distinct, untruncated texts per language.

    Rows with a null label or no letters are skipped. Raises ``ValueError`` if ``label_col`` has more than
    ``MAX_LANGUAGES`` distinct values.
    """
    sample = checkpoint_to_parquet(
        _sample_per_language(docs, label_col, rows_per_language, seed)
    )
    language_counts = dict(sample.groupBy("lang").count().collect())
    languages = sorted(language_counts)
    codewords = build_codewords(len(language_counts), seed)
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.zeros((BUCKETS, 0), np.float32),
            np.zeros(codewords.shape),
        )

    schema = StructType().add("lang", "string").add("features", VectorUDT())
    vectors = checkpoint_to_parquet(sample.mapInArrow(_vectorize_ngrams, schema))
    vectors = vectors.coalesce(
        math.ceil(sum(language_counts.values()) / ROWS_PER_FITTING_TASK)
    )

    def fit_bit_classifier(bits: np.ndarray) -> np.ndarray:
        is_positive = col("lang").isin(
            [language for language, bit in zip(languages, bits) if bit]
        )
        regression = LogisticRegression(
            regParam=0.01, maxIter=25, tol=1e-3, fitIntercept=False, family="binomial"
        )
        return regression.fit(
            vectors.withColumn("label", is_positive.cast("double"))
        ).coefficients.toArray()

    weights = np.column_stack(
        [fit_bit_classifier(bits) for bits in codewords.T]
    ).astype(np.float32)
    return LanguageModel(
        languages,
        codewords,
        weights,
        _estimate_bit_reliability(sample, languages, codewords, weights),
    )


def build_codewords(n_languages: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Build a code matrix with one row of bits per language.

    Uses an exhaustive code for up to five languages. Otherwise, generates 100 random codes and returns the one with
    the largest minimum Hamming distance.
    """
    if n_languages <= 5:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None]) % 2 == 1

    def min_hamming_distance(codewords: np.ndarray) -> float:
        differences = codewords.astype(float) @ ~codewords.T
        return (differences + differences.T)[np.triu_indices(n_languages, 1)].min()

    rng = np.random.default_rng(seed)
    balanced_splits = np.tile(
        np.arange(n_languages)[:, None] % 2 == 0, math.ceil(10 * math.log2(n_languages))
    )
    return max(
        (rng.permuted(balanced_splits, axis=0) for _ in range(100)),
        key=min_hamming_distance,
    )


def _sample_per_language(
    docs: DataFrame, label_col: str, rows_per_language: int, seed: int
) -> DataFrame:
    """Take a sample of distinct texts, stratified by language.

    Each language is first downsampled to about twice its quota to avoid shuffling or sorting a large one in full.
    """
    random_value = random_fraction(["doc_id", "text"], seed, "language sample").alias(
        "draw"
    )
    labeled = docs.select(
        column(label_col).cast("string").alias("lang"), "text", random_value
    ).dropna(subset="lang")
    language_counts = labeled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    fractions = [
        (language, 2 * rows_per_language / count) for language, count in language_counts
    ]
    with_fractions = labeled.join(
        broadcast(
            lookup_table(docs.sparkSession, fractions, "lang string, share double")
        ),
        "lang",
    )
    sampled = with_fractions.where(
        (col("draw") < col("share")) & col("text").rlike(r"\p{L}")
    )
    distinct_texts = sampled.groupBy("lang", "text").agg(F.min("draw").alias("draw"))
    ranked = distinct_texts.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return (
        ranked.where(col("place") <= rows_per_language)
        .repartition("draw")
        .select("lang", "text")
    )


def _estimate_bit_reliability(
    sample: DataFrame, languages: list[str], codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit classifier's accuracy per language, normalized to sum to 1 over a language's bits."""
    margins = apply_text_udf(
        lambda texts: matrix_to_list_array(_compute_margins(texts, weights)[0]),
        col("text"),
        "array<double>",
    )
    scored = sample.select("lang", margins.alias("margins"))
    bit_margins = scored.select("lang", posexplode("margins").alias("bit", "margin"))
    positive_rates = np.zeros(codewords.shape)
    smoothed_rate = (count_if(col("margin") > 0) + 0.5) / (F.count("*") + 1)
    for language, bit, rate in (
        bit_margins.groupBy("lang", "bit").agg(smoothed_rate).collect()
    ):
        positive_rates[languages.index(language), bit] = rate
    accuracy = np.where(codewords, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each space-padded word. Return flat bucket indices and per-word offsets."""
    normalized_words = normalize_letters(vocabulary)
    padded = (
        " "
        + "  ".join(normalized_words.to_numpy(zero_copy_only=False))
        + " " * MAX_GRAM
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(normalized_words).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(offsets[1:] * (lengths > 2), lengths) - np.arange(
        offsets[-1]
    )
    hashes = np.zeros(len(remaining_chars), np.uint64)
    buckets = np.empty((len(remaining_chars), MAX_GRAM), np.int32)
    for step in range(MAX_GRAM):
        hashes = (
            hashes * HASH_MULTIPLIER + code_points[step : step + len(remaining_chars)]
        )
        buckets[:, step] = mix_hashes(hashes) & np.uint64(BUCKETS - 1)
    return (
        buckets[remaining_chars[:, None] > np.arange(MAX_GRAM)],
        lengths_to_offsets(np.clip(remaining_chars, 0, MAX_GRAM))[offsets],
    )


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit margins and whether it contains a letter. Each distinct word is scored only once."""
    words = EncodedWords.of(texts)
    ngrams, offsets = _hash_char_ngrams(words.vocabulary)
    margins = np.zeros((len(texts), weights.shape[1]))
    bucket_indices = ngrams.astype(np.intp)
    for bit, bit_weights in enumerate(weights.T):
        margins[:, bit] = words.totals(
            reduce_segments(bit_weights.astype(float).take(bucket_indices), offsets)
        )
    scales = np.sqrt(np.maximum(words.totals(np.diff(offsets)), 1))
    return (
        margins / scales[:, None],
        words.totals(regex_mask(words.vocabulary, r"\pL")) > 0,
    )


def _vectorize_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert texts to sparse vectors of hashed n-gram counts.

    Counts are divided by the square root of their sum, so longer texts produce more confident margins.
    """
    vector_type = to_arrow_type(VectorUDT.sqlType())
    for batch in batches:
        start = 0
        for texts in iter_slices(batch["text"], _SLICE_BYTES):
            words = EncodedWords.of(texts)
            n_texts = len(texts)
            ngrams = to_list_array(*_hash_char_ngrams(words.vocabulary)).take(
                words.codes
            )
            ngram_totals = np.diff(ngrams.offsets.to_numpy()[words.offsets])
            flat_indices = (
                np.repeat(np.arange(n_texts), ngram_totals) * BUCKETS
                + ngrams.values.to_numpy()
            )
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            text_indices, buckets = np.divmod(flat_indices, BUCKETS)
            offsets = lengths_to_offsets(np.bincount(text_indices, minlength=n_texts))
            indices = to_list_array(buckets.astype(np.int32), offsets)
            values = to_list_array(
                counts / np.sqrt(ngram_totals[text_indices]), offsets
            )
            fields = [
                pa.array(np.zeros(n_texts, np.int8)),
                pa.array(np.full(n_texts, BUCKETS, np.int32)),
                indices,
                values,
            ]
            vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(
                vector_type
            )
            yield pa.record_batch(
                {"lang": batch["lang"][start : start + n_texts], "features": vectors}
            )
            start += n_texts
