"""Toxicity scoring with gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, nvl, struct

from tallymill.functions.names import column, columns
from tallymill.functions.randomness import DEFAULT_SEED, random_fraction, random_key
from tallymill.llm.lexicon import Lexicon, learn_lexicon, normalize_words
from tallymill.llm.words import (
    EncodedWords,
    matrix_to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    reduce_segments,
)
from tallymill.sources.catalog import lookup_table
from tallymill.sources.workspace import checkpoint_to_parquet

# Common abusive words in English. Other words and languages are learned from the labels.
WORD_LISTS = {
    "insult": """clown creep cretin disgusting dumb fool freak garbage idiot idiots imbecile jerk liar loser losers
        moron morons pathetic scum scumbag stupid trash ugly useless vermin worthless""".split(),
    "profanity": "arse ass asshole bastard bitch bullshit crap damn dick fuck fucker fucking piss prick shit".split(),
    "threat": "choke destroy hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your youre yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ti".split()

FEATURE_NAMES = (
    *(f"{name}_density" for name in WORD_LISTS),
    *"""learned_density learned_weight abuse_density masked_abuse_density second_person_density capitals_rate
    exclamation_rate punctuation_rate obfuscation_rate aimed_density peak_abuse n_abusive n_words""".split(),
)
TARGETING_WINDOW_WORDS = 5
PASSAGE_WORDS = 100

CALIBRATION_SHARE = 0.2
ROWS_PER_FITTING_TASK = 20_000
# Isotonic regression maps whole ranges to one value. Blending in the raw score at this weight preserves the ranking.
TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters. ``max_rows`` caps the random sample of labelled documents, which also bounds the lexicon."""

    max_rows: int = 20_000
    trees: int = 30
    depth: int = 3
    learning_rate: float = 0.2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If trained on one class or no rows, it has no trees and always scores ``base_rate``."""

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, 1 if ``score >= 0.5`` else 0.

        Requires no shuffle. The score depends only on the full, untruncated text, so identical texts and duplicate
        rows get the same score. Null text is scored as an empty string, and empty input gives an empty DataFrame.
        Existing ``score`` and ``predicted`` columns are replaced; all others pass through unchanged, including nulls.
        """
        if self.trees is None:
            scored_df = docs.withColumn("score", lit(self.base_rate))
        else:
            row = struct(*columns(docs.drop("score").columns)).alias("row")
            raw_scores_df = _score_rows(
                self.trees, docs.select(row, _feature_vector(self.lexicon))
            ).select("row", "rating")
            score = (1 - TIE_BREAK) * col("prediction") + TIE_BREAK * col("rating")
            scored_df = self.calibration.transform(raw_scores_df).select(
                "row.*", score.alias("score")
            )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    The lexicon and trees are trained on 80% of the sample, and the rest is held out for calibration. Null or
    non-binary labels and null ids are ignored. Texts are deduplicated, and an id or text with conflicting labels is
    treated as toxic.
    """
    valid_labels_df = labels.filter(column(label_col).isin(0, 1)).dropna(
        subset="doc_id"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(column(label_col)).cast("int").alias("label")
    )
    sample_df = doc_labels_df.orderBy(
        random_key(["doc_id"], training.seed, "toxicity sample")
    ).limit(training.max_rows)
    texts_df = docs.select("doc_id", nvl("text", lit("")).alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    split_key = random_fraction(["text"], training.seed, "calibration").alias("draw")
    examples_df = checkpoint_to_parquet(
        texts_df.groupBy("text").agg(F.max("label").alias("label"), split_key)
    )
    is_holdout = col("draw") < CALIBRATION_SHARE
    n_rows, base_rate = (
        examples_df.filter(~is_holdout).agg(count("*"), avg("label")).first()
    )
    if base_rate in (None, 0, 1):
        return ToxicityModel(Lexicon([], []), base_rate or 0.0)

    lexicon = learn_lexicon(examples_df.filter(~is_holdout))
    features_df = checkpoint_to_parquet(
        examples_df.select("draw", "label", _feature_vector(lexicon))
    )
    # Fixed partitioning and row order make training reproducible across clusters.
    train_df = (
        features_df.filter(~is_holdout)
        .repartition(1 + n_rows // ROWS_PER_FITTING_TASK)
        .sortWithinPartitions("draw")
    )
    gbt_model = GBTClassifier(
        maxIter=training.trees,
        maxDepth=training.depth,
        stepSize=training.learning_rate,
        maxBins=256,
        minInstancesPerNode=2,
        seed=training.seed,
    ).fit(train_df)
    # Two anchor points keep the calibration curve rising from 0 to 1 when the holdout set is small or has one class.
    anchors_df = lookup_table(
        docs.sparkSession, [(0.0, 0), (1.0, 1)], "rating double, label int"
    )
    calibration_df = (
        _score_rows(gbt_model, features_df.filter(is_holdout))
        .select("rating", "label")
        .union(anchors_df)
    )
    return ToxicityModel(
        lexicon,
        base_rate,
        gbt_model,
        IsotonicRegression(featuresCol="rating").fit(calibration_df),
    )


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row per text and columns in ``FEATURE_NAMES`` order. Densities and rates are per word."""
    words = EncodedWords.of(texts)
    normalized_words, is_obfuscated = normalize_words(words.vocabulary)

    def match_vocabulary(word_list: list[str]) -> np.ndarray:
        return pc.is_in(normalized_words, pa.array(word_list)).to_numpy(
            zero_copy_only=False
        )

    category_masks = [match_vocabulary(word_list) for word_list in WORD_LISTS.values()]
    weights = np.append(lexicon.weights, 0.0)[lexicon.places(normalized_words)]
    is_abusive = np.any([*category_masks, weights > 0], axis=0)
    is_second_person = match_vocabulary(SECOND_PERSON)
    letter_counts = pc.utf8_length(normalized_words).to_numpy()
    is_all_caps = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        letter_counts > 1
    )
    exclamation_counts = pc.count_substring(words.vocabulary, "!").to_numpy()
    punctuation_counts = np.maximum(
        pc.utf8_length(words.vocabulary).to_numpy() - letter_counts, 0
    )
    lexical_features = [
        *category_masks,
        weights > 0,
        weights,
        is_abusive,
        is_abusive & is_obfuscated,
        is_second_person,
    ]
    totals = map(
        words.totals,
        [
            *lexical_features,
            is_all_caps,
            exclamation_counts,
            punctuation_counts,
            is_obfuscated,
        ],
    )

    hit_positions = np.flatnonzero(is_abusive[words.codes])
    hit_offsets = np.searchsorted(hit_positions, words.offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(hit_offsets))

    def count_in_window(
        vocabulary_mask: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        """Count words matching the mask in a window around each abusive word, clipped to the text boundaries."""
        prefix_sums = lengths_to_offsets(vocabulary_mask[words.codes])
        start = words.offsets[text_indices]
        end = words.offsets[text_indices + 1]
        return (
            prefix_sums[np.minimum(hit_positions + after + 1, end)]
            - prefix_sums[np.maximum(hit_positions - before, start)]
        )

    targeted_counts = reduce_segments(
        count_in_window(
            is_second_person, TARGETING_WINDOW_WORDS, TARGETING_WINDOW_WORDS
        )
        > 0,
        hit_offsets,
    )
    peak_abuse_counts = reduce_segments(
        count_in_window(is_abusive, 0, PASSAGE_WORDS - 1), hit_offsets, np.maximum
    )
    rates = (
        np.column_stack([*totals, targeted_counts])
        / np.maximum(words.counts(), 1)[:, None]
    )
    return np.column_stack(
        [rates, peak_abuse_counts, np.diff(hit_offsets), words.counts()]
    )


def _feature_vector(lexicon: Lexicon) -> Column:
    features = apply_text_udf(
        lambda texts: matrix_to_list_array(extract_text_features(texts, lexicon)),
        col("text"),
        "array<double>",
    )
    return array_to_vector(features).alias("features")


def _score_rows(gbt_model: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "rating", vector_to_array(col("probability"))[1]
    )
