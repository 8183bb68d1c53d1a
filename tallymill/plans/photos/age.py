"""Age estimation from photos using a linear regression head with a non-negative output."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    forall,
    greatest,
    length,
    lit,
    size,
)

from tallymill.functions.images import DESCRIPTOR_LENGTH, png_descriptor
from tallymill.functions.labels import case_label
from tallymill.functions.numeric import zero_if_null, weighted_sum
from tallymill.functions.predicates import is_true
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.learning.features import FEATURES, TARGET, checkpoint_training_rows
from tallymill.learning.metrics import mae
from tallymill.learning.models import coefficient_table, fit, build_regressor
from tallymill.operators.sampling import TRAIN_TEST, random_split
from tallymill.operators.skew import repartition_small_scan
from tallymill.parallel import run_concurrently
from tallymill.sources.catalog import read_table
from tallymill.sources.files import join_labels, read_labelled_files
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint

log = logging.getLogger(__name__)

EMBEDDING_DIM = 64
MAX_AGE = 120

# Huber loss with epsilon near its lower bound is MLlib's closest approximation to an absolute error loss.
HUBER_PARAMS = {"loss": "huber", "epsilon": 1.01, "maxIter": 60, "tol": 1e-4}


class NoUsablePhotosError(ValueError):
    """Raised when the input is non-empty but contains no readable photo with a valid age."""


def _predict_age(weights: list[float], intercept: float) -> Column:
    components = [col("embedding")[i] for i in range(len(weights))]
    return greatest(weighted_sum(components, weights) + intercept, lit(0.0))


def _fit_regression_head(
    train: DataFrame, key_col: str, dimensions: int
) -> tuple[list[float], float]:
    """Return the fitted weights and intercept, or the mean baseline if the fit does not improve training MAE."""
    n_rows, mean, label_range = train.agg(
        count("*"), zero_if_null(avg("label")), F.max("label") - F.min("label")
    ).first()
    baseline = [0.0] * dimensions, mean
    if not label_range:
        return baseline
    features = array_to_vector(col("embedding")).alias(FEATURES)
    # Centre the labels so that the solver starts from the mean baseline.
    centred = train.select(key_col, features, (col("label") - mean).alias(TARGET))
    model = fit(
        build_regressor("linear", **HUBER_PARAMS),
        checkpoint_training_rows(centred, [key_col], n_rows * dimensions),
    )
    fitted = model.coefficients.toArray().tolist(), model.intercept + mean
    return (
        fitted
        if train.agg(
            mae("label", _predict_age(*fitted)) < mae("label", lit(mean))
        ).first()[0]
        else baseline
    )


def _is_valid_embedding(embedding_col: str, dimensions: int) -> Column:
    return is_true(
        (size(embedding_col) == dimensions)
        & forall(embedding_col, lambda x: is_true(F.abs(x) < float("inf")))
    )


def estimate_ages(
    embeddings: DataFrame, key_col: str, dimensions: int, seed: int, output: JobOutput
) -> DataFrame:
    """Fit the head on a random 75% of the rows with a valid ``embedding`` and ``label``, then score both splits."""
    usable = embeddings.filter(
        (col("label") >= 0) & _is_valid_embedding("embedding", dimensions)
    )
    dataset = usable.withColumn("split", random_split([key_col], TRAIN_TEST, seed))
    weights, intercept = _fit_regression_head(
        dataset.filter(col("split") == "train"), key_col, dimensions
    )
    if not any(weights):
        log.warning(
            "no line fits the training ages better than their mean, which is therefore predicted for all"
        )
    predictions = dataset.select(
        key_col, "split", "label", _predict_age(weights, intercept).alias("prediction")
    )

    feature_names = [f"dimension_{i}" for i in range(dimensions)]
    test_error = predictions.filter(col("split") == "test").agg(
        mae("label", "prediction").alias("test_mae")
    )
    run_concurrently(
        output.spark,
        lambda: output.table(
            "weights",
            coefficient_table(output.spark, feature_names, weights, intercept),
        ),
        lambda: output.report("test_error", test_error),
    )
    return predictions


def pair_photos_with_labels(
    spark: SparkSession, photo_dir: str, manifest: str
) -> DataFrame:
    """Reconcile a photo directory with its manifest, flagging labels without a file and files without a label."""
    return read_labelled_files(spark, photo_dir, manifest).drop("content")


def _estimate_ages_from_pairs(
    pairs: DataFrame, dimensions: int, seed: int, output: JobOutput
) -> DataFrame:
    """Estimate ages from the valid embedding-label pairs and write the rest to ``rejected`` with a reason."""
    rejection_rules = [
        (col("status") != "paired", col("status")),
        (col("n_bytes") == 0, "empty_file"),
        (col("content").isNull(), "unreadable"),
        (~_is_valid_embedding("content", dimensions), "bad_vector"),
        (~is_true(col("label").between(0, MAX_AGE)), "implausible_age"),
    ]
    pairs = checkpoint(
        pairs.withColumn("reason", case_label(rejection_rules, "usable"))
    )
    is_usable = col("reason") == "usable"
    output.table(
        "rejected",
        pairs.filter(~is_usable).select("file_name", "reason", "n_bytes", "label"),
    )
    output.report("photos", pairs.groupBy("reason").agg(count("*").alias("n")))
    if pairs.filter(is_usable).isEmpty() and not pairs.isEmpty():
        raise NoUsablePhotosError(f"the reasons are in {output.path('rejected')}")
    embeddings = pairs.filter(is_usable).select(
        "file_name", "label", col("content").alias("embedding")
    )
    return estimate_ages(embeddings, "file_name", dimensions, seed, output)


def estimate_ages_from_photos(
    spark: SparkSession,
    photo_dir: str,
    manifest: str,
    embed: Callable[[Column], Column] = png_descriptor,
    dimensions: int = DESCRIPTOR_LENGTH,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the age for each labelled photo in a directory, holding out 25% for evaluation.

    ``embed`` maps a file's bytes to an embedding or null. Pass a UDF wrapping a pretrained network if you have one.
    Unusable files and labels are recorded with a reason. Raises :class:`NoUsablePhotosError` if all are rejected.
    """
    output = JobOutput(spark, "estimate_ages_from_photos", output_dir)
    return _estimate_ages_from_pairs(
        read_labelled_files(spark, photo_dir, manifest, decode=embed),
        dimensions,
        seed,
        output,
    )


def photo_age_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate shoppers' ages from the ``face_photos`` table, holding out 25% for evaluation.

    Equivalent to :func:`estimate_ages_from_photos` for photos stored in Parquet, which avoids listing each file.
    """
    file_name = concat(col("photo_id").cast("string"), lit(".png")).alias("file_name")
    files = repartition_small_scan(
        read_table(spark, data_dir, "face_photos"), "photo_id"
    ).select(
        file_name,
        zero_if_null(length("content")).alias("n_bytes"),
        png_descriptor(col("content")).alias("content"),
    )
    labels = read_table(spark, data_dir, "face_labels").select(
        file_name, col("real_age").alias("label")
    )
    output = JobOutput(spark, "photo_age_model", output_dir)
    return _estimate_ages_from_pairs(
        join_labels(files, labels), DESCRIPTOR_LENGTH, seed, output
    )


def embedding_regression_head(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the age regression head on precomputed image embeddings, save its weights and report the test MAE."""
    output = JobOutput(spark, "embedding_regression_head", output_dir)
    return estimate_ages(
        read_table(spark, data_dir, "embeddings"), "vec_id", EMBEDDING_DIM, seed, output
    )
