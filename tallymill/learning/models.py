"""Registry of MLlib model families, with a common interface for training and scoring."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, stddev_pop

from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.learning.features import (
    INDEXED_FEATURES,
    FEATURES,
    TARGET,
    WATCHED,
    WEIGHT,
)
from tallymill.sources.catalog import lookup_table

log = logging.getLogger(__name__)

REGRESSORS = {
    "linear": LinearRegression,
    "tree": DecisionTreeRegressor,
    "forest": RandomForestRegressor,
    "boosted": GBTRegressor,
}
CLASSIFIERS = {
    "logistic": LogisticRegression,
    "tree": DecisionTreeClassifier,
    "forest": RandomForestClassifier,
    "boosted": GBTClassifier,
}

# Without metadata, trees infer the class count from the training data and would omit class 1 if it is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Early stopping tolerance: the minimum relative drop in validation error per round, per unit of step size.
MIN_GAIN = 1e-3


def boosting_params(
    rate: float, max_rounds: int = 1000, **params: Any
) -> dict[str, Any]:
    """Return gradient-boosted tree parameters with early stopping on the validation rows flagged by ``WATCHED``."""
    early_stopping = {
        "validationIndicatorCol": WATCHED,
        "validationTol": rate * MIN_GAIN,
    }
    return {"stepSize": rate, "maxIter": max_rounds, **early_stopping, **params}


def _build_estimator(
    family: type[Estimator], seed: int, params: dict[str, Any]
) -> Estimator:
    estimator = family(featuresCol=FEATURES, labelCol=TARGET, **params)
    return estimator.setSeed(seed) if estimator.hasParam("seed") else estimator


def build_regressor(family: str, seed: int = DEFAULT_SEED, **params: Any) -> Estimator:
    """Build a ``linear``, ``tree``, ``forest`` or ``boosted`` regressor with the given MLlib parameters."""
    return _build_estimator(REGRESSORS[family], seed, params)


def build_classifier(family: str, seed: int = DEFAULT_SEED, **params: Any) -> Estimator:
    """Build a ``logistic``, ``tree``, ``forest`` or ``boosted`` binary classifier with the given MLlib parameters."""
    return _build_estimator(CLASSIFIERS[family], seed, params)


def constant_model(value: float) -> Transformer:
    """Return a model that predicts ``value`` for every row."""
    return SQLTransformer(
        statement=f"SELECT *, {float(value)!r}D AS prediction FROM __THIS__"
    )


class MedianBoosting(PipelineModel):
    """A GBT model trained with absolute loss on a scaled target, with predictions converted to the original scale."""

    def __init__(self, gbt_model: GBTRegressionModel, scale: float):
        rescale_sql = f"SELECT * EXCEPT (prediction), prediction * {scale!r}D AS prediction FROM __THIS__"
        super().__init__([gbt_model, SQLTransformer(statement=rescale_sql)])
        self.trees, self.unit = gbt_model, scale

    def errors_by_round(self, df: DataFrame) -> list[float]:
        """Return the mean absolute error on ``df`` after each retained boosting round."""
        scaled_df = df.withColumn(TARGET, col(TARGET) / self.unit)
        return [
            error * self.unit
            for error in self.trees.evaluateEachIteration(scaled_df, "absolute")
        ]


def fit(estimator: Estimator, df: DataFrame) -> Transformer:
    """Fit the estimator, using the ``weight`` column if present. Empty input yields a model that predicts 0."""
    if df.isEmpty():
        log.warning("%s has no rows to learn from", type(estimator).__name__)
        return constant_model(0)
    # Fitting a copy lets several threads share one estimator.
    estimator = estimator.copy(
        {estimator.weightCol: WEIGHT} if WEIGHT in df.columns else {}
    )
    if isinstance(estimator, DecisionTreeClassifier | RandomForestClassifier):
        df = df.withMetadata(TARGET, _BINARY_LABEL_METADATA)
    if estimator.hasParam("maxBins") and INDEXED_FEATURES in df.columns:
        _use_category_codes(estimator, df)
    if estimator.hasParam("validationIndicatorCol") and estimator.isSet(
        "validationIndicatorCol"
    ):
        df = _ensure_validation_split(df)
    if isinstance(estimator, GBTRegressor) and estimator.getLossType() == "absolute":
        # MLlib moves a prediction by at most the step size per round, so scale the target by its standard deviation.
        # Use a power of two so that scaling introduces no rounding error.
        scale = 2.0 ** round(math.log2(df.agg(stddev_pop(TARGET)).first()[0] or 1))
        return MedianBoosting(
            estimator.fit(df.withColumn(TARGET, col(TARGET) / scale)), scale
        )
    return estimator.fit(df)


def _use_category_codes(estimator: Estimator, df: DataFrame) -> None:
    """Switch a tree estimator to indexed features so it can split on arbitrary subsets of categories.

    MLlib rejects features with more categories than rows, so keep the one-hot encoding in that case.
    """
    nominal_attrs = df.schema[INDEXED_FEATURES].metadata["ml_attr"]["attrs"]["nominal"]
    max_cardinality = max(len(attr["vals"]) for attr in nominal_attrs)
    if max_cardinality <= df.count():
        estimator.setFeaturesCol(INDEXED_FEATURES).setMaxBins(
            max(max_cardinality, estimator.getMaxBins())
        )


def _ensure_validation_split(df: DataFrame) -> DataFrame:
    """Use every row for both training and validation if either split is empty, as can happen with small inputs."""
    if df.select(WATCHED).distinct().count() == 2:
        return df
    return df.withColumn(WATCHED, explode(lit([False, True])))


def classify(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the class 1 ``probability`` and a ``prediction`` that is 1 if the probability exceeds 0.5, otherwise 0."""
    scored_df = model.transform(df)
    probability = (
        vector_to_array(col("probability"))[1]
        if "probability" in scored_df.columns
        else col("prediction")
    )
    scored_df = scored_df.withColumn("probability", probability)
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def feature_importance(
    spark: SparkSession, model: Transformer, feature_names: Sequence[str]
) -> DataFrame:
    """Return a tree model's normalised gain per ``feature``, ranked (``place``) by descending gain, then name."""
    model = model.trees if isinstance(model, MedianBoosting) else model
    importances = (
        model.featureImportances.toArray().tolist()
        if hasattr(model, "featureImportances")
        else [0.0] * len(feature_names)
    )
    ranked = sorted(
        zip(feature_names, importances, strict=True),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return lookup_table(spark, rows, "feature string, importance double, place int")


def coefficient_table(
    spark: SparkSession,
    feature_names: Sequence[str],
    coefficients: Sequence[float],
    intercept: float,
) -> DataFrame:
    """Return a linear model's intercept and coefficients as rows of ``term`` and ``coefficient``."""
    rows = [
        ("intercept", intercept),
        *zip(feature_names, map(float, coefficients), strict=True),
    ]
    return lookup_table(spark, rows, "term string, coefficient double").coalesce(1)
