"""Price miss classifier trained on features available at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.randomness import DEFAULT_SEED, random_fraction
from tallymill.learning.features import TARGET, FeatureSpec, prepare_dataset
from tallymill.learning.metrics import accuracy
from tallymill.learning.models import (
    boosting_params,
    build_classifier,
    classify,
    feature_importance,
    fit,
)
from tallymill.operators.sampling import stratified_split
from tallymill.parallel import run_concurrently
from tallymill.plans.rides.quotes import CONDITION_FLAGS, build_quoted_rides
from tallymill.sources.catalog import read_table
from tallymill.sources.sinks import JobOutput

ID_COLUMNS = ["order_id_new"]
ORDER_TIME_FEATURES = [
    *CONDITION_FLAGS,
    "predicted_distance",
    "predicted_duration",
    "order_hour",
    "order_weekday",
]

# Early stopping: training ends when a new tree improves the validation loss by less than the tolerance.
BOOSTING_PARAMS = boosting_params(
    rate=0.1, max_rounds=100, maxDepth=3, validationTol=1e-3
)


def ride_miss_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each ride's price miss probability with gradient-boosted trees, and write feature importances."""
    output = JobOutput(spark, "ride_miss_model", output_dir)
    rides = build_quoted_rides(read_table(spark, data_dir, "rides")).select(
        *ID_COLUMNS, "price_check", *ORDER_TIME_FEATURES
    )
    rides = stratified_split(rides, "price_check", ID_COLUMNS, seed=seed)
    dataset = prepare_dataset(
        rides, ID_COLUMNS, "price_check", FeatureSpec(ORDER_TIME_FEATURES)
    )

    model = fit(
        build_classifier("boosted", seed, **BOOSTING_PARAMS),
        dataset.watching_valid(ID_COLUMNS),
    )
    predictions = classify(model, dataset.rows)

    random_baseline = (random_fraction(ID_COLUMNS, seed, "baseline") < 0.5).cast("int")
    test_metrics = predictions.filter(col("split") == "test").agg(
        accuracy(TARGET, "prediction").alias("test_accuracy"),
        accuracy(TARGET, random_baseline).alias("random_accuracy"),
    )
    run_concurrently(
        spark,
        lambda: output.report("test_accuracy", test_metrics),
        lambda: output.table(
            "feature_importance", feature_importance(spark, model, ORDER_TIME_FEATURES)
        ),
        lambda: output.model("price_miss", dataset.pipeline(model)),
    )
    return predictions.select(
        *ID_COLUMNS, "split", "price_check", "probability", "prediction"
    )
