"""Plan recommendation based on monthly usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.functions.labels import map_values
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.learning.features import TARGET, FeatureSpec, prepare_dataset
from tallymill.learning.metrics import accuracy
from tallymill.learning.models import build_classifier, classify
from tallymill.learning.tuning import best_trial, holdout_search, parameter_grid
from tallymill.operators.reshape import union_all
from tallymill.operators.sampling import TRAIN_VALID_TEST, random_split
from tallymill.parallel import run_concurrently
from tallymill.plans.telecom.usage import read_monthly_usage
from tallymill.sources.sinks import JobOutput

ID_COLUMNS = ["user_id", "month_start"]

# Minutes are excluded because they are almost perfectly correlated with the number of calls.
USAGE_FEATURES = ["calls", "messages", "mb"]

SEARCH_GRIDS = {
    "tree": {"maxDepth": [2, 3, 5, 7]},
    "forest": {"numTrees": [10, 30], "maxDepth": [5]},
    "logistic": {"maxIter": [30]},
}


def plan_recommendation(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train classifiers on monthly usage labelled with the current plan, and recommend a plan per subscriber and month.

    Each model family is tuned on the validation set, and the model with the best validation accuracy is used.
    """
    output = JobOutput(spark, "plan_recommendation", output_dir)
    usage = read_monthly_usage(spark, data_dir).select(
        *ID_COLUMNS,
        *USAGE_FEATURES,
        map_values("tariff", {"smart": 0, "ultra": 1}).alias("is_ultra"),
        random_split(ID_COLUMNS, TRAIN_VALID_TEST, seed).alias("split"),
    )
    dataset = prepare_dataset(
        usage.dropna(subset="is_ultra"),
        ID_COLUMNS,
        "is_ultra",
        FeatureSpec(USAGE_FEATURES),
    )
    candidates = {
        (family, str(params)): build_classifier(family, seed, **params)
        for family, grid in SEARCH_GRIDS.items()
        for params in parameter_grid(grid)
    }
    trials = holdout_search(
        candidates, dataset.train, dataset.part("valid"), accuracy(TARGET, "prediction")
    )
    best_key = best_trial(trials, greater_is_better=True)

    def evaluate_family(family: str) -> DataFrame:
        tuned_key = best_trial(
            {key: trial for key, trial in trials.items() if key[0] == family},
            greater_is_better=True,
        )
        return classify(trials[tuned_key].model, dataset.part("test")).agg(
            lit(family).alias("model"),
            lit(tuned_key[1]).alias("settings"),
            lit(trials[tuned_key].score).cast("double").alias("valid_accuracy"),
            accuracy(TARGET, "prediction").alias("test_accuracy"),
            accuracy(TARGET, dataset.majority_baseline()).alias("baseline_accuracy"),
        )

    run_concurrently(
        spark,
        lambda: output.report(
            "test_accuracy", union_all(map(evaluate_family, SEARCH_GRIDS))
        ),
        lambda: output.model("plan", dataset.pipeline(trials[best_key].model)),
    )
    predictions = classify(trials[best_key].model, dataset.rows)
    return predictions.select(
        *usage.columns, lit(best_key[0]).alias("model"), "prediction"
    )
