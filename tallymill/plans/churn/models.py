"""Training, evaluation and scoring of churn classifiers."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallymill.functions.predicates import is_true
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.learning.comparison import predict_variants, score_variants
from tallymill.learning.features import (
    TARGET,
    PreparedDataset,
    FeatureSpec,
    prepare_dataset,
)
from tallymill.learning.logistic import fit_ridge_logistic
from tallymill.learning.metrics import f1, roc_auc, roc_curve
from tallymill.learning.models import build_classifier, classify, coefficient_table, fit
from tallymill.learning.tuning import best_trial, holdout_search
from tallymill.operators.reshape import stack_rows, union_all
from tallymill.operators.sampling import add_class_weights
from tallymill.parallel import run_concurrently, map_concurrently
from tallymill.plans.churn.training_sets import (
    CATEGORICAL_FEATURES,
    BINARY_FEATURES,
    CHURN_REBALANCER,
    NUMERIC_FEATURES,
    build_churn_examples,
    read_labelled_customers,
)
from tallymill.sources.catalog import lookup_table, read_table
from tallymill.sources.sinks import JobOutput

REBALANCING_METHODS = ("none", "weights", "upsample", "downsample")
MODEL_PARAMS = {
    "tree": {"maxDepth": 6, "minInstancesPerNode": 5},
    "forest": {"numTrees": 30, "maxDepth": 8, "minInstancesPerNode": 3},
    "logistic": {"maxIter": 30, "regParam": 1e-4, "tol": 1e-4},
}
FOREST_PARAMS = {
    "numTrees": 40,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.4",
}
FOREST_DEPTHS = (7, 10)
MODEL_NAME = "churn"


def _tune_random_forest(dataset: PreparedDataset, seed: int) -> Transformer:
    train = CHURN_REBALANCER.apply("upsample", dataset.train, ["row_no"], seed)
    candidates = {
        depth: build_classifier("forest", seed, maxDepth=depth, **FOREST_PARAMS)
        for depth in FOREST_DEPTHS
    }
    trials = holdout_search(
        candidates, train, dataset.part("valid"), f1(TARGET, "prediction")
    )
    return trials[best_trial(trials, greater_is_better=True)].model


def churn_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a random forest with churned customers upsampled 4x, and score churn probability on all splits."""
    output = JobOutput(spark, "churn_model", output_dir)
    dataset = build_churn_examples(read_labelled_customers(spark, data_dir), seed)
    model = _tune_random_forest(dataset, seed)
    predictions = classify(model, dataset.rows).select(
        "row_no", "split", "exited", "probability", "prediction"
    )

    def write_scores() -> DataFrame:
        scores = output.table("scores", predictions)
        model_outputs = [
            {
                "model": "forest",
                "probability": col("probability"),
                "prediction": col("prediction"),
            },
            {"model": "everyone leaves", "probability": 1.0, "prediction": 1},
        ]
        test = stack_rows(
            scores.filter(col("split") == "test"), model_outputs, keep=["exited"]
        )
        f1_scores = test.groupBy("model").agg(f1("exited", "prediction").alias("f1"))
        output.report(
            "test_quality",
            f1_scores.join(roc_auc(test, "exited", "probability", ["model"]), "model"),
        )
        return scores

    return run_concurrently(
        spark, write_scores, lambda: output.model(MODEL_NAME, dataset.pipeline(model))
    )[0]


def score_customers(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Score each customer's churn risk with a saved model, using only the raw features.

    ``is_new`` flags customers excluded from the model's dataset for a null tenure or no valid label.
    """
    is_new = ~is_true(col("tenure").isNotNull() & col("exited").isin(0, 1))
    model_input = customers.select(
        "row_no",
        "customer_id",
        is_new.alias("is_new"),
        *NUMERIC_FEATURES,
        *BINARY_FEATURES,
        *CATEGORICAL_FEATURES,
    )
    return classify(model, model_input).select(
        "row_no", "customer_id", "is_new", "probability", "prediction"
    )


def churn_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score churn risk for all customers, labelled or not, with the saved churn model.

    ``model_dir`` is an output directory of ``churn_model``. If it contains no model yet, that job is run first.
    """
    output = JobOutput(spark, "churn_scoring", output_dir)
    model_store = JobOutput(spark, "churn_model", model_dir or output.folder)
    if not model_store.has_model(MODEL_NAME):
        churn_model(spark, data_dir, output_dir=model_store.folder)
    customers = read_table(spark, data_dir, "account_holders")
    return output.table(
        "risks", score_customers(model_store.load_model(MODEL_NAME), customers)
    )


def churn_roc_curve(
    spark: SparkSession,
    data_dir: str,
    scores: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the random forest's ROC curve on the test split, so each campaign can choose its own threshold.

    ``scores`` is the scores table written by ``churn_model``. If it is omitted, the model is retrained.
    """
    if scores is None:
        dataset = build_churn_examples(read_labelled_customers(spark, data_dir), seed)
        scores = classify(_tune_random_forest(dataset, seed), dataset.rows)
    return roc_curve(scores.filter(col("split") == "test"), "exited", "probability")


def churn_rebalancing_comparison(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate three classifiers with four class rebalancing methods on the same unmodified validation set."""
    output = JobOutput(spark, "churn_rebalancing_comparison", output_dir)
    dataset = build_churn_examples(read_labelled_customers(spark, data_dir), seed)
    rebalance = partial(
        CHURN_REBALANCER.apply, train=dataset.train, identity=["row_no"], seed=seed
    )
    training_sets = dict(
        zip(
            REBALANCING_METHODS, map_concurrently(spark, rebalance, REBALANCING_METHODS)
        )
    )

    def fit_predict(family: str, method: str) -> DataFrame:
        model = fit(
            build_classifier(family, seed, **MODEL_PARAMS[family]),
            training_sets[method],
        )
        return classify(model, dataset.part("valid")).select(
            "row_no", "exited", "probability", "prediction"
        )

    variant_grid = {"model": MODEL_PARAMS, "method": REBALANCING_METHODS}
    predictions = output.table(
        "valid_predictions", predict_variants(spark, variant_grid, fit_predict)
    )
    n_train = count("*").alias("n_train")
    train_sizes = union_all(
        df.agg(lit(method).alias("method"), n_train)
        for method, df in training_sets.items()
    )
    return (
        score_variants(predictions, variant_grid, "exited")
        .join(
            roc_auc(predictions, "exited", "probability", list(variant_grid)),
            list(variant_grid),
            "left",
        )
        .join(train_sizes, "method")
        .select(*variant_grid, "n_train", "tp", "fp", "fn", "tn", "f1", "auc")
    )


def churn_logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a class-weighted logistic regression on all complete cases to get interpretable churn coefficients."""
    output = JobOutput(spark, "churn_logistic_fit", output_dir)
    features = NUMERIC_FEATURES + BINARY_FEATURES
    customers = read_labelled_customers(spark, data_dir).select(
        "row_no", "exited", *features, lit("train").alias("split")
    )
    dataset = prepare_dataset(
        customers.dropna(),
        ["row_no"],
        "exited",
        FeatureSpec(features, unscaled=BINARY_FEATURES),
    )

    def report_convergence(converged: bool, iterations: int) -> None:
        convergence = lookup_table(
            spark, [(converged, iterations)], "converged boolean, iterations int"
        )
        output.report("convergence", convergence)

    if dataset.train_mean in (0, 1):
        report_convergence(converged=False, iterations=0)
        return dataset.rows.select(
            "row_no", "exited", lit(None).cast("double").alias("probability")
        )

    model = fit_ridge_logistic(
        add_class_weights(dataset.train, TARGET), total_weight=dataset.n_train
    )
    run_concurrently(
        spark,
        lambda: output.table(
            "coefficients",
            coefficient_table(spark, features, model.coefficients, model.intercept),
        ),
        lambda: report_convergence(model.converged, model.iterations),
    )
    return dataset.rows.select(
        "row_no", "exited", model.probability().alias("probability")
    )
