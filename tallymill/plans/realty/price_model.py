"""Predict a flat's market price from its listing."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallymill.functions.names import snake_case
from tallymill.functions.predicates import is_true
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.learning.depth_sweep import SquaredErrors, errors_by_depth
from tallymill.learning.features import (
    TARGET,
    PreparedDataset,
    FeatureSpec,
    chain_models,
    prepare_dataset,
)
from tallymill.learning.metrics import rmse
from tallymill.learning.models import (
    boosting_params,
    constant_model,
    fit,
    build_regressor,
)
from tallymill.learning.tuning import (
    Trial,
    best_trial,
    holdout_search,
    leaderboard,
    parameter_grid,
    ranked,
)
from tallymill.operators.cleaning import dedupe
from tallymill.operators.sampling import TRAIN_VALID_TEST, random_split
from tallymill.parallel import run_concurrently, map_concurrently
from tallymill.sources.catalog import lookup_table, read_table
from tallymill.sources.sinks import JobOutput

NUMERIC_FEATURES = [
    "total_area",
    "living_area",
    "kitchen_area",
    "ceiling_height",
    "rooms",
    "floor_no",
    "floors_total",
    "balcony",
    "city_centers_nearest",
]
CATEGORICAL_FEATURES = ["is_apartment", "locality_name"]

MODEL_PARAMS = {
    "linear": {"regParam": 1.0},
    "tree": {"maxDepth": 8, "minInstancesPerNode": 5},
    "forest": {
        "numTrees": 20,
        "maxDepth": 8,
        "minInstancesPerNode": 3,
        "featureSubsetStrategy": "0.6",
    },
    "boosted": boosting_params(rate=0.15, maxDepth=4, minInstancesPerNode=5),
}
MODEL_NAME = "price"

_PARAM_TYPES = {int: "int", float: "double", str: "string", bool: "boolean"}


def build_price_examples(listings: DataFrame, seed: int) -> PreparedDataset:
    """Build a randomly split dataset of priced listings, deduplicating first to prevent train/test leakage."""
    priced = listings.filter(col("last_price") > 0).select(
        "row_no", "last_price", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )
    deduped = dedupe(
        priced,
        ["last_price", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
        order="row_no",
        keep="last",
    )
    deduped = deduped.withColumn(
        "split", random_split(["row_no"], TRAIN_VALID_TEST, seed)
    )
    return prepare_dataset(
        deduped,
        ["row_no"],
        "last_price",
        FeatureSpec(NUMERIC_FEATURES, CATEGORICAL_FEATURES),
    )


def _baseline_rmse(dataset: PreparedDataset) -> float | None:
    return dataset.part("valid").agg(rmse(TARGET, dataset.mean_baseline())).first()[0]


def listing_price_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict prices with the best of four model families, recording each family's validation RMSE and fit time."""
    output = JobOutput(spark, "listing_price_model", output_dir)
    dataset = build_price_examples(read_table(spark, data_dir, "listings"), seed)
    candidates = {
        family: build_regressor(family, seed, **params)
        for family, params in MODEL_PARAMS.items()
    }
    trials, baseline_rmse = run_concurrently(
        spark,
        lambda: holdout_search(
            candidates, dataset.train, dataset.part("valid"), rmse(TARGET, "prediction")
        ),
        lambda: _baseline_rmse(dataset),
    )
    family = best_trial(trials)
    best_model = chain_models(
        trials[family].model,
        SQLTransformer(statement=f"SELECT *, '{family}' AS model FROM __THIS__"),
    )
    predictions = best_model.transform(dataset.rows)

    baseline = Trial(constant_model(dataset.train_mean), baseline_rmse, fit_seconds=0.0)
    test_metrics = predictions.filter(col("split") == "test").agg(
        lit(family).alias("model"),
        rmse(TARGET, "prediction").alias("test_rmse"),
        rmse(TARGET, dataset.mean_baseline()).alias("baseline_rmse"),
    )
    run_concurrently(
        spark,
        lambda: output.table(
            "leaderboard",
            leaderboard(spark, {**trials, "mean": baseline}, "valid_rmse"),
        ),
        lambda: output.report("test_error", test_metrics),
        lambda: output.model(MODEL_NAME, dataset.pipeline(best_model)),
    )
    return predictions.select("row_no", "split", "model", "last_price", "prediction")


def predict_listing_prices(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Predict each listing's price from its raw features using a saved pipeline model."""
    predictions = model.transform(
        listings.select(
            "row_no", "last_price", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        )
    )
    is_unpriced = ~is_true(col("last_price") > 0)
    return predictions.select(
        "row_no", "last_price", is_unpriced.alias("is_unpriced"), "model", "prediction"
    )


def listing_price_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score all listings, including unpriced ones, with the saved price model and report the scoring time.

    ``model_dir`` is an output directory of ``listing_price_model``. If it contains no model, that job is run first.
    """
    output = JobOutput(spark, "listing_price_scoring", output_dir)
    model_store = JobOutput(spark, "listing_price_model", model_dir or output.folder)
    if not model_store.has_model(MODEL_NAME):
        listing_price_model(spark, data_dir, output_dir=model_store.folder)
    start_time = time.perf_counter()
    predictions = output.table(
        "estimates",
        predict_listing_prices(
            model_store.load_model(MODEL_NAME), read_table(spark, data_dir, "listings")
        ),
    )
    elapsed_seconds = lit(time.perf_counter() - start_time).alias("seconds")
    output.report(
        "scoring_time", predictions.agg(count("*").alias("n_rows"), elapsed_seconds)
    )
    return predictions


def price_grid_search(
    spark: SparkSession,
    data_dir: str,
    max_depths: Sequence[int] = tuple(range(1, 15)),
    grid: Mapping[str, Sequence] = MappingProxyType({}),
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Grid-search regression trees on the validation set and save the best model with its predictions.

    ``grid`` lists values for additional MLlib parameters, such as ``{"minInstancesPerNode": [1, 20]}``. Every
    combination is evaluated at every depth, and each parameter adds a column to the result.
    """
    output = JobOutput(spark, "price_grid_search", output_dir)
    dataset = build_price_examples(read_table(spark, data_dir, "listings"), seed)
    valid = dataset.part("valid")
    depths = sorted(max_depths)
    param_maps = parameter_grid(grid)

    def sweep_depths(params: dict) -> dict[int, SquaredErrors]:
        return errors_by_depth(
            build_regressor("tree", seed, **params), dataset.train, valid, depths
        )

    sweep_results, baseline_rmse = run_concurrently(
        spark,
        lambda: map_concurrently(spark, sweep_depths, param_maps),
        lambda: _baseline_rmse(dataset),
    )
    errors = {
        (depth, *params.values()): result[depth]
        for depth in depths
        for params, result in zip(param_maps, sweep_results)
    }
    best = ranked({candidate: error.holdout for candidate, error in errors.items()})[0]
    model = fit(
        build_regressor("tree", seed, **dict(zip(["maxDepth", *grid], best))),
        dataset.train,
    )
    run_concurrently(
        spark,
        lambda: output.model("price_tree", dataset.pipeline(model)),
        lambda: output.table(
            "valid_predictions",
            model.transform(valid).select("row_no", "last_price", "prediction"),
        ),
    )

    def to_rmse(mse: float | None) -> float | None:
        return None if mse is None else math.sqrt(mse)

    rows = [
        (*key, to_rmse(error.train), to_rmse(error.holdout), baseline_rmse, key == best)
        for key, error in errors.items()
    ]
    param_fields = "".join(
        f"{snake_case(name)} {_PARAM_TYPES[type(values[0])]}, "
        for name, values in grid.items()
    )
    schema = f"max_depth int, {param_fields}train_rmse double, valid_rmse double, baseline_rmse double, is_best boolean"
    return lookup_table(spark, rows, schema)
