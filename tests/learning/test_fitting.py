import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tallymill.learning.features import (
    TARGET,
    FeatureSpec,
    fit_encoder,
    checkpoint_training_rows,
    prepare_dataset,
)
from tallymill.learning.least_squares import reduce_rows, solve
from tallymill.learning.metrics import mae
from tallymill.learning.models import (
    boosting_params,
    build_classifier,
    classify,
    fit,
    build_regressor,
)
from tallymill.operators.sampling import TRAIN_TEST, random_split
from tests.brute_force import least_squares
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(1500).selectExpr(
        "id", "hash(id, 1) % 100 AS a", "hash(id, 2) % 7 AS b", "string(id % 3) AS c"
    )
    df = df.selectExpr("*", "a * b + if(c = '1', 90, 0) + hash(id, 3) / 1e8 AS y")
    df = df.withColumn("split", random_split(["id"], TRAIN_TEST))
    return prepare_dataset(df, ["id"], "y", FeatureSpec(["a", "b"], ["c"]))


def test_concurrent_fits_split_cores_unless_data_needs_more_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 24)

    def count_partitions(n_cells, n_fits):
        df = checkpoint_training_rows(spark.range(500), ["id"], n_cells, n_fits)
        assert df.count() == 500
        return df.rdd.getNumPartitions()

    assert [
        count_partitions(10**7, 1),
        count_partitions(10**7, 8),
        count_partitions(16 * 10**7, 8),
    ] == [24, 3, 10]


def test_boosting_with_absolute_loss_continues_while_validation_error_decreases(
    examples,
):
    model = fit(
        build_regressor(
            "boosted", **boosting_params(0.3, lossType="absolute", maxDepth=3)
        ),
        examples.train,
    )
    validation_df = examples.train.filter("is_watched")
    errors = model.errors_by_round(validation_df)
    assert (
        5 < len(errors) < 1000
        and errors == sorted(errors, reverse=True)
        and errors[-1] < 0.7 * errors[0]
    )
    assert model.transform(validation_df).agg(mae(TARGET, "prediction")).first()[
        0
    ] == pytest.approx(errors[-1])


def test_saved_pipeline_scores_raw_rows(examples, tmp_path):
    model = fit(build_regressor("linear", regParam=0.01), examples.train)
    examples.pipeline(model).save(str(tmp_path / "model"))
    rescored = PipelineModel.load(str(tmp_path / "model")).transform(
        examples.rows.select("id", "a", "b", "c")
    )
    original = model.transform(examples.rows)
    assert to_sorted_tuples(rescored.select("id", "prediction")) == to_sorted_tuples(
        original.select("id", "prediction")
    )


def test_missing_and_unseen_values_are_encoded(table):
    schema = "a double, amount double, absent double, c string"
    train_df = table([(1.0, 1.0, None, "it's ${x}"), (3.0, 3.0, None, None)], schema)
    encoder = fit_encoder(
        train_df,
        FeatureSpec(["a", "amount", "absent"], ["c"], zero_if_missing=["amount"]),
    )
    encoded = encoder.transform(table([(None, None, 4.0, "new")], schema))
    assert encoded.first().features.toArray().tolist() == [0, -2, 4, 0, 0]


@pytest.mark.parametrize("family", ["linear", "tree"])
def test_rare_category_in_high_cardinality_feature_affects_prediction(spark, family):
    category_expr = "if(id < 3, 'hamlet', string(id % 249)) AS c"
    df = spark.range(1500).selectExpr("id", "0 AS a", category_expr, "'train' AS split")
    dataset = prepare_dataset(
        df.selectExpr("*", "if(id < 3, 90, 10) AS y"),
        ["id"],
        "y",
        FeatureSpec(["a"], ["c"]),
    )
    model = fit(
        build_regressor(
            family, **({"regParam": 1e-3} if family == "linear" else {"maxDepth": 1})
        ),
        dataset.train,
    )
    predictions = (
        model.transform(dataset.rows)
        .select(col("c") == "hamlet", F.round("prediction"))
        .distinct()
    )
    assert to_sorted_tuples(predictions) == [(False, 10), (True, 90)]


@pytest.mark.parametrize("family", ["logistic", "tree", "forest", "boosted"])
def test_classifiers_handle_single_class_and_empty_training_data(examples, family):
    single_class_df = examples.train.withColumn(TARGET, lit(0.0))
    estimator = build_classifier(family)
    if family == "boosted":
        estimator.setMaxIter(2)
    for train_df in (single_class_df, single_class_df.limit(0)):
        assert to_sorted_tuples(
            classify(fit(estimator, train_df), examples.rows)
            .select("prediction")
            .distinct()
        ) == [(0,)]


def test_least_squares_on_subset_of_groups_matches_numpy(table):
    data = np.random.default_rng(6).normal(size=(400, 3)) * [1, 1e6, 1] + [0, 1e7, 0]
    rows = [(i % 3, *row, 2 * row[0]) for i, row in enumerate(data.tolist())] + [
        (0, None, 1.0, 1.0, 1.0)
    ]
    columns = ["a", "b", "y", "twice_a"]
    reduced = reduce_rows(
        table(
            rows, "part int, a double, b double, y double, twice_a double"
        ).repartition(9),
        columns,
        "part",
    )

    solution = solve([reduced[0], reduced[2]], columns, ["a", "b"], "y")
    subset = data[np.arange(400) % 3 != 1]
    assert solution.is_unique
    assert [solution.intercept, *solution.coefficients] == pytest.approx(
        least_squares(subset[:, :2], subset[:, 2]), rel=1e-6
    )
    assert not solve(reduced.values(), columns, ["a", "twice_a"], "y").is_unique
    assert not solve([], columns, ["a"], "y").is_unique
