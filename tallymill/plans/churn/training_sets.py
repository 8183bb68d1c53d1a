"""Feature encoding and training set preparation for the churn models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.functions.predicates import is_true
from tallymill.functions.randomness import DEFAULT_SEED
from tallymill.learning.features import PreparedDataset, FeatureSpec, prepare_dataset
from tallymill.learning.imbalance import Rebalancer
from tallymill.operators.encoding import fit_levels, fit_scaling, one_hot, standardize
from tallymill.operators.reshape import union_all
from tallymill.operators.sampling import (
    TRAIN_VALID_TEST,
    add_class_weights,
    downsample,
    random_split,
    shuffle_rows,
    upsample,
)
from tallymill.parallel import run_concurrently
from tallymill.sources.catalog import read_table
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint

NUMERIC_FEATURES = [
    "credit_score",
    "age",
    "tenure",
    "balance",
    "num_of_products",
    "estimated_salary",
]
BINARY_FEATURES = ["has_cr_card", "is_active_member"]
CATEGORICAL_FEATURES = {
    "current_address_country": "country_flags",
    "gender": "gender_flags",
}

# The churn rate is about 20%.
CHURN_REBALANCER = Rebalancer(repeat=4, keep_share=0.25)


def read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account holders with a valid churn label."""
    return read_table(spark, data_dir, "account_holders").filter(
        col("exited").isin(0, 1)
    )


def build_churn_examples(customers: DataFrame, seed: int) -> PreparedDataset:
    """Build a randomly split dataset of customers with a non-null tenure. IDs and names are not used as features."""
    split = random_split(["row_no"], TRAIN_VALID_TEST, seed).alias("split")
    examples = customers.dropna(subset="tenure").select(
        "row_no",
        split,
        "exited",
        *NUMERIC_FEATURES,
        *BINARY_FEATURES,
        *CATEGORICAL_FEATURES,
    )
    return prepare_dataset(
        examples,
        ["row_no"],
        "exited",
        FeatureSpec(
            NUMERIC_FEATURES + BINARY_FEATURES,
            [*CATEGORICAL_FEATURES],
            unscaled=BINARY_FEATURES,
        ),
    )


def churn_feature_encoding(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2022, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Standardize and one-hot encode the features of all customers.

    Scaling statistics and category levels are fitted on customers who joined before ``train_before``, then saved.
    """
    output = JobOutput(spark, "churn_feature_encoding", output_dir)
    customers = read_table(spark, data_dir, "account_holders")
    customers = customers.withColumn(
        "is_train", is_true(col("customer_since_date") < train_before)
    )
    train = customers.filter("is_train")
    scaling, levels = run_concurrently(
        spark,
        lambda: output.table(
            "scaling", fit_scaling(train, NUMERIC_FEATURES).coalesce(1)
        ),
        lambda: output.table("levels", fit_levels(train, list(CATEGORICAL_FEATURES))),
    )
    encoded = one_hot(standardize(customers, scaling), levels, CATEGORICAL_FEATURES)
    return encoded.select(
        "row_no",
        "is_train",
        *(f"{name}_z" for name in NUMERIC_FEATURES),
        *CATEGORICAL_FEATURES.values(),
    )


def class_rebalancing(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build three shuffled training sets that correct for class imbalance: weighted, upsampled and downsampled."""
    customers = read_labelled_customers(spark, data_dir).select("row_no", "exited")
    has_churned = col("exited") == 1
    training_sets = {
        "weights": add_class_weights(customers, "exited"),
        "upsample": upsample(customers, has_churned, CHURN_REBALANCER.repeat),
        "downsample": downsample(
            customers, has_churned, CHURN_REBALANCER.keep_share, ["row_no"], seed
        ),
    }
    combined = union_all(
        df.withColumn("method", lit(method)) for method, df in training_sets.items()
    )
    combined = checkpoint(combined.fillna(1, subset=["copy_no", "weight"]))
    shuffled = shuffle_rows(
        combined, ["method", "row_no", "copy_no"], keys=["method"], seed=seed
    )
    return shuffled.select("method", "place", "row_no", "copy_no", "exited", "weight")
