"""PII masking so that the loan book can be shared for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tallymill.functions.names import columns
from tallymill.learning.least_squares import reduce_rows, solve
from tallymill.learning.metrics import r2, rmse
from tallymill.learning.models import coefficient_table
from tallymill.operators.masking import Matrix, mask_features, unmask_features
from tallymill.operators.reshape import build_summary_rows, union_all
from tallymill.sources.catalog import read_table
from tallymill.sources.sinks import JobOutput

PII_COLUMNS = ["is_male", "dob_years", "total_income", "children"]
MASKED_COLUMNS = ["masked_1", "masked_2", "masked_3", "masked_4"]

# This example key is public. Use a separate, secret key when sharing real data.
EXAMPLE_MASKING_MATRIX = (
    (0.9, 0.2, 0.4, 0.1),
    (0.3, 0.8, 0.1, 0.5),
    (0.2, 0.6, 0.7, 0.3),
    (0.5, 0.1, 0.3, 0.9),
)
RESTORE_TOLERANCE = 1e-6


def masked_clients(borrowers: DataFrame, key: Matrix) -> DataFrame:
    """Return raw and masked PII features for clients with no missing PII values."""
    clients = borrowers.withColumn(
        "is_male", (col("gender") == "M").cast("int")
    ).dropna(subset=PII_COLUMNS)
    return clients.select("row_no", *PII_COLUMNS, "debt").withColumns(
        dict(zip(MASKED_COLUMNS, mask_features(PII_COLUMNS, key)))
    )


def personal_data_masking(
    spark: SparkSession,
    data_dir: str,
    key: Matrix = EXAMPLE_MASKING_MATRIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the masked client table and report whether unmasking it with ``key`` restores the original values."""
    output = JobOutput(spark, "personal_data_masking", output_dir)
    clients = masked_clients(read_table(spark, data_dir, "borrowers"), key)
    masked = output.table(
        "masked_clients", clients.select("row_no", *MASKED_COLUMNS, "debt")
    )

    originals = [feature.cast("double") for feature in columns(PII_COLUMNS)]
    error = greatest(
        *(
            F.abs(unmasked - original)
            for unmasked, original in zip(
                unmask_features(MASKED_COLUMNS, key), originals
            )
        )
    )
    is_restored = error <= (greatest(*map(F.abs, originals)) + 1) * RESTORE_TOLERANCE
    joined = masked.join(clients.select("row_no", *PII_COLUMNS), "row_no")
    output.report(
        "restoration",
        joined.agg(
            F.max(error).alias("largest_error"), count_if(~is_restored).alias("lost")
        ),
    )
    return clients.select(*masked.columns, is_restored.alias("restored"))


def masked_regression_check(
    spark: SparkSession,
    data_dir: str,
    key: Matrix = EXAMPLE_MASKING_MATRIX,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit least squares models of ``debt`` on raw and masked features to show that masking preserves model quality."""
    output = JobOutput(spark, "masked_regression_check", output_dir)
    clients = masked_clients(read_table(spark, data_dir, "borrowers"), key)
    variants = {"raw": PII_COLUMNS, "masked": MASKED_COLUMNS}
    column_names = [*PII_COLUMNS, *MASKED_COLUMNS, "debt"]
    reduced = reduce_rows(clients, column_names).values()
    models = {
        variant: solve(reduced, column_names, features, "debt")
        for variant, features in variants.items()
    }

    def build_coefficient_table(variant: str) -> DataFrame:
        terms = coefficient_table(
            spark,
            variants[variant],
            models[variant].coefficients,
            models[variant].intercept,
        )
        return terms.withColumn("variant", lit(variant))

    output.table("coefficients", union_all(map(build_coefficient_table, variants)))
    predictions = clients.withColumns(
        {
            variant: model.prediction(variants[variant])
            for variant, model in models.items()
        }
    )
    metrics = [
        {"variant": v, "n": count("*"), "rmse": rmse("debt", v), "r2": r2("debt", v)}
        for v in variants
    ]
    return build_summary_rows(predictions, metrics)
