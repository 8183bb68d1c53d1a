"""Correlations between review scores and sales, and hypothesis tests on user scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tallymill.functions.labels import map_values
from tallymill.operators.association import corr_matrix
from tallymill.operators.hypotheses import student_ttest
from tallymill.plans.games.catalogue import filter_current_releases, read_catalogue

# Minimum age for each ESRB rating.
MINIMUM_AGES = {"EC": 0, "E": 6, "K-A": 6, "E10+": 10, "T": 13, "M": 17, "AO": 18}


def review_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales, critic scores, user scores and age limits across each platform's current titles."""
    variables = {
        "critic_score": col("critic_score"),
        "min_age": map_values("rating", MINIMUM_AGES),
        "total_sales": col("total_sales").cast("double"),
        "user_score": col("user_score"),
    }
    by_title = filter_current_releases(read_catalogue(spark, data_dir)).groupBy(
        "platform", "title"
    )
    means = by_title.agg(*(avg(expr).alias(name) for name, expr in variables.items()))
    return corr_matrix(means, list(variables), by=["platform"]).toDF(
        "platform", "variable_a", "variable_b", "n", "r"
    )


def user_score_tests(
    spark: SparkSession,
    data_dir: str,
    platforms: tuple[str, str] = ("ZebUno", "Deskar"),
    genres: tuple[str, str] = ("Action", "Sports"),
) -> DataFrame:
    """Compare mean user scores between two platforms and between two genres using Student's t-test."""
    pairs = {"platform": platforms, "genre": genres}
    comparisons = {
        name: (col(name) == a, col(name) == b) for name, (a, b) in pairs.items()
    }
    return student_ttest(read_catalogue(spark, data_dir), "user_score", comparisons)
