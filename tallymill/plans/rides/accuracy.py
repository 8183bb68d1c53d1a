"""Error analysis of upfront prices and ride estimates, and how well price misses predict complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, greatest, lit, rint

from tallymill.functions.names import alias_columns
from tallymill.functions.numeric import cut, safe_divide
from tallymill.learning.metrics import confusion_report, regression_metrics, roc_curve
from tallymill.operators.association import corr_matrix
from tallymill.operators.cleaning import dedupe
from tallymill.operators.reshape import melt, stack_rows
from tallymill.operators.summaries import (
    crosstab_share,
    aggregate_by_dimensions,
    filter_funnel,
)
from tallymill.parallel import run_concurrently
from tallymill.plans.rides.quotes import (
    CONDITION_FLAGS,
    ESTIMATES,
    valid_quote_rules,
    price_miss_flag,
    build_quoted_rides,
)
from tallymill.sources.catalog import read_table
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint

DISTANCE_BIN_METRES = 5000
DURATION_BIN_SECONDS = 500
ERROR_BIN_PERCENT = 50
LARGE_ERROR_PERCENT = 200


def _build_ticket_funnel(tickets: DataFrame) -> DataFrame:
    rules = valid_quote_rules()
    by_rule_result = tickets.groupBy(*alias_columns(rules))
    counts = by_rule_result.agg(
        count("*").alias("n"), count_distinct("order_id_new").alias("orders")
    )
    dedupe_counts = [
        {"first": True, "n": col("orders")},
        {"first": False, "n": col("n") - col("orders")},
    ]
    stages = {reason: col(reason) for reason in rules} | {
        "repeated_order": col("first")
    }
    return filter_funnel(
        stack_rows(counts, dedupe_counts, keep=list(rules)), stages, weight="n"
    )


def ride_price_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the price miss rate overall and by time, GPS quality, region and predicted distance and duration.

    Also reports dropped ticket counts by reason, and writes the rides that far exceeded either prediction.
    """
    output = JobOutput(spark, "ride_price_accuracy", output_dir)
    tickets = read_table(spark, data_dir, "rides")
    rides, _ = run_concurrently(
        spark,
        lambda: checkpoint(build_quoted_rides(tickets)),
        lambda: output.report("dropped_tickets", _build_ticket_funnel(tickets)),
    )
    output.table(
        "far_off_rides",
        rides.filter(greatest("distance_diff", "duration_diff") > LARGE_ERROR_PERCENT),
    )
    dimensions = {
        "all": lit(0),
        "weekday": "order_weekday",
        "hour": "order_hour",
        **{flag: flag for flag in CONDITION_FLAGS},
        "predicted_distance": cut("predicted_distance", DISTANCE_BIN_METRES),
        "predicted_duration": cut("predicted_duration", DURATION_BIN_SECONDS),
    }
    measures = {
        "n_rides": count("*"),
        "misses": F.sum("price_check"),
        "miss_rate": avg("price_check"),
    }
    return aggregate_by_dimensions(rides, dimensions, measures, value="bucket").filter(
        col("bucket").isNotNull()
    )


def ride_mismatch_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the GPS confidence and EU flags against binned distance and duration errors.

    Bins start one percentage point below the minimum error. Errors are in whole basis points, so bin edges are exact.
    """
    errors_bps = {
        name: rint(col(name) * 100) for name in ("distance_diff", "duration_diff")
    }
    rides = build_quoted_rides(read_table(spark, data_dir, "rides"))
    rides = checkpoint(rides.select(*CONDITION_FLAGS, *alias_columns(errors_bps)))
    min_errors = rides.agg(*(F.min(name).alias(name) for name in errors_bps)).first()
    bins = {
        name: cut(name, ERROR_BIN_PERCENT * 100, start=lit(min_errors[name]) - 100)
        for name in errors_bps
    }
    binned = melt(rides, bins, "measure", "bin", keep=CONDITION_FLAGS).dropna(
        subset="bin"
    )
    flags = melt(binned, CONDITION_FLAGS, "flag", "flag_value", keep=["measure", "bin"])
    return crosstab_share(
        flags, ["measure", "flag", "bin"], "flag_value", levels=[0, 1]
    )


def ride_miss_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between condition flags, predicted distance and duration, fraud score and price misses."""
    features = [
        *CONDITION_FLAGS,
        "predicted_distance",
        "predicted_duration",
        "fraud_score",
    ]
    rides = build_quoted_rides(
        read_table(spark, data_dir, "rides"), also=["fraud_score"]
    )
    return corr_matrix(rides, [*features, "price_check"])


def ride_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for price, distance and duration estimates per pickup zone, deduplicated by order."""
    measure_cols = [name for pair in ESTIMATES.values() for name in pair]
    tickets = read_table(spark, data_dir, "rides").select(
        "order_id_new", "ticket_id_new", "pickup_zone", *measure_cols
    )
    pairs = [
        {"target": name, "y": col(y), "p": col(p)} for name, (y, p) in ESTIMATES.items()
    ]
    orders = dedupe(tickets, ["order_id_new"], order="ticket_id_new")
    return regression_metrics(
        stack_rows(orders, pairs, keep=["pickup_zone"]),
        "y",
        "p",
        by=["pickup_zone", "target"],
    )


def complaint_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the price miss flag as a predictor of overpayment complaints."""
    return confusion_report(
        read_table(spark, data_dir, "rides"), "overpaid_ride_ticket", price_miss_flag()
    )


def complaint_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for overpayment complaints, using the metered-to-upfront price ratio as the score."""
    quoted = read_table(spark, data_dir, "rides").filter(col("upfront_price") > 0)
    return roc_curve(
        quoted, "overpaid_ride_ticket", safe_divide("metered_price", "upfront_price")
    )
