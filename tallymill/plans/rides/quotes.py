"""Filter and deduplicate support tickets into rides with a valid upfront quote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, weekday

from tallymill.functions.numeric import pct_diff, tolerance_flag
from tallymill.functions.predicates import all_of
from tallymill.operators.cleaning import dedupe
from tallymill.sources.catalog import read_table

PRICE_TOLERANCE = 0.2
CONDITION_FLAGS = ("gps_confidence", "eu_indicator")

# Maps each measure estimated before a ride to its (actual, estimate) column names.
ESTIMATES = {
    "distance": ("distance", "predicted_distance"),
    "duration": ("duration", "predicted_duration"),
    "price": ("metered_price", "upfront_price"),
}


def price_miss_flag() -> Column:
    """Return 1 if the upfront price is null or differs from the metered price by more than the tolerance, else 0."""
    return tolerance_flag("upfront_price", "metered_price", PRICE_TOLERANCE)


def valid_quote_rules() -> dict[str, Column]:
    """Return the predicates a ticket must satisfy to count as a valid quote, keyed by rejection reason."""
    return {
        "not_quoted_upfront": col("prediction_price_type") == "upfront",
        "destination_changed": col("dest_change_number") == 1,
        "mismatched_ids": col("order_id_new") == col("order_try_id_new"),
    }


def build_quoted_rides(tickets: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return the first valid ticket per order, with the price miss flag and each estimate's percentage error.

    ``also`` lists extra ticket columns to keep through the deduplication shuffle.
    """
    measure_cols = [name for pair in ESTIMATES.values() for name in pair]
    valid = tickets.filter(all_of(valid_quote_rules().values()))
    valid = valid.select(
        "order_id_new",
        "ticket_id_new",
        "calc_created",
        *CONDITION_FLAGS,
        *measure_cols,
        *also,
    )
    return dedupe(valid, ["order_id_new"], order="ticket_id_new").withColumns(
        {
            "price_check": price_miss_flag(),
            "order_hour": hour("calc_created"),
            "order_weekday": weekday("calc_created"),
            **{
                f"{name}_diff": pct_diff(actual, estimate)
                for name, (actual, estimate) in ESTIMATES.items()
            },
        }
    )


def ride_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted ride's price miss flag, order hour and weekday, and percentage deviation from each estimate."""
    error_cols = (f"{name}_diff" for name in ESTIMATES)
    rides = build_quoted_rides(read_table(spark, data_dir, "rides"))
    return rides.select(
        "order_id_new",
        "ticket_id_new",
        "price_check",
        "order_hour",
        "order_weekday",
        *error_cols,
    )
