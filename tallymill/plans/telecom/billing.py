"""Monthly billing and hypothesis tests on revenue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col

from tallymill.functions.labels import map_values
from tallymill.functions.names import columns, alias_columns
from tallymill.functions.numeric import overage, total
from tallymill.operators.hypotheses import welch_ttest
from tallymill.parallel import run_concurrently
from tallymill.plans.telecom.usage import read_monthly_usage
from tallymill.sources.catalog import read_table
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint

MB_PER_GB = 1024


@dataclass(frozen=True)
class Plan:
    """A plan's monthly fee, allowances and overage rates."""

    fee: int
    minutes: int
    messages: int
    mb: int
    minute_price: int
    message_price: int
    gb_price: int


# The operator's price list.
PLANS = {
    "smart": Plan(
        fee=550,
        minutes=500,
        messages=50,
        mb=15360,
        minute_price=3,
        message_price=3,
        gb_price=200,
    ),
    "ultra": Plan(
        fee=1950,
        minutes=3000,
        messages=1000,
        mb=30720,
        minute_price=1,
        message_price=1,
        gb_price=150,
    ),
}
UNLISTED_TARIFF_PLAN = PLANS["ultra"]


class UnbilledUsageError(RuntimeError):
    """Raised when a subscriber has usage in a month but no matching bill."""


def compute_monthly_bills(usage: DataFrame) -> DataFrame:
    """Compute each subscriber's monthly bill. Data overage is rounded up to whole gigabytes."""

    def get_plan_field(name: str) -> Column:
        values_by_tariff = {
            tariff: getattr(plan, name) for tariff, plan in PLANS.items()
        }
        return map_values(
            "tariff", values_by_tariff, default=getattr(UNLISTED_TARIFF_PLAN, name)
        ).cast("long")

    charges = {
        "fee": get_plan_field("fee"),
        "call_charge": overage("minutes", get_plan_field("minutes"))
        * get_plan_field("minute_price"),
        "message_charge": overage("messages", get_plan_field("messages"))
        * get_plan_field("message_price"),
        "data_charge": ceil(overage("mb", get_plan_field("mb")) / MB_PER_GB)
        * get_plan_field("gb_price"),
    }
    bills = usage.filter(col("tariff").isNotNull()).select(
        "user_id", "month_start", "tariff", "city", *alias_columns(charges)
    )
    return bills.withColumn("total", total(columns(charges)))


def require_all_billed(
    usage: DataFrame, subscribers: DataFrame, bills: DataFrame
) -> None:
    """Raise :class:`UnbilledUsageError` if a subscriber has usage in a month but no matching bill."""
    billable_usage = usage.join(subscribers, "user_id", "left_semi")
    n_unbilled = billable_usage.join(
        bills, ["user_id", "month_start"], "left_anti"
    ).count()
    if n_unbilled:
        raise UnbilledUsageError(
            f"{n_unbilled} subscriber months with usage have no bill"
        )


def monthly_billing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bill every subscriber the plan fee plus overage charges for each month with usage.

    Usage with no matching subscriber is written to a separate table, and the written bills are reconciled
    against the usage.
    """
    output = JobOutput(spark, "monthly_billing", output_dir)
    usage = checkpoint(read_monthly_usage(spark, data_dir))
    bills, _ = run_concurrently(
        spark,
        lambda: output.table("bills", compute_monthly_bills(usage).drop("city")),
        lambda: output.table(
            "unknown_user_usage",
            usage.filter(col("tariff").isNull()).drop("tariff", "city"),
        ),
    )
    require_all_billed(usage, read_table(spark, data_dir, "subscribers"), bills)
    return bills


def plan_revenue_tests(
    spark: SparkSession, data_dir: str, capital: str = "Velmora"
) -> DataFrame:
    """Run Welch's t-tests on the mean monthly bill: smart vs. ultra, and the capital vs. all other locations."""
    in_capital = col("city").eqNullSafe(capital)
    comparisons = {
        "plan": (col("tariff") == "smart", col("tariff") == "ultra"),
        "city": (in_capital, ~in_capital),
    }
    return welch_ttest(
        compute_monthly_bills(read_monthly_usage(spark, data_dir)), "total", comparisons
    )
