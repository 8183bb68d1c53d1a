"""Usage, billing and plan analysis for a mobile operator."""

from tallymill.plans.telecom.billing import monthly_billing, plan_revenue_tests
from tallymill.plans.telecom.recommendation import plan_recommendation
from tallymill.plans.telecom.usage import (
    empty_session_share,
    idle_subscribers,
    monthly_usage,
    plan_usage_dispersion,
    plan_usage_histograms,
    usage_correlations,
    usage_order_check,
    usage_with_month_totals,
)

__all__ = [
    "empty_session_share",
    "idle_subscribers",
    "monthly_billing",
    "monthly_usage",
    "plan_recommendation",
    "plan_revenue_tests",
    "plan_usage_dispersion",
    "plan_usage_histograms",
    "usage_correlations",
    "usage_order_check",
    "usage_with_month_totals",
]
