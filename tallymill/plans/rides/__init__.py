"""Accuracy of a ride-hailing service's quotes and predictions compared with actual outcomes."""

from tallymill.plans.rides.accuracy import (
    complaint_confusion_report,
    complaint_roc_curve,
    ride_estimate_errors,
    ride_mismatch_crosstab,
    ride_miss_correlations,
    ride_price_accuracy,
)
from tallymill.plans.rides.distributions import (
    approx_ride_quantiles,
    long_rides,
    ride_box_stats,
)
from tallymill.plans.rides.miss_model import ride_miss_model
from tallymill.plans.rides.quotes import ride_features

__all__ = [
    "approx_ride_quantiles",
    "complaint_confusion_report",
    "complaint_roc_curve",
    "long_rides",
    "ride_box_stats",
    "ride_estimate_errors",
    "ride_features",
    "ride_mismatch_crosstab",
    "ride_miss_correlations",
    "ride_miss_model",
    "ride_price_accuracy",
]
