"""Bank customer churn prediction: feature encoding, class rebalancing and classifiers."""

from tallymill.plans.churn.models import (
    churn_logistic_fit,
    churn_model,
    churn_rebalancing_comparison,
    churn_roc_curve,
    churn_scoring,
)
from tallymill.plans.churn.training_sets import (
    churn_feature_encoding,
    class_rebalancing,
)

__all__ = [
    "churn_feature_encoding",
    "churn_logistic_fit",
    "churn_model",
    "churn_rebalancing_comparison",
    "churn_roc_curve",
    "churn_scoring",
    "class_rebalancing",
]
