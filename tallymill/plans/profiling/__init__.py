"""Data profiling for the source tables: distributions, missing values, duplicates and uninformative columns."""

from tallymill.plans.profiling.tables import (
    category_frequencies,
    co_missing_pairs,
    column_roles,
    duplicate_report,
    exact_random_sample,
    missing_value_report,
    numeric_profile,
    text_profile,
)

__all__ = [
    "category_frequencies",
    "co_missing_pairs",
    "column_roles",
    "duplicate_report",
    "exact_random_sample",
    "missing_value_report",
    "numeric_profile",
    "text_profile",
]
