"""Loan book cleaning, default risk analysis and PII masking."""

from tallymill.plans.lending.loan_book import (
    borrower_cleaning,
    borrower_rule_audit,
    purpose_term_counts,
)
from tallymill.plans.lending.privacy import (
    masked_regression_check,
    personal_data_masking,
)
from tallymill.plans.lending.risk import (
    income_band_risk,
    loan_default_report,
    stratified_split,
)

__all__ = [
    "borrower_cleaning",
    "borrower_rule_audit",
    "income_band_risk",
    "loan_default_report",
    "masked_regression_check",
    "personal_data_masking",
    "purpose_term_counts",
    "stratified_split",
]
