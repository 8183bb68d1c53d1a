"""Validation and regulatory reporting of a payment bank's transfers."""

from tallymill.plans.payments.transfers import (
    regulatory_volume_report,
    transfer_quarantine,
)

__all__ = ["regulatory_volume_report", "transfer_quarantine"]
