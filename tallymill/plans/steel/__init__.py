"""Ladle treatment of steel: per-batch features from the process log, and final temperature models."""

from tallymill.plans.steel.materials import additive_histograms, additive_usage

__all__ = [
    "additive_histograms",
    "additive_usage",
]
