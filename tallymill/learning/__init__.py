"""Supervised learning on Spark: feature preparation, model families, scoring and tuning."""
