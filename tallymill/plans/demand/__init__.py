"""Hourly taxi demand per pickup zone: demand patterns and next-hour forecasts."""

__all__ = []
