"""Anomaly detection on bucketed metrics using interquartile range (IQR) bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from tallymill.functions.names import column
from tallymill.functions.predicates import is_true
from tallymill.operators.timeseries import rolling_quantile, series_window, step_change

# Prevents floating-point error from triggering an alert for a value on the band boundary.
_EDGE_TOLERANCE = 1e-9

DEFAULT_HISTORY = 5


def required_lookback(window_size: int = DEFAULT_HISTORY) -> int:
    """Return the number of preceding values that a bucket's alert depends on."""
    return window_size + window_size // 2


def iqr_anomalies(
    series: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order: str,
    window_size: int = DEFAULT_HISTORY,
    iqr_multiplier: float = 4.0,
) -> DataFrame:
    """Add a rolling IQR band to each bucket and flag values outside it.

    The raw band extends ``iqr_multiplier`` IQRs beyond the quartiles ``q25`` and ``q75`` of the preceding
    ``window_size`` values. ``low`` and ``up`` smooth it with a trailing window, so ``is_alert`` matches what a
    real-time check would report. ``chart_low`` and ``chart_up`` smooth it with a centred window. ``deviation`` is
    the relative change from the previous bucket.
    """
    x = column(value_col)
    window = series_window(keys, order)
    half_window = window_size // 2
    trailing_window = window.rowsBetween(-half_window, 0)
    centred_window = window.rowsBetween(-half_window, half_window)
    margin = (col("q75") - col("q25")) * iqr_multiplier
    raw_lower = col("q25") - margin
    raw_upper = col("q75") + margin
    rolling_stats = {
        "q25": rolling_quantile(x, window_size, 0.25, window),
        "q75": rolling_quantile(x, window_size, 0.75, window),
        "deviation": step_change(x, window),
    }
    bands = {
        "low": avg(raw_lower).over(trailing_window),
        "up": avg(raw_upper).over(trailing_window),
        "chart_low": avg(raw_lower).over(centred_window),
        "chart_up": avg(raw_upper).over(centred_window),
    }
    is_alert = is_true(
        (x < col("low") - _EDGE_TOLERANCE) | (x > col("up") + _EDGE_TOLERANCE)
    )
    return (
        series.withColumns(rolling_stats)
        .withColumns(bands)
        .withColumn("is_alert", is_alert)
    )
