"""Small regression models fitted to each resampled time series independently and in parallel.

Spark aggregates the events and shuffles by series; NumPy fits each series, whose length is bounded by its date
range. The UDFs are self-contained, so this package does not need to be installed on executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.names import column, columns

# The asymptotic 5% critical value of the Dickey-Fuller statistic for a regression with a constant.
CRITICAL_VALUE_5_PERCENT = -2.86


def adf_test(
    series_df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order_col: str,
    min_length: int = 48,
    critical_value: float = CRITICAL_VALUE_5_PERCENT,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each gap-free series.

    Returns ``length``, ``lags``, ``statistic`` and ``stationary``. The number of lags minimises AIC up to Schwert's
    limit. Results are null if a series is shorter than ``min_length`` or a regression is singular or fits perfectly.
    """

    def compute_r_factor(levels, lags):
        """Return R from the QR decomposition of [1, lagged level, lagged diffs, diff], or None if rank-deficient."""
        diffs = np.diff(levels)
        n_obs = len(diffs) - lags
        if n_obs < lags + 3:
            return None
        lagged_diffs = [diffs[lags - k : lags - k + n_obs] for k in range(1, lags + 1)]
        design = np.column_stack(
            [
                np.ones(n_obs),
                levels[lags:-1] - levels[lags],
                *lagged_diffs,
                diffs[lags:],
            ]
        )
        r = np.linalg.qr(design, mode="r")
        return (
            r
            if np.all(np.abs(np.diag(r)) > 1e-9 * np.linalg.norm(design, axis=0))
            else None
        )

    def compute_adf(levels):
        max_lags = math.ceil(12 * (len(levels) / 100) ** 0.25)
        max_lag_r = (
            compute_r_factor(levels, max_lags) if len(levels) >= min_length else None
        )
        if max_lag_r is None:
            return None, None
        # The candidate models are nested, so the last column of R gives all their residual sums of squares.
        n_obs = len(levels) - 1 - max_lags
        rss = np.cumsum(max_lag_r[::-1, -1] ** 2)[::-1][2:]
        lags = int(np.argmin(n_obs * np.log(rss / n_obs) + 2 * np.arange(max_lags + 1)))
        r = compute_r_factor(levels, lags)
        if r is None:
            return None, None
        level_row = np.linalg.inv(r[:-1, :-1])[1]
        residual_std = abs(r[-1, -1]) / math.sqrt(len(levels) - 1 - lags - (lags + 2))
        return lags, float(
            level_row @ r[:-1, -1] / (residual_std * np.linalg.norm(level_row))
        )

    def run_adf_on_group(table):
        lags, statistic = compute_adf(table.sort_by("_order")["_value"].to_numpy())
        return (
            table.select(list(keys))
            .slice(0, 1)
            .append_column("length", pa.array([table.num_rows], pa.int64()))
            .append_column("lags", pa.array([lags], pa.int32()))
            .append_column("statistic", pa.array([statistic], pa.float64()))
        )

    values_df = series_df.select(
        *columns(keys),
        column(order_col).alias("_order"),
        column(value_col).cast("double").alias("_value"),
    )
    schema = series_df.select(*columns(keys)).schema
    schema = (
        schema.add("length", "long").add("lags", "integer").add("statistic", "double")
    )
    results_df = values_df.groupBy(*columns(keys)).applyInArrow(
        run_adf_on_group, schema
    )
    return results_df.withColumn("stationary", col("statistic") <= critical_value)


def expanding_window_forecast(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    keys: Sequence[str],
    order_col: str,
    l2_penalty: float = 30.0,
) -> DataFrame:
    """Predict every ``fold`` above 0 of each series using a ridge regression fitted on its earlier folds.

    Returns one row per predicted example with ``n_train``, the training mean as ``baseline``, and ``prediction``.
    Features are standardised on the training rows, so ``l2_penalty`` acts like that many extra rows with no signal.
    """
    passthrough_cols = [*keys, order_col, "fold", label_col]

    def forecast_group(table):
        table = table.sort_by(order_col)
        x = np.column_stack([table[name].to_numpy() for name in feature_cols]).astype(
            float
        )
        y = table[label_col].to_numpy().astype(float)
        folds = table["fold"].to_numpy()
        n_train = np.zeros(len(y), np.int64)
        baseline = np.zeros(len(y))
        prediction = np.zeros(len(y))
        for fold in np.unique(folds[folds > 0]):
            is_train, is_test = folds < fold, folds == fold
            train_std = x[is_train].std(axis=0)
            z = (x - x[is_train].mean(axis=0)) / np.where(
                train_std > 0, train_std, np.inf
            )
            gram = z[is_train].T @ z[is_train] + l2_penalty * np.eye(len(feature_cols))
            n_train[is_test], baseline[is_test] = is_train.sum(), y[is_train].mean()
            prediction[is_test] = baseline[is_test] + z[is_test] @ np.linalg.solve(
                gram, z[is_train].T @ y[is_train]
            )
        return (
            table.select(passthrough_cols)
            .append_column("n_train", pa.array(n_train))
            .append_column("baseline", pa.array(baseline))
            .append_column("prediction", pa.array(prediction))
            .filter(pa.array(folds > 0))
        )

    schema = df.select(*columns(passthrough_cols)).schema
    schema = (
        schema.add("n_train", "long")
        .add("baseline", "double")
        .add("prediction", "double")
    )
    return (
        df.select(*columns([*passthrough_cols, *feature_cols]))
        .groupBy(*columns(keys))
        .applyInArrow(forecast_group, schema)
    )
