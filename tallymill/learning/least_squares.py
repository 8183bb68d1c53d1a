"""Ordinary least squares by tall-and-skinny QR (Demmel, Grigori, Hoemmen and Langou, 2012).

Each task reduces its rows to a small upper-triangular R factor, and these factors can be merged by another QR. A
single pass therefore supports multiple targets and any union of folds. Unlike the normal equations, QR is numerically
stable for nearly collinear features and reliably detects rank deficiency.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from tallymill.functions.names import ColumnLike, column, columns
from tallymill.functions.numeric import weighted_sum

# Fan-in for the tree reduction of R factors. Bounds each task's input and the data collected to the driver.
_FAN_IN = 256
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. If ``is_unique`` is false, this is one of many equally good least-squares solutions."""

    intercept: float
    coefficients: list[float]
    is_unique: bool

    def prediction(self, features: Sequence[ColumnLike]) -> Column:
        """Return the predicted value for each row."""
        return weighted_sum(features, self.coefficients) + self.intercept


def reduce_rows(
    df: DataFrame, names: Sequence[str], group_col: ColumnLike | None = None
) -> dict[int, np.ndarray]:
    """Return stacked R factors for each integer value of ``group_col``.

    Each matrix gives the same least-squares solutions as the group's rows with no missing values. Column 0 is the
    intercept term, and the remaining columns correspond to ``names``.
    """
    output_cols = ["part", *(f"column_{i}" for i in range(len(names) + 1))]

    def compute_r_factors(batches):
        r_factors = {}
        for batch in batches:
            rows = np.column_stack([values.to_numpy() for values in batch.columns])
            for group_id in np.unique(rows[:, 0]):
                block = rows[rows[:, 0] == group_id, 1:]
                r_factors[group_id] = np.linalg.qr(
                    np.vstack([r_factors.get(group_id, block[:0]), block]), mode="r"
                )
        for group_id, r_factor in r_factors.items():
            yield pa.record_batch(
                [np.full(len(r_factor), group_id), *r_factor.T], names=output_cols
            )

    exprs = [
        lit(0) if group_col is None else column(group_col),
        lit(1),
        *columns(names),
    ]
    design_df = (
        df.select(*(expr.cast("double") for expr in exprs)).toDF(*output_cols).dropna()
    )
    factors_df = design_df.mapInArrow(compute_r_factors, design_df.schema)
    n_partitions = design_df.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        factors_df = factors_df.repartition(
            n_partitions, spark_partition_id()
        ).mapInArrow(compute_r_factors, design_df.schema)
    rows = np.array(factors_df.collect(), dtype=float).reshape(-1, len(output_cols))
    return {
        int(group_id): rows[rows[:, 0] == group_id, 1:]
        for group_id in np.unique(rows[:, 0])
    }


def solve(
    r_factors: Iterable[np.ndarray],
    names: Sequence[str],
    features: Sequence[str],
    target: str,
) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept, using R factors from :func:`reduce_rows`."""
    rows = np.vstack([np.zeros((1, len(names) + 1)), *r_factors])
    design = rows[:, [0, *(names.index(name) + 1 for name in features)]]
    norms = np.linalg.norm(design, axis=0)
    norms[norms == 0] = 1
    scaled_coefs, _, rank, _ = np.linalg.lstsq(
        design / norms, rows[:, names.index(target) + 1], rcond=_RANK_TOLERANCE
    )
    intercept, *coefficients = (scaled_coefs / norms).tolist()
    return LinearFit(intercept, coefficients, is_unique=bool(rank == design.shape[1]))
