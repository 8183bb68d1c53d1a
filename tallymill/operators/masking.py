"""Numeric feature masking with an invertible matrix, which preserves the accuracy of linear models.

This is obfuscation, not encryption: a few known rows are enough to recover the key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column

from tallymill.functions.names import ColumnLike
from tallymill.functions.numeric import weighted_sum

Matrix = Sequence[Sequence[float]]

# Unmasking loses about log10(condition number) of a double's 16 significant digits.
MAX_CONDITION_NUMBER = 1e8


def _validate_key(key: Matrix, size: int) -> np.ndarray:
    matrix = np.array(key, dtype=float)
    if matrix.shape != (size, size):
        raise ValueError(
            f"{size} features need a {size} by {size} key matrix, not one of shape {matrix.shape}"
        )
    if (
        not np.isfinite(matrix).all()
        or not np.linalg.cond(matrix) < MAX_CONDITION_NUMBER
    ):
        raise ValueError(
            "the key matrix is not invertible, so masked features could not be restored"
        )
    return matrix


def mask_features(features: Sequence[ColumnLike], key: Matrix) -> list[Column]:
    """Multiply the feature row vector by the key matrix."""
    return [
        weighted_sum(features, weights)
        for weights in _validate_key(key, len(features)).T.tolist()
    ]


def unmask_features(masked: Sequence[ColumnLike], key: Matrix) -> list[Column]:
    """Restore the features by multiplying the masked row vector by the inverse of the key matrix."""
    return [
        weighted_sum(masked, weights)
        for weights in np.linalg.inv(_validate_key(key, len(masked))).T.tolist()
    ]
