"""Deterministic pseudo-random values that are independent of partitioning and row order.

``rand``, ``sample`` and ``randomSplit`` give different results when rows are redistributed, for example after
executor loss. These functions hash the row's key columns (``identity``) instead. ``purpose`` salts the hash so that
draws with the same seed are independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tallymill.functions.names import ColumnLike, columns

DEFAULT_SEED = 2024


def random_key(identity: Sequence[ColumnLike], seed: int, purpose: str) -> Column:
    """Hash the key columns to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{purpose}:{seed}"), *columns(identity))


def random_fraction(identity: Sequence[ColumnLike], seed: int, purpose: str) -> Column:
    """Hash the key columns to a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_key(identity, seed, purpose), 11) / float(2**53)
