"""Checkpoint an iterative job's narrow intermediate tables without creating thousands of small files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.operators.skew import skew_join
from tallymill.sources.workspace import checkpoint_to_parquet


@dataclass(frozen=True)
class Scratch:
    """Limits files per checkpoint. Shuffles are sized for full texts, but hash and edge tables are much smaller."""

    max_files: int

    @classmethod
    def sized_like(cls, reference: DataFrame) -> Scratch:
        """Set the file limit to the partition count of a similarly sized stored table, with at least one per core."""
        return cls(
            max(
                reference.rdd.getNumPartitions(),
                reference.sparkSession.sparkContext.defaultParallelism,
            )
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df``, write it to Parquet in the shared directory and read it back."""
        return checkpoint_to_parquet(df.coalesce(self.max_files))

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        on: Sequence[str],
        how: str = "left",
        key_rows: str | None = None,
    ) -> DataFrame:
        """Run :func:`skew_join`, coalescing ``other`` first because the join checkpoints it to measure its size."""
        return skew_join(df, other.coalesce(self.max_files), on, how, key_rows)
