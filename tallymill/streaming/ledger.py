"""A Parquet-backed state store whose write cost scales with each micro-batch's changes rather than total state size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tallymill.sources.catalog import DAY_PARTITION
from tallymill.sources.partitioned import read_if_exists
from tallymill.sources.sinks import JobOutput

RUNS_PER_COMPACTION = 8


class TieredStateStore:
    """Keyed state with tiered compaction: each batch writes a run directory, and every eight runs in a tier are merged.

    Spark's streaming state would have to either drop late rows or grow unbounded, so this state is stored in files.
    A read needs at most seven runs per tier, and a row is rewritten once per tier. The batch count determines which
    runs are active, and each run is built only from earlier ones, so a replayed batch sees exactly the same state
    as its first attempt. Runs superseded by compaction are no longer read.
    """

    def __init__(
        self,
        output: JobOutput,
        name: str,
        schema: StructType,
        aggregates: Mapping[str, Callable[[str], Column]],
        by_day: bool = False,
    ):
        """``aggregates`` maps each non-key column to its merge function. ``by_day`` partitions each run by date."""
        self._spark = output.spark
        self._path = output.path(name)
        self._schema = schema
        self._merges = aggregates
        self._key = [
            col_name for col_name in schema.names if col_name not in aggregates
        ]
        self._partitions = [DAY_PARTITION] if by_day else []

    def record(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's deltas, compact any full tiers, and read the deltas back to avoid recomputing them."""
        end, run_size = batch_id + 1, RUNS_PER_COMPACTION
        self._write(deltas, range(batch_id, end))
        while end % run_size == 0:
            step = run_size // RUNS_PER_COMPACTION
            input_runs = [
                range(start, start + step) for start in range(end - run_size, end, step)
            ]
            self._write(self._read(input_runs), range(end - run_size, end))
            run_size *= RUNS_PER_COMPACTION
        return self._read([range(batch_id, end)])

    def entries(self, n_batches: int, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the first ``n_batches`` batches, optionally limited to ``dates``. A key may appear once per run."""
        return self._read(list(active_runs(n_batches)), dates)

    def totals(self, n_batches: int, dates: Iterable[date] | None = None) -> DataFrame:
        """Aggregate :meth:`entries` to one row per key."""
        return self._merged(self.entries(n_batches, dates))

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_fn(col_name).alias(col_name)
            for col_name, agg_fn in self._merges.items()
        ]
        return (
            df.groupBy(*self._key).agg(*agg_exprs)
            if agg_exprs
            else df.select(*self._key).distinct()
        )

    def _write(self, df: DataFrame, run: range) -> None:
        sorted_df = (
            self._merged(df)
            .hint("rebalance", *self._partitions)
            .sortWithinPartitions(*self._key)
        )
        sorted_df.write.mode("overwrite").partitionBy(*self._partitions).parquet(
            f"{self._path}/{_run_dir_name(run)}"
        )

    def _read(
        self, runs: Sequence[range], dates: Iterable[date] | None = None
    ) -> DataFrame:
        pattern = _glob_alternation(map(_run_dir_name, runs)) + (
            ""
            if dates is None
            else f"/{DAY_PARTITION}={_glob_alternation(map(str, dates))}"
        )
        return read_if_exists(self._spark, self._path, self._schema, pattern)


def active_runs(n_batches: int) -> Iterator[range]:
    """Yield the minimal set of runs covering the first ``n_batches`` batches."""
    end, run_size = n_batches, 1
    while end:
        while end % (run_size * RUNS_PER_COMPACTION):
            yield range(end - run_size, end)
            end -= run_size
        run_size *= RUNS_PER_COMPACTION


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct partition dates. With at most one row per day, the result is safe to hold on the driver."""
    return [day for (day,) in df.select(DAY_PARTITION).distinct().collect()]


def _run_dir_name(run: range) -> str:
    return f"batches={run[0]}to{run[-1]}"


def _glob_alternation(names: Iterable[str]) -> str:
    return "{" + ",".join([*names, "none"]) + "}"
