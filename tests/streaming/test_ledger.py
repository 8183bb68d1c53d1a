from datetime import date

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.sources.sinks import JobOutput
from tallymill.streaming.ledger import (
    RUNS_PER_COMPACTION,
    TieredStateStore,
    active_runs,
)
from tests.support import to_sorted_tuples


@given(st.integers(0, 10**9))
def test_active_runs_cover_each_batch_once_with_bounded_run_count(n_batches):
    runs = list(active_runs(n_batches))
    assert [run.stop for run in runs] + [0] == [n_batches] + [run.start for run in runs]
    assert len(runs) < 10 * RUNS_PER_COMPACTION


def test_compacted_runs_supersede_batches_and_replay_is_idempotent(
    spark, table, tmp_path
):
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    batch_dfs = [
        table([(days[batch_id % 2], batch_id)], "event_date date, n bigint")
        for batch_id in range(9)
    ]
    store = TieredStateStore(
        JobOutput(spark, "test", str(tmp_path)),
        "sums",
        batch_dfs[0].schema,
        {"n": F.sum},
        by_day=True,
    )
    for batch_id in [*range(8), 7, 8]:
        store.record(batch_dfs[batch_id], batch_id)
    assert to_sorted_tuples(store.entries(9)) == [
        (days[0], 8),
        (days[0], 12),
        (days[1], 16),
    ]
    assert (
        to_sorted_tuples(store.totals(9, days[:1])) == [(days[0], 20)]
        and len(store.entries(9, days[:1]).inputFiles()) == 2
    )
    assert to_sorted_tuples(store.totals(7)) == [(days[0], 12), (days[1], 9)]
    assert store.entries(0).isEmpty() and store.entries(9, []).isEmpty()
