from datetime import date, datetime, time, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import to_date

from tallymill.functions.temporal import DAY
from tallymill.sources.catalog import SCHEMAS, read_period, read_query, read_table
from tallymill.sources.partitioned import PartitionedTable
from tallymill.sources.row_groups import period_filter_options
from tallymill.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    checkpoint_to_parquet,
    get_checkpoint_dir,
)
from tests.support import (
    assert_rows,
    get_physical_plan,
    get_test_data_dir,
    to_sorted_tuples,
)


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_parquet_files(spark, name):
    path = f"{get_test_data_dir('sf0.001')}/{name}.parquet"
    assert (
        read_table(spark, get_test_data_dir("sf0.001"), name).dtypes
        == spark.read.parquet(path).dtypes
    )


def test_read_query_resolves_source_tables_and_binds_parameters(spark):
    actual = read_query(
        spark,
        get_test_data_dir("sf0.001"),
        "SELECT count(*) + :more FROM {labels}",
        {"more": 1},
    ).first()[0]
    assert (
        actual
        == pq.read_metadata(f"{get_test_data_dir('sf0.001')}/labels.parquet").num_rows
        + 1
    )


def test_read_period_prunes_date_partitions(spark, tmp_path):
    events_df = read_table(spark, get_test_data_dir("sf0.001"), "feed_actions").filter(
        "event_time >= '2024-04-28'"
    )
    table_dir = tmp_path / "feed_actions.parquet"
    events_df.withColumn("event_date", to_date("event_time")).write.partitionBy(
        "event_date"
    ).parquet(str(table_dir))
    # Add a corrupt file that fails the read unless its partition is pruned.
    (table_dir / "event_date=2024-04-29" / "broken.parquet").write_text("not Parquet")

    period = date(2024, 4, 30), datetime(2024, 5, 1, 9)
    expected = to_sorted_tuples(
        read_period(spark, get_test_data_dir("sf0.001"), "feed_actions", *period)
    )
    assert expected
    assert_rows(read_period(spark, str(tmp_path), "feed_actions", *period), expected)


def write_three_row_groups(data_dir, day, unit):
    """Write event row groups well before, around and well after the start of ``day``, and return the timestamps."""
    midnight = datetime.combine(day, time())
    timestamps = [
        midnight + timedelta(days=days, hours=hours)
        for days in (-40, 0, 40)
        for hours in (-1, 0, 5)
    ]
    events = pa.table({"event_time": pa.array(timestamps, pa.timestamp(unit))})
    pq.write_table(events, data_dir / "feed_actions.parquet", row_group_size=3)
    return timestamps


@pytest.mark.parametrize("unit", ["us", "ms"])
def test_row_groups_outside_period_are_skipped(spark, tmp_path, unit):
    day = date(2024, 4, 30)
    timestamps = write_three_row_groups(tmp_path, day, unit)
    options = period_filter_options(spark, "event_time", day, day + DAY)
    assert_rows(
        spark.read.options(**options).parquet(str(tmp_path)), zip(timestamps[3:6])
    )


@pytest.mark.parametrize("unit", ["us", "ms"])
@pytest.mark.parametrize("day", [date(2024, 4, 30), date(1970, 1, 1)])
def test_row_group_skipping_preserves_all_rows_in_period(spark, tmp_path, unit, day):
    timestamps = write_three_row_groups(tmp_path, day, unit)
    period_df = read_period(spark, str(tmp_path), "feed_actions", day, day + DAY)
    assert_rows(period_df.select("event_time"), zip(timestamps[4:6]))


def test_replace_overwrites_only_partitions_in_input(spark, table, tmp_path):
    initial_df = table([(1, "a"), (2, "b"), (2, "c")], "day int, x string")
    updates_df = table([(2, "new")], "day int, x string")
    daily_table = PartitionedTable(
        spark, str(tmp_path / "days"), initial_df.schema, ["day"]
    )
    assert (
        daily_table.read().dtypes == initial_df.dtypes and daily_table.read().isEmpty()
    )
    for df in (initial_df, updates_df, updates_df):
        daily_table.replace(df)
    assert_rows(daily_table.read(), [(1, "a"), (2, "new")])
    assert_rows(daily_table.read([2, 3]), [(2, "new")])
    assert daily_table.read([]).isEmpty()


def test_refresh_clears_requested_partitions_missing_from_input(spark, table, tmp_path):
    df = table([(1, "a"), (2, "b"), (3, "c")], "day int, x string")
    daily_table = PartitionedTable(spark, str(tmp_path), df.schema, ["day"])
    daily_table.replace(df)
    daily_table.refresh([2, 3, 4], table([(3, "new")], "day int, x string"))
    assert_rows(daily_table.read(), [(1, "a"), (3, "new")])


def test_checkpoints_are_written_to_shared_directory(spark):
    assert "Range" not in get_physical_plan(checkpoint(spark.range(3)))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in file
        for file in checkpoint_to_parquet(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={CHECKPOINT_DIR_KEY: "hdfs:///x/"}
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
