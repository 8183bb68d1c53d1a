"""Shared test helpers for querying source tables in DuckDB, building small test tables and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.skew import ROWS_PER_SALT_SETTING
from tallymill.sources.catalog import SCHEMAS, lookup_table

# Force small tables through the large-scale code paths: no automatic broadcast joins, salted hot keys and no
# partition coalescing. The session time zone observes daylight saving time, which must not affect results.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    ROWS_PER_SALT_SETTING: "20",
}


def get_test_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each source table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def write_table(
    data_dir: Path, name: str, rows: Iterable[Mapping[str, Any]] | pa.Table
) -> str:
    """Append a Parquet file to a source table in ``data_dir``. Columns missing from a row are written as null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def values(
    spark: SparkSession, expression: Column, schema: str, *rows: Any
) -> list[Any]:
    """Evaluate ``expression`` for each row, preserving input order. Single-column rows may be passed as scalars."""
    df = lookup_table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(expression).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, selecting only ``columns`` if given."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(table[column].to_pylist() for column in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def _sort_key(row: Sequence[Any]) -> tuple:
    """Build a sort key that compares non-float values first, so floating-point error does not reorder rows."""
    non_float_keys = [
        (type(value).__name__, 0 if value is None else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table,
    expected: Iterable[Sequence[Any]],
    tolerance: float = 1e-9,
) -> None:
    """Assert that ``actual`` has exactly the expected rows, in any order, comparing floats within ``tolerance``."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, e)
        for a, e in zip(actual_rows, expected_rows)
        if not _values_match(a, e, tolerance)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first differing: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(sql, data_dir)
    assert actual_table.column_names == expected_table.column_names
    assert [_format_data_type(field.type) for field in actual_table.schema] == [
        _format_data_type(field.type) for field in expected_table.schema
    ]
    assert_rows(actual_table, to_sorted_tuples(expected_table))


def _format_data_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def read_report(output_dir: Path, name: str) -> list[dict[str, Any]]:
    """Read the rows of a job's JSON Lines report."""
    files = sorted(output_dir.glob(f"reports/{name}/*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
