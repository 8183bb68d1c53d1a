"""Parquet row group pruning by time range.

Spark reports ``timestamp_ntz`` predicates as pushed filters but does not actually push them down to Parquet, so a
daily job would decode an event log's entire history. As a workaround, the predicate is passed as a reader option,
which Parquet evaluates against each row group's min/max statistics.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallymill.functions.temporal import since_epoch

# Parquet compares raw epoch values, and a file may store timestamps in either unit.
_UNITS = (timedelta(microseconds=1), timedelta(milliseconds=1))


def _as_long(bound: int, outward: int) -> int:
    """Widen a bound near the epoch in the ``outward`` direction so Py4J passes it as a Long, not an Integer."""
    return bound if abs(bound) >= 2**31 + 1 else outward * (2**31 + 1)


def period_filter_options(
    spark: SparkSession, time_col: str, start: date, end: date | datetime
) -> dict[str, str]:
    """Build reader options to skip row groups where ``time_col`` is out of range. A row filter is still required."""
    parquet = spark._jvm.org.apache.parquet
    filter_api = parquet.filter2.predicate.FilterApi
    and_ = getattr(filter_api, "and")
    or_ = getattr(filter_api, "or")
    parquet_col = filter_api.longColumn(time_col)

    def build_predicate(unit: timedelta) -> JavaObject:
        low = _as_long(since_epoch(start) // unit, outward=-1)
        high = _as_long(since_epoch(end) // unit, outward=1)
        return and_(
            filter_api.gtEq(parquet_col, low), filter_api.ltEq(parquet_col, high)
        )

    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration(False)
    parquet.hadoop.ParquetInputFormat.setFilterPredicate(
        hadoop_conf, or_(*map(build_predicate, _UNITS))
    )
    option_key = parquet.hadoop.ParquetInputFormat.FILTER_PREDICATE
    return {option_key: hadoop_conf.get(option_key)}
