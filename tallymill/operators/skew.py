"""Data skew handling: keep tasks balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallymill.functions.names import column, columns, alias_columns, unique_column_name
from tallymill.sources.workspace import checkpoint, checkpoint_to_parquet

ROWS_PER_SALT_SETTING = "spark.tallymill.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 100_000

# Caps the broadcast list of hot keys (16 bytes each). Any key beyond the cap holds under 1/10,000 of the rows
# and is joined without salting.
MAX_HOT_KEYS = 10_000

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def skew_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_rows: str | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a table with one or a few rows per key, without sending a hot key to a single task.

    A small ``other`` is broadcast. Spark estimates an aggregate to be about as large as its input, so if ``other``
    looks too large it is first materialised to get its actual size. If it is still too large, hot keys are salted:
    their rows in ``df`` are spread over several salts and the matching rows of ``other`` are replicated to each.

    Hot keys are found by counting ``df``, or ``key_source`` if a cheaper table has the same keys. To skip the
    count, set ``key_rows`` to a column of ``other`` that holds the approximate row count per key.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_ROW_PRESERVING_JOINS}, not {how!r}")
    if not can_broadcast(other):
        other = checkpoint_to_parquet(other)
    if can_broadcast(other):
        return df.join(broadcast(other), list(on), how)

    # Equal numbers of different types hash differently, so cast both sides' join keys to the types in ``df``.
    key_hash = xxhash64(
        *(column(name).try_cast(df.schema.toNullable()[name].dataType) for name in on)
    )
    if key_rows:
        hot_keys_df = _find_hot_keys(other, key_hash, F.sum(column(key_rows)))
    else:
        hot_keys_df = _find_hot_keys(
            df if key_source is None else key_source, key_hash, count("*")
        )
    hash_col, n_salts_col, salt_col = (
        unique_column_name(name, df, other) for name in ("_hot", "_salts", "_salt")
    )
    n_salts = coalesce(n_salts_col, lit(1))

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys_df.toDF(hash_col, n_salts_col)),
            key_hash == col(hash_col),
            "left",
        )
        return joined_df.select(*columns(side_df.columns), salt_expr.alias(salt_col))

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_df = add_salt(df, pmod(spark_partition_id(), n_salts))
    replicated_df = add_salt(other, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def _find_hot_keys(df: DataFrame, key_hash: Column, n_rows: Column) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one salt."""
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    salt_counts_df = df.groupBy(key_hash.alias("_hot")).agg(
        ceil(n_rows / rows_per_salt).cast("int").alias("_salts")
    )
    return checkpoint(
        salt_counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_hot")
        .limit(MAX_HOT_KEYS)
    )


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Join each group's aggregates back to its rows. Unlike with a window, no group has to fit in one task.

    ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    group_key = struct(*columns(keys)).alias("_group")
    agg_df = df.groupBy(*columns(keys)).agg(
        count("*").alias("_rows"), *alias_columns(aggregates)
    )
    agg_df = agg_df.select(group_key, "_rows", *columns(aggregates))
    return skew_join(
        df.select("*", group_key), agg_df, ["_group"], key_rows="_rows"
    ).drop("_group", "_rows")


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few splits by a unique key before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, column(key))
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )
