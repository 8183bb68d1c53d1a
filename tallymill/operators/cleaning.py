"""Data cleaning: column name normalization, deduplication, lookup-based corrections and imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    coalesce,
    col,
    count,
    max_by,
    min_by,
    struct,
    when,
)

from tallymill.functions.labels import nullify
from tallymill.functions.names import ColumnLike, column, columns, snake_case
from tallymill.functions.numeric import safe_divide, round_even
from tallymill.operators.skew import skew_join


def normalize_names(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns to trimmed lower snake case. Entries in ``overrides`` take precedence."""
    names = [(overrides or {}).get(name) or snake_case(name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"columns {df.columns} would share names: {names}")
    return df.toDF(*names)


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest or highest ``order``. Null keys compare as equal.

    Uses an aggregation so that heavily duplicated keys are reduced to one row per task before the shuffle.
    """
    order_agg, row_agg = {"first": (F.min, min_by), "last": (F.max, max_by)}[keep]
    value_cols = [name for name in df.columns if name not in (*keys, order)]
    aggregates = [order_agg(column(order)).alias(order)]
    if value_cols:
        aggregates.append(
            row_agg(struct(*columns(value_cols)), column(order)).alias("_row")
        )
    deduped = df.groupBy(*columns(keys)).agg(*aggregates)
    return deduped.select(
        *(
            col("_row")[name].alias(name) if name in value_cols else column(name)
            for name in df.columns
        )
    )


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once. All rows with a duplicate key are dropped."""
    value_aggs = [
        any_value(column(name)).alias(name) for name in df.columns if name not in keys
    ]
    grouped = df.groupBy(*columns(keys)).agg(count("*").alias("_rows"), *value_aggs)
    return grouped.filter(col("_rows") == 1).select(*columns(df.columns))


def patch_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    target_col: str,
    mode: Literal["overwrite", "fill"],
    entry_order: str,
    output_col: str | None = None,
) -> DataFrame:
    """Update ``target_col`` from the lookup column of the same name, overwriting values or only filling nulls.

    The lookup is deduplicated to the latest entry per key by ``entry_order``, so the join never adds rows. If
    ``output_col`` is set, the result is written to that column instead.
    """
    original = column(target_col)
    patch = col("_patch")
    patched = {
        "overwrite": coalesce(patch, original),
        "fill": coalesce(original, patch),
    }[mode]
    latest = lookup.groupBy(*columns(join_keys)).agg(
        max_by(original, column(entry_order)).alias("_patch")
    )
    joined = skew_join(df, latest, join_keys).select(*columns(df.columns), patch)
    return joined.withColumn(output_col or target_col, patched).drop("_patch")


def impute_by_ratio(
    df: DataFrame,
    target_col: str,
    base_col: str,
    flag: str,
    by: ColumnLike | None = None,
    digits: int = 1,
) -> DataFrame:
    """Impute a null or zero ``target_col`` as ``base_col`` divided by the mean of ``base_col / target_col``.

    The mean is computed globally or per group, over rows where both columns are positive. Missing values are left
    null if the group is null or ``base_col`` is not positive. The new ``flag`` column marks the imputed rows.
    """
    mean_ratio = avg(safe_divide(base_col, target_col)).alias("_usual")
    valid_df = df.filter((column(base_col) > 0) & (column(target_col) > 0))
    if by is None:
        with_ratio = df.withColumn("_usual", valid_df.agg(mean_ratio).scalar())
    else:
        ratios = valid_df.groupBy(column(by).alias("_group")).agg(mean_ratio)
        with_ratio = skew_join(df.withColumn("_group", column(by)), ratios, ["_group"])
    observed = nullify(target_col, sentinels=[0])
    estimate = when(
        column(base_col) > 0, round_even(safe_divide(base_col, "_usual"), digits)
    )
    imputed = with_ratio.withColumns(
        {
            target_col: coalesce(observed, estimate),
            flag: observed.isNull() & estimate.isNotNull(),
        }
    )
    return imputed.select(*columns(df.columns), column(flag))
