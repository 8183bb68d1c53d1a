"""Data quality checks: duplicates, rule violations, missing values and uninformative columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from tallymill.functions.labels import case_label
from tallymill.functions.names import ColumnLike, column, columns
from tallymill.functions.numeric import zero_if_null, safe_divide
from tallymill.functions.predicates import any_of, is_true
from tallymill.operators.reshape import (
    fill_missing_combinations,
    stack_rows,
    build_summary_rows,
)
from tallymill.operators.skew import skew_join


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their counts in ``n_rows``."""
    return (
        df.groupBy(*columns(keys))
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )


def flag_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    duplicates_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, true where a non-null key is duplicated. Pass ``duplicates_df`` to reuse known duplicates."""
    duplicates_df = (
        find_duplicate_keys(df, keys) if duplicates_df is None else duplicates_df
    ).withColumnRenamed("n_rows", "_copies")
    joined_df = skew_join(df, duplicates_df, keys, key_rows="_copies")
    return joined_df.select(
        *columns(df.columns), col("_copies").isNotNull().alias(flag_col)
    )


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of total, distinct and duplicate counts by ``keys``."""
    group_size = col("_size")
    key_counts_df = df.groupBy(*columns(keys)).agg(count("*").alias("_size"))
    return key_counts_df.agg(
        zero_if_null(F.sum(group_size)).alias("n_rows"),
        count("*").alias("n_distinct"),
        count_if(group_size > 1).alias("repeated_groups"),
        zero_if_null(F.sum(when(group_size > 1, group_size))).alias("rows_in_repeats"),
        zero_if_null(F.sum(group_size - 1)).alias("surplus_rows"),
    )


def flag_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add one violation flag per rule, true where the rule's condition is false or null."""
    return df.withColumns(
        {flag_col: ~is_true(condition) for flag_col, condition in rules.items()}
    )


def summarize_rule_violations(
    df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Return the violation count, violation rate and retained row count per ``rule`` and for ``any`` rule."""
    rules = {**violations, "any": any_of(violations.values())}
    rows = [
        {"rule": rule, "violations": count_if(is_violated), "n_rows": count("*")}
        for rule, is_violated in rules.items()
    ]
    return build_summary_rows(df, rows).withColumns(
        {
            "share": safe_divide("violations", "n_rows"),
            "retained": col("n_rows") - col("violations"),
        }
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls`` and ``null_share`` per column in one pass, without shuffling input rows."""
    rows = [
        {
            "column_name": name,
            "n_rows": count("*"),
            "n_nulls": count_if(column(name).isNull()),
        }
        for name in df.columns
    ]
    return build_summary_rows(df, rows).withColumn(
        "null_share", safe_divide("n_nulls", "n_rows")
    )


def null_cooccurrence(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """For each ordered pair of columns, measure how often the second is null when the first is null."""
    is_null = {name: column(name).isNull() for name in col_names}
    pairs = [
        {
            "column_a": a,
            "column_b": b,
            "missing_a": count_if(is_null[a]),
            "missing_both": count_if(is_null[a] & is_null[b]),
        }
        for a, b in permutations(col_names, 2)
    ]
    counts_df = build_summary_rows(df, pairs)
    implies_null = (col("missing_a") > 0) & (col("missing_a") == col("missing_both"))
    return counts_df.withColumns(
        {"share": safe_divide("missing_both", "missing_a"), "implies": implies_null}
    )


def column_roles(df: DataFrame, min_non_null_percent: int = 10) -> DataFrame:
    """Return each column's null count, exact distinct count and a ``role`` that identifies uninformative columns.

    The data is unpivoted into one value column per data type, so values are compared without casting to string.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    typed_nulls = {
        f"slot_{i}": lit(None).cast(data_type) for i, data_type in enumerate(data_types)
    }
    rows = [
        {"number": i, "is_null": column(field.name).isNull(), **typed_nulls}
        | {f"slot_{data_types.index(field.dataType)}": column(field.name)}
        for i, field in enumerate(df.schema)
    ]
    value_counts_df = (
        stack_rows(df, rows).groupBy("number", "is_null", *typed_nulls).count()
    )
    stats_df = value_counts_df.groupBy(
        lit(df.columns)[col("number")].alias("column_name")
    ).agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(col("is_null"), col("count"))).alias("n_nulls"),
        count_if(~col("is_null")).alias("n_distinct"),
    )
    n_distinct, n_rows, n_nulls = columns(["n_distinct", "n_rows", "n_nulls"])
    role_cases = [
        (n_distinct == 0, "empty"),
        (n_distinct == 1, "constant"),
        ((n_rows - n_nulls) * 100 < n_rows * min_non_null_percent, "sparse"),
        (n_distinct == 2, "binary"),
    ]
    role = case_label(role_cases, "regular").alias("role")
    profile_df = fill_missing_combinations(
        stats_df, {"column_name": df.columns}, zeros=["n_rows", "n_nulls", "n_distinct"]
    )
    return profile_df.select(
        "column_name",
        n_rows,
        n_nulls,
        safe_divide(n_nulls, n_rows).alias("null_share"),
        n_distinct,
        role,
    )


def reconcile(
    df: DataFrame, stored: ColumnLike, recomputed: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compare stored and recomputed values per group: total and compared rows, mean and max absolute difference."""
    abs_diff = F.abs(recomputed - column(stored))
    return df.groupBy(*columns(by)).agg(
        count("*").alias("n_rows"),
        count(abs_diff).alias("n_compared"),
        avg(abs_diff).alias("mean_gap"),
        F.max(abs_diff).alias("max_gap"),
    )


def align_columns(
    df: DataFrame, available_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Drop columns that are unavailable at scoring time, and return the result with the dropped column names."""
    dropped_cols = [name for name in df.columns if name not in available_cols]
    return df.drop(*dropped_cols), dropped_cols
