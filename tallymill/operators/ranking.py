"""Top-k reports. Each task keeps only its local top rows, which avoids a full sort of any group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    struct,
    when,
)

from tallymill.functions.names import ColumnLike, column, columns
from tallymill.functions.numeric import safe_divide
from tallymill.operators.reshape import stack_rows
from tallymill.sources.workspace import checkpoint


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based rank in ``place``."""
    top_df = (
        df.orderBy(*columns(order))
        .limit(k)
        .coalesce(1)
        .sortWithinPartitions(*columns(order))
    )
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows, ranked from 1 in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*columns(keys)).orderBy(*columns(order))
    )
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_k_with_other(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    amount_col: str,
    k: int,
    other_label: str = "other",
) -> DataFrame:
    """Return each group's top ``k`` labels by total amount and one row for any others, each with its ``share``."""
    grouped = df.groupBy(
        struct(*columns(keys)).alias("group"), column(label_col).alias("item")
    )
    label_totals_df = checkpoint(grouped.agg(F.sum(column(amount_col)).alias("amount")))
    group_totals_df = label_totals_df.groupBy("group").agg(
        F.sum("amount").alias("whole"), count("*").alias("items")
    )
    top_df = top_k_per_group(
        label_totals_df, ["group"], [desc("amount"), "item"], k
    ).join(group_totals_df, "group")
    top_df = top_df.withColumn(
        "rest", col("whole") - F.sum("amount").over(Window.partitionBy("group"))
    )
    has_remainder = (col("place") == k) & (col("items") > k)
    stacked_df = stack_rows(
        top_df,
        [
            {"place": col("place"), label_col: col("item"), amount_col: col("amount")},
            {
                "place": when(has_remainder, k + 1),
                label_col: other_label,
                amount_col: col("rest"),
            },
        ],
        keep=["group", "whole"],
    )
    return stacked_df.filter(col("place").isNotNull()).select(
        "group.*",
        "place",
        column(label_col),
        column(amount_col),
        safe_divide(amount_col, "whole").alias("share"),
    )
