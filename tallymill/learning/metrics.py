"""Model evaluation metrics as aggregate expressions that can be computed per group in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    var_pop,
    when,
)

from tallymill.functions.names import ColumnLike, column, columns, alias_columns
from tallymill.functions.numeric import zero_if_null, safe_divide
from tallymill.functions.statistics import has_variance
from tallymill.operators.ordering import running_totals
from tallymill.operators.reshape import stack_rows


def mae(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(column(actual) - column(predicted)))


def mse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the mean squared error."""
    error = (column(actual) - column(predicted)).cast("double")
    return avg(error * error)


def rmse(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(actual, predicted))


def r2(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the coefficient of determination (R-squared), or null if the actual values are constant."""
    return when(
        has_variance(actual),
        1 - safe_divide(mse(actual, predicted), var_pop(column(actual))),
    )


def smape(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the symmetric mean absolute percentage error, treating 0/0 as 0."""
    actual = column(actual)
    predicted = column(predicted)
    scale = (F.abs(actual) + F.abs(predicted)) / 2
    return (
        avg(
            when(scale == 0, 0.0).otherwise(
                safe_divide(F.abs(actual - predicted), scale)
            )
        )
        * 100
    )


def accuracy(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the fraction of correct predictions."""
    return avg((column(actual) == column(predicted)).cast("int"))


def confusion_counts(actual: ColumnLike, predicted: ColumnLike) -> dict[str, Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` count aggregates, with 1 as the positive class."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return {
        name: count_if((column(actual) == y) & (column(predicted) == p))
        for name, (y, p) in cells.items()
    }


def f1(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return the F1 score for class 1, or 0 if it is undefined."""
    counts = confusion_counts(actual, predicted)
    return zero_if_null(
        safe_divide(counts["tp"] * 2, counts["tp"] * 2 + counts["fp"] + counts["fn"])
    )


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mae``, ``mse``, ``rmse``, ``r2`` and ``smape`` over each group's ``n`` non-null value pairs."""
    metric_cols = (
        metric(actual, predicted).alias(metric.__name__)
        for metric in (mae, mse, rmse, r2, smape)
    )
    valid_df = df.filter(column(actual).isNotNull() & column(predicted).isNotNull())
    return valid_df.groupBy(*columns(by)).agg(count("*").alias("n"), *metric_cols)


def confusion_report(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike
) -> DataFrame:
    """Return the confusion matrix row, precision, recall, F1 and overall accuracy for each ``label`` (0 and 1)."""
    tp, fp, fn, tn = columns(["tp", "fp", "fn", "tn"])

    def build_row(
        label: int,
        predicted_0: Column,
        predicted_1: Column,
        n_correct: Column,
        n_predicted: Column,
    ) -> dict:
        support = predicted_0 + predicted_1
        return {
            "label": label,
            "predicted_0": predicted_0,
            "predicted_1": predicted_1,
            "support": support,
            "class_precision": zero_if_null(safe_divide(n_correct, n_predicted)),
            "class_recall": zero_if_null(safe_divide(n_correct, support)),
            "f1": zero_if_null(safe_divide(n_correct * 2, n_predicted + support)),
            "accuracy": zero_if_null(safe_divide(tp + tn, tp + fp + fn + tn)),
        }

    counts_df = df.agg(*alias_columns(confusion_counts(actual, predicted)))
    return stack_rows(
        counts_df,
        [
            build_row(0, tn, fp, n_correct=tn, n_predicted=tn + fn),
            build_row(1, fn, tp, n_correct=tp, n_predicted=tp + fp),
        ],
    )


def _roc_steps(
    df: DataFrame, actual: ColumnLike, score: ColumnLike, by: Sequence[str]
) -> DataFrame:
    actual = column(actual)
    valid_df = df.filter(actual.isin(0, 1) & column(score).isNotNull())
    counts_df = valid_df.groupBy(*columns(by), column(score).alias("threshold")).agg(
        count_if(actual == 1).alias("positives"),
        count_if(actual == 0).alias("negatives"),
    )
    return running_totals(
        counts_df,
        {"point": lit(1), "tp": "positives", "fp": "negatives"},
        [desc("threshold")],
        by,
    )


def _auc_aggregate() -> Column:
    mean_tpr = safe_divide(col("tp") - col("positives") / 2, "tp_total")
    return F.sum(mean_tpr * safe_divide("negatives", "fp_total")).alias("auc")


def roc_curve(df: DataFrame, actual: ColumnLike, score: ColumnLike) -> DataFrame:
    """Compute the exact ROC curve: one ``point`` per distinct score, highest first, with ``auc`` on every row."""
    steps_df = _roc_steps(df, actual, score, ())
    metrics = {
        "tpr": safe_divide("tp", "tp_total"),
        "fpr": safe_divide("fp", "fp_total"),
        "auc": steps_df.agg(_auc_aggregate()).scalar(),
    }
    return steps_df.select("point", "threshold", "tp", "fp", *alias_columns(metrics))


def roc_auc(
    df: DataFrame, actual: ColumnLike, score: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC ``auc`` per group. Tied scores get half credit; single-class groups yield null."""
    return _roc_steps(df, actual, score, by).groupBy(*columns(by)).agg(_auc_aggregate())
