"""Read directories of binary files, such as photos, together with a label manifest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tallymill.functions.labels import case_label
from tallymill.sources.sinks import CSV_DIALECT


def read_labelled_files(
    spark: SparkSession,
    directory: str,
    manifest: str,
    decode: Callable[[Column], Column] = lambda content: content,
) -> DataFrame:
    """Join the files in ``directory`` to a CSV manifest with ``file_name`` and ``label`` columns.

    ``status`` is ``paired``, ``no_file`` or ``no_label``. Files are opened only if ``content`` is selected;
    ``n_bytes`` comes from the file listing. ``decode`` shrinks content before the join to avoid shuffling raw files.

    Spark skips empty files and names starting with ``_`` or ``.``, so their manifest rows get status ``no_file``.
    """
    files = spark.read.format("binaryFile").load(directory)
    files = files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("n_bytes"),
        decode(col("content")).alias("content"),
    )
    labels = (
        spark.read.schema("file_name string, label int")
        .options(header=True, **CSV_DIALECT)
        .csv(manifest)
    )
    return join_labels(files, labels)


def join_labels(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Full outer join files and labels on ``file_name``, adding a ``status`` column with the match result."""
    status = case_label(
        [(col("n_bytes").isNull(), "no_file"), (col("listed").isNull(), "no_label")],
        "paired",
    )
    joined_df = files.join(labels.withColumn("listed", lit(True)), "file_name", "full")
    return joined_df.select(
        "file_name", status.alias("status"), "n_bytes", "label", "content"
    )
