"""Idempotent writers that overwrite their previous output on rerun."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from tallymill.functions.names import columns
from tallymill.sources.partitioned import PartitionedTable, glob_paths
from tallymill.sources.workspace import unique_scratch_path

log = logging.getLogger(__name__)

# Escape quotes by doubling them and preserve whitespace, so any text round-trips through CSV.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class JobOutput:
    """The output directory for a job's named tables, reports, messages and models."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        """Use ``output_dir``, defaulting to a unique path under the checkpoint directory."""
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else unique_scratch_path(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, summary: DataFrame) -> None:
        """Write a small human-readable summary as JSON Lines under ``reports/`` and log its rows."""
        path = self.path(f"reports/{name}")
        summary.coalesce(1).write.mode("overwrite").json(path, ignoreNullFields=False)
        if log.isEnabledFor(logging.INFO):
            for line in self.spark.read.text(path).collect():
                log.info("%s: %s", name, line.value)

    def csv_file(self, name: str, df: DataFrame, order: Sequence[str]) -> None:
        """Overwrite a directory with a single sorted CSV file, including a header. Intended for small results."""
        sorted_df = df.repartition(1).sortWithinPartitions(*columns(order))
        sorted_df.write.mode("overwrite").options(header=True, **CSV_DIALECT).csv(
            self.path(name)
        )

    def publish(self, df: DataFrame, message: Column, key_cols: Sequence[str]) -> None:
        """Upsert one message per row into the ``outbox`` table, keyed by ``key_cols``."""
        messages = df.select(*columns(key_cols), message.alias("message"))
        PartitionedTable(
            self.spark, self.path("outbox"), messages.schema, key_cols
        ).replace(messages)

    def model(self, name: str, pipeline: PipelineModel) -> None:
        """Save a fitted pipeline under ``models/``, then write a completion marker."""
        pipeline.write().overwrite().save(self.path(f"models/{name}"))
        self.spark.range(0).write.json(self.path(f"models/{name}/complete"))

    def has_model(self, name: str) -> bool:
        """Return whether the named pipeline's completion marker exists."""
        return bool(glob_paths(self.spark, self.path(f"models/{name}/complete")))

    def load_model(self, name: str) -> PipelineModel:
        """Load a saved pipeline by name."""
        return PipelineModel.load(self.path(f"models/{name}"))
