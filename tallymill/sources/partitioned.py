"""Parquet tables updated by overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallymill.functions.names import columns

Partition = date | int


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [match.getPath().toString() for match in matches or ()]


def _empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_if_exists(
    spark: SparkSession, path: str, schema: StructType, pattern: str = ""
) -> DataFrame:
    """Read a Parquet table or its directories matching ``pattern``. Return an empty DataFrame if none exist."""
    directories = glob_paths(spark, f"{path}/{pattern}")
    if not directories:
        return _empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*directories)
        .select(*columns(schema.names))
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table with a declared schema, created on first write.

    The ``partitions`` arguments are values of the first partition column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def _pattern(self, partitions: Iterable[Partition] | None) -> str:
        value_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        return f"{self.partition_by[0]}={value_glob}"

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, only those directories are listed and read."""
        return read_if_exists(
            self.spark, self.path, self.schema, self._pattern(partitions)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. The write is idempotent.

        Rebalancing produces one file per small partition and splits large partitions across tasks.
        """
        writer = df.hint("rebalance", *self.partition_by).write.partitionBy(
            *self.partition_by
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def refresh(self, partitions: Iterable[Partition], df: DataFrame) -> None:
        """Overwrite as in :meth:`replace`, and also truncate any of ``partitions`` that have no rows in ``df``."""
        pattern = f"{self.path}/{self._pattern(partitions)}/*.parquet"
        old_files = set(glob_paths(self.spark, pattern))
        self.replace(df)
        for stale_dir in {
            file.rpartition("/")[0]
            for file in old_files.intersection(glob_paths(self.spark, pattern))
        }:
            _empty_df(self.spark, self.schema).drop(*self.partition_by).write.mode(
                "overwrite"
            ).parquet(stale_dir)
