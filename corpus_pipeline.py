"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes the Spark session, the previous stage's output and the source data directory. All stages except the
last preserve the input columns and keep ``n_chars`` up to date. Nulls, duplicates and other edge cases are handled
as documented by the underlying operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallymill.cli import main
from tallymill.functions.names import columns
from tallymill.llm.line_dedup import remove_boilerplate_lines
from tallymill.llm.mixing import MixConfig, mix_sources
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.packing import pack_documents
from tallymill.llm.quality import filter_by_quality
from tallymill.llm.queries import SOURCE_WEIGHTS, default_tokenizer
from tallymill.sources.catalog import read_table
from tallymill.sources.workspace import unique_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are null, short, repetitive or lose too much text."""
    return _to_document_schema(filter_by_quality(docs), docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent relative to their source's size. Keep all rows, even with null or empty text."""
    return _to_document_schema(remove_boilerplate_lines(docs), docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (80% five-word shingle overlap) and all documents with no words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its weight. Upsampled copies keep the original id."""
    return mix_sources(docs, MixConfig(SOURCE_WEIGHTS)).select(*columns(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and assign each chunk a sequence and offset. Treat null as empty."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written to a new Parquet table named after the stage and read back as the next stage's
    input. Tables go in ``output_dir``, or in the shared scratch directory by default.
    """
    base_path = output_dir or unique_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_path}/{name}")
        docs = spark.read.parquet(f"{base_path}/{name}")
    return docs


def _to_document_schema(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        *columns(docs.columns)
    )


if __name__ == "__main__":
    main(jobs={"run": run})
