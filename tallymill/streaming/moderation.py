"""Score incoming comments and queue toxic ones for moderation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.types import StructType

from tallymill.plans.comments.scorer import MODEL, CommentScorer
from tallymill.plans.comments.tokens import spread_comments
from tallymill.plans.comments.toxicity import train_comment_scorer
from tallymill.sources.catalog import stream_table
from tallymill.sources.partitioned import PartitionedTable
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint
from tallymill.streaming.batches import MAX_BYTES_PER_BATCH, process_available

_SCORES_SCHEMA = "doc_id bigint, n_tokens int, probability double, to_moderation boolean, batch_id bigint"
_QUEUE_SCHEMA = "doc_id bigint, probability double, text string, batch_id bigint"


def moderate_comments(
    scorer: CommentScorer, comments: DataFrame, output: JobOutput
) -> DataFrame:
    """Score a stream of ``doc_id`` and ``text``, writing the ``scores`` and ``moderation_queue`` tables to ``output``.

    Both tables are partitioned by batch ID, so a batch replayed after a restart overwrites its previous output.
    """
    scores, queue = (
        PartitionedTable(
            output.spark, output.path(name), StructType.fromDDL(schema), ["batch_id"]
        )
        for name, schema in (
            ("scores", _SCORES_SCHEMA),
            ("moderation_queue", _QUEUE_SCHEMA),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_toxic = col("probability") > 0.5
        scored_df = scorer.score(
            spread_comments(batch_df).withColumn("raw_text", col("text"))
        ).select(
            "doc_id",
            size("tokens").alias("n_tokens"),
            "probability",
            is_toxic.alias("to_moderation"),
            when(is_toxic, col("raw_text")).alias("text"),
            lit(batch_id).alias("batch_id"),
        )
        scored_df = checkpoint(scored_df)
        scores.replace(scored_df.select(*scores.schema.names))
        queue.replace(scored_df.filter("to_moderation").select(*queue.schema.names))

    process_available(comments.select("doc_id", "text"), output, process_batch)
    return scores.read().drop("batch_id")


def stream_comment_moderation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming comments with the saved toxicity model and send toxic ones to the moderation queue.

    ``model_dir`` is an output directory of ``toxic_comment_model``. If it has no saved model, one is trained first.
    """
    output = JobOutput(spark, "stream_comment_moderation", output_dir)
    model_store = JobOutput(spark, "toxic_comment_model", model_dir or output.folder)
    if not model_store.has_model(MODEL):
        train_comment_scorer(spark, data_dir).save(model_store)
    comments = stream_table(spark, data_dir, "documents", max_bytes_per_batch)
    return moderate_comments(CommentScorer.load(model_store), comments, output)
