"""Listening activity by city, genre and time of week. A post view counts as a play of its track."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from tallymill.functions.labels import canonicalize
from tallymill.functions.numeric import zero_if_null
from tallymill.functions.temporal import WEEKDAYS, in_weekly_slot
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.reshape import melt, stack_rows
from tallymill.sources.catalog import read_table
from tallymill.sources.sinks import JobOutput
from tallymill.sources.workspace import checkpoint

# Canonical genre names and their alternative spellings.
GENRE_SYNONYMS = {"hiphop": ["hip", "hop", "hip-hop"]}

# Weekly time slots to compare, as (weekday, start time, end time).
WEEKLY_SLOTS = {
    "monday_morning": ("monday", time(7), time(11)),
    "friday_evening": ("friday", time(17), time(23)),
}


def deduplicate_plays(feed: DataFrame) -> DataFrame:
    """Deduplicate plays with a non-null city.

    ``logged`` counts each play's source rows, and ``without_genre`` counts those with a null genre.
    """
    views = feed.filter((col("action") == "view") & col("city").isNotNull())
    dedup_keys = [
        coalesce(name, lit("unknown")).alias(name) if name == "genre" else name
        for name in feed.columns
    ]
    return views.groupBy(*dedup_keys).agg(
        count("*").alias("logged"),
        count_if(col("genre").isNull()).alias("without_genre"),
    )


def city_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's plays by day of the week."""
    weekday = F.weekday("event_time")
    weekday_counts = (
        count_if(weekday == index).alias(name) for index, name in enumerate(WEEKDAYS)
    )
    plays = deduplicate_plays(read_table(spark, data_dir, "feed_actions"))
    return plays.groupBy("city").agg(*weekday_counts, count("*").alias("total"))


def _build_cleaning_report(genre_counts: DataFrame) -> DataFrame:
    totals = genre_counts.agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("logged", "without_genre", "all")
        ),
        zero_if_null(F.sum(when(col("genre").isNull(), col("all")))).alias(
            "still_without_genre"
        ),
    )

    def build_row(stage: str, count_col: str, missing_col: str) -> dict:
        duplicate_count = col(count_col) - col("all")
        return {
            "stage": stage,
            "n_rows": col(count_col),
            "missing_genres": col(missing_col),
            "repeated_rows": duplicate_count,
        }

    return stack_rows(
        totals,
        [
            build_row("raw", "logged", "without_genre"),
            build_row("cleaned", "all", "still_without_genre"),
        ],
    )


def listening_habits_report(
    spark: SparkSession, data_dir: str, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """List each city's most played genres on Monday mornings, on Friday evenings and overall."""
    plays = deduplicate_plays(read_table(spark, data_dir, "feed_actions"))
    genre_counts = checkpoint(
        plays.groupBy("city", canonicalize("genre", GENRE_SYNONYMS).alias("genre")).agg(
            *(
                count_if(in_weekly_slot("event_time", *slot)).alias(name)
                for name, slot in WEEKLY_SLOTS.items()
            ),
            count("*").alias("all"),
            F.sum("logged").alias("logged"),
            F.sum("without_genre").alias("without_genre"),
        )
    )
    JobOutput(spark, "listening_habits_report", output_dir).report(
        "cleaning", _build_cleaning_report(genre_counts)
    )
    slot_counts = melt(
        genre_counts, [*WEEKLY_SLOTS, "all"], "slot", "plays", keep=["city", "genre"]
    ).filter(col("plays") > 0)
    top_genres = top_k_per_group(
        slot_counts, ["city", "slot"], [desc("plays"), "genre"], k
    )
    return top_genres.select("city", "slot", "place", "genre", "plays")
