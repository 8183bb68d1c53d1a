"""Data quality checks, cleaning and client segmentation for the loan book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tallymill.functions.labels import band, keyword_category
from tallymill.functions.numeric import zero_if_null
from tallymill.functions.predicates import not_in
from tallymill.functions.text import UNICODE_WORD
from tallymill.operators.cleaning import dedupe
from tallymill.operators.quality import summarize_rule_violations
from tallymill.operators.text import term_counts
from tallymill.sources.catalog import lookup_table, read_table

# Default width of the monthly income bands, in currency units.
INCOME_UNIT = 79_159
INCOME_BANDS = (1, 2, 3, 4, 5)

# Keyword stems for each loan purpose category. The first matching category is used.
PURPOSE_STEMS = {
    "realty": ["estate", "hous"],
    "wedding": ["wedding"],
    "car": ["car"],
    "education": ["educat"],
}

# Maps word forms found in loan purposes to their lemmas.
PURPOSE_LEMMAS = {"housing": "house", "saving": "save", "used": "use", "was": "be"}


def income_band(band_width: int | Column = INCOME_UNIT) -> Column:
    """Bucket ``total_income`` into bands 1 to 5. The first four are ``band_width`` wide."""
    return band(
        "total_income",
        [band_width * band_number for band_number in INCOME_BANDS[:-1]],
        INCOME_BANDS,
    )


def is_valid_record() -> Column:
    """Return a predicate for valid records. A ``children`` value of -1 is a sentinel for an incomplete entry."""
    return not_in("children", [-1])


def clean_borrowers(borrowers: DataFrame) -> DataFrame:
    """Normalise and deduplicate valid records, then add income, children and purpose segments."""
    normalised = borrowers.filter(is_valid_record()).withColumns(
        {
            "days_employed": zero_if_null("days_employed").try_cast("long"),
            "total_income": zero_if_null("total_income").try_cast("long"),
            "education": lower("education"),
        }
    )
    deduplicated = dedupe(
        normalised,
        [name for name in borrowers.columns if name != "row_no"],
        order="row_no",
    )
    return deduplicated.withColumns(
        {
            "income_band": income_band(),
            "children_band": band(
                "children", [1, 2, 4], ["0", "1", "2-3", "4+"], missing="unknown"
            ),
            "purpose_category": keyword_category(
                "purpose", PURPOSE_STEMS, default="other", missing="unknown"
            ),
        }
    )


def borrower_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated borrower records with their segments."""
    return clean_borrowers(read_table(spark, data_dir, "borrowers")).select(
        "row_no",
        "days_employed",
        "total_income",
        "education",
        "income_band",
        "children_band",
        "purpose_category",
    )


def borrower_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that violate each data quality rule, to show how many rows enforcing it would drop."""
    violations = {
        "negative_children": col("children") < 0,
        "zero_age": col("dob_years") == 0,
        "negative_income": col("total_income") < 0,
        "negative_employment": col("days_employed") < 0,
        "unknown_gender": col("gender") == "XNA",
        "missing_income": col("total_income").isNull(),
    }
    return summarize_rule_violations(
        read_table(spark, data_dir, "borrowers"), violations
    )


def purpose_term_counts(
    spark: SparkSession, data_dir: str, lemma_lookup: DataFrame | None = None
) -> DataFrame:
    """Count the lemmas in loan purposes to identify keywords for categorisation."""
    if lemma_lookup is None:
        lemma_lookup = lookup_table(
            spark, PURPOSE_LEMMAS.items(), "form string, lemma string"
        )
    return term_counts(
        read_table(spark, data_dir, "borrowers"), "purpose", lemma_lookup, UNICODE_WORD
    )
