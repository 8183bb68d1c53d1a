"""Detect credentials and distinguish live secrets from examples by how many owners share them.

A key copied from documentation appears under many unrelated owners, whereas a leaked key is specific to its owner.
Candidates are hashed immediately after matching, so no plaintext secret is shuffled, stored or returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    count,
    count_distinct,
    flatten,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymill.functions.arrays import let, array_cumsum
from tallymill.functions.names import column
from tallymill.operators.skew import skew_join
from tallymill.sources.workspace import checkpoint_to_parquet


class SecretPattern(NamedTuple):
    """A detection rule. ``value_group`` must end where the match ends; values under ``min_length`` are ignored."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Publicly documented token prefixes, authorization headers, passwords in URLs, private keys and long opaque strings.
EXTENDED_PATTERNS = (
    SecretPattern(
        "prefixed", r"\b(?:gh[pousr]_|glpat-|xox[abpr]-|[sr]k_live_|sk-|AIza)[\w-]{16,}"
    ),
    SecretPattern("bearer", r"Bearer +([\w.~+/=-]{16,})", 1),
    SecretPattern("address", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 6),
    SecretPattern(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]{38,}[A-Za-z0-9+/=])",
        1,
    ),
    SecretPattern("opaque", "(?<![A-Za-z0-9])[A-Za-z0-9]{32,}"),
)
# Common substrings of placeholder values.
PLACEHOLDER = (
    "(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|passw|xxxx"
)
MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    patterns: Sequence[SecretPattern] = BASE_PATTERNS + EXTENDED_PATTERNS,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return one row per candidate secret in ``text``, with its owner and repository counts and a ``verdict``.

    Returns ``doc_id``, ``kind``, ``start``, ``value_start`` and ``end`` (zero-based code point offsets, end exclusive),
    ``fingerprint`` (the value's SHA-256), ``n_repositories``, ``n_owners`` and one of three verdicts:

    - ``example``: the value appears under at least ``min_example_owners`` owners, or under multiple owners and in at
      least ``min_example_repositories`` repositories;
    - ``live``: the value is not an example and looks machine-generated rather than like a placeholder;
    - ``placeholder``: everything else.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Texts are never truncated.
    Null text, empty text and empty input produce no rows. A null owner or repository counts as one distinct value.
    Duplicate rows produce duplicate findings but do not inflate the counts. Other columns are ignored.
    """
    match_array = flatten(
        array_compact(
            array(*(_find_matches(col("text"), pattern) for pattern in patterns))
        )
    )
    ownership_cols = (
        xxhash64(column(owner_col)).alias("owner"),
        xxhash64(column(repository_col)).alias("repository"),
    )
    matches = docs.select("doc_id", *ownership_cols, "text").select(
        "doc_id", "owner", "repository", inline(match_array)
    )
    value = col("value")
    derived_cols = {
        "fingerprint": sha2(value, 256),
        "looks_live": _looks_generated(value),
    }
    candidates = checkpoint_to_parquet(matches.withColumns(derived_cols).drop("value"))

    repository_counts = candidates.groupBy("fingerprint", "owner", "repository").count()
    fingerprint_stats = repository_counts.groupBy("fingerprint").agg(
        count("*").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
        F.sum("count").alias("n_rows"),
    )
    n_owners = col("n_owners")
    is_example = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (col("n_repositories") >= min_example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
        .alias("verdict")
    )
    return skew_join(
        candidates, fingerprint_stats, ["fingerprint"], "inner", key_rows="n_rows"
    ).select(
        "doc_id",
        "kind",
        "start",
        "value_start",
        "end",
        "fingerprint",
        "n_repositories",
        "n_owners",
        verdict,
    )


def _find_matches(text: Column, rule: SecretPattern) -> Column:
    """Return matches and their offsets, or null if none. End offsets are cumulative sums of gap and match lengths."""
    pattern = lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string).cast("long"))

    def build_match_struct(match: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            (match["end"] - match["size"]).alias("start"),
            (match["end"] - F.length(match["value"])).alias("value_start"),
            match["end"].alias("end"),
            match["value"].alias("value"),
        )

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = F.slice(get_lengths(split(text, pattern)), 1, size(match_lengths))
        end_offsets = array_cumsum(
            zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length)
        )
        values = regexp_extract_all(text, pattern, rule.value_group)
        matches = arrays_zip(end_offsets, match_lengths, values).cast(
            "array<struct<end: long, size: long, value: string>>"
        )
        return transform(
            F.filter(
                matches, lambda match: F.length(match["value"]) >= rule.min_length
            ),
            build_match_struct,
        )

    return when(
        text.rlike(rule.pattern),
        let(get_lengths(regexp_extract_all(text, pattern, 0)), locate_matches),
    )


def _looks_generated(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    has_mixed_char_classes = value.rlike("[A-Za-z]") & (
        value.rlike("[0-9]") | (regexp_count(value, lit("[a-z][A-Z]")) >= 4)
    )
    return (
        has_enough_distinct_chars & has_mixed_char_classes & ~value.rlike(PLACEHOLDER)
    )
