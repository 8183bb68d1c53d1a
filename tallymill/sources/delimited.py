"""Readers for delimited files with nonstandard headers and for spreadsheets exported as CSV.

Quoted values may contain line breaks, in which case each file must be read by a single task. If the data has no
embedded line breaks, pass ``multiline=False`` so Spark can split large files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    array_size,
    col,
    count,
    element_at,
    lit,
    max_by,
    nullif,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.functions.names import column, alias_columns
from tallymill.functions.numeric import zero_if_null
from tallymill.operators.cleaning import normalize_names
from tallymill.operators.reshape import melt
from tallymill.operators.skew import skew_join
from tallymill.sources.sinks import CSV_DIALECT
from tallymill.sources.workspace import checkpoint_to_parquet

# Either a Spark type to cast the string to, or a parsing function that returns null on failure.
Parser = str | Callable[[Column], Column]

UNPARSED_COLUMN = "unparsed"


class MissingHeaderError(ValueError):
    """Raised when a sheet is missing a required column."""


def _text_reader(
    spark: SparkSession, column_names: list[str], separator: str, multiline: bool
) -> DataFrameReader:
    schema = StructType([StructField(name, StringType()) for name in column_names])
    return spark.read.schema(schema).options(
        sep=separator, multiLine=multiline, encoding="UTF-8", **CSV_DIALECT
    )


def _parse_fields(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Parse string columns, keeping invalid values in the ``unparsed`` struct. Empty strings become null."""
    raw_cols = {name: nullif(column(name), lit("")) for name in parsers}
    parsed_cols = {
        name: (
            raw_cols[name].try_cast(parser)
            if isinstance(parser, str)
            else parser(raw_cols[name])
        )
        for name, parser in parsers.items()
    }
    unparsed_cols = {
        name: when(parsed_cols[name].isNull(), raw_cols[name]) for name in parsers
    }
    return df.select(
        *alias_columns(parsed_cols),
        struct(*alias_columns(unparsed_cols)).alias(UNPARSED_COLUMN),
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    parsers: Mapping[str, Parser | None],
    separator: str = ",",
    renames: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read delimited files into typed columns with normalized names.

    ``parsers`` maps every header, in file order, to its parser or to ``None`` to drop the column. A header mismatch
    fails the read. Values that cannot be parsed become null, and their raw text is kept in the ``unparsed`` struct.
    """
    raw_df = _text_reader(spark, list(parsers), separator, multiline).csv(
        path, header=True, enforceSchema=False
    )
    selected_parsers = {
        header: parser for header, parser in parsers.items() if parser is not None
    }
    normalized_df = normalize_names(
        raw_df.select(*map(column, selected_parsers)), renames
    )
    return _parse_fields(
        normalized_df, dict(zip(normalized_df.columns, selected_parsers.values()))
    )


def parse_failures(parsed_df: DataFrame) -> DataFrame:
    """Return the failure count and an example value for each column with parse failures."""
    unparsed_df = parsed_df.select(f"{UNPARSED_COLUMN}.*")
    failures = melt(unparsed_df, unparsed_df.columns, "column_name", "text").dropna()
    return failures.groupBy("column_name").agg(
        count("*").alias("failures"), F.min("text").alias("example")
    )


def _header_pattern(name: str) -> str:
    return r"[\W_]*".join(map(re.escape, name.split("_")))


def read_sheet_export(
    spark: SparkSession,
    path: str,
    parsers: Mapping[str, Parser],
    key_col: str,
    width: int,
    multiline: bool = True,
) -> tuple[DataFrame, int]:
    """Read spreadsheet CSV exports with ``width`` columns, skipping title, header and note rows.

    Each file's header is detected by matching ``key_col``, ignoring case, spaces and punctuation, so column order may
    vary between files. Data rows are those with an integer key. Returns the data rows, parsed as in
    :func:`read_delimited`, and the total line count across all files.
    """
    cell_cols = [f"cell_{i}" for i in range(width)]
    lines = _text_reader(spark, cell_cols, ",", multiline).csv(path)
    lines = lines.select(
        col("_metadata.file_path").alias("file"), array(*cell_cols).alias("cells")
    )

    def find_position(name: str) -> Column:
        matches = transform(
            "cells",
            lambda cell: cell.rlike(rf"(?iU)\A[\W_]*{_header_pattern(name)}[\W_]*\z"),
        )
        return array_position(matches, True).cast("int")

    # Titles and notes may also mention the key, so use the line matching the most column names as the header.
    has_key = array_join("cells", ",").rlike(f"(?iU){_header_pattern(key_col)}")
    candidates = lines.groupBy(
        "file", when(has_key, array(*map(find_position, parsers))).alias("places")
    ).count()
    header = max_by("places", array_size(array_remove("places", 0)))
    file_headers = checkpoint_to_parquet(
        candidates.groupBy("file").agg(
            header.alias("places"), F.sum("count").alias("n_lines")
        )
    )

    is_invalid = col("places").isNull() | array_contains("places", 0)
    first_invalid = F.min(when(is_invalid, struct("file", "places")))
    n_lines, invalid_header = file_headers.agg(
        zero_if_null(F.sum("n_lines")), first_invalid
    ).first()
    if invalid_header:
        missing = [
            name
            for name, position in zip(parsers, invalid_header.places or [])
            if not position
        ] or [key_col]
        raise MissingHeaderError(
            f"{invalid_header.file} has no column for {', '.join(missing)}"
        )

    joined_df = skew_join(lines, file_headers, ["file"], "inner", key_rows="n_lines")
    raw_df = joined_df.select(
        *(
            element_at("cells", col("places")[i]).alias(name)
            for i, name in enumerate(parsers)
        )
    )
    return (
        _parse_fields(
            raw_df.filter(column(key_col).try_cast("bigint").isNotNull()), parsers
        ),
        n_lines,
    )
