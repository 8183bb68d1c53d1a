"""Helpers for quoting, aliasing and normalising column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ColumnLike = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnLike) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def columns(values: Iterable[ColumnLike]) -> list[Column]:
    """Apply :func:`column` to each value."""
    return [column(value) for value in values]


def alias_columns(expressions: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column(expression).alias(name) for name, expression in expressions.items()]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column in any of the DataFrames."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def snake_case(name: str) -> str:
    """Convert a name such as ``' Locality Name '``, ``'lastPrice'`` or ``'total.area'`` to trimmed snake_case."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", name)
    return re.sub(r"[\W_]+", "_", words).strip("_").lower()
