"""Boolean predicates with explicit null handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tallymill.functions.names import ColumnLike, column, columns

Bound = Column | float | None


def is_true(condition: ColumnLike) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(column(condition), lit(False))


def all_of(conditions: Iterable[ColumnLike]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, columns(conditions), lit(True))


def any_of(conditions: Iterable[ColumnLike]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, columns(conditions), lit(False))


def all_present(values: Iterable[ColumnLike]) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(value.isNotNull() for value in columns(values))


def not_in(value: ColumnLike, excluded: Iterable[Any]) -> Column:
    """Check whether the value is not in ``excluded``. Unlike SQL's ``NOT IN``, a null value returns true."""
    return column(value).isNull() | ~column(value).isin(list(excluded))


def within_bounds(bounds: Mapping[str, tuple[Bound, Bound]]) -> Column:
    """Check whether each column is strictly within its bounds. A bound may be ``None`` or a per-segment expression."""
    lower_checks = [
        column(name) > low for name, (low, _) in bounds.items() if low is not None
    ]
    upper_checks = [
        column(name) < high for name, (_, high) in bounds.items() if high is not None
    ]
    return all_of(lower_checks + upper_checks)
