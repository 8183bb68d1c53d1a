"""Array expressions that scale to long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than at every reference inside an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def array_cumsum(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array in O(log n) passes, doubling the stride on each pass."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    def step_indices(values: Column) -> Column:
        return sequence(lit(0), floor(log2(size(values) + 0.5)).cast("int"))

    return let(
        numbers, lambda values: aggregate(step_indices(values), values, scan_step)
    )
