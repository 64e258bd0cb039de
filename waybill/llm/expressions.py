"""Helpers for array expressions that scale to very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, using O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, scan_step)

    return let(numbers, scan)
