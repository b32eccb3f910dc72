"""Helpers for processing large array columns without re-evaluating expressions per element."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by recursive doubling, in O(n log n) rather than O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(x, acc[i - offset])).otherwise(x),
        )

    def scan(items: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(levels, items, scan_step)

    return let(values, scan)
