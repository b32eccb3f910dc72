"""Safe division, and aggregations over short arrays that treat nulls as missing values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.arrays import let

# Differences below this threshold are floating-point error, not real changes in demand.
TOLERANCE = 1e-9

# Covers the rounding error from averaging one value per year, plus parsing and division.
_ROUNDING_ERROR_MARGIN = 64


def ratio(value: Column, base: Column) -> Column:
    """Return `value / base`, or null if `base` is not positive."""
    return F.when(base > 0, value / base)


def growth(value: Column, base: Column) -> Column:
    """Return the fractional change from `base` to `value`, or null if `base` is not positive."""
    return F.when(base > 0, (value - base) / base)


def difference_with_tolerance(
    mean: Column, other: Column, terms: Column | int = 0
) -> Column:
    """Return `mean - other`, or 0 if it is within the rounding error of summing `terms` values."""
    rel_tol = F.least(
        (F.lit(terms) + _ROUNDING_ERROR_MARGIN) * sys.float_info.epsilon,
        F.lit(TOLERANCE),
    )
    abs_tol = rel_tol * F.greatest(F.least(F.abs(mean), F.abs(other)), F.lit(1.0))
    return F.when((mean == other) | (F.abs(mean - other) <= abs_tol), 0.0).otherwise(
        mean - other
    )


def array_count_non_null(values: Column) -> Column:
    """Count the non-null elements of the array."""
    return F.size(F.array_compact(values))


def array_sum(values: Column) -> Column:
    """Sum the non-null elements of the array, returning 0 if there are none."""
    return F.aggregate(
        F.array_compact(values), F.lit(0.0), lambda total, value: total + value
    )


def array_median(values: Column, min_count: int = 1) -> Column:
    """Return the median of the non-null elements, or null if there are fewer than `min_count`."""

    def compute_median(sorted_values: Column) -> Column:
        lower, upper = (
            F.get(sorted_values, F.shiftright(F.size(sorted_values) - n, 1))
            for n in (1, 0)
        )
        return F.when(F.size(sorted_values) >= min_count, lower / 2 + upper / 2)

    return let(F.sort_array(F.array_compact(values)), compute_median)


def weighted_median(pairs: Column) -> Column:
    """Return the lower weighted median of an array of (`value`, `weight`) structs."""

    def compute_median(sorted_pairs: Column) -> Column:
        def consume_weight(acc: Column, pair: Column) -> Column:
            updated = F.struct(
                (acc.left - pair.weight).alias("left"), pair.value.alias("value")
            )
            return F.when(acc.left > 0, updated).otherwise(acc)

        half_weight = array_sum(sorted_pairs.weight) / 2
        initial = F.struct(
            half_weight.alias("left"), F.lit(None).cast("double").alias("value")
        )
        return F.aggregate(sorted_pairs, initial, consume_weight).value

    return let(
        F.sort_array(F.filter(pairs, lambda pair: pair.value.isNotNull())),
        compute_median,
    )
