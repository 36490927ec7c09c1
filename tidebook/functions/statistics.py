"""Statistical column expressions. Standard deviations are exactly 0 when all values are equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    shiftright,
    sort_array,
    sqrt,
    stddev_samp,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tidebook.functions.amounts import exact_difference

# 2^14 registers give a distinct count a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch, hashing them first so empty strings are not skipped."""
    return hll_sketch_agg(xxhash64(value), HLL_LG_CONFIG_K)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the result independent of insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def sample_stddev(value: Column | str) -> Column:
    """Aggregate to the sample standard deviation, or 0 if there are fewer than two distinct values."""
    return when(F.min(value) < F.max(value), stddev_samp(value)).otherwise(0.0)


def offsets_from(amounts: Column, origin: Column) -> Column:
    """Convert an array of USD amounts to offsets from `origin`, as doubles.

    Subtracting as decimals before casting preserves small differences between very large totals.
    """
    return transform(
        amounts, lambda amount: exact_difference(amount, origin).cast("double")
    )


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(array_sum(values), F.size(values))


def array_stddev(values: Column) -> Column:
    """Return the sample standard deviation of a short array of doubles; 0 for fewer than two distinct values."""
    mean = array_mean(values)
    sum_of_squares = array_sum(transform(values, lambda value: F.pow(value - mean, 2)))
    stddev = sqrt(try_divide(sum_of_squares, F.size(values) - 1))
    return when(array_min(values) < array_max(values), stddev).otherwise(0.0)


def array_median(values: Column) -> Column:
    """Return the median of an array of doubles, or null if it is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [low, high]."""
    return least(greatest(value, lit(low)), lit(high))
