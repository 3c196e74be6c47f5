"""Arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def round_to_places(value: Column, places: int) -> Column:
    """Round to `places` decimal places, avoiding the decimal conversion that `round` performs.

    Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def mid_rank(value: Column, sample: Column) -> Column:
    """Return the fraction of `sample` below the value, counting ties as half; null if empty."""
    sign_sum = F.aggregate(sample, F.lit(0.0), lambda acc, x: acc + F.signum(value - x))
    return F.try_divide((sign_sum + F.size(sample)) / 2, F.size(sample))


def search_sorted(
    value: Column, sorted_array: Column, size: int, or_equal: bool = False
) -> Column:
    """Count elements below the value in an ascending array of length `size` by binary search.

    With `or_equal`, elements equal to the value are counted too.
    """

    def advance(index: Column, step: Column) -> Column:
        probe = F.try_element_at(sorted_array, index + step)
        return F.when(
            probe <= value if or_equal else probe < value, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def last_elements(values: Column, count: int) -> Column:
    """Return the last `count` elements of an array, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - (count - 1), F.lit(1)), count)
