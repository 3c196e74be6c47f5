"""Window specs and rolling aggregates partitioned by symbol.

They are only used after deduplication to one row per symbol and date. Partition size is then
bounded by the number of dates, regardless of how many records were written for the symbol.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_MAX_BLOCK_ROWS = 10


def symbol_window(*extra_keys: Column | str) -> WindowSpec:
    return Window.partitionBy("symbol", *extra_keys)


def date_ordered_window(*extra_keys: Column | str) -> WindowSpec:
    return symbol_window(*extra_keys).orderBy("trade_date")


def expanding_window(*extra_keys: Column | str) -> WindowSpec:
    return date_ordered_window(*extra_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_history_window(*extra_keys: Column | str) -> WindowSpec:
    """Return an unbounded window per symbol, ordered to share a pass with `date_ordered_window`."""
    return date_ordered_window(*extra_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def rolling_window(periods: int, *extra_keys: Column | str) -> WindowSpec:
    return date_ordered_window(*extra_keys).rowsBetween(1 - periods, Window.currentRow)


def rolling_all(condition: Column, periods: int) -> Column:
    """Check that the window of `periods` rows is full and every row satisfies the condition."""
    start_date = F.lag("trade_date", periods - 1).over(date_ordered_window())
    last_failure = F.max(F.when(~condition.eqNullSafe(True), F.col("trade_date"))).over(
        expanding_window()
    )
    return F.coalesce(last_failure < start_date, start_date.isNotNull())


def rolling_sum(value: Column, periods: int) -> Column:
    """Sum the last `periods` values; null if the window is incomplete or contains a null."""
    return reduce(add, _block_aggregates(F.sum, value, periods))


def rolling_deviation(value: Column, periods: int) -> Column:
    """Compute the sample standard deviation of the last `periods` values; exactly 0 if constant."""
    sums = _block_aggregates(F.sum, value, periods)
    ss_within = reduce(add, _block_aggregates(F.var_pop, value, periods)) * (
        periods // len(sums)
    )
    ss_between = sum((a - b) ** 2 for a, b in combinations(sums, 2)) / periods
    return F.sqrt((ss_within + ss_between) / (periods - 1))


def _block_aggregates(
    agg_func: Callable[[Column], Column], value: Column, periods: int
) -> list[Column]:
    """Aggregate the last `periods` rows in equal-sized blocks; incomplete blocks are null.

    Spark recomputes a sliding frame for every row, so long frames are built from lagged short
    ones. Unlike differencing cumulative sums, this carries no rounding error from values that
    have left the frame.
    """
    block_size = max(
        (n for n in range(2, _MAX_BLOCK_ROWS + 1) if periods % n == 0), default=periods
    )
    frame = rolling_window(block_size)
    date_window = date_ordered_window()
    block_agg = F.when(
        F.count(value).over(frame) == block_size, agg_func(value).over(frame)
    )
    return [
        F.lag(block_agg, offset).over(date_window)
        for offset in range(0, periods, block_size)
    ]
