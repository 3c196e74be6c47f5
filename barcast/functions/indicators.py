"""Technical indicators as window expressions over bars with one row per symbol and date.

Windows count bars, not calendar days, and an indicator is null until its window is full.
Recursive indicators (EMA, MACD, ATR) are in `barcast.operators.averages`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.windows import (
    date_ordered_window,
    rolling_deviation,
    rolling_sum,
)

# Added to denominators to avoid division by zero when a series is flat.
EPSILON = 1e-12


def log_return(periods: int) -> Column:
    """Compute the log return over `periods` bars; null if either close is null or non-positive."""
    return F.log("close") - F.lag(F.log("close"), periods).over(date_ordered_window())


def volatility(periods: int) -> Column:
    """Compute the rolling sample standard deviation of one-bar log returns, not annualised."""
    return rolling_deviation(log_return(1), periods)


def moving_average_ratio(periods: int) -> Column:
    """Compute the relative difference between the close and its simple moving average."""
    return F.try_divide("close", rolling_sum(F.col("close"), periods) / periods) - 1


def relative_strength_index(periods: int) -> Column:
    """Compute RSI from simple averages of gains and losses. A flat window returns 0, not 50."""
    delta = F.col("close") - F.lag("close").over(date_ordered_window())
    avg_gain = rolling_sum((F.abs(delta) + delta) / 2, periods) / periods
    avg_loss = rolling_sum((F.abs(delta) - delta) / 2, periods) / periods
    return 100 - 100 / (1 + avg_gain / (avg_loss + EPSILON))


def z_score(value: Column, periods: int, deviations: float = 1.0) -> Column:
    """Compute the rolling z-score in units of `deviations` sample standard deviations.

    A constant window returns exactly 0; dividing by `EPSILON` would amplify the mean's rounding
    error.
    """
    stddev = rolling_deviation(value, periods)
    score = (value - rolling_sum(value, periods) / periods) / (
        deviations * stddev + EPSILON
    )
    return F.when(stddev == 0, 0.0).otherwise(score)


def bollinger_z(periods: int) -> Column:
    """Scale the close to its two-sigma Bollinger Bands: 1 at the upper band, -1 at the lower."""
    return z_score(F.col("close"), periods, deviations=2.0)


def volume_z(periods: int) -> Column:
    """Compute the rolling z-score of volume, treating null volume as zero."""
    return z_score(F.coalesce("volume", F.lit(0.0)), periods)


def high_low_range() -> Column:
    return F.try_divide(F.col("high") - F.col("low"), "close")


def open_close_change() -> Column:
    return F.try_divide(F.col("close") - F.col("open"), "open")


def true_range() -> Column:
    """Compute the true range from the high, low and previous close, ignoring null prices."""
    high = F.col("high")
    low = F.col("low")
    prev_close = F.lag("close").over(date_ordered_window())
    return F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
