"""Feature engineering on bars for models and trading rules.

There are two steps. `with_features` defines all window-based columns, and Spark prunes those a
job doesn't use. `select_bars` or `select_complete` then selects columns and computes any requested
exponential averages. Between the two steps, additional windows by symbol need no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import lru_cache, reduce
from operator import and_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions import indicators
from barcast.functions.numeric import finite_or_null
from barcast.functions.windows import (
    date_ordered_window,
    rolling_all,
    full_history_window,
)
from barcast.operators.averages import AVERAGE_SOURCE_COLUMNS, with_exponential_averages
from barcast.schemas import FEATURE_COLUMNS, KEY_COLUMNS
from barcast.settings import DEFAULTS, Settings

RETURN_WINDOWS = (1, 5, 10)
VOLATILITY_WINDOWS = (10, 20)
AVERAGE_WINDOWS = (10, 20, 50, 200)
RSI_WINDOW = 14
Z_WINDOW = 20


@lru_cache(maxsize=1)
def _window_indicators(context: SparkContext) -> dict[str, Column]:
    """Build the window-based indicator expressions.

    Building them takes as long as a small job. They live in the JVM, so they are cached per context.
    """
    return {
        **{f"ret{n}": indicators.log_return(n) for n in RETURN_WINDOWS},
        **{f"vol{n}": indicators.volatility(n) for n in VOLATILITY_WINDOWS},
        **{f"ma{n}_ratio": indicators.moving_average_ratio(n) for n in AVERAGE_WINDOWS},
        "rsi14": indicators.relative_strength_index(RSI_WINDOW),
        "bb_z": indicators.bollinger_z(Z_WINDOW),
        "vol_z": indicators.volume_z(Z_WINDOW),
        "hl_range": indicators.high_low_range(),
        "oc_change": indicators.open_close_change(),
        "true_range": indicators.true_range(),
    }


def with_indicators(
    bars: DataFrame, subset: Collection[str] | None = None
) -> DataFrame:
    """Add `true_range` and all features except MACD in one projection, to share window passes."""
    exprs = _window_indicators(bars.sparkSession.sparkContext)
    return bars.withColumns(
        {name: exprs[name] for name in exprs if subset is None or name in subset}
    )


def with_features(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the indicators, the `complete` flag and the columns from `with_row_numbers_and_labels`.

    A bar is `complete` if none of its features is missing. Features are computed over all bars.
    """
    return with_row_numbers_and_labels(
        with_indicators(bars).withColumn("complete", _is_complete()), settings
    )


def _is_complete() -> Column:
    """Check that no feature is missing.

    These conditions imply that the other features are present, so Spark can prune them when unused.
    """
    ratio_columns = [
        *[f"ma{n}_ratio" for n in AVERAGE_WINDOWS],
        "hl_range",
        "oc_change",
    ]
    has_returns = rolling_all(F.col("close") > 0, max(VOLATILITY_WINDOWS) + 1)
    return reduce(and_, map(F.isnotnull, ratio_columns), has_returns)


def with_row_numbers_and_labels(
    df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add columns computed over complete rows only; they are null for incomplete rows.

    These are `row_no`, the per-symbol total `complete_rows`, the label `fwd`, the `label_date` on
    which the label becomes known, and `momentum`.
    """
    window = date_ordered_window("complete")
    close = F.col("close")
    columns = {
        "row_no": F.row_number().over(window).cast("long"),
        "complete_rows": F.count("*").over(full_history_window("complete")),
        "label_date": F.lead("trade_date", settings.horizon).over(window),
        "fwd": F.log(F.lead(close, settings.horizon).over(window)) - F.log(close),
        "momentum": F.try_divide(
            close, F.lag(close, settings.regime_window).over(window)
        )
        - 1,
    }
    return df.withColumns(
        {name: F.when(F.col("complete"), expr) for name, expr in columns.items()}
    )


def is_latest_complete_row() -> Column:
    """Match each symbol's latest complete row, which is not necessarily its latest bar."""
    return F.col("row_no") == F.col("complete_rows")


def select_bars(
    df: DataFrame,
    *columns: str,
    where: Column | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the key columns and `columns`, which may include `atr_pct` and exponential averages.

    The averages need the full history, so pass any filter as `where` instead of applying it first.
    """
    missing_columns = [name for name in columns if name not in df.columns]
    required_columns = {
        "atr" if name == "atr_pct" else name for name in missing_columns
    }
    average_columns = [
        name
        for name in AVERAGE_SOURCE_COLUMNS
        if name in required_columns and name not in df.columns
    ]
    df = df.withColumn("selected", F.lit(True) if where is None else where)
    if average_columns:
        df = with_exponential_averages(df, average_columns, settings)
    if "atr_pct" in missing_columns:
        df = df.withColumn("atr_pct", F.try_divide("atr", "close"))
    finite_columns = {
        name: finite_or_null(name)
        for name in columns
        if name in (*FEATURE_COLUMNS, "true_range")
    }
    return (
        df.filter("selected").select(*KEY_COLUMNS, *columns).withColumns(finite_columns)
    )


def select_complete(
    df: DataFrame, *columns: str, settings: Settings = DEFAULTS
) -> DataFrame:
    return select_bars(df, *columns, where=F.col("complete"), settings=settings)
