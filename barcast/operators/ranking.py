"""Percentile ranking of forecasts.

Models drift, so a forecast is compared with the symbol's recent forecasts rather than with
zero. Without forecast history, ranking falls back to the model's training labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.dates import is_rebalance_date
from barcast.functions.numeric import last_elements, mid_rank, search_sorted
from barcast.functions.windows import date_ordered_window, rolling_window, symbol_window
from barcast.operators.preparation import QUANTILE_ACCURACY
from barcast.schemas import KEY_COLUMNS
from barcast.settings import DEFAULTS, Settings

# Number of evenly spaced quantiles used to approximate the pooled label distribution.
_NUM_QUANTILES = 1023


def with_history_rank(
    forecasts: DataFrame,
    settings: Settings = DEFAULTS,
    history_value: Column | str = "pred",
    carried: Column | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank each `pred` against the latest forecasts from strictly earlier rebalance dates.

    Requires the `rebalance` column. Adds `on_rebalance`, `history`, its size `history_n` and the
    rank `history_pct`, which is null without history. `history_value` is the value a row adds to
    the history of later rows, and `carried` is an array of forecasts preceding the symbol's first
    row. `within` lists extra partition columns that identify a scenario.
    """
    window_size = settings.percentile_window
    recent_preds = F.collect_list(history_value).over(
        rolling_window(window_size, *within, "on_rebalance")
    )
    preceding_window = date_ordered_window(*within).rowsBetween(
        Window.unboundedPreceding, -1
    )
    history = F.coalesce(
        F.last("recent", ignorenulls=True).over(preceding_window), F.array()
    )
    df = (
        forecasts.repartition("symbol")
        .withColumn("on_rebalance", is_rebalance_date(F.col("rebalance")))
        .withColumn("recent", F.when(F.col("on_rebalance"), recent_preds))
        .withColumn("history", history)
    )
    if carried is not None:
        df = df.withColumn(
            "history", last_elements(F.concat(carried, "history"), window_size)
        )
    return df.withColumns(
        {
            "history_n": F.size("history"),
            "history_pct": mid_rank(F.col("pred"), F.col("history")),
        }
    ).drop("recent")


def next_history(settings: Settings = DEFAULTS) -> Column:
    """Return a ranked row's updated `history`, used to rank the symbol's next forecast."""
    updated_history = last_elements(
        F.array_append("history", F.col("pred")), settings.percentile_window
    )
    return F.when(F.col("on_rebalance"), updated_history).otherwise(F.col("history"))


def current_history(forecasts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the forecasts used to rank each symbol's latest forecast, whose date is `as_of`."""
    latest_first = symbol_window().orderBy(F.desc("trade_date"))
    return (
        forecasts.withColumn("as_of", F.first("trade_date").over(latest_first))
        .filter(
            is_rebalance_date(F.col("rebalance"))
            & (F.col("trade_date") < F.col("as_of"))
        )
        .withColumn("recency", F.row_number().over(latest_first))
        .filter(F.col("recency") <= settings.percentile_window)
        .select(*KEY_COLUMNS, "as_of", "recency", "pred")
    )


def with_pooled_label_rank(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `labels` and `pct`: the label count across all symbols and `pred`'s rank among them.

    The labels are approximated by a fixed number of quantiles, so rank error is at most about 0.001.
    """
    probabilities = [n / (_NUM_QUANTILES + 1) for n in range(1, _NUM_QUANTILES + 1)]
    summary = labels.agg(
        F.struct(
            F.count("fwd").alias("count"),
            F.percentile_approx("fwd", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    pred = F.col("pred")
    count = F.col("summary.count")
    quantiles = F.col("summary.quantiles")
    left_index = search_sorted(pred, quantiles, _NUM_QUANTILES)
    right_index = search_sorted(pred, quantiles, _NUM_QUANTILES, or_equal=True)
    return (
        forecasts.withColumn("summary", summary.scalar())
        .withColumns(
            {
                "labels": count,
                "pct": F.when(
                    count > 0, (left_index + right_index) / 2 / _NUM_QUANTILES
                ),
            }
        )
        .drop("summary")
    )
