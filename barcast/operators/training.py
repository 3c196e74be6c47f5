"""Training window selection.

`features` is the output of `with_features`. The model for complete row `i` trains on rows
`i - reach` to `i - horizon`, because the labels of later rows are not yet known.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.dates import is_rebalance_date
from barcast.functions.windows import (
    date_ordered_window,
    expanding_window,
    full_history_window,
)
from barcast.operators.features import select_bars
from barcast.schemas import FEATURE_COLUMNS
from barcast.settings import DEFAULTS, Settings


def is_scorable(settings: Settings = DEFAULTS) -> Column:
    """Return whether enough labels were available as of this row to fit a model."""
    return F.col("row_no") >= settings.first_scorable_row


def is_refit_date(settings: Settings = DEFAULTS) -> Column:
    """Return whether the row is scorable and falls on a rebalance date under the default rule."""
    return is_scorable(settings) & is_rebalance_date(F.lit(settings.rebalance))


def in_ranking_window(settings: Settings = DEFAULTS) -> Column:
    """Return whether the row is one of the latest refit dates used to rank the next forecast."""
    refit_count = F.count_if(is_refit_date(settings))
    later_refits = refit_count.over(full_history_window("complete")) - refit_count.over(
        expanding_window("complete")
    )
    return is_refit_date(settings) & (later_refits < settings.percentile_window)


def train_end(settings: Settings = DEFAULTS) -> Column:
    """Return the last date in the training window for this row's forecast."""
    return F.lag("trade_date", settings.horizon).over(date_ordered_window("complete"))


def recency_rank(settings: Settings = DEFAULTS) -> Column:
    """Rank labelled rows from newest (1) to oldest; null if the history is too short to train on."""
    recency = F.col("complete_rows") - F.col("row_no") - (settings.horizon - 1)
    return F.when(
        F.col("complete_rows") >= settings.first_scorable_row, recency.cast("int")
    )


def in_current_window(settings: Settings = DEFAULTS) -> Column:
    """Return whether this row is in the training window for the symbol's latest row."""
    return recency_rank(settings).between(1, settings.lookback)


def labelled_rows(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    has_label = F.col("fwd").isNotNull()
    return select_bars(
        features,
        *FEATURE_COLUMNS,
        "label_date",
        "fwd",
        where=has_label,
        settings=settings
    )


def current_windows(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the training rows for each symbol's current model."""
    ranked = features.withColumn("recency", recency_rank(settings))
    is_training = in_current_window(settings)
    return select_bars(
        ranked, "recency", *FEATURE_COLUMNS, "fwd", where=is_training, settings=settings
    )


def history_sizes(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each symbol's rows after each filtering step and flag if it is `eligible` for training."""
    labelled_count = F.greatest(F.col("complete_rows") - settings.horizon, F.lit(0))
    return (
        features.groupBy("symbol")
        .agg(F.count("*").alias("bars"), F.count_if("complete").alias("complete_rows"))
        .withColumn("labelled_rows", labelled_count)
        .withColumn("train_rows", F.least("labelled_rows", F.lit(settings.lookback)))
        .withColumn("eligible", F.col("train_rows") >= settings.min_train_rows)
    )
