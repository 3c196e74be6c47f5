"""Training window labels for each historical row, for jobs that need them without fitting a model.

A sliding window frame would collect about 250 labels for every bar. Instead, the labels in the
required lookback range are collected once per block of rows. Each training window is then a
slice of its row's block and the previous block. Input features come from `with_features`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.windows import (
    date_ordered_window,
    symbol_window,
    full_history_window,
)
from barcast.operators.features import select_bars
from barcast.operators.training import is_refit_date, is_scorable, train_end
from barcast.schemas import KEY_COLUMNS
from barcast.settings import DEFAULTS, Settings


def select_with_labels(
    features: DataFrame,
    *columns: str,
    where: Column,
    needs_labels: Column | bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return scorable rows matching `where`, with `columns` and their training `labels`.

    The `labels` array is null unless `needs_labels` is true for the row.
    """
    row_no = F.col("row_no")
    history_window = full_history_window("complete")
    target_row_no = F.when(F.col("shown") & F.col("asks"), row_no)
    min_row_no = F.min(target_row_no).over(history_window) - settings.reach
    max_row_no = F.max(target_row_no).over(history_window)
    flagged = features.withColumns(
        {"shown": where & is_scorable(settings), "asks": F.lit(needs_labels)}
    ).withColumn("in_reach", row_no.between(min_row_no, max_row_no))
    required_columns = ["row_no", "fwd", "shown", "asks", "in_reach", *columns]
    is_required = F.col("shown") | F.col("in_reach")
    required_rows = select_bars(
        flagged, *required_columns, where=is_required, settings=settings
    )
    if not set(columns) <= set(features.columns):
        # Exponential averages were added, so Spark has lost the partitioning information.
        required_rows = required_rows.repartition("symbol")

    blocks = _label_blocks(
        required_rows,
        F.struct("trade_date", "row_no", "asks", *columns),
        settings.reach,
    )
    window_size = F.least(row_no - settings.horizon, F.lit(settings.lookback))
    offset_from_end = row_no - settings.horizon - window_size - F.col("last_row")
    window_labels = F.when(
        F.col("asks"),
        F.slice("labels", offset_from_end.cast("int"), window_size.cast("int")),
    )
    return blocks.select("*", F.inline("shown")).select(
        *KEY_COLUMNS, *columns, window_labels.alias("labels")
    )


def label_statistics() -> dict[str, Column]:
    """Return the count, mean and population standard deviation of a row's training `labels`."""
    label_count = F.size("labels")
    first_label = F.col("labels")[0]

    def mean_of(transform: Callable[[Column], Column]) -> Column:
        return (
            F.aggregate("labels", F.lit(0.0), lambda acc, label: acc + transform(label))
            / label_count
        )

    # Shift by the first label so that constant labels have exactly zero standard deviation.
    mean_offset = mean_of(lambda label: label - first_label)
    mean_squared_offset = mean_of(
        lambda label: (label - first_label) * (label - first_label)
    )
    return {
        "train_rows": label_count.cast("long"),
        "label_mean": first_label + mean_offset,
        "label_sd": F.sqrt(
            F.greatest(mean_squared_offset - F.pow(mean_offset, 2), F.lit(0.0))
        ),
    }


def refit_windows(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the training window's date range and label statistics for each refit date."""
    train_start = F.coalesce(
        F.lag("trade_date", settings.reach).over(date_ordered_window("complete")),
        F.min("trade_date").over(full_history_window("complete")),
    )
    date_bounds = {"train_start": train_start, "train_end": train_end(settings)}
    windows = select_with_labels(
        features.withColumns(date_bounds),
        *date_bounds,
        where=is_refit_date(settings),
        settings=settings,
    )
    window_stats = windows.withColumns(label_statistics())
    return window_stats.select(
        *KEY_COLUMNS, "train_rows", *date_bounds, "label_mean", "label_sd"
    )


def _label_blocks(df: DataFrame, output_struct: Column, block_size: int) -> DataFrame:
    """Group rows into blocks, collecting each block's output rows (`shown`) and `labels`.

    The labels run from the start of the previous block through this block's `last_row`.
    """
    label = F.when(F.col("in_reach"), F.struct("row_no", "fwd"))
    previous_labels = F.coalesce(
        F.lag("labels").over(symbol_window().orderBy("block")), F.array()
    )
    return (
        df.groupBy("symbol", F.floor(F.col("row_no") / block_size).alias("block"))
        .agg(
            F.sort_array(F.collect_list(label))["fwd"].alias("labels"),
            F.max(label["row_no"]).alias("last_row"),
            F.collect_list(F.when(F.col("shown"), output_struct)).alias("shown"),
        )
        .withColumn("labels", F.concat(previous_labels, "labels"))
    )
