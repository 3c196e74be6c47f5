"""Jobs that build and inspect model training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.windows import date_ordered_window, full_history_window
from barcast.operators import labels, monitoring, preparation, training
from barcast.operators.features import (
    with_features,
    is_latest_complete_row,
    select_bars,
    select_complete,
)
from barcast.schemas import FEATURE_COLUMNS
from barcast.settings import DEFAULTS, Settings
from barcast.sources.state import open_state


def complete_features(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the bars that have all 17 features, with a per-symbol row number."""
    state = open_state(spark, data_dir, state_dir, settings)
    features_df = state.described_histories()
    return select_complete(
        features_df, "row_no", "close", *FEATURE_COLUMNS, settings=settings
    )


def forward_return(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label each complete row with its forward log return (over 10 complete rows by default)."""
    state = open_state(spark, data_dir, state_dir, settings)
    return select_complete(state.described_bars(), "label_date", "fwd")


def latest_feature_rows(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each symbol's scoring row and the number of incomplete bars after it."""
    state = open_state(spark, data_dir, state_dir, settings)
    newer_bar_count = F.count("*").over(full_history_window()) - F.row_number().over(
        date_ordered_window()
    )
    features_df = with_features(
        state.histories().withColumn("newer_bars", newer_bar_count), settings
    )
    columns = ["newer_bars", "close", *FEATURE_COLUMNS]
    return select_bars(
        features_df, *columns, where=is_latest_complete_row(), settings=settings
    )


def training_set(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the training set of all features and their labels."""
    state = open_state(spark, data_dir, state_dir, settings)
    labelled_df = training.labelled_rows(state.described_histories(), settings)
    return state.save("training_set", labelled_df)


def training_window(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest labelled rows (252 by default) of each symbol with enough training data."""
    state = open_state(spark, data_dir, state_dir, settings)
    return training.current_windows(state.described_bars(), settings)


def training_size_gate(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report whether each stored symbol has enough history to fit a model."""
    state = open_state(spark, data_dir, state_dir, settings)
    return training.history_sizes(state.described_bars(), settings)


def walk_forward_windows(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the training window for each past Friday, using only labels known as of that date."""
    state = open_state(spark, data_dir, state_dir, settings)
    return labels.refit_windows(state.described_bars(), settings)


def median_impute(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Impute missing features in recent bars with the training window's medians."""
    state = open_state(spark, data_dir, state_dir, settings)
    return preparation.impute_recent_bars(state.described_histories(), settings)


def scale_features(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Scale each symbol's training features to unit standard deviation, without centring."""
    state = open_state(spark, data_dir, state_dir, settings)
    training_df = training.current_windows(state.described_histories(), settings)
    return preparation.scale_per_symbol(training_df)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report features outside their training range, where tree models cannot extrapolate."""
    state = open_state(spark, data_dir, state_dir, settings)
    return monitoring.drift(state.described_histories(), settings)


def approx_feature_medians(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute imputation and scaling statistics for a pooled model over all labelled rows."""
    state = open_state(spark, data_dir, state_dir, settings)
    labelled_df = training.labelled_rows(state.described_histories(), settings)
    return preparation.pooled_feature_statistics(labelled_df)
