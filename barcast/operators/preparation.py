"""Feature imputation and scaling, using statistics from training rows only."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.windows import symbol_window, expanding_window
from barcast.operators.features import select_bars
from barcast.operators.training import in_current_window
from barcast.schemas import FEATURE_COLUMNS, KEY_COLUMNS
from barcast.settings import DEFAULTS, Settings

# A feature with a lower standard deviation counts as constant; scaling would amplify rounding error.
MIN_STDDEV = 1e-9

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def impute_recent_bars(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return bars from the start of the current training window, imputing nulls with its medians.

    `filled` counts the features that were null in each row.
    """
    flagged = features.withColumn("trains", in_current_window(settings))
    has_window_started = F.max("trains").over(expanding_window())
    recent_bars = select_bars(
        flagged, "trains", *FEATURE_COLUMNS, where=has_window_started, settings=settings
    )

    def impute_feature(name: str) -> Column:
        median = F.median(F.when(F.col("trains"), F.col(name))).over(symbol_window())
        return F.coalesce(name, median).alias(name)

    null_count = reduce(
        add, [F.col(name).isNull().cast("int") for name in FEATURE_COLUMNS]
    )
    return recent_bars.select(
        *KEY_COLUMNS, *map(impute_feature, FEATURE_COLUMNS), null_count.alias("filled")
    )


def scale_per_symbol(training_rows: DataFrame) -> DataFrame:
    """Divide each feature by its per-symbol population standard deviation, without centring."""
    window = symbol_window()
    stddevs = {
        f"{name}_sd": F.stddev_pop(name).over(window) for name in FEATURE_COLUMNS
    }

    def scale_feature(name: str) -> Column:
        stddev = F.col(f"{name}_sd")
        divisor = F.when(stddev >= MIN_STDDEV, stddev).otherwise(1.0)
        return (F.col(name) / divisor).alias(name)

    return training_rows.withColumns(stddevs).select(
        *KEY_COLUMNS, *map(scale_feature, FEATURE_COLUMNS)
    )


def pooled_feature_statistics(training_rows: DataFrame) -> DataFrame:
    """Compute each feature's row count, approximate median and stddev across symbols in one pass."""
    statistics = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n"),
            F.percentile_approx(name, 0.5, QUANTILE_ACCURACY).alias("approx_median"),
            F.stddev_pop(name).alias("deviation"),
        )
        for name in FEATURE_COLUMNS
    ]
    return training_rows.agg(F.array(*statistics).alias("all")).select(F.inline("all"))
