"""Checks for price anomalies and feature drift in valid data that could mislead a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.windows import date_ordered_window
from barcast.operators.features import is_latest_complete_row, select_bars
from barcast.operators.preparation import MIN_STDDEV
from barcast.operators.training import in_current_window, is_scorable
from barcast.schemas import FEATURE_COLUMNS, KEY_COLUMNS
from barcast.settings import DEFAULTS, Settings

# Common split ratios (new shares per old share), and a relative tolerance for same-day price moves.
SPLIT_FACTORS = (1.5, 2.0, 3.0, 4.0, 5.0, 10.0, 20.0)
SPLIT_TOLERANCE = 0.06


def detect_price_jumps(bars: DataFrame, least_factor: float) -> DataFrame:
    """Return closes that rise or fall from the previous close by a factor of `least_factor` or more.

    `kind` is `bad_tick` if the next close reverts; the reversion itself is not reported. Otherwise
    it is `split` or `reverse_split` if the ratio is near a common `split_factor`, or `unexplained`.
    Null, zero and negative closes are skipped.
    """
    if least_factor <= 1:
        raise ValueError(f"least_factor must be above 1, got {least_factor!r}")
    close, previous_close, next_close = map(
        F.col, ["close", "previous_close", "next_close"]
    )

    def is_jump(left: Column, right: Column) -> Column:
        return F.coalesce(_symmetric_ratio(left, right) >= least_factor, F.lit(False))

    def matches_split_factor(factor: float) -> Column:
        return (
            F.abs(_symmetric_ratio(close, previous_close) / factor - 1)
            <= SPLIT_TOLERANCE
        )

    window = date_ordered_window()
    is_spike = F.col("spike")
    reverts = is_jump(close, next_close) & ~is_jump(previous_close, next_close)
    split_factor = F.coalesce(
        *[F.when(matches_split_factor(factor), factor) for factor in SPLIT_FACTORS]
    )
    kind = (
        F.when(is_spike, "bad_tick")
        .when(F.col("split_factor").isNull(), "unexplained")
        .when(close < previous_close, "split")
        .otherwise("reverse_split")
    )
    return (
        bars.filter(close > 0)
        .withColumns(
            {
                "previous_close": F.lag(close).over(window),
                "next_close": F.lead(close).over(window),
            }
        )
        .withColumn("spike", is_jump(previous_close, close) & reverts)
        .withColumn("after_spike", F.lag(is_spike, default=False).over(window))
        .filter(is_jump(previous_close, close) & ~F.col("after_spike"))
        .withColumn("split_factor", F.when(~is_spike, split_factor))
        .select(
            *KEY_COLUMNS,
            "previous_close",
            "close",
            "next_close",
            kind.alias("kind"),
            "split_factor",
        )
    )


def drift(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the row to forecast with the training distribution, per symbol and feature.

    `z_score` is null for a constant feature. `features` is the output of `with_features`. Symbols
    with too little history to train a model are omitted.
    """
    flags = {
        "trains": in_current_window(settings),
        "is_target": is_latest_complete_row() & is_scorable(settings),
    }
    is_training, is_target = map(F.col, flags)
    model_rows = select_bars(
        features.withColumns(flags),
        *flags,
        *FEATURE_COLUMNS,
        where=is_training | is_target,
        settings=settings,
    )

    def summarize_feature(name: str) -> Column:
        train_value = F.when(is_training, F.col(name))
        return F.struct(
            F.lit(name).alias("feature"),
            F.max(F.when(is_target, F.col(name))).alias("value"),
            F.min(train_value).alias("train_min"),
            F.max(train_value).alias("train_max"),
            F.avg(train_value).alias("mean"),
            F.stddev_pop(train_value).alias("deviation"),
        )

    summaries = model_rows.groupBy("symbol").agg(
        F.max("trade_date").alias("trade_date"),
        F.array(*map(summarize_feature, FEATURE_COLUMNS)).alias("all"),
    )
    value, stddev = F.col("value"), F.col("deviation")
    range_excess = F.greatest(F.col("train_min") - value, value - F.col("train_max"))
    return summaries.select(*KEY_COLUMNS, F.inline("all")).select(
        *KEY_COLUMNS,
        "feature",
        "value",
        "train_min",
        "train_max",
        F.when(stddev >= MIN_STDDEV, (value - F.col("mean")) / stddev).alias("z_score"),
        (range_excess > MIN_STDDEV).alias("out_of_range"),
    )


def _symmetric_ratio(left: Column, right: Column) -> Column:
    return F.greatest(left / right, right / left)
