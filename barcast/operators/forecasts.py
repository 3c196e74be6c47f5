"""Deduplication of the forecast log, and reports on stored forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.dates import is_friday
from barcast.functions.numeric import is_finite
from barcast.schemas import KEY_COLUMNS


def first_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the first valid forecast per symbol and date, so re-runs never change history."""
    valid_forecasts = forecast_log.filter(
        F.col("trade_date").isNotNull() & is_finite("pred")
    )
    return valid_forecasts.groupBy(*KEY_COLUMNS).agg(
        F.min("forecast_id").alias("forecast_id"),
        F.min_by("pred", "forecast_id").alias("pred"),
    )


def stored_forecasts(forecast_log: DataFrame) -> DataFrame:
    return first_forecasts(forecast_log).drop("forecast_id")


def forecast_accuracy(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute forecast accuracy metrics per symbol against realized forward returns (`fwd`)."""
    error = F.col("pred") - F.col("fwd")
    return (
        forecasts.join(labels, KEY_COLUMNS, "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("forecasts"),
            F.count("fwd").alias("scored"),
            F.avg(error).alias("bias"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg((F.signum("pred") == F.signum("fwd")).cast("double")).alias(
                "hit_rate"
            ),
        )
    )


def top_forecasts_per_friday(forecasts: DataFrame, top_n: int) -> DataFrame:
    """Return each Friday's `top_n` forecasts. Spark limits each partition before the shuffle."""
    rank_window = Window.partitionBy("trade_date").orderBy(F.desc("pred"), "symbol")
    return (
        forecasts.filter(is_friday())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "trade_date",
            "place",
            "symbol",
            "pred",
            F.expm1("pred").alias("simple_return"),
        )
    )
