"""Signal generation: rank forecasts, apply the risk band, then apply the regime filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions import policy
from barcast.functions.numeric import mid_rank
from barcast.functions.windows import (
    date_ordered_window,
    symbol_window,
    full_history_window,
)
from barcast.operators.features import with_features
from barcast.operators.labels import select_with_labels
from barcast.operators.ranking import with_history_rank
from barcast.operators.watchlist import CUTOFF_COLUMNS, with_rules
from barcast.schemas import KEY_COLUMNS
from barcast.settings import DEFAULTS, Settings

# Forecast-date columns required for a signal; stop and take-profit levels also need `atr_pct`.
TREND_COLUMNS = ("close", "momentum")
MARKET_COLUMNS = (*TREND_COLUMNS, "atr_pct")


def with_signals(ranked: DataFrame, margin: Column | float = 0.0) -> DataFrame:
    """Add `pct`, `used_fallback`, `raw_signal`, `signal` and `signal_action`.

    Requires `history_pct`, `label_pct`, `momentum` and the symbol's rule columns. The regime
    filter blocks a signal once momentum opposes it by `margin`.
    """
    percentile_columns = {
        "pct": F.coalesce("history_pct", "label_pct"),
        "used_fallback": F.col("history_pct").isNull(),
    }
    return (
        ranked.withColumns(percentile_columns)
        .withColumn("raw_signal", _band_signal(F.col("pct")))
        .withColumn(
            "signal",
            _apply_regime_filter(F.col("raw_signal"), F.col("momentum"), margin),
        )
        .withColumn(
            "signal_action", policy.label_by_sign(F.col("signal"), policy.SIGNAL_LABELS)
        )
    )


def soft_signal() -> Column:
    """Return the signal under a relaxed regime filter that tolerates slightly adverse momentum."""
    return _apply_regime_filter(
        F.col("raw_signal"), F.col("momentum"), policy.SOFT_REGIME_MARGIN
    )


def stored_forecast_signals(
    forecasts: DataFrame,
    bars: DataFrame,
    rules: DataFrame,
    settings: Settings = DEFAULTS,
    market_columns: Sequence[str] = MARKET_COLUMNS,
    latest_only: bool = False,
) -> DataFrame:
    """Compute the signal for each stored forecast that matches a scorable row of a valid symbol.

    Forecasts are joined to the bars before the indicators are computed, so the join shares the
    shuffle by symbol that the windows require. Jobs that need no stop or take-profit levels can
    stay in the JVM by passing `TREND_COLUMNS` as `market_columns`.
    """
    valid_forecasts = with_rules(forecasts, rules)
    ranked = with_history_rank(valid_forecasts, settings).drop("history")
    features = with_features(
        _filter_to_forecast_symbols(attach_forecasts(bars, ranked), valid_forecasts),
        settings,
    )
    if latest_only:
        row_no = F.col("row_no")
        forecast = F.col("forecast")
        latest_row_no = F.max(F.when(forecast.isNotNull(), row_no)).over(
            full_history_window("complete")
        )
        features = features.withColumn(
            "forecast", F.when(row_no == latest_row_no, forecast)
        )
    return attached_signals(features, settings, market_columns)


def scenario_signals(
    forecasts: DataFrame,
    bars: DataFrame,
    rules: DataFrame,
    rebalance_rules: Sequence[str],
    margin_percents: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute `stored_forecast_signals` for each combination of `rebalance` and `margin_percent`.

    Only forecasts are exploded per scenario. The indicators are computed once.
    """
    valid_forecasts = with_rules(forecasts, rules.drop("rebalance"))
    forecasts_by_rule = valid_forecasts.withColumn(
        "rebalance", F.explode(F.lit(list(rebalance_rules)))
    )
    ranked = (
        with_history_rank(forecasts_by_rule, settings, within=["rebalance"])
        .groupBy(valid_forecasts.columns)
        .agg(
            F.collect_list(F.struct("rebalance", "on_rebalance", "history_pct")).alias(
                "ranks"
            )
        )
    )
    forecast_bars = select_with_labels(
        with_features(
            _filter_to_forecast_symbols(
                attach_forecasts(bars, ranked), valid_forecasts
            ),
            settings,
        ),
        *MARKET_COLUMNS,
        "forecast",
        where=F.col("forecast").isNotNull(),
        needs_labels=F.exists("forecast.ranks.history_pct", F.isnull),
        settings=settings,
    )
    label_pct = mid_rank(F.col("forecast.pred"), F.col("labels")).alias("label_pct")
    scenarios = (
        forecast_bars.select(*KEY_COLUMNS, *MARKET_COLUMNS, label_pct, "forecast.*")
        .repartition("symbol")
        .select("*", F.inline("ranks"))
        .withColumn("margin_percent", F.explode(F.lit(list(margin_percents))))
    )
    return with_signals(scenarios.drop("ranks"), F.col("margin_percent") / 100)


def attach_forecasts(bars: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add the matching row of `ranked` as a `forecast` struct, or null if there is no match.

    `ranked` has one row per symbol and date, so a symbol's rows fit in an array. Joining these
    arrays on symbol keeps `bars` partitioned by symbol, as the downstream windows require.
    """
    forecast = F.struct(
        *[name for name in ranked.columns if name not in KEY_COLUMNS]
    ).alias("forecast")
    dated_forecasts = F.collect_list(F.struct("trade_date", forecast))
    forecast_arrays = ranked.groupBy("symbol").agg(
        dated_forecasts["trade_date"].alias("dates"),
        dated_forecasts["forecast"].alias("forecasts"),
    )
    index = F.array_position("dates", F.col("trade_date")).cast("int") - 1
    matched_forecast = F.get("forecasts", index).alias("forecast")
    return bars.join(forecast_arrays, "symbol", "left").select(
        *bars.columns, matched_forecast
    )


def attached_signals(
    features: DataFrame,
    settings: Settings = DEFAULTS,
    market_columns: Sequence[str] = MARKET_COLUMNS,
) -> DataFrame:
    """Compute signals from feature rows with ranked forecasts added by `attach_forecasts`."""
    forecast_bars = select_with_labels(
        features,
        *market_columns,
        "forecast",
        where=F.col("forecast").isNotNull(),
        needs_labels=F.col("forecast.history_pct").isNull(),
        settings=settings,
    )
    label_pct = mid_rank(F.col("forecast.pred"), F.col("labels")).alias("label_pct")
    ranked = forecast_bars.select(
        *KEY_COLUMNS, *market_columns, label_pct, "forecast.*"
    )
    return with_signals(ranked, settings.regime_margin)


def new_forecast_signals(
    incoming: DataFrame,
    stored: DataFrame,
    rules: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute signals for incoming forecasts, which must include `label_pct` and `MARKET_COLUMNS`.

    Each date's signal uses its incoming forecast. The ranking history for later dates uses the
    stored forecast if one exists, because saving the incoming forecast will not overwrite it.
    """
    timeline = incoming.join(
        stored.select(*KEY_COLUMNS, F.col("pred").alias("stored_pred")),
        KEY_COLUMNS,
        "full",
    )
    history_value = F.coalesce("stored_pred", "pred")
    ranked = with_history_rank(with_rules(timeline, rules), settings, history_value)
    ranked_incoming = ranked.filter(F.col("pred").isNotNull()).drop(
        "stored_pred", "history"
    )
    return with_signals(ranked_incoming, settings.regime_margin)


def latest_per_symbol(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(symbol_window().orderBy(F.desc("trade_date")))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def compare_policies(
    signals: DataFrame, risk_bands: DataFrame, margin: float = 0.0
) -> DataFrame:
    """Count rebalance outcomes per symbol, risk band, `long_only` and `regime_filter` setting.

    Lagged inputs are computed before the rows are exploded per policy, so the exploded rows
    can be aggregated without a sort or shuffle.
    """
    bands = risk_bands.agg(
        F.collect_list(F.struct("risk_band", *CUTOFF_COLUMNS))
    ).scalar()
    flag_values = F.lit([False, True])
    rebalances = signals.filter("on_rebalance").select(
        "symbol",
        "pct",
        "momentum",
        F.lag("pct").over(date_ordered_window()).alias("last_pct"),
        F.lag("momentum").over(date_ordered_window()).alias("last_momentum"),
    )
    signal = _apply_regime_filter(_band_signal(F.col("pct")), F.col("momentum"), margin)
    previous_signal = _apply_regime_filter(
        _band_signal(F.col("last_pct")), F.col("last_momentum"), margin
    )
    return (
        rebalances.withColumn("bands", bands)
        .select("*", F.inline("bands"))
        .withColumn("long_only", F.explode(flag_values))
        .withColumn("regime_filter", F.explode(flag_values))
        .withColumns({"signal": signal, "previous": previous_signal})
        .groupBy("symbol", "risk_band", "long_only", "regime_filter")
        .agg(
            F.count_if(F.col("signal") == 1).alias("longs"),
            F.count_if(F.col("signal") == 0).alias("flats"),
            F.count_if(F.col("signal") == -1).alias("shorts"),
            F.count_if(F.col("signal") != F.col("previous")).alias("changes"),
        )
    )


def signal_reason() -> Column:
    """Return the reason code for the rule that determined a row's signal."""
    return (
        F.when(F.col("signal") == 1, "reached_buy_cutoff")
        .when(F.col("signal") == -1, "reached_sell_cutoff")
        .when(F.col("raw_signal") == 1, "long_blocked_by_trend")
        .when(F.col("raw_signal") == -1, "short_blocked_by_trend")
        .when(F.col("pct") <= F.col("sell_cutoff"), "short_blocked_by_long_only")
        .otherwise("between_cutoffs")
    )


def _filter_to_forecast_symbols(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Drop symbols without forecasts before windowing. The semi join shares the windows' shuffle."""
    return bars.join(forecasts.select("symbol").distinct(), "symbol", "left_semi")


def _band_signal(pct: Column) -> Column:
    return policy.band_signal(
        pct, F.col("buy_cutoff"), F.col("sell_cutoff"), F.col("long_only")
    )


def _apply_regime_filter(
    signal: Column, momentum: Column, margin: Column | float = 0.0
) -> Column:
    return policy.apply_trend_filter(signal, momentum, F.col("regime_filter"), margin)
