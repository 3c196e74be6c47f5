"""Jobs that inspect each stage from stored forecast to position without modifying live state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions import policy
from barcast.functions.numeric import mid_rank
from barcast.operators import ranking, signals
from barcast.operators.features import (
    with_features,
    is_latest_complete_row,
    select_bars,
    select_complete,
)
from barcast.operators.labels import select_with_labels
from barcast.operators.ledger import ledger_rows
from barcast.operators.positions import apply_signals
from barcast.operators.watchlist import CUTOFF_COLUMNS
from barcast.schemas import KEY_COLUMNS, LEDGER_VALUE_COLUMNS
from barcast.settings import DEFAULTS, WEEKDAY_RULES, Settings
from barcast.sources.state import RunState, open_state


def regime_momentum(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the momentum (over 126 rows by default) and trend regime of each complete row."""
    state = open_state(spark, data_dir, state_dir, settings)
    bars_df = state.described_bars()
    regime = policy.label_by_sign(F.col("momentum"), policy.REGIME_LABELS)
    return select_complete(bars_df, "close", "momentum").withColumn("regime", regime)


def stop_take_levels(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute stop-loss and take-profit levels for long and short entries on each complete row."""
    state = open_state(spark, data_dir, state_dir, settings)
    bars_df = state.described_bars()
    levels = {
        **policy.levels(1, settings, "long_"),
        **policy.levels(-1, settings, "short_"),
    }
    return select_complete(bars_df, "close", "atr_pct", settings=settings).withColumns(
        levels
    )


def regime_levels_screen(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Screen each symbol, without a model, for the direction its regime permits and exit levels."""
    state = open_state(spark, data_dir, state_dir, settings)
    bars_df = state.described_bars()
    momentum = F.col("momentum")
    significant_momentum = F.when(F.abs(momentum) >= settings.regime_margin, momentum)
    permitted = F.coalesce(
        policy.label_by_sign(significant_momentum, policy.PERMITTED_LABELS),
        F.lit("both"),
    )
    return (
        select_bars(
            bars_df,
            *signals.MARKET_COLUMNS,
            where=is_latest_complete_row(),
            settings=settings,
        )
        .withColumn("regime", policy.label_by_sign(momentum, policy.REGIME_LABELS))
        .select(
            *KEY_COLUMNS,
            "close",
            "momentum",
            "regime",
            "atr_pct",
            permitted.alias("permitted"),
        )
        .withColumns(policy.levels(F.signum(significant_momentum), settings))
    )


def as_of_lookup(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each stored forecast to the close, momentum and ATR for its exact date."""
    state = open_state(spark, data_dir, state_dir, settings)
    bars_df = _get_bars_for_forecast_symbols(state)
    columns = ["pred", "row_no", "close", "momentum", "atr", "atr_pct"]
    is_complete_with_forecast = F.col("complete") & F.col("pred").isNotNull()
    return select_bars(
        bars_df, *columns, where=is_complete_with_forecast, settings=settings
    )


def recent_weekly_forecasts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the earlier forecasts that each symbol's latest forecast is ranked against."""
    state = open_state(spark, data_dir, state_dir, settings)
    return ranking.current_history(_get_forecasts_with_rebalance_rule(state), settings)


def rolling_percentile(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each stored forecast against its symbol's previous 20 rebalance-date forecasts."""
    state = open_state(spark, data_dir, state_dir, settings)
    forecasts_df = _get_forecasts_with_rebalance_rule(state)
    ranked_df = ranking.with_history_rank(forecasts_df, settings)
    return ranked_df.select(
        *KEY_COLUMNS, "pred", "history_n", F.col("history_pct").alias("pct")
    )


def fallback_percentile(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each stored forecast against the labels in its model's training window."""
    state = open_state(spark, data_dir, state_dir, settings)
    bars_df = _get_bars_for_forecast_symbols(state)
    pred, labels = F.col("pred"), F.col("labels")
    forecasts_df = select_with_labels(
        bars_df, "pred", where=pred.isNotNull(), settings=settings
    )
    train_rows = F.size(labels).cast("long").alias("train_rows")
    return forecasts_df.select(
        *KEY_COLUMNS, "pred", train_rows, mid_rank(pred, labels).alias("pct")
    )


def approx_label_percentile(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each stored forecast against the labels of all symbols, as a pooled model would."""
    state = open_state(spark, data_dir, state_dir, settings)
    labels_df = select_complete(state.described_bars(), "fwd")
    return ranking.with_pooled_label_rank(state.forecasts.read(), labels_df)


def band_signals(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map each forecast's percentile to long, flat or short using its symbol's risk band."""
    state = open_state(spark, data_dir, state_dir, settings)
    signals_df = _compute_stored_forecast_signals(state, signals.TREND_COLUMNS)
    return signals_df.select(
        *KEY_COLUMNS, "pred", "pct", "used_fallback", "risk_band", "raw_signal"
    )


def regime_filtered_signals(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Block counter-trend signals and include the soft regime filter's signal for comparison."""
    state = open_state(spark, data_dir, state_dir, settings)
    signals_df = _compute_stored_forecast_signals(state, signals.TREND_COLUMNS)
    columns = [
        "close",
        "pred",
        "pct",
        "momentum",
        "raw_signal",
        "signal",
        "signal_action",
    ]
    return signals_df.select(
        *KEY_COLUMNS, *columns, signals.soft_signal().alias("soft_signal")
    )


def policy_sweep(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare risk bands and policy flags by each symbol's long, short and trade frequency."""
    state = open_state(spark, data_dir, state_dir, settings)
    signals_df = _compute_stored_forecast_signals(state, signals.TREND_COLUMNS)
    return signals.compare_policies(
        signals_df, state.inputs.table("risk_bands"), settings.regime_margin
    )


def latest_signals(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each symbol's position and exit levels from its latest stored forecast."""
    state = open_state(spark, data_dir, state_dir, settings)
    columns = [
        "on_rebalance",
        *LEDGER_VALUE_COLUMNS,
        "suggested_stop",
        "suggested_take",
    ]
    return get_latest_decisions(state).select(*KEY_COLUMNS, *columns)


def signal_explanations(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report which rule determined the signal for each symbol's latest stored forecast."""
    state = open_state(spark, data_dir, state_dir, settings)
    return _compute_stored_forecast_signals(
        state, signals.TREND_COLUMNS, newest_only=True
    ).select(
        *KEY_COLUMNS,
        "signal_action",
        signals.signal_reason().alias("reason"),
        F.expm1("pred").alias("simple_return"),
        "pct",
        "history_n",
        *CUTOFF_COLUMNS,
        "momentum",
    )


def signal_history(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the full ledger by replaying all stored forecasts under the current rules."""
    state = open_state(spark, data_dir, state_dir, settings)
    signals_df = _compute_stored_forecast_signals(state, signals.MARKET_COLUMNS)
    replay_state = state.apart("replays/stored_forecasts")
    return replay_state.ledger.replace(
        ledger_rows(apply_signals(signals_df, settings=settings))
    )


def what_if_ledgers(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
    rebalance_rules: Sequence[str] = WEEKDAY_RULES,
    margin_percents: Sequence[int] = (0, 5),
) -> DataFrame:
    """Rebuild the ledger for each combination of rebalance rule and regime filter margin."""
    # Validate each scenario: Settings rejects an unknown rule or negative margin on construction.
    for rule, percent in product(rebalance_rules, margin_percents):
        replace(settings, rebalance=rule, regime_margin=percent / 100)
    state = open_state(spark, data_dir, state_dir, settings)
    input_dfs = state.forecasts.read(), state.bars.read(), state.inputs.rules(settings)
    param_grid = sorted(set(rebalance_rules)), sorted(set(margin_percents))
    scenario_columns = ["rebalance", "margin_percent"]
    signals_df = signals.scenario_signals(*input_dfs, *param_grid, settings)
    decisions_df = apply_signals(signals_df, settings=settings, within=scenario_columns)
    return decisions_df.select(
        "symbol", *scenario_columns, "trade_date", *LEDGER_VALUE_COLUMNS
    )


def get_latest_decisions(state: RunState) -> DataFrame:
    """Return the decision for each symbol's latest stored forecast, given its saved position."""
    latest_signals_df = _compute_stored_forecast_signals(
        state, signals.MARKET_COLUMNS, newest_only=True
    )
    return apply_signals(latest_signals_df, state.positions.read(), state.settings)


def _compute_stored_forecast_signals(
    state: RunState, market_columns: Sequence[str], newest_only: bool = False
) -> DataFrame:
    rules_df = state.inputs.rules(state.settings)
    bars_df = (
        state.bars.read()
        if market_columns == signals.TREND_COLUMNS
        else state.histories()
    )
    return signals.stored_forecast_signals(
        state.forecasts.read(),
        bars_df,
        rules_df,
        state.settings,
        market_columns,
        newest_only,
    )


def _get_bars_for_forecast_symbols(state: RunState) -> DataFrame:
    bars_df = state.bars.read().join(state.forecasts.read(), KEY_COLUMNS, "left")
    return with_features(bars_df, state.settings)


def _get_forecasts_with_rebalance_rule(state: RunState) -> DataFrame:
    """Return stored forecasts with their symbol's `rebalance` rule if valid, else the default."""
    watchlist_df = state.inputs.table("watchlist").select("symbol", "rebalance")
    forecasts_df = state.forecasts.read().join(watchlist_df, "symbol", "left")
    rule = F.col("rebalance")
    settings = state.settings
    resolved_rule = F.when(rule.isin(settings.listed_rebalance_rules), rule).otherwise(
        settings.rebalance
    )
    return forecasts_df.withColumn("rebalance", resolved_rule)
