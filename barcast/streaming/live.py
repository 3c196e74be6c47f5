"""Live streaming job in which each new bar triggers a signal run for its symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.models.per_symbol import forecast
from barcast.operators.bars import repartition_by_symbol, union_with_new_flag
from barcast.operators.features import with_features
from barcast.operators.positions import apply_signals
from barcast.operators.signals import MARKET_COLUMNS, new_forecast_signals
from barcast.operators.vendors import first_arrivals
from barcast.schemas import DECISION_SCHEMA, KEY_COLUMNS
from barcast.session import materialize
from barcast.sources.state import RunState
from barcast.sources.table import VersionedTable
from barcast.streaming.bars import refresh_high_water_marks


def get_live_runs_table(state: RunState) -> VersionedTable:
    """Return the table of all live decisions, including those for dates already in the ledger."""
    return state.table("live_runs", DECISION_SCHEMA)


def run_on_new_bars(
    bar_stream: DataFrame, rules: DataFrame, state: RunState
) -> DataStreamWriter:
    """Ingest new bars, refit models and publish decisions. Bars must arrive in `fetched_at` order.

    Each micro-batch writes its decisions first and its bars last. If it is interrupted in between,
    the retry treats the same bars as new and publishes the recorded decisions instead of ones
    recomputed from partially updated positions.
    """
    runs_table = get_live_runs_table(state)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_bars = materialize(
            first_arrivals(batch_df, refresh_high_water_marks(state.bars))
        )
        if new_bars.isEmpty():
            return
        runs_table.append_missing(
            materialize(_decide_on_new_bars(new_bars, rules, state))
        )
        state.store(runs_table.read().join(new_bars, KEY_COLUMNS, "left_semi"))
        state.bars.append(new_bars)

    return bar_stream.writeStream.foreachBatch(process_batch)


def _decide_on_new_bars(
    new_bars: DataFrame, rules: DataFrame, state: RunState
) -> DataFrame:
    """Return one decision per new bar. Forecasts are independent, so all are fitted at once."""
    settings = state.settings
    stored_bars = state.bars.read()
    num_new_bars = new_bars.count()
    affected_rules = rules.filter("valid").join(new_bars, "symbol", "left_semi")
    num_rows = stored_bars.count() + num_new_bars
    # Co-partition both sides; otherwise the join would choose its own partition count.
    symbols = repartition_by_symbol(
        affected_rules.select("symbol"), num_rows
    ).distinct()
    bars = repartition_by_symbol(
        union_with_new_flag(stored_bars, new_bars), num_rows
    ).join(symbols, "symbol")
    features = with_features(bars, settings)
    new_forecasts = forecast(
        features, F.col("is_new"), MARKET_COLUMNS, settings, expected_fits=num_new_bars
    )
    stored_forecasts = (
        state.forecasts.start().read().join(affected_rules, "symbol", "left_semi")
    )
    signals = new_forecast_signals(
        new_forecasts, stored_forecasts, affected_rules, settings
    )
    return apply_signals(signals, state.positions.read(), settings)
