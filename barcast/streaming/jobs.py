"""Streaming job entry points. Each job replays its input table and returns the final result.

A job stores its checkpoint and its own tables under `streams/<name>` in the state directory. On
restart, it processes the rows added to its input since the previous run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.dates import time_since_epoch
from barcast.operators.ledger import ledger_rows
from barcast.schemas import INPUT_SCHEMAS, KEY_COLUMNS
from barcast.session import materialize_bucketed, run_concurrently
from barcast.settings import DEFAULTS, Settings
from barcast.sources.inputs import PRIOR_RUN_INPUTS
from barcast.sources.state import RunState, open_state
from barcast.sources.table import VersionedTable
from barcast.streaming import bars, forecasts, indicators, live
from barcast.streaming.replay import resolve_replay_dir, replay, warn_of_late_rows


def stream_bar_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Append incoming bars to the bar store, ignoring late-arriving dates and corrections."""
    state = open_state(spark, data_dir, state_dir)
    _run_incremental_load(
        state, "bar_ingest", lambda stream: bars.ingest_bars(stream, state.bars)
    )
    return state.bars.read_marked()


def stream_weekly_buckets(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate vendor bars into weekly windows and flag the weeks that have a Friday bar."""
    state = open_state(spark, data_dir, state_dir)
    replay_dir = f"{state.folder}/streams/weekly_buckets"
    weekly_updates = VersionedTable(spark, f"{replay_dir}/weeks", bars.WEEK_SCHEMA)
    replay(
        state.inputs.table("vendor_bars"),
        time_since_epoch("fetched_at"),
        replay_dir,
        lambda stream: bars.track_weekly_deliveries(stream, weekly_updates),
    )
    return bars.aggregate_weekly_stats(weekly_updates.read())


def stream_indicator_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each symbol's EMAs, MACD and ATR without rereading its history."""
    state = open_state(spark, data_dir, state_dir, settings)
    raw_bars = state.inputs.table("daily_bars")
    replay_dir = resolve_replay_dir(
        raw_bars, _date_sort_key(), f"{state.folder}/streams/indicator_state"
    )
    state_table = VersionedTable(
        spark, f"{replay_dir}/indicators", indicators.INDICATOR_SCHEMA
    )
    replay(
        raw_bars,
        _date_sort_key(),
        replay_dir,
        lambda stream: indicators.track_indicators(stream, state_table, settings),
    )
    return indicators.get_current_indicators(state_table.read())


def stream_forecast_store(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Store the first streamed forecast per symbol and date; reruns never overwrite it."""
    state = open_state(spark, data_dir, state_dir)
    forecast_log = state.inputs.table("forecast_log")
    sort_key = F.col("forecast_id")
    replay_dir = resolve_replay_dir(
        forecast_log, sort_key, f"{state.folder}/streams/forecast_store"
    )
    history_table = VersionedTable(
        spark, f"{replay_dir}/forecasts", INPUT_SCHEMAS["forecast_log"]
    )
    replay(
        forecast_log,
        sort_key,
        replay_dir,
        lambda stream: forecasts.store_forecasts(stream, history_table),
    )
    return history_table.read().select(*KEY_COLUMNS, "forecast_id", "pred")


def stream_position_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each symbol's ranking history and position over the forecast stream."""
    state = open_state(spark, data_dir, state_dir, settings)
    state_table = _decide_stored_forecasts(
        state, _resolve_decision_dir(state, "position_state")
    )
    return state_table.read().select(*forecasts.STATE_COLUMNS)


def stream_signal_sink(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each incoming forecast, append a ledger row and replace the snapshot, exactly once."""
    state = open_state(spark, data_dir, state_dir, settings)
    sink = RunState(
        spark, _resolve_decision_dir(state, "signal_sink"), settings=settings
    )

    def publish(decisions: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: sink.add_ledger_rows(decisions),
            lambda: sink.save_snapshots(decisions),
        )

    _decide_stored_forecasts(state, sink.folder, publish)
    snapshots = sink.snapshots.read().select(
        F.col("ticker").alias("symbol"), "timestamp"
    )
    in_snapshot = F.col("timestamp").cast("date").eqNullSafe(F.col("trade_date"))
    ledger_entries = ledger_rows(sink.ledger.read()).join(snapshots, "symbol", "left")
    return ledger_entries.withColumn("in_snapshot", in_snapshot).drop("timestamp")


def stream_signal_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the live job from saved state: ingest new bars, refit models and publish decisions."""
    state = open_state(
        spark, data_dir, state_dir, settings, optional=PRIOR_RUN_INPUTS
    ).finish()
    rules = state.inputs.rules(settings)
    _run_incremental_load(
        state, "signal_run", lambda stream: live.run_on_new_bars(stream, rules, state)
    )
    return ledger_rows(live.get_live_runs_table(state).read())


def _run_incremental_load(
    state: RunState, stream_name: str, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay new vendor bars through `job`, warning about late arrivals.

    The bar store can't be rolled back, so late deliveries only add dates after the last stored one.
    """
    vendor_bars = state.inputs.table("vendor_bars")
    sort_key = time_since_epoch("fetched_at")
    replay_dir = f"{state.folder}/streams/{stream_name}"
    warn_of_late_rows(vendor_bars, sort_key, replay_dir)
    replay(vendor_bars, sort_key, replay_dir, job)


def _date_sort_key() -> Column:
    return F.unix_date("trade_date")


def _resolve_decision_dir(state: RunState, stream_name: str) -> str:
    forecast_log = state.inputs.table("forecast_log")
    return resolve_replay_dir(
        forecast_log, _date_sort_key(), f"{state.folder}/streams/{stream_name}"
    )


def _decide_stored_forecasts(
    state: RunState, replay_dir: str, publish: Callable[[DataFrame], None] | None = None
) -> VersionedTable:
    inputs, settings = state.inputs, state.settings
    state_table = VersionedTable(
        state.spark, f"{replay_dir}/memory", forecasts.STATE_SCHEMA
    )
    num_buckets = state.history_tasks()
    market_features = materialize_bucketed(
        forecasts.compute_market_features(state.histories(), settings),
        "symbol",
        num_buckets,
    )
    rules = inputs.rules(settings)
    replay(
        inputs.table("forecast_log"),
        _date_sort_key(),
        replay_dir,
        lambda stream: forecasts.decide_forecasts(
            stream, market_features, rules, state_table, publish, settings, num_buckets
        ),
    )
    return state_table
