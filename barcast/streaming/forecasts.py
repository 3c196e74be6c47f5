"""Streaming jobs for forecasts: deduplicated ingestion and incremental trading decisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.windows import date_ordered_window
from barcast.operators.features import with_features, select_complete
from barcast.operators.forecasts import first_forecasts, stored_forecasts
from barcast.operators.positions import upsert_positions, apply_signals
from barcast.operators.ranking import next_history, with_history_rank
from barcast.operators.signals import (
    MARKET_COLUMNS,
    attach_forecasts,
    attached_signals,
    latest_per_symbol,
)
from barcast.operators.watchlist import with_rules
from barcast.schemas import POSITION_SCHEMA, POSITION_VALUE_COLUMNS
from barcast.session import materialize
from barcast.settings import DEFAULTS, Settings
from barcast.sources.table import VersionedTable

STATE_SCHEMA = f"{POSITION_SCHEMA}, last_seen date, recent_preds array<double>"
STATE_COLUMNS = ["symbol", "last_seen", "recent_preds", *POSITION_VALUE_COLUMNS]


def store_forecasts(
    forecast_log: DataFrame, history_table: VersionedTable
) -> DataStreamWriter:
    """Store the first valid forecast per symbol and date; rows must arrive in `forecast_id` order.

    Rows are deduplicated against `history_table`, so duplicates can arrive arbitrarily late.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history_table.append_missing(first_forecasts(batch_df))

    return forecast_log.writeStream.foreachBatch(process_batch)


def compute_market_features(
    bars: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bar features needed for decisions. Compute them once, not for every batch."""
    features = with_features(bars, settings)
    return select_complete(
        features, "complete", "row_no", "fwd", *MARKET_COLUMNS, settings=settings
    )


def decide_forecasts(
    forecast_log: DataFrame,
    market_features: DataFrame,
    rules: DataFrame,
    state_table: VersionedTable,
    publish_fn: Callable[[DataFrame], object] | None = None,
    settings: Settings = DEFAULTS,
    num_buckets: int | None = None,
) -> DataStreamWriter:
    """Compute decisions for forecasts arriving in date order, using the batch jobs' operators.

    `state_table` holds one row per symbol: the last processed date, the forecasts to rank against
    and the position. It is written after `publish_fn` handles a batch's decisions. A failure in
    between replays the same decisions, so `publish_fn` must be idempotent.

    If `market_features` is bucketed by symbol into `num_buckets`, the forecasts are repartitioned
    to match, so no batch shuffles the features.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        prev_state = state_table.read()
        ranked_df = materialize(
            _rank_new_forecasts(batch_df, prev_state, rules, settings)
        )
        signals = _compute_signals(
            ranked_df.drop("recent_preds"), market_features, settings, num_buckets
        )
        decisions = apply_signals(signals, prev_state, settings)
        if publish_fn:
            decisions = materialize(decisions)
            publish_fn(decisions)
        state_table.replace(_build_next_state(prev_state, ranked_df, decisions))

    return forecast_log.writeStream.foreachBatch(process_batch)


def _rank_new_forecasts(
    batch_df: DataFrame, prev_state: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Rank the batch's forecasts for new dates and set `recent_preds` on each symbol's last row."""
    is_new = F.col("last_seen").isNull() | (F.col("trade_date") > F.col("last_seen"))
    new_forecasts = (
        with_rules(stored_forecasts(batch_df), rules)
        .join(
            prev_state.select("symbol", "last_seen", "recent_preds"), "symbol", "left"
        )
        .filter(is_new)
    )
    ranked_df = with_history_rank(
        new_forecasts, settings, carried=F.coalesce("recent_preds", F.array())
    )
    is_last = F.lead("trade_date").over(date_ordered_window()).isNull()
    recent_preds = F.when(is_last, next_history(settings))
    return ranked_df.withColumn("recent_preds", recent_preds).drop(
        "last_seen", "history"
    )


def _compute_signals(
    ranked_df: DataFrame,
    market_features: DataFrame,
    settings: Settings,
    num_buckets: int | None = None,
) -> DataFrame:
    """Join forecasts to market features and compute signals.

    Market rows dated before the batch are needed only for symbols that fall back to labels.
    """
    min_date, max_date = ranked_df.agg(F.min("trade_date"), F.max("trade_date")).first()
    if num_buckets:
        ranked_df = ranked_df.repartition(num_buckets, "symbol")
    symbols = ranked_df.groupBy("symbol").agg(
        F.bool_or(F.isnull("history_pct")).alias("needs_labels")
    )
    batch_features = (
        market_features.filter(F.col("trade_date") <= max_date)
        .join(symbols, "symbol")
        .filter(F.col("needs_labels") | (F.col("trade_date") >= min_date))
        .drop("needs_labels")
    )
    return attached_signals(attach_forecasts(batch_features, ranked_df), settings)


def _build_next_state(
    prev_state: DataFrame, ranked_df: DataFrame, decisions: DataFrame
) -> DataFrame:
    combined_df = ranked_df.select("symbol", "trade_date", "recent_preds").unionByName(
        prev_state.select(
            "symbol", F.col("last_seen").alias("trade_date"), "recent_preds"
        )
    )
    return (
        latest_per_symbol(combined_df)
        .withColumnRenamed("trade_date", "last_seen")
        .join(upsert_positions(prev_state, decisions), "symbol", "left")
        .fillna(0, ["position"])
        .select(*STATE_COLUMNS)
    )
