"""Incrementally update exponential moving averages from a small per-symbol state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barcast.operators.averages import advance
from barcast.operators.bars import deduplicate_and_partition_bars
from barcast.schemas import KEY_COLUMNS
from barcast.settings import DEFAULTS, Settings
from barcast.sources.table import VersionedTable

_PRICE_COLUMNS = ["high", "low", "close"]
_STATE_COLUMNS = ["ema12", "ema26", "macd_signal", "atr"]
_OUTPUT_COLUMNS = ["ema12", "ema26", "macd", "macd_signal", "atr"]

INDICATOR_SCHEMA = (
    "symbol string, trade_date date, bars bigint, "
    + "".join(f"{name} double, " for name in _OUTPUT_COLUMNS)
    + "close double, gaps array<int>"
)


def track_indicators(
    raw_bars: DataFrame, state_table: VersionedTable, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Maintain one `state_table` row per symbol: its latest averages and the state to resume them.

    Bars must arrive in date order, with all writes for a date in one batch. Bars on or before a
    symbol's last processed date are ignored, so batch replays are idempotent. State is stored in
    a table because a keyed stateful operator can't follow an aggregation, and the aggregation is
    needed to prevent task skew from symbols with many duplicate writes.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        state_table.replace(
            update_indicator_state(state_table.read(), batch_df, settings)
        )

    return raw_bars.writeStream.foreachBatch(process_batch)


def update_indicator_state(
    state_df: DataFrame, raw_bars: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply new bars to each symbol's state, deduplicating by date before the Python UDF."""
    schema = to_arrow_schema(StructType.fromDDL(INDICATOR_SCHEMA))

    def update_symbol_state(
        state: dict | None, high: np.ndarray, low: np.ndarray, close: np.ndarray
    ) -> dict:
        bar_count, last_close, averages = 0, np.nan, {}
        if state:
            state = {
                name: np.nan if value is None else value
                for name, value in state.items()
            }
            bar_count = state["bars"]
            last_close = state["close"]
            averages = {
                name: (state[name], gap)
                for name, gap in zip(_STATE_COLUMNS, state["gaps"])
            }

        prev_close = np.append(last_close, close[:-1])
        true_range = np.fmax.reduce(
            [high - low, abs(high - prev_close), abs(low - prev_close)]
        )
        indicators = advance(
            {"close": close, "true_range": true_range}, averages, settings
        )
        latest_values = {
            "close": close[-1],
            **{name: indicators[name][-1] for name in _OUTPUT_COLUMNS},
        }
        non_nan_values = {
            name: value for name, value in latest_values.items() if not np.isnan(value)
        }
        gaps = [averages[name][1] for name in _STATE_COLUMNS]
        return {"bars": bar_count + len(close), "gaps": gaps, **non_nan_values}

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bars, end_offsets = batch["new"].flatten(), np.cumsum(
                batch["new"].value_lengths().to_numpy()
            )
            prices = np.array(
                [
                    bars.field(name).to_numpy(zero_copy_only=False)
                    for name in _PRICE_COLUMNS
                ]
            )
            rows = zip(
                batch.select([*KEY_COLUMNS, "last"]).to_pylist(),
                np.hsplit(prices, end_offsets[:-1]),
            )
            updated_rows = [
                {**row, **update_symbol_state(row["last"], *symbol_prices)}
                for row, symbol_prices in rows
            ]
            yield pa.RecordBatch.from_pylist(updated_rows, schema)

    prev_state = state_df.select(
        F.col("symbol").alias("known"), F.struct("*").alias("last")
    )
    sorted_bars = F.sort_array(F.collect_list(F.struct("trade_date", *_PRICE_COLUMNS)))
    bars_by_symbol = (
        deduplicate_and_partition_bars(raw_bars)
        .groupBy("symbol")
        .agg(sorted_bars.alias("new"))
    )

    def is_new_bar(bar: Column) -> Column:
        return F.isnull("last.trade_date") | (
            bar["trade_date"] > F.col("last.trade_date")
        )

    updated_state = (
        bars_by_symbol.join(
            prev_state, F.col("symbol").eqNullSafe(F.col("known")), "left"
        )
        .select("symbol", "last", F.filter("new", is_new_bar).alias("new"))
        .where(F.size("new") > 0)
        .withColumn("trade_date", F.try_element_at("new", F.lit(-1))["trade_date"])
        .mapInArrow(update_partition, INDICATOR_SCHEMA)
    )
    latest_record = F.max_by(F.struct(*state_df.columns), "bars").alias("newest")
    return (
        state_df.unionByName(updated_state)
        .groupBy("symbol")
        .agg(latest_record)
        .select("newest.*")
    )


def get_current_indicators(state_df: DataFrame) -> DataFrame:
    return state_df.select(*KEY_COLUMNS, "bars", *_OUTPUT_COLUMNS)
