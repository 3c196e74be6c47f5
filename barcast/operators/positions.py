"""Position tracking: positions are set on rebalance dates and forward-filled in between.

A rebalance never depends on the previous position, so a window function is sufficient. The
position and its levels are filled as one struct, because filling each column separately would
restore a stale stop after going flat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions import policy
from barcast.functions.numeric import finite_or_null
from barcast.functions.windows import date_ordered_window, expanding_window
from barcast.schemas import KEY_COLUMNS, POSITION_VALUE_COLUMNS
from barcast.settings import DEFAULTS, Settings

_POSITION_COLUMNS = ["position", "stop", "take"]


def apply_signals(
    signals: DataFrame,
    saved_positions: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply signals in date order, starting from `saved_positions`, or flat if there are none.

    Adds `action_applied`, the resulting `position`, `stop` and `take`, and the signal's own
    `suggested_stop` and `suggested_take`. If an open position is missing either level, both are
    computed from the current bar. `within` lists extra partition columns that identify a scenario.
    """
    suggested_levels = policy.levels(F.col("signal"), settings, "suggested_")
    new_position = F.struct(
        F.col("signal").alias("position"),
        F.col("suggested_stop").alias("stop"),
        F.col("suggested_take").alias("take"),
    )
    held = F.last(F.when(F.col("on_rebalance"), new_position), ignorenulls=True).over(
        expanding_window(*within)
    )
    if saved_positions is not None:
        initial_positions = saved_positions.select(
            "symbol", F.struct(*_POSITION_COLUMNS).alias("saved")
        )
        signals = signals.join(initial_positions, "symbol", "left")
        held = F.coalesce(held, "saved")

    position = F.col("position")
    is_missing_level = (position != 0) & (
        F.col("held.stop").isNull() | F.col("held.take").isNull()
    )
    active_levels = {
        name: F.when(is_missing_level, level).otherwise(F.col(f"held.{name}"))
        for name, level in policy.levels(position, settings).items()
    }
    action = policy.applied_action(F.col("on_rebalance"), F.col("signal"), position)
    return (
        signals.withColumns(suggested_levels)
        .withColumn("held", held)
        .withColumn("position", F.coalesce("held.position", F.lit(0)))
        .withColumns({"action_applied": action, **active_levels})
        .drop("held", "saved")
    )


def last_positions(rebalances: DataFrame) -> DataFrame:
    """Return the position from each symbol's latest rebalance, with its date as `last_ts`."""
    return rebalances.groupBy("symbol").agg(
        *[F.max_by(name, "trade_date").alias(name) for name in _POSITION_COLUMNS],
        F.max("trade_date").alias("last_ts"),
    )


def upsert_positions(saved_positions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert each symbol's latest rebalance into the saved positions and flag it as `updated`."""
    joined = _outer_join_positions(
        saved_positions, last_positions(decisions.filter("on_rebalance"))
    )
    is_updated = F.col("new").isNotNull()
    return _select_position(joined, is_updated, is_updated.alias("updated"))


def recover_positions(saved_positions: DataFrame, rebalances: DataFrame) -> DataFrame:
    """Restore missing or stale positions from the ledger; `origin` records the source used."""
    joined = _outer_join_positions(saved_positions, last_positions(rebalances))
    is_stale = F.col("old.last_ts").isNull() | (
        F.col("old.last_ts") < F.col("new.last_ts")
    )
    should_restore = F.col("new").isNotNull() & is_stale
    origin = (
        F.when(should_restore, "ledger")
        .when(F.col("readable"), "file")
        .otherwise("default")
    )
    recovered = _select_position(joined, should_restore, origin.alias("origin"))
    return recovered.select("symbol", "origin", *POSITION_VALUE_COLUMNS)


def forward_fill_positions(bars: DataFrame, rebalances: DataFrame) -> DataFrame:
    """For each bar, return the position from the symbol's latest rebalance on or before its date."""
    bar_dates = bars.select(*KEY_COLUMNS, F.lit(True).alias("has_bar"))
    new_position = F.struct(*_POSITION_COLUMNS, F.col("trade_date").alias("last_ts"))
    return (
        bar_dates.join(
            rebalances.select(*KEY_COLUMNS, new_position.alias("taken")),
            KEY_COLUMNS,
            "full",
        )
        .withColumn("held", F.last("taken", ignorenulls=True).over(expanding_window()))
        .filter("has_bar")
        .select(*KEY_COLUMNS, "held.*")
        .fillna(0, ["position"])
    )


def trade_outcomes(bars: DataFrame, rebalances: DataFrame) -> DataFrame:
    """Evaluate each long and short trade from the bar after entry through the next rebalance.

    The previously opened position is forward-filled onto each date, which avoids a range join.
    """
    trade_date = F.col("trade_date")
    position = F.col("held.position")
    levels = [finite_or_null(name).alias(name) for name in ("stop", "take")]
    entry = F.when(
        F.isnotnull("position"), F.struct(trade_date, "position", *levels, "close")
    )
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    timeline = (
        bars.withColumn("has_bar", F.lit(True))
        .join(rebalances.select(*KEY_COLUMNS, *_POSITION_COLUMNS), KEY_COLUMNS, "full")
        .withColumn("before", F.last(entry, ignorenulls=True).over(preceding_window))
        .withColumn("held", F.explode(F.array("before", entry)))
        .filter(position != 0)
    )
    is_after_entry = trade_date > F.col("held.trade_date")
    is_trade_end = is_after_entry & F.isnotnull("position")

    def get_first_hit_date(level: str, from_above: Column) -> Column:
        price = F.col(f"held.{level}")
        is_hit = F.when(from_above, F.col("low") <= price).otherwise(
            F.col("high") >= price
        )
        return F.min(F.when(is_after_entry & is_hit, trade_date)).alias(f"{level}_date")

    stop_date = F.col("stop_date")
    take_date = F.col("take_date")
    hit_date = F.least(stop_date, take_date)
    hit_level = (
        F.when(stop_date == take_date, "both")
        .when(hit_date == stop_date, "stop")
        .when(hit_date == take_date, "take")
    )
    return (
        timeline.groupBy("symbol", "held")
        .agg(
            F.max(F.when(is_trade_end, trade_date)).alias("end_date"),
            F.max(F.when(is_trade_end, F.col("close"))).alias("end_close"),
            F.count_if(is_after_entry & F.col("has_bar")).alias("bars_held"),
            get_first_hit_date("stop", position == 1),
            get_first_hit_date("take", position == -1),
        )
        .select(
            "symbol",
            *[f"held.{name}" for name in ("trade_date", *_POSITION_COLUMNS)],
            "end_date",
            "bars_held",
            hit_level.otherwise("none").alias("reached"),
            hit_date.alias("reached_date"),
            (position * (F.log("end_close") - F.log("held.close")) + 0.0).alias(
                "held_return"
            ),
        )
    )


def _outer_join_positions(old: DataFrame, new: DataFrame) -> DataFrame:
    position_struct = F.struct(*POSITION_VALUE_COLUMNS)
    old_structs = old.withColumn("old", position_struct).drop(*POSITION_VALUE_COLUMNS)
    return old_structs.join(
        new.select("symbol", position_struct.alias("new")), "symbol", "full"
    )


def _select_position(
    joined: DataFrame, use_new: Column, status_column: Column
) -> DataFrame:
    selected = F.when(use_new, F.col("new")).otherwise(F.col("old"))
    return joined.withColumn("chosen", selected).select(
        "symbol", "chosen.*", status_column
    )
