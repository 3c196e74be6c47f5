"""Snapshots: a flat, human-readable record of each symbol's latest decision, with rounded values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.dates import format_midnight_timestamp
from barcast.functions.numeric import round_to_places
from barcast.functions.policy import levels
from barcast.settings import DEFAULTS, Settings


def snapshot_schema(settings: Settings = DEFAULTS) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type, _ in _snapshot_fields(settings)
    )


def snapshot_records(decisions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return decisions.select(
        *[value.alias(name) for name, _, value in _snapshot_fields(settings)]
    )


def _snapshot_fields(settings: Settings) -> list[tuple[str, str, Column]]:
    """Return (name, type, expression) per field in output order. Two names depend on `settings`."""
    long_levels = levels(1, settings)
    short_levels = levels(-1, settings)
    return [
        ("timestamp", "string", format_midnight_timestamp("trade_date")),
        ("ticker", "string", F.col("symbol")),
        ("close", "double", round_to_places(F.col("close"), 2)),
        (
            f"predicted_log_return_next_{settings.horizon}d",
            "double",
            round_to_places(F.col("pred"), 6),
        ),
        (
            f"pred_percentile_{settings.percentile_window}w",
            "double",
            round_to_places(F.col("pct"), 4),
        ),
        ("risk_band", "string", F.col("risk_band")),
        ("rebalance", "string", F.col("rebalance")),
        ("long_only", "boolean", F.col("long_only")),
        ("regime_filter", "boolean", F.col("regime_filter")),
        ("signal_action", "string", F.col("signal_action")),
        ("action_applied", "string", F.col("action_applied")),
        ("current_position", "int", F.col("position")),
        ("atr_pct", "double", round_to_places(F.col("atr_pct"), 4)),
        ("suggested_stop", "double", F.col("suggested_stop")),
        ("suggested_take_profit", "double", F.col("suggested_take")),
        ("active_stop", "double", F.col("stop")),
        ("active_take_profit", "double", F.col("take")),
        ("hypothetical_long_stop", "double", long_levels["stop"]),
        ("hypothetical_long_take_profit", "double", long_levels["take"]),
        ("hypothetical_short_stop", "double", short_levels["stop"]),
        ("hypothetical_short_take_profit", "double", short_levels["take"]),
    ]
