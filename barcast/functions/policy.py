"""Trading rule expressions. A direction is 1 for long, 0 for flat and -1 for short."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.numeric import round_to_places
from barcast.settings import Settings

# Labels used in the ledger and snapshots.
SIGNAL_LABELS = {1: "BUY/LONG", 0: "HOLD/FLAT", -1: "SELL/SHORT"}
REBALANCE_LABELS = {1: "REBALANCE→LONG", 0: "REBALANCE→FLAT", -1: "REBALANCE→SHORT"}
REBALANCE_PREFIX = "REBALANCE"
NO_CHANGE = "NO_CHANGE"
PENDING = "PENDING_REBALANCE"

REGIME_LABELS = {1: "up", 0: "flat", -1: "down"}
PERMITTED_LABELS = {1: "long", 0: "none", -1: "short"}

# Minimum opposing momentum at which the soft regime filter blocks a signal.
SOFT_REGIME_MARGIN = 0.05


def label_by_sign(value: Column, labels: dict[int, str]) -> Column:
    return (
        F.when(value > 0, labels[1])
        .when(value < 0, labels[-1])
        .when(value == 0, labels[0])
    )


def band_signal(
    percentile: Column, buy: Column, sell: Column, long_only: Column
) -> Column:
    """Map a percentile to a direction. The `buy` and `sell` thresholds are both inclusive."""
    return (
        F.when(percentile >= buy, 1)
        .when((percentile <= sell) & ~long_only, -1)
        .otherwise(0)
    )


def apply_trend_filter(
    signal: Column, momentum: Column, enabled: Column, margin=0.0
) -> Column:
    """Set counter-trend signals to flat. Null momentum leaves the signal unchanged."""
    return F.when(enabled & (signal * momentum <= -margin), 0).otherwise(signal)


def applied_action(is_rebalance: Column, signal: Column, position: Column) -> Column:
    """Return the action label for a signal: rebalance, no change or pending rebalance."""
    return (
        F.when(is_rebalance, label_by_sign(signal, REBALANCE_LABELS))
        .when(signal == position, NO_CHANGE)
        .otherwise(PENDING)
    )


def levels(
    direction: Column | int, settings: Settings, prefix: str = ""
) -> dict[str, Column]:
    """Compute stop-loss and take-profit prices from `close` and `atr_pct`; null if flat.

    The levels are advisory: crossing one never closes a position.
    """
    direction = F.lit(direction)

    def compute_level(atr_multiple: float) -> Column:
        price = F.col("close") * (1 + direction * atr_multiple * F.col("atr_pct"))
        return F.when(direction != 0, round_to_places(price, 2))

    return {
        f"{prefix}stop": compute_level(-settings.stop_multiple),
        f"{prefix}take": compute_level(settings.take_multiple),
    }
