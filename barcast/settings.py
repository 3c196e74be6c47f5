"""Run settings, validated on construction.

These apply to all symbols. Per-symbol options (risk band, rebalance rule, long only, regime
filter) come from the watchlist and default to the values here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Rebalance rules: on calendar Fridays, on every bar, or weekly on a given weekday.
WEEKLY = "W-FRI"
DAILY = "D"
WEEKDAY_RULES = ("W-MON", "W-TUE", "W-WED", "W-THU", WEEKLY)

# Standard risk bands: buy at or above the first percentile, sell at or below the second.
RISK_BANDS = {
    "low": (0.90, 0.10),
    "moderate": (0.80, 0.20),
    "high": (0.70, 0.30),
}

# Depth is capped because tree storage allocates space for every possible leaf.
MAX_TREE_DEPTH = 10


def _require_positive_ints(settings: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(settings, name)
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive whole number, got {value!r}")


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree hyperparameters. Training is deterministic, so no seed is needed."""

    trees: int = 400
    max_depth: int = 6
    learning_rate: float = 0.05
    min_leaf_rows: int = 20

    def __post_init__(self) -> None:
        _require_positive_ints(self, "trees", "max_depth", "min_leaf_rows")
        if self.max_depth > MAX_TREE_DEPTH:
            raise ValueError(
                f"max_depth must be at most {MAX_TREE_DEPTH}, got {self.max_depth}"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError(
                f"learning_rate must be in (0, 1], got {self.learning_rate!r}"
            )


@dataclass(frozen=True)
class Settings:
    """Data loading, modelling and trading settings. Window lengths are rows, not calendar days."""

    history_months: int = 96
    lookback: int = 252
    horizon: int = 10
    min_train_rows: int = 150
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    model: TreeSettings = field(default_factory=TreeSettings)

    percentile_window: int = 20
    regime_window: int = 126
    regime_margin: float = 0.0
    atr_span: int = 14
    stop_multiple: float = 1.5
    take_multiple: float = 3.0

    risk_band: str = "moderate"
    rebalance: str = WEEKLY
    long_only: bool = False
    regime_filter: bool = True

    def __post_init__(self) -> None:
        _require_positive_ints(
            self, "history_months", "lookback", "horizon", "min_train_rows"
        )
        _require_positive_ints(self, "percentile_window", "regime_window", "atr_span")
        _require_positive_ints(self, "macd_fast", "macd_slow", "macd_signal")
        if self.macd_fast >= self.macd_slow:
            raise ValueError(f"macd_fast ({self.macd_fast}) must be below macd_slow")
        if not 0 <= self.regime_margin < float("inf"):
            raise ValueError(
                f"regime_margin can't be negative, got {self.regime_margin!r}"
            )
        if self.lookback < self.min_train_rows:
            raise ValueError(
                f"lookback ({self.lookback}) is below min_train_rows ({self.min_train_rows}), "
                "so no model could be fitted"
            )
        for name in ("stop_multiple", "take_multiple"):
            if not 0 < getattr(self, name) < float("inf"):
                raise ValueError(
                    f"{name} must be positive, got {getattr(self, name)!r}"
                )
        for name in ("long_only", "regime_filter"):
            if not isinstance(getattr(self, name), bool):
                raise ValueError(
                    f"{name} must be true or false, got {getattr(self, name)!r}"
                )
        if self.risk_band not in RISK_BANDS:
            raise ValueError(
                f"risk_band must be one of {list(RISK_BANDS)}, got {self.risk_band!r}"
            )
        if self.rebalance not in (valid_rules := [*WEEKDAY_RULES, DAILY]):
            raise ValueError(
                f"rebalance must be one of {valid_rules}, got {self.rebalance!r}"
            )

    @property
    def listed_rebalance_rules(self) -> list[str]:
        """Rebalance rules allowed in the watchlist: Friday, daily and the run's default rule."""
        return [WEEKLY, DAILY, self.rebalance]

    @property
    def first_scorable_row(self) -> int:
        """Row number of the first complete row preceded by enough known labels to fit a model."""
        return self.min_train_rows + self.horizon

    @property
    def reach(self) -> int:
        """Offset, in complete rows, from the start of a training window to its forecast row."""
        return self.lookback + self.horizon - 1


DEFAULTS = Settings()
