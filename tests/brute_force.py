"""Brute-force reference implementations of the model and sequential runs, which have no SQL version."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np

from barcast.settings import TreeSettings

FLAT = (0, None, None)


def fit_predict_boosted_trees(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, settings: TreeSettings
):
    """Fit boosted trees by exhaustive split search and return predictions for `x` and `x_test`."""
    x_all = np.vstack([x, x_test])
    predictions = np.full(len(x_all), y.mean())
    for _ in range(settings.trees):
        residual = y - predictions[: len(y)]
        stack = [(np.arange(len(x_all)), 0)]
        while stack:
            node_idx, depth = stack.pop()
            train_idx = node_idx[node_idx < len(y)]
            split = depth < settings.max_depth and _find_best_split(
                x[train_idx], residual[train_idx], settings
            )
            if split:
                left_mask = x_all[node_idx, split[0]] <= split[1]
                stack += [
                    (node_idx[left_mask], depth + 1),
                    (node_idx[~left_mask], depth + 1),
                ]
            else:
                predictions[node_idx] += (
                    settings.learning_rate * residual[train_idx].mean()
                )
    return predictions[: len(y)], predictions[len(y) :]


def _find_best_split(x: np.ndarray, residual: np.ndarray, settings: TreeSettings):
    best_split = None
    min_error = residual.var() * len(residual) - 1e-15
    for feature, column in enumerate(x.T):
        unique_values = np.unique(column)
        for threshold in (unique_values[:-1] + unique_values[1:]) / 2:
            children = residual[column <= threshold], residual[column > threshold]
            if min(map(len, children)) >= settings.min_leaf_rows:
                error = sum(child.var() * len(child) for child in children)
                if error < min_error:
                    best_split = (feature, threshold)
                    min_error = error
    return best_split


def percentile_rank(value: float, reference_values: list[float]) -> float:
    sorted_values = sorted(reference_values)
    return (
        (bisect_left(sorted_values, value) + bisect_right(sorted_values, value))
        / 2
        / len(sorted_values)
    )


class ReferenceTrader:
    """Track one symbol's forecasts and position run by run, using the default ATR multipliers."""

    def __init__(
        self,
        rules: dict,
        stored_forecasts: dict[date, float],
        saved_state: dict | None = None,
    ):
        self.rules = rules
        self.stored = dict(stored_forecasts)
        self.holding = (
            (saved_state["position"], saved_state["stop"], saved_state["take"])
            if saved_state
            else FLAT
        )

    def trades_on(self, day: date) -> bool:
        return self.rules["rebalance"] == "D" or day.isoweekday() == 5

    def run(self, day: date, pred: float, market: dict, labels: list[float]) -> dict:
        prior_preds = [
            self.stored[d] for d in sorted(self.stored) if d < day and self.trades_on(d)
        ]
        pct = percentile_rank(pred, prior_preds[-20:] or labels)
        self.stored.setdefault(day, pred)

        allowed_sides = {1} if self.rules["long_only"] else {1, -1}
        if self.rules["regime_filter"]:
            allowed_sides &= {np.sign(market["momentum"])}
        meets_cutoff = {
            1: pct >= self.rules["buy_cutoff"],
            -1: pct <= self.rules["sell_cutoff"],
        }
        signal = sum(
            side for side in (1, -1) if side in allowed_sides and meets_cutoff[side]
        )

        def build_position(side: int) -> tuple:
            signed_atr = side * market["close"] * market["atr_pct"]
            exit_prices = [
                round(market["close"] + multiplier * signed_atr, 2)
                for multiplier in (-1.5, 3)
            ]
            return (side, *exit_prices) if side else FLAT

        if self.trades_on(day):
            self.holding, action = (
                build_position(signal),
                "REBALANCE→" + ["FLAT", "LONG", "SHORT"][signal],
            )
        else:
            action = "NO_CHANGE" if signal == self.holding[0] else "PENDING_REBALANCE"
        current_side = self.holding[0]
        reported_position = (
            build_position(current_side)
            if current_side and None in self.holding
            else self.holding
        )
        return {
            "signal_action": ["HOLD/FLAT", "BUY/LONG", "SELL/SHORT"][signal],
            "action_applied": action,
            "pct": pct,
            "close": market["close"],
            **dict(zip(["position", "stop", "take"], reported_position)),
        }
