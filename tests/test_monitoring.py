"""Tests for price jump and feature drift detection, using synthetic prices and hand-computed results."""

import pytest

from barcast.plans.prices import price_jumps
from barcast.plans.training import feature_drift
from barcast.schemas import FEATURE_COLUMNS
from barcast.settings import Settings
from tests.support import (
    generate_flat_bars,
    collect_by_key,
    collect_sorted_tuples,
    weekdays,
    write_tables,
)


def test_price_jumps_are_classified_by_magnitude_and_next_close(spark, tmp_path):
    closes_by_symbol = {
        "CALM": [100.0, 139.0, 100.0],
        "CRASH": [100.0, 100.0, 40.0],
        "MERGED": [1.0, None, 0.0, -3.0, 10.2, 10.0],
        "SINGLE": [5.0],
        "SPLIT": [100.0, 51.0, 52.0],
        "TICK": [10.0, 100.0, 10.1, 10.2],
    }
    bars = [
        dict(symbol=symbol, trade_date=day, close=close)
        for symbol, closes in closes_by_symbol.items()
        for day, close in zip(weekdays(len(closes)), closes)
    ]
    data = write_tables(tmp_path, daily_bars=bars * 2)
    assert collect_sorted_tuples(price_jumps(spark, data).drop("trade_date")) == [
        ("CRASH", 100.0, 40.0, None, "unexplained", None),
        ("MERGED", 1.0, 10.2, 10.0, "reverse_split", 10.0),
        ("SPLIT", 100.0, 51.0, 52.0, "split", 2.0),
        ("TICK", 10.0, 100.0, 10.1, "bad_tick", None),
    ]
    with pytest.raises(ValueError, match="least_factor"):
        price_jumps(spark, data, least_factor=1.0)


def test_drift_is_measured_against_training_window_only(spark, tmp_path):
    bars = generate_flat_bars("A", 203, price=100.0)
    for bar, high in zip(bars[-4:], (150.0, 101.0, 103.0, 105.0)):
        bar["high"] = high
    data = write_tables(tmp_path, daily_bars=bars + generate_flat_bars("SHORT", 201))
    settings = Settings(lookback=2, min_train_rows=2, horizon=1)
    actual = collect_by_key(
        feature_drift(spark, data, settings=settings), "symbol", "feature"
    )

    def get_drift_metrics(feature: str) -> list:
        return list(actual["A", feature].values())[3:]

    assert actual.keys() == {("A", feature) for feature in FEATURE_COLUMNS}
    assert get_drift_metrics("hl_range") == pytest.approx([0.05, 0.01, 0.03, 3.0, True])
    assert get_drift_metrics("ret1") == [0.0, 0.0, 0.0, None, False]
