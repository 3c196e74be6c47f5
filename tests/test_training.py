"""Tests for training windows with non-default settings, which the SQL specs do not cover."""

import numpy as np
import pytest

from barcast.cli import discover_jobs
from barcast.settings import Settings
from tests.support import generate_random_bars, write_tables

BARS = generate_random_bars("A", 420, seed=1)
BARS[300]["open"] = None
COMPLETE_BARS = BARS[199:300] + BARS[301:]

# Use sparse dates so that some forecasts are separated by entire blocks of rows.
FORECAST_DATES = {
    bar["trade_date"]
    for bar in COMPLETE_BARS[:12] + COMPLETE_BARS[60:200:37] + COMPLETE_BARS[-1:]
}


def compute_expected_windows(settings: Settings) -> dict:
    log_closes = np.log([bar["close"] for bar in COMPLETE_BARS])
    windows = {}
    for bar_count, bar in enumerate(COMPLETE_BARS, 1):
        known_labels = (
            log_closes[settings.horizon : bar_count]
            - log_closes[: max(bar_count - settings.horizon, 0)]
        )
        if len(known_labels) >= settings.min_train_rows:
            windows["A", bar["trade_date"]] = known_labels[-settings.lookback :]
    return windows


@pytest.mark.parametrize("name", ["stream_signal_sink", "bars_csv_export"])
def test_empty_input_produces_empty_result(spark, tmp_path, name):
    assert discover_jobs()[name](spark, write_tables(tmp_path)).isEmpty()
