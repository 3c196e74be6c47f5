"""Tests that setting overrides propagate to every job that depends on them."""

import pandas as pd
import pytest

from barcast.cli import discover_jobs
from barcast.settings import Settings
from tests.support import (
    generate_flat_bars,
    generate_random_bars,
    collect_sorted_tuples,
    write_tables,
)

JOBS = discover_jobs()
FAST_MACD_SETTINGS = Settings(macd_fast=3, macd_slow=7, lookback=10, min_train_rows=5)
BARS = generate_random_bars("A", 230, seed=1)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("bars"), daily_bars=BARS)


@pytest.mark.parametrize(
    "margin, permitted, longs", [(0.0, "short", 0), (0.05, "both", 1)]
)
def test_regime_margin_allows_long_in_mild_downtrend(
    spark, tmp_path, margin, permitted, longs
):
    bars = generate_flat_bars("A", 204, price=100.0)
    bars[-1].update(low=98.0, close=98.0)
    forecasts = [dict(symbol="A", trade_date=bars[-1]["trade_date"], pred=0.5)]
    data = write_tables(
        tmp_path, daily_bars=bars, forecast_log=forecasts, watchlist=[dict(symbol="A")]
    )
    settings = Settings(
        min_train_rows=1, horizon=1, regime_window=1, regime_margin=margin
    )

    [screened] = JOBS["regime_levels_screen"](spark, data, settings=settings).collect()
    assert (screened.regime, screened.permitted) == ("down", permitted)
    assert (screened.stop is None) == (permitted == "both")
    filtered = JOBS["policy_sweep"](spark, data, settings=settings).where(
        "regime_filter"
    )
    assert set(collect_sorted_tuples(filtered, "longs")) == {(longs,)}
