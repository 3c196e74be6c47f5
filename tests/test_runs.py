"""Tests for model-fitting runs: comparison with a reference implementation and failure recovery."""

import json
from pathlib import Path

import pytest
from barcast.plans import files, signals
from barcast.sources.state import RunState, open_state
from tests.brute_force import ReferenceTrader
from tests.support import (
    run_sql_spec,
    fail_next_write,
    collect_by_key,
    collect_sorted_tuples,
    write_tables,
)

DEFAULT_RULES = dict(
    rebalance="W-FRI",
    long_only=False,
    regime_filter=True,
    buy_cutoff=0.8,
    sell_cutoff=0.2,
)


def get_symbol_predictions(symbol: str, history: dict) -> dict:
    return {
        day: row["pred"]
        for (row_symbol, day), row in history.items()
        if row_symbol == symbol
    }


def build_reference_traders(data_dir: str) -> dict[str, ReferenceTrader]:
    forecasts = collect_by_key(run_sql_spec("stored_forecasts", data_dir))
    positions = collect_by_key(run_sql_spec("position_scan", data_dir), "symbol")
    return {
        symbol: ReferenceTrader(
            rules, get_symbol_predictions(symbol, forecasts), positions[symbol]
        )
        for symbol, rules in collect_by_key(
            run_sql_spec("watchlist_settings", data_dir), "symbol"
        ).items()
        if rules["valid"]
    }


def assert_decisions_match_reference(
    decisions: dict, traders: dict[str, ReferenceTrader], bars_dir: str
) -> None:
    momentum, stop_take_levels, known_labels = (
        collect_by_key(run_sql_spec(name, bars_dir))
        for name in ("regime_momentum", "stop_take_levels", "known_labels")
    )
    for key, row in sorted(decisions.items()):
        market = {**momentum[key], **stop_take_levels[key]}
        expected = market | traders[key[0]].run(
            key[1], row["pred"], market, known_labels[key]["labels"]
        )
        common_columns = row.keys() & expected.keys()
        assert {n: row[n] for n in common_columns} == pytest.approx(
            {n: expected[n] for n in common_columns}
        )


def read_published_state(spark, state_dir: str) -> dict[str, list]:
    state = RunState(spark, state_dir)
    table_names = ["bars", "forecasts", "positions", "ledger", "snapshots"]
    return {
        name: repr(collect_sorted_tuples(getattr(state, name).read()))
        for name in table_names
    }


def assert_state_matches(
    spark, state_dir: str, decisions: dict, traders: dict[str, ReferenceTrader]
) -> None:
    state = RunState(spark, state_dir)
    forecasts = collect_by_key(state.forecasts.read())
    positions = collect_by_key(state.positions.read(), "symbol")
    snapshots = collect_by_key(state.snapshots.read(), "ticker")
    latest_dates = dict(sorted(decisions))
    assert snapshots.keys() == latest_dates.keys()
    for symbol, day in latest_dates.items():
        assert get_symbol_predictions(symbol, forecasts) == traders[symbol].stored
        assert (
            tuple(positions[symbol][n] for n in ("position", "stop", "take"))
            == traders[symbol].holding
        )
        assert snapshots[symbol]["timestamp"] == f"{day} 00:00:00"
    existing_keys = set(
        collect_sorted_tuples(
            state.ledger.read().filter("entry_id is not null"), "symbol", "trade_date"
        )
    )
    assert (
        collect_by_key(state.ledger.read().filter("entry_id is null")).keys()
        == decisions.keys() - existing_keys
    )


@pytest.fixture(scope="module")
def uninterrupted(spark, odd_data, tmp_path_factory):
    """Return the recorded decisions and published state of an uninterrupted run."""
    state_dir = str(tmp_path_factory.mktemp("uninterrupted"))
    state = open_state(spark, odd_data, state_dir)
    return state.publish(signals.get_latest_decisions(state)), read_published_state(
        spark, state_dir
    )


@pytest.mark.parametrize(
    "table, kind",
    [
        ("forecasts", "append"),
        ("positions", "full"),
        ("ledger", "append"),
        ("snapshots", "full"),
    ],
)
def test_restart_recovers_from_failure_at_any_write(
    spark, odd_data, state_dir, uninterrupted, monkeypatch, table, kind
):
    decisions, expected = uninterrupted
    state = open_state(spark, odd_data, state_dir)
    fail_next_write(monkeypatch, table, kind)
    with pytest.raises(OSError, match="stopped on purpose"):
        state.publish(decisions)

    restarted = open_state(spark, odd_data, state_dir).finish()
    assert read_published_state(spark, state_dir) == expected
    assert not restarted.unpublished.is_written()


def test_snapshot_export_is_empty_without_signals(spark, tmp_path):
    assert files.snapshot_files_export(spark, write_tables(tmp_path)).isEmpty()
