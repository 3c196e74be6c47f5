"""Tests for settings parsing, the checkpoint directory and the CLI."""

from types import SimpleNamespace

import pytest

from barcast.cli import discover_jobs, main, parse_settings
from barcast.session import materialize, get_checkpoint_dir
from barcast.settings import Settings, TreeSettings
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "assignment",
    [
        "lookback=100",
        "horizon=0",
        "horizon=2.5",
        "risk_band=Moderate",
        "rebalance=weekly",
        "long_only=yes",
        "stop_multiple=-1",
        "learning_rate=0",
        "trees=0",
        "rebalance=W-SUN",
        "regime_margin=-0.1",
        "macd_fast=26",
    ],
)
def test_invalid_setting_raises_error_with_setting_name(assignment):
    with pytest.raises(ValueError, match=assignment.split("=")[0]):
        parse_settings([assignment])


def test_settings_are_parsed_to_declared_types():
    parsed = parse_settings(
        ["trees=7", "long_only=true", "rebalance=D", "stop_multiple=2.5"]
    )
    model = TreeSettings(trees=7)
    assert parsed == Settings(
        model=model, long_only=True, rebalance="D", stop_multiple=2.5
    )


def test_cli_runs_job(spark, odd_data, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "watchlist_settings",
            "--data",
            odd_data,
            "--set",
            "risk_band=low",
            "--output",
            output,
        ]
    )
    assert ("HOT", 0.9) in collect_sorted_tuples(
        spark.read.parquet(output), "symbol", "buy_cutoff"
    )


def test_cli_rejects_option_unsupported_by_job(odd_data, capsys):
    with pytest.raises(SystemExit):
        main(["position_scan", "--data", odd_data, "--state", "anywhere"])
    assert "position_scan takes no state_dir" in capsys.readouterr().err


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in discover_jobs())


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
