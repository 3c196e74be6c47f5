"""Jobs that ingest manually maintained files and export tables in the same formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.ledger import last_runs
from barcast.operators.snapshots import snapshot_records
from barcast.plans.signals import get_latest_decisions
from barcast.settings import DEFAULTS, Settings
from barcast.sources import exports, price_files
from barcast.sources.forecast_files import parse_forecast_files
from barcast.sources.inputs import InputReader
from barcast.sources.position_files import parse_position_files
from barcast.sources.state import open_state


def csv_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price file's column positions and any missing required columns."""
    return price_files.build_header_map(InputReader(spark, data_dir).table("bar_files"))


def bars_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read price files with varying column layouts into one bars table, keeping parseable data."""
    return price_files.parse_file_bars(InputReader(spark, data_dir).table("bar_files"))


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid price file lines for manual correction."""
    state = open_state(spark, data_dir, state_dir)
    return state.save(
        "quarantine", price_files.get_rejected_lines(state.inputs.table("bar_files"))
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each price file passes the data quality checks required for trading."""
    return price_files.validate_files(InputReader(spark, data_dir).table("bar_files"))


def forecast_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read forecast histories from CSV files with varying column names and order."""
    return parse_forecast_files(InputReader(spark, data_dir).table("forecast_files"))


def position_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved positions, defaulting to flat if a symbol's file is missing or malformed."""
    return InputReader(spark, data_dir).positions()


def watchlist_settings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each watchlist symbol's trading rules and flag invalid configurations."""
    return InputReader(spark, data_dir).rules(settings)


def bars_csv_export(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Export each symbol's bars to CSV and return a manifest built by reading the files back."""
    state = open_state(spark, data_dir, state_dir)
    output_dir = f"{state.folder}/exports/bars"
    manifest = exports.export_csv(
        state.bars.read(), exports.BAR_HEADER, output_dir, "close"
    )
    return manifest.withColumnRenamed("lines", "bars")


def forecast_csv_export(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Export each symbol's forecast history to CSV and return a file manifest."""
    state = open_state(spark, data_dir, state_dir)
    output_dir = f"{state.folder}/exports/forecasts"
    return exports.export_csv(
        state.forecasts.read(), exports.FORECAST_HEADER, output_dir, "pred"
    )


def ledger_csv_export(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Export each symbol's ledger (latest run per date) to CSV and return a file manifest."""
    state = open_state(spark, data_dir, state_dir)
    latest_runs = last_runs(state.ledger.read())
    output_dir = f"{state.folder}/exports/ledger"
    return exports.export_csv(
        latest_runs, exports.LEDGER_HEADER, output_dir, "position"
    )


def position_files_export(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Export each symbol's position to JSON and read the files back."""
    state = open_state(spark, data_dir, state_dir)
    output_dir = f"{state.folder}/exports/positions"
    return parse_position_files(
        exports.export_positions(state.positions.read(), output_dir)
    )


def snapshot_files_export(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each symbol's latest decision as a JSON snapshot and return a file manifest."""
    state = open_state(spark, data_dir, state_dir, settings)
    records = snapshot_records(get_latest_decisions(state), settings)
    return exports.export_snapshots(records, f"{state.folder}/exports/snapshots")
