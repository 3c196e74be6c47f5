"""Test helpers for building small synthetic tables and comparing results."""

from __future__ import annotations

import atexit
import math
from contextlib import contextmanager
from datetime import date
from functools import cache
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barcast.schemas import INPUT_SCHEMAS, KEY_COLUMNS
from barcast.settings import RISK_BANDS, Settings, TreeSettings
from barcast.sources.table import VersionedTable
from barcast.specs import resolve_spec_statements

# For tests of code that uses the model but doesn't depend on its size.
SMALL_MODEL_SETTINGS = Settings(model=TreeSettings(trees=5))

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _arrow_schema(ddl: str) -> pa.Schema:
    fields = [field.split() for field in ddl.split(", ")]
    return pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])


def create_df(
    spark: SparkSession, ddl: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    schema = _arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Missing fields are null; ids default to the row number."""
    bands = [
        dict(risk_band=n, buy_cutoff=b, sell_cutoff=s)
        for n, (b, s) in RISK_BANDS.items()
    ]
    tables.setdefault("risk_bands", bands)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema, rows = _arrow_schema(ddl), tables.get(name, [])
        if schema.names[0].endswith("_id"):
            rows = [
                {schema.names[0]: row_number, **row}
                for row_number, row in enumerate(rows, 1)
            ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def weekdays(count: int, end: date = date(2024, 6, 14)) -> list[date]:
    """Return `count` consecutive weekdays up to `end`, which defaults to a Friday."""
    return list(pd.bdate_range(end=end, periods=count).date)


def generate_random_bars(
    symbol: str, count: int, seed: int, end: date = date(2024, 6, 14)
) -> list[dict]:
    rng = np.random.default_rng(seed)
    closes = 50 * np.exp(np.cumsum(rng.normal(0, 0.015, count)))
    opens = closes * (1 + rng.normal(0, 0.005, count))
    return [
        dict(
            symbol=symbol,
            trade_date=day,
            open=round(open_, 2),
            high=round(max(open_, close) * (1 + rng.uniform(0, 0.01)), 2),
            low=round(min(open_, close) * (1 - rng.uniform(0, 0.01)), 2),
            close=round(close, 2),
            volume=float(rng.integers(1_000, 9_000)),
        )
        for day, open_, close in zip(
            weekdays(count, end), opens.tolist(), closes.tolist()
        )
    ]


def generate_flat_bars(symbol: str, count: int, price: float = 100.1) -> list[dict]:
    values = dict(open=price, high=price, low=price, close=price, volume=500.0)
    return [dict(symbol=symbol, trade_date=day, **values) for day in weekdays(count)]


def make_vendor_bar(bar: dict, fetched_at: str, **overrides: object) -> dict:
    """Convert a bar to the primary vendor's format and apply any field overrides."""
    return {
        **bar,
        "vendor": "primary",
        "ticker": bar["symbol"],
        "bar_ts": pd.Timestamp(bar["trade_date"]),
        "adj_close": bar["close"],
        "volume": int(bar["volume"]),
        "fetched_at": pd.Timestamp(fetched_at),
        **overrides,
    }


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def run_sql_spec(name: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL spec in DuckDB, materializing its dependencies once per data directory."""
    connection = _get_duckdb_connection(str(data_dir))
    for table_name, sql in resolve_spec_statements(name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {table_name} AS {sql}")
    return connection.table(name).to_arrow_table()


@cache
def _get_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


# DuckDB warns about connections that are still open at interpreter shutdown.
atexit.register(_get_duckdb_connection.cache_clear)


def collect_by_key(data: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Collect rows as dictionaries, indexed by `key_columns` (symbol and date by default)."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    get_key = itemgetter(*key_columns or KEY_COLUMNS)
    rows_by_key = {get_key(row): row for row in table.to_pylist()}
    assert len(rows_by_key) == table.num_rows, "the key repeats"
    return rows_by_key


def count_rows_by_version(table_dir: str) -> dict[str, int]:
    """Return the row count of every version written for a table."""
    return {
        path.name: sum(
            pq.read_metadata(part).num_rows for part in path.glob("*.parquet")
        )
        for path in sorted(Path(table_dir).iterdir())
        if path.is_dir()
    }


def fail_next_write(monkeypatch, table_name: str, kind: str) -> None:
    """Make the table's next write of the given kind leave partial output and raise OSError."""
    original_save = VersionedTable._save

    def failing_save(table, df, write_kind):
        if not table.path.endswith(f"/{table_name}") or write_kind != kind:
            return original_save(table, df, write_kind)
        monkeypatch.setattr(VersionedTable, "_save", original_save)
        version_dir = Path(table._next_folder(kind))
        version_dir.mkdir(parents=True)
        (version_dir / "part-0").write_text("made-up remains of a stopped write")
        raise OSError("stopped on purpose")

    monkeypatch.setattr(VersionedTable, "_save", failing_save)


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]):
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)
