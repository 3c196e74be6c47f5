"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barcast.operators.averages import advance
from barcast.schemas import INPUT_SCHEMAS
from barcast.sources.inputs import InputReader
from barcast.sources.state import open_state
from barcast.sources.table import VersionedTable, create_empty_df
from barcast.specs import has_spec
from barcast.streaming import bars, forecasts, indicators, jobs
from barcast.streaming.replay import replay
from tests.support import (
    SMALL_MODEL_SETTINGS,
    assert_same_rows,
    run_sql_spec,
    make_vendor_bar,
    fail_next_write,
    create_df,
    generate_random_bars,
    collect_sorted_tuples,
    weekdays,
    write_tables,
)


@pytest.mark.parametrize(
    "name",
    [
        "stream_bar_ingest",
        "stream_weekly_buckets",
        "stream_indicator_state",
        "stream_forecast_store",
    ],
)
def test_reprocessing_written_batch_is_idempotent(
    spark, odd_data, state_dir, monkeypatch, name
):
    method = "replace" if name == "stream_indicator_state" else "append"
    original_write = getattr(VersionedTable, method)
    calls = []

    def fail_after_second_write(table, df):
        calls.append(original_write(table, df))
        if len(calls) == 2:
            raise OSError("stopped on purpose")

    monkeypatch.setattr(VersionedTable, method, fail_after_second_write)
    with pytest.raises(Exception, match="stopped on purpose"):
        getattr(jobs, name)(spark, odd_data, state_dir)
    assert_same_rows(
        getattr(jobs, name)(spark, odd_data, state_dir), run_sql_spec(name, odd_data)
    )
    assert len(list(Path(state_dir).glob("streams/*/checkpoint/commits/[0-9]"))) == 3
    assert len(calls) == 4


def test_failure_between_publish_and_state_write_creates_no_duplicates(
    spark, odd_data, state_dir, monkeypatch
):
    fail_next_write(monkeypatch, "memory", "full")
    with pytest.raises(Exception, match="stopped on purpose"):
        jobs.stream_signal_sink(spark, odd_data, state_dir)
    resumed = jobs.stream_signal_sink(spark, odd_data, state_dir)
    assert_same_rows(resumed, run_sql_spec("stream_signal_sink", odd_data))


def test_emas_resume_when_null_closes_span_batches(spark, tmp_path, state_dir):
    rows = generate_random_bars("A", 20, seed=1)
    for bar in rows[:6] + rows[8:17]:
        bar.update(close=None, high=None)
    rows += [dict(symbol="NEVER", trade_date=day) for day in weekdays(20)]
    data = write_tables(tmp_path / "data", daily_bars=rows)

    state_table = VersionedTable(
        spark, f"{state_dir}/memory", indicators.INDICATOR_SCHEMA
    )
    replay(
        InputReader(spark, data).table("daily_bars"),
        F.unix_date("trade_date"),
        state_dir,
        lambda stream: indicators.track_indicators(stream, state_table),
        deliveries=4,
    )
    actual = indicators.get_current_indicators(state_table.read())
    assert_same_rows(actual, run_sql_spec("stream_indicator_state", data))


def test_single_batch_ingest_matches_row_by_row_ingest(spark, odd_data, state_dir):
    state = open_state(spark, odd_data, state_dir)
    bars_table = state.bars
    vendor_bars = state.inputs.table("vendor_bars")
    replay(
        vendor_bars,
        F.lit(0),
        state_dir,
        lambda stream: bars.ingest_bars(stream, bars_table),
        1,
    )
    assert_same_rows(
        bars_table.read_marked(), run_sql_spec("stream_bar_ingest", odd_data)
    )


def test_duplicate_forecast_in_later_batch_does_not_change_decision(
    spark, odd_data, state_dir
):
    state = open_state(spark, odd_data, state_dir)
    inputs = state.inputs
    state_table = state.table("memory", forecasts.STATE_SCHEMA)
    market = forecasts.compute_market_features(state.bars.read())
    forecast_log = inputs.table("forecast_log")
    overrides = {"forecast_id": F.lit(9999), "pred": F.lit(5.0)}
    duplicates = forecast_log.filter("abs(pred) < 9").withColumns(overrides)
    replay(
        forecast_log.union(duplicates).union(duplicates),
        (F.col("forecast_id") == 9999).cast("int"),
        state_dir,
        lambda stream: forecasts.decide_forecasts(
            stream, market, inputs.rules(), state_table
        ),
    )
    assert len(list(Path(state_dir).glob("memory/*.done"))) == 2
    actual = state_table.read().select(*forecasts.STATE_COLUMNS)
    assert_same_rows(actual, run_sql_spec("stream_position_state", odd_data))


def test_quote_ids_of_any_magnitude_or_sign_are_deduplicated_across_batches(
    spark, tmp_path
):
    [bar], quote_ids = generate_random_bars("A", 1, seed=1), [
        -(2**63),
        *range(-70, 70),
        2**63 - 1,
    ]
    duplicates = [
        make_vendor_bar(bar, f"2024-06-2{day}", quote_id=n)
        for n in quote_ids
        for day in range(3)
    ]
    weekly_df = jobs.stream_weekly_buckets(
        spark, write_tables(tmp_path, vendor_bars=duplicates)
    )
    assert collect_sorted_tuples(weekly_df, "deliveries") == [(len(quote_ids),)]


STREAM_SOURCES = {
    "stream_bar_ingest": ("vendor_bars", "fetched_at"),
    "stream_weekly_buckets": ("vendor_bars", "fetched_at"),
    "stream_signal_run": ("vendor_bars", "fetched_at"),
    "stream_indicator_state": ("daily_bars", "trade_date"),
    "stream_forecast_store": ("forecast_log", "forecast_id"),
    "stream_position_state": ("forecast_log", "trade_date"),
    "stream_signal_sink": ("forecast_log", "trade_date"),
}


@pytest.mark.parametrize(
    "name, in_order",
    [*((name, True) for name in STREAM_SOURCES), ("stream_indicator_state", False)],
)
def test_restart_processes_new_input_rows(
    spark, odd_data, tmp_path, state_dir, monkeypatch, name, in_order
):
    monkeypatch.setattr("barcast.streaming.replay.MIN_DELIVERIES", 1)
    job = getattr(jobs, name)
    if not has_spec(name):
        job = partial(job, settings=SMALL_MODEL_SETTINGS)
    data, (table, arrival_column) = (
        shutil.copytree(odd_data, str(tmp_path / "data")),
        STREAM_SOURCES[name],
    )
    full_input = pq.read_table(f"{data}/{table}.parquet")
    arrival_values = sorted(full_input[arrival_column].drop_null().unique().to_pylist())
    is_early = pc.field(arrival_column) < arrival_values[len(arrival_values) // 2]

    pq.write_table(
        full_input.filter(is_early if in_order else ~is_early),
        f"{data}/{table}.parquet",
    )
    job(spark, data, state_dir)
    pq.write_table(full_input, f"{data}/{table}.parquet")
    expected = run_sql_spec(name, odd_data) if has_spec(name) else job(spark, odd_data)
    assert_same_rows(job(spark, data, state_dir), expected)
    assert len(list(Path(state_dir, "streams").iterdir())) == (1 if in_order else 2)


def test_bars_are_deduplicated_by_date_before_state_update(spark, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)

    def count_and_advance(inputs, *args):
        row_count.add(len(inputs["close"]))
        return advance(inputs, *args)

    monkeypatch.setattr(indicators, "advance", count_and_advance)
    duplicates = [
        {**bar, "bar_id": n}
        for n, bar in enumerate(generate_random_bars("A", 30, seed=1) * 40)
    ]
    raw_bars = create_df(spark, INPUT_SCHEMAS["daily_bars"], duplicates).repartition(20)
    state_df = create_empty_df(spark, indicators.INDICATOR_SCHEMA)
    assert collect_sorted_tuples(
        indicators.update_indicator_state(state_df, raw_bars), "bars"
    ) == [(30,)]
    assert row_count.value == 30
