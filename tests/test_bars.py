import pytest

from barcast.plans import prices
from barcast.sources.state import RunState
from tests.support import (
    make_vendor_bar,
    fail_next_write,
    generate_flat_bars,
    collect_sorted_tuples,
    count_rows_by_version,
    write_tables,
)

WEDNESDAY, THURSDAY, FRIDAY = generate_flat_bars("A", 3, price=10.0)
DAILY_SYMBOL_PRICES = [("A", 10), ("A", 12), ("A", 99), ("UNLISTED", 10)]


@pytest.fixture
def data(tmp_path):
    """Write two days of stored bars, plus vendor bars that revise the second and add a third."""
    return write_tables(
        tmp_path / "data",
        daily_bars=[
            WEDNESDAY,
            {**THURSDAY, "close": 11.0},
            {**FRIDAY, "symbol": "UNLISTED"},
        ],
        vendor_bars=[
            make_vendor_bar(THURSDAY, "2024-06-15", close=99.0),
            make_vendor_bar(FRIDAY, "2024-06-15", close=12.0),
        ],
        watchlist=[dict(symbol="A"), dict(symbol="NOWHERE")],
    )


def collect_closes(df, *extra_columns):
    return [
        row[1:]
        for row in collect_sorted_tuples(
            df.filter("symbol = 'A'"), "trade_date", "close", *extra_columns
        )
    ]


def test_incremental_backfill_is_insert_only_and_idempotent(spark, data, state_dir):
    first = prices.incremental_backfill(spark, data, state_dir)
    second = prices.incremental_backfill(spark, data, state_dir)
    assert collect_closes(first, "is_new") == [(10, False), (11, False), (12, True)]
    assert collect_closes(second, "is_new") == [(10, False), (11, False), (12, False)]
    assert count_rows_by_version(f"{state_dir}/bars") == {
        "00000001-full": 3,
        "00000002-append": 1,
    }
    report = spark.read.parquet(f"{state_dir}/reports/backfill/00000001-full")
    assert collect_sorted_tuples(report, "symbol", "rows_added") == [
        ("A", 1),
        ("UNLISTED", 0),
    ]


def test_upsert_applies_corrections_and_is_idempotent(spark, data, state_dir):
    first = prices.upsert_bars(spark, data, state_dir)
    second = prices.upsert_bars(spark, data, state_dir)
    assert collect_closes(first, "outcome") == [
        (10, "unchanged"),
        (99, "updated"),
        (12, "inserted"),
    ]
    assert collect_closes(second, "outcome") == [
        (10, "unchanged"),
        (99, "unchanged"),
        (12, "unchanged"),
    ]
    assert count_rows_by_version(f"{state_dir}/bars") == {
        "00000001-full": 3,
        "00000002-append": 2,
    }


@pytest.mark.parametrize(
    "job", [prices.incremental_backfill, prices.upsert_bars, prices.own_feed_backfill]
)
def test_failed_write_preserves_existing_bars(spark, data, state_dir, monkeypatch, job):
    fail_next_write(monkeypatch, "bars", "append")
    with pytest.raises(OSError, match="stopped on purpose"):
        job(spark, data, state_dir)
    assert collect_closes(RunState(spark, state_dir).bars.read()) == [(10,), (11,)]
    assert collect_closes(job(spark, data, state_dir))[-1] == (12,)


def test_backfill_keeps_original_feed_when_preferred_feed_appears(
    spark, tmp_path, state_dir
):
    def run_backfill(deliveries):
        data = write_tables(
            tmp_path / "data", vendor_bars=deliveries, watchlist=[dict(symbol="A")]
        )
        return collect_closes(
            prices.own_feed_backfill(spark, data, state_dir), "is_new", "feed_ticker"
        )

    backup_feed = dict(vendor="backup", ticker="A.US")
    vendor_bars = [make_vendor_bar(WEDNESDAY, "2024-06-13", **backup_feed)]
    assert run_backfill(vendor_bars) == [(10, True, "A.US")]
    vendor_bars += [
        make_vendor_bar(THURSDAY, "2024-06-15", close=11.0, **backup_feed),
        make_vendor_bar(FRIDAY, "2024-06-15"),
    ]
    assert run_backfill(vendor_bars) == [(10, False, "A.US"), (11, True, "A.US")]
    assert run_backfill(vendor_bars) == [(10, False, "A.US"), (11, False, "A.US")]
    assert list(count_rows_by_version(f"{state_dir}/bars").values()) == [0, 1, 1]


def test_loads_keep_unlisted_symbols_and_report_symbols_without_data(
    spark, data, state_dir
):
    assert collect_closes(prices.price_history_load(spark, data, state_dir)) == [
        (10,),
        (11,),
    ]
    assert collect_closes(prices.vendor_first_load(spark, data, state_dir)) == [
        (99,),
        (12,),
    ]
    stored_bars = RunState(spark, state_dir).bars.read()
    assert collect_sorted_tuples(stored_bars, "symbol", "close") == DAILY_SYMBOL_PRICES
    for report in ("no_source", "no_vendor"):
        missing_symbols = spark.read.parquet(
            f"{state_dir}/reports/{report}/00000001-full"
        )
        assert collect_sorted_tuples(missing_symbols) == [("NOWHERE",)]


def test_vendor_first_load_and_compaction_preserve_persisted_bars(
    spark, data, state_dir
):
    prices.vendor_first_load(spark, data, state_dir)
    compacted = prices.bars_store_compact(spark, data, state_dir)
    assert collect_sorted_tuples(compacted, "symbol", "close") == DAILY_SYMBOL_PRICES


def test_compaction_keeps_entire_latest_row_including_nulls(spark, tmp_path):
    latest_bar = {
        **FRIDAY,
        "bar_id": 9,
        "open": None,
        "close": float("inf"),
        "low": -1.0,
    }
    data = write_tables(tmp_path, daily_bars=[latest_bar, FRIDAY])
    [row] = collect_sorted_tuples(prices.bars_store_compact(spark, data))
    assert row[2:] == (1, None, 10.0, -1.0, None, 500.0, 2)
