"""Hand-computed test cases for the rules that turn forecasts into positions."""

from datetime import date

from pyspark.sql import functions as F

from barcast.operators.positions import upsert_positions, apply_signals
from barcast.operators.ranking import with_history_rank
from barcast.operators.signals import signal_reason, soft_signal, with_signals
from barcast.operators.snapshots import snapshot_records
from barcast.operators.watchlist import add_default_rules
from barcast.schemas import FORECAST_SCHEMA, POSITION_SCHEMA
from barcast.settings import Settings
from tests.support import create_df, collect_sorted_tuples, weekdays

SIGNAL_SCHEMA = (
    "symbol string, trade_date date, on_rebalance boolean, close double, signal int"
)


def create_signals_df(spark, rows):
    signal_rows = [
        ("A", date(2024, 1, day), day % 7 == 5, close, signal)
        for day, close, signal in rows
    ]
    return create_df(spark, SIGNAL_SCHEMA, signal_rows).withColumn(
        "atr_pct", F.lit(0.02)
    )


def test_week_with_friday_holiday_is_excluded_from_rank_history(spark):
    preds = {(3, 8): 0.01, (3, 15): 0.03, (3, 22): 0.02, (3, 28): 0.09, (4, 5): 0.02}
    forecasts_df = create_df(
        spark,
        FORECAST_SCHEMA,
        [("A", date(2024, *d), pred) for d, pred in preds.items()],
    )
    ranked = with_history_rank(add_default_rules(forecasts_df))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            ranked, "trade_date", "history_n", "history_pct"
        )
    ] == [
        (0, None),
        (1, 1.0),
        (2, 0.5),
        (3, 1.0),
        (3, 0.5),
    ]


def test_full_history_percentiles_match_cutoffs_exactly(spark):
    rows = [
        (symbol, day, float(pred))
        for symbol, last_pred in {"HIGH": 16.5, "LOW": 4.5}.items()
        for day, pred in zip(weekdays(22), [*range(21), last_pred])
    ]
    daily_df = add_default_rules(
        create_df(spark, FORECAST_SCHEMA, rows), Settings(rebalance="D")
    )
    latest_df = with_history_rank(daily_df).filter("trade_date = '2024-06-14'")
    assert collect_sorted_tuples(latest_df, "history_n", "history_pct") == [
        (20, 0.2),
        (20, 0.8),
    ]


def test_signals_respect_risk_band_and_regime_filter(spark):
    cases = [
        ((0.8, 0.1, False), (1, 1, "reached_buy_cutoff")),
        ((0.8, 0.0, False), (0, 1, "long_blocked_by_trend")),
        ((0.8, -0.05, False), (0, 0, "long_blocked_by_trend")),
        ((0.8, None, False), (1, 1, "reached_buy_cutoff")),
        ((0.775, 0.1, False), (0, 0, "between_cutoffs")),
        ((0.2, -0.1, False), (-1, -1, "reached_sell_cutoff")),
        ((0.2, 0.0, False), (0, -1, "short_blocked_by_trend")),
        ((0.2, -0.1, True), (0, 0, "short_blocked_by_long_only")),
    ]
    input_df = create_df(
        spark,
        "history_pct double, momentum double, only boolean",
        [c for c, _ in cases],
    )
    ranked = add_default_rules(input_df).withColumns(
        {"long_only": input_df.only, "label_pct": F.lit(0.5)}
    )
    actual = with_signals(ranked).select(
        *input_df.columns, "signal", soft_signal(), signal_reason()
    )
    assert {row[:3]: row[3:] for row in actual.collect()} == dict(cases)


def test_positions_change_only_on_rebalance_dates(spark):
    signal_rows = [
        (4, 100, 1),
        (5, 100, 1),
        (8, 90, 1),
        (12, 110, 1),
        (19, 100, -1),
        (26, 100, 0),
    ]
    decisions = apply_signals(create_signals_df(spark, [*signal_rows, (29, 100, 0)]))
    actual = collect_sorted_tuples(
        decisions, "trade_date", "action_applied", "position", "stop", "take"
    )
    assert [row[1:] for row in actual] == [
        ("PENDING_REBALANCE", 0, None, None),
        ("REBALANCE→LONG", 1, 97, 106),
        ("NO_CHANGE", 1, 97, 106),
        ("REBALANCE→LONG", 1, 106.7, 116.6),
        ("REBALANCE→SHORT", -1, 103, 94),
        ("REBALANCE→FLAT", 0, None, None),
        ("NO_CHANGE", 0, None, None),
    ]


def test_stop_take_levels_filled_between_rebalances_are_not_persisted(spark):
    saved_positions = create_df(spark, POSITION_SCHEMA, [("A", -1, 55.0, None, None)])
    decisions = apply_signals(
        create_signals_df(spark, [(3, 100, 0), (4, 200, -1)]), saved_positions
    )
    assert collect_sorted_tuples(decisions, "stop", "take", "position") == [
        (103, 94, -1),
        (206, 188, -1),
    ]
    assert collect_sorted_tuples(upsert_positions(saved_positions, decisions)) == [
        ("A", -1, 55.0, None, None, False)
    ]


def test_snapshot_stop_take_levels_use_unrounded_atr(spark):
    forecast_df = create_df(
        spark, FORECAST_SCHEMA, [("A", date(2025, 8, 15), 0.03601712)]
    )
    column_values = dict(
        close=204.91, atr_pct=4.3375 / 204.91, momentum=0.1, history_pct=0.0
    )
    column_values.update(label_pct=0.5, on_rebalance=True)
    ranked = add_default_rules(
        forecast_df.withColumns({n: F.lit(v) for n, v in column_values.items()})
    )
    [record] = collect_sorted_tuples(
        snapshot_records(apply_signals(with_signals(ranked)))
    )
    assert record[:5] == ("2025-08-15 00:00:00", "A", 204.91, 0.036017, 0.0)
    assert record[5:9] == ("moderate", "W-FRI", False, True)
    assert record[9:17] == (
        "HOLD/FLAT",
        "REBALANCE→FLAT",
        0,
        0.0212,
        None,
        None,
        None,
        None,
    )
    assert record[17:] == (198.40, 217.92, 211.42, 191.90)
