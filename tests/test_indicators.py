from datetime import date
from math import nan
from statistics import stdev

import pytest
from pyspark.sql import functions as F
from barcast.functions.windows import rolling_deviation, rolling_sum
from barcast.operators import training
from barcast.operators.features import with_features, select_bars, with_indicators
from barcast.schemas import BAR_SCHEMA, FEATURE_COLUMNS
from barcast.settings import Settings
from tests.support import (
    configured,
    generate_flat_bars,
    create_df,
    generate_random_bars,
    collect_sorted_tuples,
    weekdays,
)


def create_bars_df(spark, **columns):
    days = weekdays(len(columns["close"]))
    rows = [
        dict(zip(["trade_date", *columns], row)) for row in zip(days, *columns.values())
    ]
    return create_df(spark, BAR_SCHEMA, [{"symbol": "A", **row} for row in rows])


def assert_values(df, **expected):
    actual = df.toPandas().sort_values("trade_date")
    for name, values in expected.items():
        assert list(actual[name]) == pytest.approx(values, abs=1e-6, nan_ok=True), name


def test_ema_carries_forward_over_nulls_with_decayed_weight(spark):
    bars = create_bars_df(
        spark, high=[None, 10, None, 20, 30], low=[0] * 5, close=[None] * 5
    )
    atr_df = select_bars(with_indicators(bars), "atr", settings=Settings(atr_span=4))
    assert_values(atr_df, atr=[nan, 10, 10, 15.263158, 21.157895])


def test_all_features_are_zero_for_flat_series(spark):
    features_df = with_features(
        create_df(spark, BAR_SCHEMA, generate_flat_bars("A", 200))
    )
    [row] = select_bars(
        features_df, *FEATURE_COLUMNS, where=F.col("complete")
    ).collect()
    assert row[2:] == pytest.approx([0] * 17, abs=1e-12)
    assert row.bb_z == row.vol_z == row.rsi14 == row.vol20 == 0


def test_rolling_sum_keeps_precision_after_outlier_leaves_window(spark):
    bars = create_bars_df(spark, close=[1e20] + [0.25] * 20)
    actual = bars.withColumn("total", rolling_sum(F.col("close"), 20))
    assert_values(actual, total=[nan] * 19 + [1e20, 5])


@pytest.mark.parametrize("count", [2, 13, 14, 30])
def test_rolling_stddev_is_accurate_across_window_sizes_and_price_levels(spark, count):
    closes = [2e6 + bar["close"] for bar in generate_random_bars("A", 40, seed=1)] + [
        0.1
    ] * count
    actual = create_bars_df(spark, close=closes).withColumn(
        "sd", rolling_deviation(F.col("close"), count)
    )
    expected = [
        stdev(closes[end - count : end]) for end in range(count, len(closes) + 1)
    ]
    assert_values(actual, sd=[nan] * (count - 1) + expected)
    assert actual.where("sd = 0").count() == expected.count(0) > 0


def test_invalid_values_exclude_rows_whose_windows_contain_them(spark):
    cases = {
        "CLEAN": ({}, 0),
        "NO_CLOSE": ({"close": None}, 200),
        "ZERO_CLOSE": ({"close": 0.0}, 21),
        "NO_HIGH": ({"high": None}, 1),
        "ZERO_OPEN": ({"open": 0.0}, 1),
        "NO_VOLUME": ({"volume": None}, 0),
    }
    bars = []
    for symbol, (overrides, _) in cases.items():
        bars += generate_random_bars(symbol, 499, seed=1)
        bars[-250].update(overrides)
    sizes = training.history_sizes(with_features(create_df(spark, BAR_SCHEMA, bars)))
    expected = {
        symbol: 300 - excluded_count for symbol, (_, excluded_count) in cases.items()
    }
    assert dict(collect_sorted_tuples(sizes, "symbol", "complete_rows")) == expected


def test_history_sizes_at_thresholds(spark):
    bars = [
        bar
        for count in (199, 200, 358, 359, 462)
        for bar in generate_flat_bars(f"S{count}", count)
    ]
    sizes = training.history_sizes(with_features(create_df(spark, BAR_SCHEMA, bars)))
    assert collect_sorted_tuples(sizes.drop("symbol")) == [
        (199, 0, 0, 0, False),
        (200, 1, 0, 0, False),
        (358, 159, 149, 149, False),
        (359, 160, 150, 150, True),
        (462, 263, 253, 252, True),
    ]


def test_features_do_not_leak_from_other_symbols_or_future_rows(spark):
    def collect_features(bars):
        indicators_df = with_indicators(
            create_df(spark, BAR_SCHEMA, bars).repartition(5)
        )
        features_df = select_bars(indicators_df, *FEATURE_COLUMNS, "atr").where(
            "symbol = 'B'"
        )
        return collect_sorted_tuples(
            features_df.where("trade_date between '2024-04-01' and '2024-05-01'")
        )

    symbol_bars = generate_random_bars("B", 300, seed=1)
    for bar in symbol_bars[255:265]:
        bar.update(close=None, high=None)
    expected = collect_features(
        [bar for bar in symbol_bars if bar["trade_date"] <= date(2024, 5, 1)]
    )
    all_bars = (
        generate_random_bars("C", 50, seed=2)
        + symbol_bars[::-1]
        + generate_random_bars("A", 50, seed=3)
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_features(all_bars) == expected


def test_downstream_filter_does_not_truncate_ema_history(spark):
    ema_df = select_bars(
        create_df(spark, BAR_SCHEMA, generate_random_bars("A", 40, seed=1)[::-1]),
        "ema12",
    )
    assert (
        collect_sorted_tuples(ema_df.where("trade_date = '2024-06-14'"))
        == collect_sorted_tuples(ema_df)[-1:]
    )
    assert (
        ema_df.agg(F.max_by("ema12", "trade_date")).first()[0]
        == collect_sorted_tuples(ema_df)[-1][-1]
    )
