from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barcast.plans import signals, training
from barcast.schemas import FEATURE_COLUMNS
from barcast.settings import Settings, TreeSettings
from tests.support import (
    run_sql_spec,
    collect_by_key,
    generate_random_bars,
    collect_sorted_tuples,
    write_tables,
)

SMALL_POOLED_SETTINGS = Settings(model=TreeSettings(trees=32))


def generate_cyclic_bars(symbol: str, count: int, seed: int) -> list[dict]:
    """Generate synthetic prices with a 40-bar cycle, giving the model a pattern to learn."""
    bars = generate_random_bars(symbol, count, seed)
    noise = np.random.default_rng(seed).normal(size=count)
    for index, bar in enumerate(bars):
        close = 50 + 5 * np.sin(index * np.pi / 20 + seed) + 0.05 * noise[index]
        bar.update(open=close, high=close + 0.5, low=close - 0.5, close=close)
    return bars


def generate_noisy_training_rows(spark, count: int):
    """Generate synthetic training rows whose label is a noisy function of two features."""
    features_df = spark.range(count, numPartitions=3).select(
        F.col("id").cast("string").alias("symbol"),
        F.lit(date(2024, 6, 14)).alias("trade_date"),
        *[F.randn(10 * seed).alias(name) for seed, name in enumerate(FEATURE_COLUMNS)],
    )
    return features_df.withColumn(
        "fwd", F.sin("ret1") + F.abs("rsi14") + F.randn(999) / 3
    )


def rank_correlation(x, y) -> float:
    return np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1]


def test_approximate_medians_are_within_rank_tolerance(spark, data_root):
    data = str(data_root / "sf0.01")
    training_set = run_sql_spec("training_set", data)
    actual = collect_by_key(training.approx_feature_medians(spark, data), "feature")
    assert list(actual) == FEATURE_COLUMNS
    for name, row in actual.items():
        low, high = np.quantile(training_set[name], [0.499, 0.501])
        assert row["n"] == training_set.num_rows and low <= row["approx_median"] <= high
        assert row["deviation"] == pytest.approx(np.std(training_set[name]), rel=1e-9)


def test_approximate_label_percentiles_are_monotonic_and_within_tolerance(
    spark, data_root, odd_data
):
    for data in (str(data_root / "sf0.01"), odd_data):
        labels = np.sort(run_sql_spec("training_set", data)["fwd"])
        ranked = (
            signals.approx_label_percentile(spark, data).toPandas().sort_values("pred")
        )
        assert len(ranked) == run_sql_spec("stored_forecasts", data).num_rows
        assert (
            set(ranked.labels) == {len(labels)} and ranked.pct.is_monotonic_increasing
        )
        assert (
            ranked.pct >= labels.searchsorted(ranked.pred, "left") / len(labels) - 0.002
        ).all()
        assert (
            ranked.pct
            <= labels.searchsorted(ranked.pred, "right") / len(labels) + 0.002
        ).all()


def test_pooled_statistics_without_labels_are_null(spark, tmp_path):
    forecast = dict(symbol="A", trade_date=date(2024, 6, 14), pred=0.1)
    data = write_tables(tmp_path, forecast_log=[forecast])
    assert collect_sorted_tuples(
        signals.approx_label_percentile(spark, data), "labels", "pct"
    ) == [(0, None)]
    medians = training.approx_feature_medians(spark, data)
    assert (
        collect_sorted_tuples(medians, "n", "approx_median", "deviation")
        == [(0, None, None)] * 17
    )
