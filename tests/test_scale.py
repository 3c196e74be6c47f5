"""Tests for the query plan properties that jobs need to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from barcast.cli import discover_jobs
from barcast.operators import ledger
from barcast.sources.table import create_empty_df
from tests.support import configured

JOBS = discover_jobs()

# Streaming jobs and the pooled model's training loop need non-empty data to get past their first step.
BATCH_JOBS = [name for name in JOBS if not name.startswith(("stream", "pooled"))]

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def plan_of(spark, odd_data, capsys, monkeypatch):
    """Capture the physical plans of a job's result and writes. Writes are patched to save no rows."""
    df_class = type(spark.range(0))
    original_writer = df_class.write.fget

    def explain(name: str, mode: str = "simple") -> str:
        def explain_and_get_empty_writer(df):
            df.explain(mode)
            return original_writer(create_empty_df(spark, df.schema))

        monkeypatch.setattr(df_class, "write", property(explain_and_get_empty_writer))
        JOBS[name](spark, odd_data).explain(mode)
        return capsys.readouterr().out

    with configured(spark, NO_BROADCAST_CONF):
        yield explain


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_jobs_avoid_cross_joins_and_single_partition_bottlenecks(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|Broadcast|BatchEvalPython", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node


@pytest.mark.parametrize(
    "name, shuffles",
    [("bars_csv_scan", 1), ("training_window", 2), ("as_of_lookup", 3)],
)
def test_operations_partitioned_by_symbol_share_shuffle(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


def test_jobs_without_emas_or_models_avoid_python_udfs(plan_of):
    assert not re.search("Python|Arrow|Pandas", plan_of("policy_sweep"))


@pytest.mark.parametrize("name", ["median_impute", "signal_history"])
def test_codegen_methods_stay_below_jit_size_limit(spark, plan_of, name):
    """The JVM does not JIT-compile methods over 8,000 bytes, which triples feature computation cost."""
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(-?\d+)", plan_of(name, "codegen")
        )
    assert method_sizes and all(0 < int(size) < 8000 for size in method_sizes)


def test_run_numbers_are_sequential_across_partitions_for_skewed_date(spark):
    runs = spark.range(1, 200_001).select(
        "id",
        (F.col("id") * 100 - 5_000_000).alias("entry_id"),
        F.lit("A").alias("symbol"),
    )
    numbered = ledger.with_run_numbers(
        runs.withColumn("trade_date", F.lit("2024-06-14"))
    )
    assert numbered.count() == numbered.where("run_no = id").count() == 200_000


def test_symbols_without_forecasts_are_filtered_before_computing_indicators(plan_of):
    plan = plan_of("latest_signals")
    above_join, below_join = plan.split("LeftSemi", 1)
    assert "lag(close" in above_join and "lag(close" not in below_join


def test_vendor_bars_are_deduplicated_without_sorting(plan_of):
    assert "Sort" not in plan_of("vendor_bars_clean")
