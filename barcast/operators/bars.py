"""Cleaning and merging of daily bars."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.dates import week_end
from barcast.functions.numeric import finite_or_null
from barcast.functions.windows import date_ordered_window, symbol_window
from barcast.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS, PRICE_COLUMNS

# Target number of bars per task when partitioning by symbol; small enough to sort in memory.
BARS_PER_TASK = 500_000

# Smaller partitions aren't worth the task overhead, even if a core is idle.
_MIN_TASK_BARS = 10_000


def latest_bars_with_versions(raw_bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and date, with its number of `versions`.

    This handles skew from heavily duplicated symbols: a partial hash aggregate merges duplicates
    before the shuffle, which then spreads the symbol's remaining rows by date. Because `bar_id`
    is unique, all columns come from the same row. NaN and infinities become null.
    """
    latest = raw_bars.groupBy(*KEY_COLUMNS).agg(
        *[F.max_by(column, "bar_id").alias(column) for column in BAR_VALUE_COLUMNS],
        F.count("*").alias("versions"),
    )
    return latest.withColumns(
        {column: finite_or_null(column) for column in BAR_VALUE_COLUMNS}
    )


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep only the latest bar per symbol and date, as all other operators expect."""
    return latest_bars_with_versions(raw_bars).drop("versions")


def deduplicate_and_partition_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate_bars`, partitioned by symbol in a single shuffle.

    Each map task deduplicates its own bars and packs them into arrays, which also handles skew
    from heavily duplicated symbols. Column pruning does not apply: all columns are always read.
    """
    bars = raw_bars.select(*KEY_COLUMNS, "bar_id", *BAR_VALUE_COLUMNS)
    arrays = ", ".join(f"{name} array<{dtype}>" for name, dtype in bars.dtypes[1:])
    packed = repartition_by_symbol(
        bars.mapInArrow(_pack_batches, f"symbol string, {arrays}"), bars.count()
    )
    date_key = F.struct("trade_date")
    next_date_key = F.lead(date_key).over(
        symbol_window().orderBy("trade_date", "bar_id")
    )
    values = [
        F.when(F.isnotnull("bar_id"), finite_or_null(name)).alias(name)
        for name in BAR_VALUE_COLUMNS
    ]
    return (
        packed.select("symbol", F.inline(F.arrays_zip(*bars.columns[1:])))
        .withColumn("overwritten", date_key.eqNullSafe(next_date_key))
        .filter(~F.col("overwritten"))
        .select(*KEY_COLUMNS, *values)
    )


def repartition_by_symbol(df: DataFrame, bars: int) -> DataFrame:
    """Repartition by symbol, deriving the number of partitions from the row count `bars`."""
    return df.repartition(num_partitions_for_bars(df.sparkSession, bars), "symbol")


def num_partitions_for_bars(spark: SparkSession, bars: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(bars / (cores * BARS_PER_TASK))
    return max(2, min(cores * tasks_per_core, bars // _MIN_TASK_BARS))


def sort_for_storage(df: DataFrame) -> DataFrame:
    """Partition by symbol and sort by symbol and date. A no-op if already partitioned and sorted."""
    return df.repartition("symbol").sortWithinPartitions(*KEY_COLUMNS)


def last_dates(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))


def max_trade_date(bars: DataFrame) -> Column:
    """Return the latest trade date in the table as a scalar subquery."""
    return bars.select(F.max("trade_date")).scalar()


def trailing_months(bars: DataFrame, as_of: Column, months: int) -> DataFrame:
    return bars.filter(F.col("trade_date") >= F.add_months(as_of, -months))


def download_plan(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each watchlist symbol's download start date and its lag behind the latest bar."""
    return watchlist.join(last_dates(bars), "symbol", "left").select(
        "symbol",
        "last_date",
        F.date_add("last_date", 1).alias("request_from"),
        F.datediff(max_trade_date(bars), "last_date").alias("days_behind"),
    )


def filter_after_watermarks(
    updates: DataFrame, watermarks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Keep updates after their symbol's `last_date`, ignoring corrections and backfills.

    Updates for symbols without a watermark are all dropped, or all kept with `how="left"`.
    """
    is_after_watermark = F.col("last_date").isNull() | (
        F.col("trade_date") > F.col("last_date")
    )
    return (
        updates.join(watermarks, "symbol", how)
        .filter(is_after_watermark)
        .select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS)
    )


def union_with_new_flag(existing_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Union existing and new bars, adding an `is_new` flag."""
    flagged_existing = existing_bars.select(
        *KEY_COLUMNS, *BAR_VALUE_COLUMNS, F.lit(False).alias("is_new")
    )
    return flagged_existing.union(
        new_bars.select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS, F.lit(True))
    )


def incremental_load_summary(merged_bars: DataFrame) -> DataFrame:
    """Return each symbol's row count and last date before and after an incremental load."""
    is_existing = ~F.col("is_new")
    return merged_bars.groupBy("symbol").agg(
        F.count_if(is_existing).alias("rows_before"),
        F.count_if("is_new").alias("rows_added"),
        F.count("*").alias("rows_after"),
        F.max(F.when(is_existing, F.col("trade_date"))).alias("last_before"),
        F.max("trade_date").alias("last_after"),
    )


def skipped_updates(existing_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the backfills (`gap`) and corrections (`revised`) that an incremental load skips."""
    changed_fields = [
        F.when(~F.col(column).eqNullSafe(F.col(f"old.{column}")), column)
        for column in BAR_VALUE_COLUMNS
    ]
    return (
        updates.join(_with_values_struct(existing_bars, "old"), KEY_COLUMNS, "left")
        .withColumn("fields", F.concat_ws(",", *changed_fields))
        .filter(F.col("fields") != "")
        .join(last_dates(existing_bars), "symbol")
        .filter(F.col("trade_date") <= F.col("last_date"))
        .select(
            *KEY_COLUMNS,
            F.when(F.col("old").isNull(), "gap").otherwise("revised").alias("kind"),
            "fields",
            F.col("old.close").alias("stored_close"),
            F.col("close").alias("vendor_close"),
            "fetched_at",
        )
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Count bars per symbol and week, and flag weeks with a Friday bar to rebalance on."""
    return (
        bars.groupBy("symbol", week_end().alias("week_end"))
        .agg(F.count("*").alias("bars"), F.max("trade_date").alias("last_date"))
        .withColumn("has_rebalance", F.col("last_date") == F.col("week_end"))
    )


def quality_report(raw_bars: DataFrame) -> DataFrame:
    """Count each symbol's data quality issues that distort features or exclude training rows."""
    gap_days = F.datediff("trade_date", F.lag("trade_date").over(date_ordered_window()))
    has_missing_price = (
        F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
    )
    return (
        latest_bars_with_versions(raw_bars)
        .withColumn("gap", gap_days)
        .groupBy("symbol")
        .agg(
            F.sum("versions").alias("raw_rows"),
            F.count("*").alias("bars"),
            F.count_if(F.col("versions") > 1).alias("repeated_dates"),
            F.count_if(F.col("close").isNull()).alias("missing_close"),
            F.count_if(has_missing_price).alias("missing_other_price"),
            F.count_if(F.col("volume").isNull()).alias("missing_volume"),
            F.count_if(F.least(*PRICE_COLUMNS) <= 0).alias("nonpositive_price"),
            F.count_if(F.col("high") < F.col("low")).alias("high_below_low"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def _with_values_struct(bars: DataFrame, name: str) -> DataFrame:
    return bars.select(*KEY_COLUMNS, F.struct(*BAR_VALUE_COLUMNS).alias(name))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= BARS_PER_TASK:
            yield _pack_last_writes(pa.Table.from_batches(buffer))
            buffer, row_count = [], 0
    if row_count:
        yield _pack_last_writes(pa.Table.from_batches(buffer))


def _pack_last_writes(bars: pa.Table) -> pa.RecordBatch:
    """Return one row per symbol, with the latest bar for each date packed into arrays."""
    symbols, dates = (
        bars[name].combine_chunks().dictionary_encode("encode") for name in KEY_COLUMNS
    )
    symbol_ids = symbols.indices.to_numpy().astype(np.int64)
    key = symbol_ids * len(dates.dictionary) + dates.indices.to_numpy()
    sort_keys = pa.table({"key": key, "bar_id": bars["bar_id"].combine_chunks()})
    order = pc.sort_indices(
        sort_keys, [("key", "ascending"), ("bar_id", "descending")]
    ).to_numpy()
    latest_indices = order[np.diff(key[order], prepend=-1) != 0]
    offsets = symbol_ids[latest_indices].searchsorted(
        np.arange(len(symbols.dictionary) + 1)
    )
    columns = bars.drop_columns("symbol").take(latest_indices).columns
    arrays = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks()) for column in columns
    ]
    return pa.record_batch([symbols.dictionary, *arrays], bars.column_names)
