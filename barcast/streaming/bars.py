"""Streaming jobs for vendor deliveries: incremental bar ingestion and weekly statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barcast.functions.dates import week_end
from barcast.operators.bars import last_dates
from barcast.operators.vendors import first_arrivals
from barcast.schemas import KEY_COLUMNS
from barcast.sources.table import VersionedTable

_WEEK_KEY_COLUMNS = ["vendor", "ticker", "week_end"]
WEEK_SCHEMA = (
    "vendor string, ticker string, week_end date, id_group bigint, ids bigint, "
    "first_date date, last_date date"
)


def refresh_high_water_marks(bars_table: VersionedTable) -> DataFrame:
    """Incrementally refresh and return each symbol's `last_date`, stored in a sibling table."""
    marks_table = VersionedTable(
        bars_table.spark, f"{bars_table.path}_marks", "symbol string, last_date date"
    )

    def update_marks(new_bars: DataFrame) -> None:
        marks_table.write(
            last_dates(new_bars.select(*KEY_COLUMNS).union(marks_table.read()))
        )

    return marks_table.follow(bars_table, last_dates, update_marks).read()


def ingest_bars(deliveries: DataFrame, bars_table: VersionedTable) -> DataStreamWriter:
    """Append bars that extend a stored history; deliveries must arrive in `fetched_at` order.

    The table's own high-water marks determine which bars are new, so batch replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bars_table.append(
            first_arrivals(batch_df, refresh_high_water_marks(bars_table))
        )

    return deliveries.writeStream.foreachBatch(process_batch)


def track_weekly_deliveries(
    deliveries: DataFrame, changelog_table: VersionedTable
) -> DataStreamWriter:
    """Append each batch's delivery IDs per feed and week to `changelog_table`.

    IDs are stored as one 64-bit bitmap per row, so duplicate deliveries are merged before the
    shuffle. `aggregate_weekly_stats` ORs the bitmaps across batches. The stream itself is
    therefore stateless and never drops late data.
    """
    keyed_deliveries = deliveries.dropna(subset=["ticker", "bar_ts"]).withColumns(
        {
            "day": F.col("bar_ts").cast("date"),
            "week_end": week_end(F.col("bar_ts").cast("date")),
            "id_group": F.shiftright("quote_id", 6),
            "id_bit": F.expr("shiftleft(1L, int(quote_id & 63))"),
        }
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        groups = batch_df.groupBy(*_WEEK_KEY_COLUMNS, "id_group")
        changelog_table.append(
            groups.agg(F.bit_or("id_bit").alias("ids"), *_date_range_aggs("day", "day"))
        )

    return keyed_deliveries.writeStream.foreachBatch(process_batch)


def aggregate_weekly_stats(changelog: DataFrame) -> DataFrame:
    """Aggregate stats per feed and week. Bitwise OR is idempotent, so duplicates have no effect."""
    date_aggs = _date_range_aggs("first_date", "last_date")
    return (
        changelog.groupBy(*_WEEK_KEY_COLUMNS, "id_group")
        .agg(F.bit_or("ids").alias("ids"), *date_aggs)
        .groupBy(*_WEEK_KEY_COLUMNS)
        .agg(F.sum(F.bit_count("ids")).alias("deliveries"), *date_aggs)
        .withColumn("has_rebalance", F.col("last_date") == F.col("week_end"))
    )


def _date_range_aggs(start_column: str, end_column: str) -> list[Column]:
    return [
        F.min(start_column).alias("first_date"),
        F.max(end_column).alias("last_date"),
    ]
