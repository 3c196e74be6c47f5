"""Source selection for each symbol's price history.

The whole history comes from the first source with bars: a local file, the cache, then a download.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.bars import (
    filter_after_watermarks,
    last_dates,
    union_with_new_flag,
)
from barcast.operators.vendors import chosen_feeds, downloaded_histories, primary_bars
from barcast.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS
from barcast.session import materialize
from barcast.settings import DEFAULTS, Settings

LOCAL = "local"
CACHE = "cache"
NO_SOURCE = "none"


def uncached_histories(
    watchlist: DataFrame,
    local_bars: DataFrame,
    cached_bars: DataFrame,
    deliveries: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the histories of watchlist symbols not served from the cache, with their `source`.

    `local_bars` holds the local files of watchlist symbols. Only these get incremental updates
    from the primary vendor, flagged as `topped_up`. Sources are selected per symbol first, so
    bars from unselected sources are not shuffled.
    """
    updated_local = union_with_new_flag(
        local_bars,
        filter_after_watermarks(primary_bars(deliveries), last_dates(local_bars)),
    )
    existing_symbols = (
        local_bars.select("symbol").union(cached_bars.select("symbol")).distinct()
    )
    downloads = downloaded_histories(
        watchlist.join(existing_symbols, "symbol", "anti"), deliveries, settings
    )
    return updated_local.select(
        *KEY_COLUMNS,
        *BAR_VALUE_COLUMNS,
        F.lit(LOCAL).alias("source"),
        F.col("is_new").alias("topped_up")
    ).union(downloads.select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS, "source", F.lit(False)))


def with_cached_histories(
    uncached_bars: DataFrame, cached_bars: DataFrame, origins: DataFrame
) -> DataFrame:
    """Add cached bars for all symbols not in `uncached_bars`.

    Histories downloaded by an earlier load keep the `source` recorded in `origins`.
    """
    # Materialize the symbols so Spark knows their size and can broadcast them instead of
    # shuffling the cached bars.
    cache_only = cached_bars.join(
        materialize(uncached_bars.select("symbol").distinct()), "symbol", "anti"
    )
    cached_with_source = cache_only.join(origins, "symbol", "left").fillna(
        CACHE, "source"
    )
    return uncached_bars.unionByName(
        cached_with_source.withColumn("topped_up", F.lit(False))
    )


def source_coverage(
    watchlist: DataFrame,
    local_bars: DataFrame,
    cached_bars: DataFrame,
    deliveries: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each watchlist symbol's bar count per source and its selected `source`."""

    def count_by_symbol(bars: DataFrame, name: str) -> DataFrame:
        return bars.groupBy("symbol").agg(F.count("*").alias(name))

    source = (
        F.when(F.col("local_bars") > 0, LOCAL)
        .when(F.col("cache_bars") > 0, CACHE)
        .otherwise(F.coalesce("vendor", F.lit(NO_SOURCE)))
    )
    return (
        watchlist.join(count_by_symbol(local_bars, "local_bars"), "symbol", "left")
        .join(count_by_symbol(cached_bars, "cache_bars"), "symbol", "left")
        .join(chosen_feeds(watchlist, deliveries, settings), "symbol", "left")
        .select(
            "symbol",
            source.alias("source"),
            "local_bars",
            "cache_bars",
            F.col("bars").alias("download_bars"),
            F.col("ticker").alias("download_ticker"),
        )
        .fillna(0)
    )
