"""Jobs that load, merge and inspect price histories."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.windows import date_ordered_window
from barcast.operators import bars, histories, monitoring, vendors
from barcast.operators.watchlist import find_missing_symbols
from barcast.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS
from barcast.session import materialize, run_concurrently
from barcast.settings import DEFAULTS, Settings
from barcast.sources.inputs import InputReader
from barcast.sources.price_files import parse_validated_file_bars
from barcast.sources.state import RunState, open_price_sources, open_state


def bars_store_compact(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compact the bar store into one sorted directory with one numbered bar per symbol and date."""
    state = open_state(spark, data_dir, state_dir)
    bar_no = F.row_number().over(date_ordered_window()).cast("long").alias("bar_no")
    if state.bars.is_written():
        bars_df = state.bars.read().withColumn("versions", F.lit(1).cast("long"))
    else:
        bars_df = bars.latest_bars_with_versions(state.inputs.table("daily_bars"))
    return state.bars.replace(
        bars_df.select(*KEY_COLUMNS, bar_no, *BAR_VALUE_COLUMNS, "versions")
    )


def trailing_period(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter histories to the trailing period (eight years by default) ending at the latest bar."""
    state = open_state(spark, data_dir, state_dir, settings)
    stored_df = state.bars.read()
    return bars.trailing_months(
        stored_df, bars.max_trade_date(stored_df), settings.history_months
    )


def high_water_marks(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each watchlist symbol's high-water mark and staleness to plan the next download."""
    state = open_state(spark, data_dir, state_dir, optional=["daily_bars"])
    return bars.download_plan(state.inputs.table("watchlist"), state.bars.read())


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values, invalid prices and gaps for each symbol."""
    return bars.quality_report(InputReader(spark, data_dir).table("daily_bars"))


def price_jumps(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    least_factor: float = 1.4,
) -> DataFrame:
    """Detect likely splits and bad ticks, which appear as extreme returns in unadjusted prices."""
    state = open_state(spark, data_dir, state_dir)
    return monitoring.detect_price_jumps(state.bars.read(), least_factor)


def weekly_buckets(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate bars by week to show which weeks have no Friday bar and so skip their rebalance."""
    state = open_state(spark, data_dir, state_dir)
    return bars.weekly_bars(state.bars.read())


def vendor_bars_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw vendor downloads to one complete bar per vendor, ticker and date."""
    return vendors.vendor_bars(InputReader(spark, data_dir).table("vendor_bars"))


def vendor_first_load(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each watchlist symbol's history from the first vendor and ticker that has one.

    Stored bars for dates missing from the download are preserved.
    """
    state = open_state(spark, data_dir, state_dir, settings, optional=["daily_bars"])
    watchlist_df, vendor_df = map(state.inputs.table, ["watchlist", "vendor_bars"])
    loaded_df = _materialize_during_store_init(
        state, vendors.downloaded_histories(watchlist_df, vendor_df, settings)
    )
    run_concurrently(
        spark,
        lambda: state.bars.merge(loaded_df),
        lambda: state.report(
            "no_vendor", find_missing_symbols(watchlist_df, loaded_df)
        ),
    )
    return loaded_df


def incremental_backfill(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Append the primary vendor's bars after each symbol's high-water mark to the bar store."""
    state = open_state(spark, data_dir, state_dir)
    stored_df = state.bars.start().read()
    combined_df = bars.union_with_new_flag(
        stored_df, state.bars.append(_get_new_primary_bars(state, stored_df))
    )
    state.report("backfill", bars.incremental_load_summary(combined_df))
    return combined_df


def own_feed_backfill(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally load each watchlist symbol from its own feed, including alias or backup feeds.

    A symbol's feed is selected once, as for an initial load, and persisted. Later runs reuse it
    even if a higher-priority feed becomes available, so a history never silently changes vendors.
    """
    state = open_state(
        spark, data_dir, state_dir, settings, optional=["bar_files", "daily_bars"]
    )
    watchlist_df, vendor_df = map(state.inputs.table, ["watchlist", "vendor_bars"])
    local_df = _materialize_during_store_init(state, _read_watchlist_file_bars(state))
    cache_df = state.bars.read()
    cache_only_df = cache_df.join(
        find_missing_symbols(watchlist_df, local_df), "symbol", "left_semi"
    )
    existing_df = local_df.unionByName(cache_only_df)

    unassigned_df = watchlist_df.join(state.feeds.read(), "symbol", "left_anti")
    state.feeds.append(
        vendors.chosen_feeds(unassigned_df, vendor_df, settings).drop("bars")
    )
    feeds_df = state.feeds.read().join(watchlist_df, "symbol", "left_semi")
    feed_bars_df = vendors.feed_histories(feeds_df, vendor_df, settings)
    new_bars_df = materialize(
        bars.filter_after_watermarks(feed_bars_df, bars.last_dates(existing_df), "left")
    )
    state.bars.merge(local_df.unionByName(new_bars_df))

    combined_df = bars.union_with_new_flag(existing_df, new_bars_df)
    state.report("own_feed_backfill", bars.incremental_load_summary(combined_df))
    state.report("no_feed", find_missing_symbols(watchlist_df, feeds_df))
    return combined_df.join(
        feeds_df.toDF("symbol", "feed_vendor", "feed_ticker"), "symbol", "left"
    )


def backfill_audit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Dry-run an incremental load and report how many days it would add for each symbol."""
    state = open_state(spark, data_dir, state_dir)
    stored_df = state.bars.read()
    return bars.incremental_load_summary(
        bars.union_with_new_flag(stored_df, _get_new_primary_bars(state, stored_df))
    )


def upsert_bars(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the primary vendor's bars into the store, including corrections and gap fills."""
    state = open_state(spark, data_dir, state_dir)
    changes_df = merge_primary_bars(state).select(*KEY_COLUMNS, "outcome")
    return (
        state.bars.read()
        .join(changes_df, KEY_COLUMNS, "left")
        .fillna("unchanged", "outcome")
    )


def missed_corrections(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the vendor corrections and gap fills that an incremental load skips."""
    state = open_state(spark, data_dir, state_dir)
    updates_df = vendors.primary_bars(state.inputs.table("vendor_bars"))
    return bars.skipped_updates(state.bars.read(), updates_df)


def source_priority(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report source coverage for each watchlist symbol and the source a load would select."""
    state = open_price_sources(spark, data_dir, state_dir, settings)
    watchlist_df, vendor_df = map(state.inputs.table, ["watchlist", "vendor_bars"])
    local_df = parse_validated_file_bars(state.inputs.table("bar_files"))
    return histories.source_coverage(
        watchlist_df, local_df, state.bars.read(), vendor_df, settings
    )


def price_history_load(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load and store each watchlist symbol's history from its file, the cache or a vendor."""
    state = open_price_sources(spark, data_dir, state_dir, settings)
    watchlist_df = state.inputs.table("watchlist")
    loaded_df, save_histories = prepare_price_histories(state)
    run_concurrently(
        spark,
        save_histories,
        lambda: state.report(
            "no_source", find_missing_symbols(watchlist_df, loaded_df)
        ),
    )
    return loaded_df.join(watchlist_df, "symbol", "left_semi")


def merge_primary_bars(state: RunState) -> DataFrame:
    """Upsert and return the primary vendor's new and corrected bars for symbols already stored."""
    updates_df = vendors.primary_bars(state.inputs.table("vendor_bars"))
    stored_symbols_df = state.bars.start().read().select("symbol").distinct()
    return state.bars.merge(
        materialize(updates_df.join(stored_symbols_df, "symbol", "left_semi"))
    )


def prepare_price_histories(
    state: RunState, init_store: bool = True
) -> tuple[DataFrame, Callable[[], None]]:
    """Return price histories with their `source`, and a callback that saves them.

    Watchlist symbols use their highest-priority source; all other symbols use the cache. The
    callback is safe to run while the histories are being read. It writes only new or changed bars
    and never deletes a date. If `init_store` is false, this call leaves the state unmodified.
    """
    watchlist_df, vendor_df = map(state.inputs.table, ["watchlist", "vendor_bars"])
    local_df = _read_watchlist_file_bars(state)
    local_df = (
        _materialize_during_store_init(state, local_df)
        if init_store
        else materialize(local_df)
    )
    cache_df = state.bars.read()
    origins_df = state.origins.read()
    uncached_df = histories.uncached_histories(
        watchlist_df, local_df, cache_df, vendor_df, state.settings
    )
    uncached_df = materialize(uncached_df)

    def save_histories() -> None:
        vendor_origins_df = uncached_df.filter(
            F.col("source") != histories.LOCAL
        ).select(origins_df.columns)
        new_origins_df = vendor_origins_df.distinct().join(
            origins_df, "symbol", "left_anti"
        )
        run_concurrently(
            state.spark,
            lambda: state.origins.append(new_origins_df),
            lambda: state.bars.merge(uncached_df),
        )

    return (
        histories.with_cached_histories(uncached_df, cache_df, origins_df),
        save_histories,
    )


def _read_watchlist_file_bars(state: RunState) -> DataFrame:
    files_df, watchlist_df = map(state.inputs.table, ["bar_files", "watchlist"])
    return parse_validated_file_bars(
        files_df.join(watchlist_df, "symbol", "left_semi")
    ).select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS)


def _get_new_primary_bars(state: RunState, stored_df: DataFrame) -> DataFrame:
    updates_df = vendors.primary_bars(state.inputs.table("vendor_bars"))
    return bars.filter_after_watermarks(updates_df, bars.last_dates(stored_df))


def _materialize_during_store_init(state: RunState, df: DataFrame) -> DataFrame:
    """Materialize `df` while concurrently initializing the bar store from the cache, if needed."""
    return run_concurrently(state.spark, lambda: materialize(df), state.bars.start)[0]
