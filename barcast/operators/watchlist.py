"""Watchlist symbols and their trading rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.settings import DEFAULTS, RISK_BANDS, Settings

RULE_COLUMNS = ["risk_band", "rebalance", "long_only", "regime_filter"]
CUTOFF_COLUMNS = ["buy_cutoff", "sell_cutoff"]


def resolve_symbol_rules(
    watchlist: DataFrame, risk_bands: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill in defaults and cutoffs. An unknown risk band or rebalance rule sets `valid` to false."""
    resolved_rules = {
        name: F.coalesce(name, F.lit(getattr(settings, name))) for name in RULE_COLUMNS
    }
    is_known_rule = F.col("rebalance").isin(settings.listed_rebalance_rules)
    is_valid = F.col("buy_cutoff").isNotNull() & is_known_rule
    return (
        watchlist.withColumns(resolved_rules)
        .join(risk_bands, "risk_band", "left")
        .select("symbol", *RULE_COLUMNS, *CUTOFF_COLUMNS, is_valid.alias("valid"))
    )


def with_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each symbol's rules, dropping symbols that are invalid or not on the watchlist."""
    return df.join(rules.filter("valid").drop("valid"), "symbol")


def add_default_rules(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the default rules to every row, for runs without a watchlist."""
    defaults = {name: getattr(settings, name) for name in RULE_COLUMNS}
    defaults.update(zip(CUTOFF_COLUMNS, RISK_BANDS[settings.risk_band]))
    return df.withColumns({name: F.lit(value) for name, value in defaults.items()})


def find_missing_symbols(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct symbols in `expected` that are missing from `actual`."""
    symbols = expected.select("symbol").distinct()
    return symbols.join(actual.select("symbol").distinct(), "symbol", "left_anti")


def get_skip_reasons(rules: DataFrame, history_counts: DataFrame) -> DataFrame:
    """Return the watchlist symbols that cannot be processed, each with its `reason`.

    `history_counts` has one row per symbol with bars, holding its bar count and `eligible` flag.
    """
    reason = (
        F.when(~F.col("valid"), "bad_settings")
        .when(F.col("bars").isNull(), "no_data")
        .when(~F.col("eligible"), "short_history")
    )
    return (
        rules.join(history_counts, "symbol", "left")
        .select(
            "symbol", reason.alias("reason"), F.coalesce("bars", F.lit(0)).alias("bars")
        )
        .filter(F.col("reason").isNotNull())
    )
