"""Column names and schemas shared by the readers, operators and stores."""

KEY_COLUMNS = ["symbol", "trade_date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]

# Model input columns, in feature vector order.
FEATURE_COLUMNS = [
    "ret1",
    "ret5",
    "ret10",
    "vol10",
    "vol20",
    "ma10_ratio",
    "ma20_ratio",
    "ma50_ratio",
    "ma200_ratio",
    "rsi14",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_z",
    "vol_z",
    "hl_range",
    "oc_change",
]

POSITION_VALUE_COLUMNS = ["position", "stop", "take", "last_ts"]
LEDGER_VALUE_COLUMNS = [
    "signal_action",
    "action_applied",
    "position",
    "close",
    "pred",
    "pct",
    "stop",
    "take",
]

_KEY_DDL = "symbol string, trade_date date"
_PRICE_DDL = "open double, high double, low double, close double"
_RULES_DDL = (
    "risk_band string, rebalance string, long_only boolean, regime_filter boolean"
)
_LEDGER_ENTRY_DDL = (
    "signal_action string, action_applied string, position int, close double, pred double, "
    "pct double, stop double, take double"
)

BAR_SCHEMA = f"{_KEY_DDL}, {_PRICE_DDL}, volume double"
FEATURE_SCHEMA = ", ".join([_KEY_DDL, *(f"{name} double" for name in FEATURE_COLUMNS)])
FORECAST_SCHEMA = f"{_KEY_DDL}, pred double"
POSITION_SCHEMA = "symbol string, position int, stop double, take double, last_ts date"
LEDGER_SCHEMA = f"entry_id bigint, {_KEY_DDL}, {_LEDGER_ENTRY_DDL}"
DECISION_SCHEMA = (
    f"{_KEY_DDL}, {_LEDGER_ENTRY_DDL}, {_RULES_DDL}, on_rebalance boolean, atr_pct double, "
    "suggested_stop double, suggested_take double"
)
FILE_SCHEMA = "symbol string, content string"

INPUT_SCHEMAS = {
    "daily_bars": f"bar_id bigint, {BAR_SCHEMA}",
    "vendor_bars": (
        f"quote_id bigint, vendor string, ticker string, bar_ts timestamp_ntz, {_PRICE_DDL}, "
        "adj_close double, volume bigint, fetched_at timestamp_ntz"
    ),
    "bar_files": FILE_SCHEMA,
    "watchlist": f"symbol string, alt_symbol string, {_RULES_DDL}",
    "risk_bands": "risk_band string, buy_cutoff double, sell_cutoff double",
    "forecast_log": f"forecast_id bigint, {FORECAST_SCHEMA}",
    "forecast_files": FILE_SCHEMA,
    "position_files": FILE_SCHEMA,
    "run_ledger": LEDGER_SCHEMA,
}
