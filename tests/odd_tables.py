"""Small synthetic test tables with edge cases and deliberately malformed data."""

from datetime import date, timedelta
from math import inf, nan

import numpy as np
import pandas as pd

from tests.support import (
    make_vendor_bar,
    generate_flat_bars,
    generate_random_bars,
    weekdays,
)

WEDNESDAY = date(2024, 6, 12)
FRIDAY_TWO_WEEKS_LATER = date(2024, 6, 28)


def build_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "daily_bars": _build_daily_bars(),
        "vendor_bars": _build_vendor_bars(),
        "bar_files": _build_file_rows(BAR_FILES),
        "watchlist": WATCHLIST,
        "forecast_log": _build_forecasts(),
        "forecast_files": _build_file_rows(FORECAST_FILES),
        "position_files": _build_file_rows(POSITION_FILES),
        "run_ledger": _build_ledger(),
    }


def bars_to_csv(bars: list[dict]) -> str:
    lines = [
        "{trade_date},{open},{high},{low},{close},{volume}".format(**bar)
        for bar in bars
    ]
    return "\n".join(["Date,Open,High,Low,Close,Volume", *lines])


WATCHLIST = [
    dict(symbol="HOT"),
    dict(symbol="HOLES", risk_band="high", rebalance="D", regime_filter=False),
    dict(symbol="MIDWEEK", risk_band="low", long_only=True),
    dict(symbol="FLAT", rebalance="W-FRI"),
    dict(symbol="TYPO", risk_band="Moderate"),
    dict(symbol="SHORT"),
    dict(symbol="FILED", risk_band="high", regime_filter=False),
    dict(symbol="JUNK", rebalance="weekly"),
    dict(symbol="ALIAS", alt_symbol="HOT"),
    dict(symbol="ALIAS2", alt_symbol="HOT", risk_band=""),
    dict(symbol="SUFFIX", alt_symbol="STALE"),
    dict(symbol="NOWHERE"),
    dict(symbol="LOADED"),
]

BAR_FILES = {
    "FILED": bars_to_csv(generate_random_bars("FILED", 370, seed=8)),
    "JUNK": "Date,Open,High,Low,Close\n2024-01-02,1,2,$3,4\n2024-01-03,1e999,2,3,1.5d\n",
    "MESSY": (
        '\N{BYTE ORDER MARK}\r\n  \r\n"Note, long", VOL ,date,OPEN,High,low,Close,close\r\n'
        '"a ""b"", c",7,1/2/2024, 1.5 ," 2 ",.5,+1E0,junk\r\n'
        ",,2024-01-02T23:30:00-05:00,NaN,n/a,NULL,\r\n"
        "\r\n"
        "x,1,2024-01-05 00:30:00+01:00,1\r\n"
        "x,1,2024-01-04T10:00:00Z,2,2,2,2\r\n"
        "x,1,2023-02-29,1,1,1,1\r\n"
        "x,1,13/1/2024,1,1,1,1\r\n"
        "x,1,2024-1-8,1,1,1,1\r\n"
        "x,1,2024-01-09,1,1,1,1,1,1\r\n"
    ),
    "SHORT": "Date,Open,High,Low,Close\nTotal,1,1,1,1",
    "HOT": "Date;Open;High;Low;Close\n2024-01-02;1;1;1;1\n",
    "ADJUSTED": "Date,Open,High,Low,Adj Close\n2024-01-02,1,1,1,1\n",
    "HEADER": "Date,Open,High,Low,Close",
    "BLANK": " \n\r\n ",
    "EMPTY": "",
    "NULL": None,
}

FORECAST_FILES = {
    "HOT": "Date,pred\n2024-06-14,9\n2030-01-04,nan\n2030-01-04,0.5\n2030-01-04,0.6\n",
    "SWAPPED": "pred,Date\r\n1e-3,2024-01-05 00:00:00\r\n2,2024-01-12,extra\r\n",
    "UNNAMED": ",0\n2024-01-05,-.25\nnever,1\n",
    "TWICE": "pred,note,pred\n2024-01-05,1,2\n",
    "CASED": "date,x,Pred\n2024-01-05,1,2\n",
    "NARROW": "Date\n2024-01-05\n2024-01-12,1\n",
    "NULL": None,
}

POSITION_FILES = {
    "HOT": '{"position": -1, "stop": 60.5, "take": 40, "last_ts": "2030-01-04 00:00:00"}',
    "MIDWEEK": '{\n "position": 1.0,\n "stop": 41.25,\n "last_ts": "2024-06-07"\n}',
    "FLAT": '{"position": 1, "stop": 99.0, "take"',
    "TYPED": '{"position": "1", "stop": [1], "take": 1e999, "last_ts": 20240607}',
    "RANGE": '{"position": 2, "Stop": 1, "take": 1e1, "last_ts": "2024-02-30", "x": {"stop": 3}}',
    "TRAILING": '{"position": 1} and more',
    "CLOSING": '{"position":1},null] junk',
    "SEALED": '{"position":1},{"last_ts":""}] junk',
    "TWO": '{"position": 1}, {"position": -1}',
    "LIST": '[{"position": 1}]',
    "NOTHING": "null",
    "BARE": "{}",
    "EMPTY": "",
    "NULL": None,
}


def _build_file_rows(contents: dict) -> list[dict]:
    return [
        dict(symbol=symbol, content=content) for symbol, content in contents.items()
    ]


def _build_daily_bars() -> list[dict]:
    hot_key_bars = generate_random_bars("HOT", 480, seed=1)
    stale_duplicates = [{**hot_key_bars[-3], "close": 1.0 + i} for i in range(1500)]
    dirty_bars = generate_random_bars("HOLES", 760, seed=2)
    invalid_values = {
        0: dict(close=None, high=None),
        1: dict(close=nan),
        30: dict(close=inf),
        31: dict(close=None, low=None, high=None),
        300: dict(close=0.0),
        400: dict(close=-7.5),
        500: dict(open=0.0),
        600: dict(high=-inf),
        700: dict(volume=None, low=900.0),
        759: dict(open=None),
    }
    for index, overrides in invalid_values.items():
        dirty_bars.append({**dirty_bars[index], **overrides})
    zero_mean_bars = generate_flat_bars("ZEROMEAN", 260, price=1.0)
    zero_mean_bars[170]["close"] = -49.0
    short_history_bars = generate_random_bars("SHORT", 358, seed=5)
    # Simulate a stock split after the first day, and a bad tick.
    short_history_bars[0]["close"] *= 2
    short_history_bars[10]["close"] *= 8
    return [
        *stale_duplicates,
        *hot_key_bars,
        *dirty_bars,
        *zero_mean_bars,
        *generate_random_bars("MIDWEEK", 380, seed=3, end=WEDNESDAY),
        *generate_flat_bars("FLAT", 365),
        *generate_random_bars("TYPO", 359, seed=4),
        *short_history_bars,
        *generate_random_bars("a b/c=%2+^", 1, seed=6, end=date(2016, 6, 13)),
        dict(symbol="001", trade_date=date(2016, 6, 14)),
        dict(symbol="001", trade_date=date(2024, 6, 8)),
    ]


def _build_vendor_bars() -> list[dict]:
    rows = []
    for seed, symbol in enumerate(
        ["HOT", "HOLES", "MIDWEEK", "SHORT", "FILED", "TYPO"]
    ):
        for bar in generate_random_bars(
            symbol, 13, seed=20 + seed, end=FRIDAY_TWO_WEEKS_LATER
        ):
            days_late = 3 if bar["trade_date"].day == 18 else 0
            rows.append(
                make_vendor_bar(
                    bar, f"{bar['trade_date'] + timedelta(days_late)} 22:00"
                )
            )
    for index, bar in enumerate(generate_random_bars("LOADED", 365, seed=9)):
        rows.append(make_vendor_bar(bar, f"2024-06-{14 + index % 15}", vendor="backup"))
    [stale_bar] = generate_random_bars("STALE", 1, seed=30, end=date(2016, 6, 27))
    bar = {**stale_bar, "symbol": "HOT", "trade_date": date(2024, 6, 20)}
    rows += [
        make_vendor_bar(
            bar, "2024-06-20 22:00", bar_ts=pd.Timestamp("2024-06-20 23:59:59")
        ),
        make_vendor_bar(bar, "2024-06-29", close=55.0),
        make_vendor_bar(bar, "2024-06-30", close=nan),
        make_vendor_bar(bar, "2024-06-30", adj_close=None),
        make_vendor_bar(bar, "2024-06-30", volume=None),
        make_vendor_bar(bar, "2024-06-30", ticker=None),
        make_vendor_bar(bar, "2024-06-30", ticker=" hot"),
        make_vendor_bar(bar, "2024-06-30", bar_ts=None),
        make_vendor_bar(bar, "2024-06-30", bar_ts=pd.Timestamp("2024-06-08")),
        make_vendor_bar(bar, "2024-06-28", bar_ts=pd.Timestamp("2016-06-28")),
        make_vendor_bar(stale_bar, "2024-06-28"),
        make_vendor_bar(
            stale_bar, "2024-06-28", vendor="backup", ticker="SUFFIX.US", adj_close=None
        ),
    ]
    rows = [{**row, "quote_id": i} for i, row in enumerate(rows)]
    return rows + rows[::4]


def _build_forecasts() -> list[dict]:
    rng = np.random.default_rng(40)
    dates_by_symbol = {
        "HOT": weekdays(150)[4::5],
        "HOLES": weekdays(90),
        "MIDWEEK": [day for day in weekdays(30, WEDNESDAY) if day.weekday() != 4],
        "FLAT": weekdays(8),
        "TYPO": weekdays(3),
        "SHORT": weekdays(3, date(2024, 6, 21)),
        "UNLISTED": weekdays(12),
    }
    rows = [
        dict(symbol=symbol, trade_date=day, pred=round(rng.normal(0, 0.02), 2))
        for symbol in dates_by_symbol
        for day in dates_by_symbol[symbol]
    ]
    invalid_rows = [
        {**rows[0], "pred": nan},
        {**rows[1], "pred": None},
        {**rows[2], "pred": -inf},
    ]
    duplicates = [{**row, "pred": 1.0} for row in rows[::3]]
    return [*invalid_rows, dict(symbol="HOT", pred=0.1), *rows, *duplicates]


def _build_ledger() -> list[dict]:
    def make_entry(
        symbol: str, day: str, action: str | None, position: int | None, **fields
    ) -> dict:
        key = dict(symbol=symbol, trade_date=date.fromisoformat(day))
        return dict(key, action_applied=action, position=position, **fields)

    rows = [
        make_entry(
            "HOT", "2024-05-17", "REBALANCE→LONG", 1, stop=1.0, take=2.0, pred=nan
        ),
        make_entry("HOT", "2024-05-25", "REBALANCE→FLAT", 0),
        make_entry("HOT", "2024-06-14", "REBALANCE→LONG", 1, stop=3.0, take=4.0),
        make_entry("HOT", "2024-06-14", "REBALANCE→SHORT", -1, stop=6.0, take=5.0),
        make_entry("HOT", "2024-06-14", "REBALANCE→LONG", None),
        make_entry("HOT", "2024-06-14", None, None),
        make_entry("MIDWEEK", "2024-06-07", "REBALANCE→SHORT", -1),
        make_entry("FLAT", "2024-06-07", "REBALANCE→LONG", 1, stop=99.0, take=103.0),
        make_entry("FLAT", "2024-06-10", "NO_CHANGE", 0),
        make_entry("GONE", "2020-01-03", "REBALANCE→LONG", 1),
        make_entry("GONE", "2020-01-10", "rebalance", -1),
    ]
    return [{**row, "entry_id": 40_000 * i} for i, row in enumerate(rows)]
