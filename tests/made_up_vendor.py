"""Fake vendor with three tickers: GOOD always succeeds, DOWN always fails and FLAKY succeeds on retry."""

from __future__ import annotations

import sys
from collections import Counter
from datetime import date

import pandas as pd
from pyspark import cloudpickle

from tickmere.sources.vendors import LiveVendor

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_calls = Counter()


def _connect(ticker: str) -> None:
    _calls[ticker] += 1
    if ticker == "DOWN" or (ticker == "FLAKY" and _calls[ticker] == 1):
        raise ConnectionError(f"no answer for {ticker}")


def fetch_page(url: str) -> str:
    rows = [
        f"<tr><td>{symbol}<td>{symbol}, Inc.<td>reports<td>Food"
        for symbol in ("GOOD", "FLAKY", "DOWN")
    ]
    return f"<table>{''.join(rows)}</table>"


def fetch_valuation(ticker: str) -> pd.DataFrame:
    _connect(ticker)
    line_items = [
        ["Trailing P/E", 35.2, 30.0],
        ["Market Cap (intraday) 5", "2.10T", "2T"],
        ["Forward P/E 1", "1,234", None],
    ]
    return pd.DataFrame(line_items, columns=["Label", "Current", "3/31/2021"])


def fetch_prices(
    ticker: str, first_day: date, last_day: date, interval: str
) -> pd.DataFrame:
    _connect(ticker)
    days = pd.date_range(
        first_day, last_day, freq={"1d": "D", "1wk": "W-MON", "1mo": "MS"}[interval]
    )
    closes = [float(day.day + day.month) for day in days]
    return pd.DataFrame(
        {
            "close": closes,
            "adjclose": closes,
            "open": float("nan"),
            "volume": 100,
            "ticker": "x",
        },
        index=days,
    )


def fetch_statement(ticker: str, feed: str) -> pd.DataFrame:
    _connect(ticker)
    periods = pd.to_datetime(["2020-12-31", "2019-12-31"])
    return pd.DataFrame(
        [[5, 4], [None, "n/a"], [9, 8]],
        index=["cash", "inventory", f"Only {ticker}"],
        columns=periods,
    )


VENDOR = LiveVendor(
    ["https://lists.example/a"],
    fetch_valuation,
    fetch_prices,
    fetch_statement,
    fetch_page,
)
