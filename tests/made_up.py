"""Synthetic input tables for tests. All tickers, companies, pages and errors are fake; many values are deliberately invalid."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickmere.schemas import (
    METRICS,
    PRICE_COLUMNS,
    STATEMENT_ITEMS,
    STATS_COLUMNS,
    SUMMARY_COLUMNS,
)

NOON = datetime(2021, 4, 1, 12)

LABELS = (
    "Market Cap (intraday) 5",
    "Enterprise Value 3",
    "Trailing P/E",
    "Forward P/E 1",
    "PEG Ratio (5 yr expected) 1",
    "Price/Sales (ttm)",
    "Price/Book (mrq)",
    "Enterprise Value/Revenue 3",
    "Enterprise Value/EBITDA 6",
)

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_ID = pa.int64()
_NUMBER = pa.float64()
_RESPONSE_FIELDS = {
    "response_id": _ID,
    "run_id": _ID,
    "ticker": _TEXT,
    "attempt": pa.int32(),
    "fetched_at": _TIME,
    "error_text": _TEXT,
}
_BAR_FIELDS = {
    "bar_date": pa.date32(),
    **dict.fromkeys(PRICE_COLUMNS[1:6], _NUMBER),
    "volume": _ID,
}
_RANGE_FIELDS = dict.fromkeys(("start_date", "end_date", "price_interval"), _TEXT)
SCHEMAS = {
    "stock_prices": dict.fromkeys(PRICE_COLUMNS, _TEXT),
    "ticker_stats": dict.fromkeys(STATS_COLUMNS, _TEXT),
    "ticker_summary": dict.fromkeys(SUMMARY_COLUMNS, _TEXT),
    "update_runs": {
        "run_id": _ID,
        "started_at": _TIME,
        "start_over": pa.bool_(),
        **_RANGE_FIELDS,
    },
    "constituent_pages": {
        "page_id": _ID,
        "run_id": _ID,
        "url": _TEXT,
        "fetched_at": _TIME,
        "html": _TEXT,
    },
    "valuation_responses": {
        **_RESPONSE_FIELDS,
        "periods": pa.list_(_TEXT),
        "line_items": pa.list_(
            pa.struct({"line_label": _TEXT, "cells": pa.list_(_TEXT)})
        ),
    },
    "statement_responses": {
        **_RESPONSE_FIELDS,
        "feed": _TEXT,
        "periods": pa.list_(_TEXT),
        "line_items": pa.list_(
            pa.struct({"item_name": _TEXT, "amounts": pa.list_(_NUMBER)})
        ),
    },
    "price_responses": {**_RESPONSE_FIELDS, "bars": pa.list_(pa.struct(_BAR_FIELDS))},
    "landed_files": {
        "delivery_id": _ID,
        "file_path": _TEXT,
        "arrived_at": _TIME,
        "file_text": _TEXT,
    },
    "ticker_requests": {
        "request_id": _ID,
        "requested_at": _TIME,
        "ticker": _TEXT,
        "tickers": pa.list_(_TEXT),
        **_RANGE_FIELDS,
    },
}

_ids = itertools.count(1)


def add_file(base_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append a Parquet file to a table. Columns missing from a row are written as null."""
    path = Path(base_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])),
        path / f"{next(_ids):06d}.parquet",
    )


def write_tables(
    base_dir: Path, tables: Mapping[str, Sequence[dict]], n_files: int = 1
) -> str:
    for table, rows in tables.items():
        for part in range(n_files):
            add_file(base_dir, table, rows[part::n_files])
    return str(base_dir)


def weekdays(start_date: date, n_days: int) -> list[date]:
    days = (start_date + timedelta(offset) for offset in itertools.count())
    return list(itertools.islice((day for day in days if day.weekday() < 5), n_days))


def make_bar(
    ticker: str | None, day: date | str | None, price: float | str | None, **overrides
) -> dict:
    """Build a raw price row with all five prices set to ``price`` and ``create_date`` at 21:00 on ``day``."""
    row = {
        "ticker": ticker,
        "process_date": day,
        "volume": 1000,
        "create_date": f"{day} 21:00:00",
    }
    row |= dict.fromkeys(PRICE_COLUMNS[1:6], price) | overrides
    return {name: None if value is None else str(value) for name, value in row.items()}


def make_price_series(
    ticker: str, days: Sequence[date], log_returns: Iterable[float]
) -> list[dict]:
    """Build raw price rows that start at 100 and follow the given log returns."""
    cumulative_returns = itertools.accumulate(log_returns, initial=0.0)
    return [
        make_bar(ticker, day, f"{100 * math.exp(cumulative_return):.8f}")
        for day, cumulative_return in zip(days, cumulative_returns)
    ]


def make_response(ticker: str, attempt: int = 1, run_id: int = 1, **body) -> dict:
    metadata = {
        "response_id": next(_ids),
        "run_id": run_id,
        "ticker": ticker,
        "attempt": attempt,
        "fetched_at": NOON,
    }
    return metadata | body


def make_delivery(path: str, text: str, minute: int = 0) -> dict:
    return {
        "delivery_id": next(_ids),
        "file_path": path,
        "arrived_at": NOON + timedelta(minutes=minute),
        "file_text": text,
    }


def html_table(rows: Iterable[Sequence[str]]) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table><tr><th>Heading</th></tr>{body}</table>"


def make_page(
    html: str | None, run_id: int = 1, url: str = "https://lists.example/a"
) -> dict:
    return {
        "page_id": next(_ids),
        "run_id": run_id,
        "url": url,
        "fetched_at": NOON + timedelta(run_id),
        "html": html,
    }


_TICKERS = ("AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG.B", "ÅÄÖ", "𝔸𝔹")
_UNMATCHED_TICKERS = (None, "aaa", " BBB", "GGG-B", "default", "ZZZ")
_EDGE_CASE_NUMBERS = (
    None,
    "",
    "N/A",
    "nan",
    "inf",
    "1,234",
    "12.5x",
    " 7 ",
    "+5",
    "5.",
    ".5",
    "1e3",
    "0",
    "-3.2",
    "4",
    "4.0",
    "9" * 32,
)
_EDGE_CASE_MARKET_SIZES = (
    None,
    "",
    "B",
    "TBD",
    "1B2T",
    "1.5b",
    "850M",
    "1.20k",
    "12",
    " 4.2B ",
    "3.1 T",
    "-0.75B",
    "0B",
    "9" * 25 + "T",
)
_EDGE_CASE_DATES = (
    None,
    "",
    "2020-02-30",
    "1/12/2021",
    "2021-1-5",
    "2021-01-14 16:00:00",
    " 2021-01-14",
    "ttm",
)
_DATE_RANGES = (
    (None, None),
    ("12/1/2020", "01/31/2021"),
    ("01/1/2019", None),
    ("3/31/2021", "3/1/2021"),
    ("2021-01-01", "2/1/2021"),
    ("2/30/2021", "3/5/2021"),
    ("1/1/1900", "12/31/2099"),
)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all ten tables, sampling from small value pools so that ties and duplicates are common."""
    rng = random.Random(seed)
    runs = [
        {
            "run_id": run_id,
            "started_at": NOON + timedelta(day),
            "start_over": run_id == 3,
            **dict(zip(_RANGE_FIELDS, range_params)),
        }
        for run_id, day, range_params in (
            (5, 0, ("3/1/2021", None, "1d")),
            (3, 1, ("03/01/2021", "4/2/2021", None)),
            (4, 1, ("3/25/2021", "3/30/2021", "1wk")),
            (1, 9, ("someday", None, "1d")),
        )
    ]
    return {
        "stock_prices": _random_prices(rng),
        "ticker_stats": [_random_stats(rng) for _ in range(150)],
        "ticker_summary": [
            dict(zip(SUMMARY_COLUMNS, ["0", *_random_constituent(rng)]))
            for _ in range(24)
        ],
        "update_runs": runs,
        "constituent_pages": [
            _random_page(rng, run_id) for run_id in (5, 5, 3, 3, 4, 4, 1, 1, 99)
        ]
        + [make_page(None, 4), make_page("<p>Gone", 1)],
        "valuation_responses": [
            _random_response(rng, _random_valuation) for _ in range(200)
        ],
        "statement_responses": [
            _random_response(rng, _random_statement) | {"feed": feed}
            for feed in [*STATEMENT_ITEMS] * 70
        ],
        "price_responses": [_random_response(rng, _random_bars) for _ in range(200)],
        "landed_files": [_random_delivery(rng) for _ in range(60)],
        "ticker_requests": [
            _random_request(rng, request_id) for request_id in range(60)
        ],
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: Sequence, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_ticker(rng: random.Random) -> str | None:
    return _maybe_edge_case(rng, rng.choice(_TICKERS), _UNMATCHED_TICKERS)


def _random_prices(rng: random.Random) -> list[dict]:
    days = weekdays(date(2019, 11, 1), 340)
    market_returns = [rng.gauss(0, 0.02) for _ in days]
    rows = []
    for i, ticker in enumerate((*_TICKERS, "ZZZ")):
        series = make_price_series(
            ticker,
            days,
            (
                market_return + rng.gauss(0, 0.004 * (i + 1))
                for market_return in market_returns
            ),
        )
        rows += [
            row
            for day, row in enumerate(series)
            if rng.random() > 0.05 and not 20 * i < day < 23 * i
        ]
    rows += [make_bar("FLAT", day, 4) for day in days[:90]]
    for row in rng.sample(rows, 300) + rows[:40] * 20:
        value_fields = {
            name: _maybe_edge_case(rng, row[name], _EDGE_CASE_NUMBERS, 0.3)
            for name in PRICE_COLUMNS[1:7]
        }
        create_date = rng.choice(
            (None, row["create_date"], "2021-03-31 21:00:00.5", "2019-01-01 09:00:00")
        )
        key_fields = {
            "ticker": _maybe_edge_case(rng, row["ticker"], _UNMATCHED_TICKERS),
            "process_date": _maybe_edge_case(
                rng, row["process_date"], _EDGE_CASE_DATES
            ),
        }
        rows.append(value_fields | key_fields | {"create_date": create_date})
    duplicate_series = [
        row | {"ticker": "BBB.A"} for row in rows if row["ticker"] == "BBB"
    ]
    return rows + duplicate_series + rows[::50] + [{}, {}]


def _random_stats(rng: random.Random) -> dict:
    day = rng.choice(("2019-12-02", "2020-03-02", "2020-09-01", "2020-09-01"))
    create_date = _maybe_edge_case(
        rng,
        rng.choice((day, f"{day} 10:00:00", f"{day} 10:00:00")),
        (None, "", "2020-02-30 10:00:00", "2020"),
    )
    sizes = [
        _maybe_edge_case(
            rng, rng.choice(("2.10T", "500.25B", "7B")), _EDGE_CASE_MARKET_SIZES, 0.3
        )
        for _ in METRICS[:2]
    ]
    ratios = [
        _maybe_edge_case(rng, str(rng.randint(1, 6) * 2.5), _EDGE_CASE_NUMBERS)
        for _ in METRICS[2:]
    ]
    return dict(
        zip(
            STATS_COLUMNS,
            [
                rng.choice((None, "Current")),
                *sizes,
                *ratios,
                _random_ticker(rng),
                create_date,
            ],
        )
    )


def _random_constituent(rng: random.Random) -> list[str | None]:
    sector = rng.choice(("Food", "Food", "Water & Grid", None))
    name = rng.choice(("Able, Inc.", 'Baker "Prime"', "Société", "Two\nLines", None))
    industry = rng.choice(("Mills", "Mills", "Pipes", None))
    return [
        _random_ticker(rng),
        name,
        "reports",
        sector,
        industry,
        " Town ",
        "",
        rng.choice((None, *"0123456789")),
        "1900",
    ]


def _random_page(rng: random.Random, run_id: int) -> dict:
    def make_cells(row: list) -> list[str]:
        return [(cell or "").replace("&", "&amp;") for cell in row][
            : _maybe_edge_case(rng, 9, (1, 3, 7))
        ]

    constituents_html = html_table(
        make_cells(_random_constituent(rng)) for _ in range(rng.randint(4, 12))
    )
    changes_html = html_table(
        rng.choice(
            (
                ["May 1", "AAA", "", "Grew"],
                ["May 1", "AAA"],
                ["", "", "BBB", "Sold", "x"],
            )
        )
        for _ in range(4)
    )
    unclosed_tags_html = (
        constituents_html.replace("</td>", "")
        .replace("</tr>", "")
        .replace("<td>", "<TD class=x>")
    )
    return make_page(
        f"<!-- {changes_html} -->{rng.choice((constituents_html, unclosed_tags_html))}{rng.choice((changes_html, changes_html, ''))}",
        run_id,
    )


def _random_response(rng: random.Random, make_body) -> dict:
    error = _maybe_edge_case(
        rng, None, ("timeout", "timeout\nat line 2", "refused", ""), 0.35
    )
    fetched_at = NOON + timedelta(
        minutes=rng.choice((0, 0, 5, 60, 61, 125)), microseconds=rng.choice((0, 0, 1))
    )
    response = make_response(
        rng.choice((*_TICKERS, "ZZZ", "aaa")),
        rng.randint(1, 5),
        rng.choice((1, 3, 4, 5, 99)),
        fetched_at=fetched_at,
    )
    return response | (make_body(rng) if error is None else {"error_text": error})


def _random_line_items(
    rng: random.Random, names: Sequence[str], edge_case_names: Sequence, make_value
) -> list[tuple] | None:
    item_names = _maybe_edge_case(
        rng, names, [rng.sample(names, len(names)), names[:2] * 2, ()], 0.4
    )
    line_items = [
        (
            _maybe_edge_case(rng, name, edge_case_names, 0.06),
            _maybe_edge_case(
                rng, [make_value() for _ in range(rng.randint(1, 4))], (None, [])
            ),
        )
        for name in item_names
    ]
    return _maybe_edge_case(rng, line_items, [None], 0.05)


def _random_valuation(rng: random.Random) -> dict:
    edge_case_labels = (
        None,
        "TRAILING P/E",
        "Forward P/E",
        "Price/Cash Flow (€, ttm)",
        "trailing_p_over_e",
    )
    line_items = _random_line_items(
        rng,
        LABELS,
        edge_case_labels,
        lambda: rng.choice(_EDGE_CASE_NUMBERS + _EDGE_CASE_MARKET_SIZES),
    )
    return {
        "periods": _maybe_edge_case(
            rng, ["Current", "3/31/2021", None], (None, [], [None])
        ),
        "line_items": line_items,
    }


def _random_statement(rng: random.Random) -> dict:
    years = ["2020-12-31", "2019-12-31", "2018-12-31"]
    periods = _maybe_edge_case(
        rng,
        years,
        (None, [], years[:1], years[::-1], years[:1] * 2, ["ttm", None, "2020-02-30"]),
        0.4,
    )
    names = sorted({name for items in STATEMENT_ITEMS.values() for name in items})
    amounts = (None, math.nan, math.inf, 0.0, -5.0, 10.0, 10.5, 20.0, 20.0, 30.0)
    line_items = _random_line_items(
        rng,
        names,
        (None, "Cash", "Other (net)", "fx.effect", "ticker", "a`b", ""),
        lambda: rng.choice(amounts),
    )
    return {"periods": periods, "line_items": line_items}


def _random_bars(rng: random.Random) -> dict:
    def random_bar() -> dict:
        prices = {
            name: rng.choice((None, math.nan, math.inf, 0.0, -0.0, 9.5, 10.25, 1e7))
            for name in PRICE_COLUMNS[1:6]
        }
        day = _maybe_edge_case(
            rng,
            date(2021, 3, rng.choice((1, 25, 30, 31))),
            (None, date(2021, 2, 28), date(2021, 4, 3)),
        )
        return {"bar_date": day, **prices, "volume": rng.choice((None, 0, 2**62))}

    bars = [random_bar() for _ in range(rng.randint(0, 6))]
    return {"bars": _maybe_edge_case(rng, bars + bars[:1], [None])}


def _random_delivery(rng: random.Random) -> dict:
    folder, n_columns = rng.choice(
        (("stat", 12), ("stock_prices", 9), ("tickers_summary", 10), ("stats", 12))
    )

    def random_csv_line() -> str:
        fields = [
            rng.choice(
                (
                    "",
                    " 7 ",
                    "4",
                    '"a, b"',
                    '""',
                    '"say ""x"""',
                    'in"side',
                    '"shut"on',
                    '"open',
                )
            )
            for _ in range(n_columns)
        ]
        fields = [_maybe_edge_case(rng, "5", [field], 0.2) for field in fields]
        if folder == "stock_prices":
            create_date = rng.choice(("", "2019-11-04 21:00:00", "2021-04-01 21:00:00"))
            fields[0], fields[7], fields[8] = (
                rng.choice(("2019-11-04", "2021-04-01", "x")),
                _random_ticker(rng) or "",
                create_date,
            )
        return _maybe_edge_case(
            rng,
            ",".join(fields),
            ("", " ", ",".join(fields[1:]), ",".join(fields * 2)),
            0.25,
        )

    line_ending = rng.choice(("\n", "\r\n"))
    text = line_ending.join(
        random_csv_line() for _ in range(rng.randint(0, 9))
    ) + rng.choice(("", line_ending))
    return make_delivery(
        f"{folder}/list-{rng.randint(1, 5)}/day {rng.randint(1, 2)}.csv",
        text,
        rng.randint(0, 3),
    )


def _random_request(rng: random.Random, request_id: int) -> dict:
    tickers = rng.choice((None, None, [], [_random_ticker(rng) for _ in range(5)]))
    range_params = (
        *rng.choice(_DATE_RANGES),
        rng.choice((None, "1d", "1wk", "1mo", "1h")),
    )
    ticker = _maybe_edge_case(rng, _random_ticker(rng), ["default"], 0.3)
    requested_at = datetime(2020, 9, 1, 23, 59)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "ticker": ticker,
        "tickers": tickers,
        **dict(zip(_RANGE_FIELDS, range_params)),
    }
