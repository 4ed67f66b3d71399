"""Tests for anomaly handling, interval classification and rebasing on synthetic price histories with known events."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparing import sorted_rows
from tests.made_up import make_bar, weekdays
from tickmere import jobs
from tickmere.plans.prices.resampling import bars_in_range
from tickmere.sources.tables import read_table

DAYS = weekdays(date(2020, 1, 6), 120)


def test_classifies_mixed_intervals_within_a_ticker(spark, tables):
    def make_batch(days, create_date, price_fn, volume):
        return [
            make_bar("A", day, price_fn(i), volume=volume, create_date=create_date)
            for i, day in enumerate(days, 1)
        ]

    rows = [
        *make_batch(DAYS[:40], "2020-03-02 21:00:00", lambda i: 2**i / 2**20, 1000),
        *make_batch(DAYS[0:20:5], "2020-03-03 21:00:00", lambda i: 3**i, 5000),
        *make_batch(
            [date(2020, month, 1) for month in (1, 2, 3, 4)],
            "2020-04-15 21:00:00",
            lambda i: 5**i,
            21_000,
        ),
        *make_batch([date(2020, 6, 1)], "2020-07-01 21:00:00", lambda i: 1, 23_000),
        *make_batch([date(2020, 6, 1)], "2020-06-01 21:00:00", lambda i: 1, 1200),
        *make_batch([date(2020, 6, 2)], "2020-06-02 11:30:00", lambda i: 1.5, 300),
        *make_batch([date(2020, 6, 2)], "2020-06-02 16:00:00", lambda i: 2, 900),
        *make_batch([date(2020, 8, 1)], None, lambda i: None, None),
        make_bar("B", "2020-06-01", 1, volume=None),
        make_bar(None, "2020-06-01", 1),
        make_bar("A", "N/A", 1),
    ]
    classified_pdf = (
        jobs.classify_bar_intervals(spark, tables(stock_prices=rows))
        .toPandas()
        .sort_values("process_date")
    )
    assert classified_pdf["n_rows"].sum() == len(rows) - 2
    growth = (
        classified_pdf[classified_pdf["ticker"] == "A"]
        .groupby(["price_interval", "bar_kind"])["adjclose_growth"]
        .agg(list)
    )
    assert growth["1wk", "weekly"] == pytest.approx([np.nan, 3, 3, 3], nan_ok=True)
    assert growth["1mo", "monthly"] == pytest.approx(
        [np.nan, 5, 5, 1 / 125, np.nan], nan_ok=True
    )
    assert growth["1mo", "unfinished"] == [5]
    assert growth["1d", "daily"][1:] == pytest.approx([2] * 39 + [2**-20, 2], rel=1e-2)
    assert growth["1d", "unfinished"] == [1.5]
    assert classified_pdf.loc[classified_pdf["ticker"] == "B", "bar_kind"].tolist() == [
        "daily"
    ]


def make_weekly_history(
    ticker: str, adjusted_closes: np.ndarray, events: dict[int, float], overlap: int
) -> tuple[list[dict], np.ndarray]:
    """Return a price history collected every Friday and its adjusted closes on the latest adjustment basis.

    ``events`` maps a day index to an adjustment factor that applies to all earlier days.
    """

    def get_cumulative_factor(day: int, as_of_day: int) -> float:
        return np.prod(
            [
                factor
                for event_day, factor in events.items()
                if day < event_day <= as_of_day
            ]
        )

    closes = [
        adjusted_closes[day] / get_cumulative_factor(day, len(DAYS))
        for day in range(len(DAYS))
    ]
    rows = [
        make_bar(
            ticker,
            DAYS[day],
            closes[day],
            adjclose=closes[day] * get_cumulative_factor(day, friday),
            create_date=f"{DAYS[friday]} 21:00:00",
        )
        for friday in range(4, len(DAYS), 5)
        for day in range(max(friday - 4 - overlap, 0), friday + 1)
    ]
    return rows, adjusted_closes


@pytest.mark.parametrize(
    ("events", "overlap", "n_assumed"),
    [
        ({12: 0.99, 47: 0.5, 78: 0.98, 103: 5}, 0, 0),
        ({10: 0.99, 45: 0.25, 117: 0.97}, 1, 0),
        ({22: 0.99, 45: 1 / 3}, 0, 1),
    ],
    ids=[
        "events within a week",
        "events on Mondays with overlap",
        "a split that no collection saw",
    ],
)
def test_rebases_to_latest_adjustment_basis(spark, tables, events, overlap, n_assumed):
    adjusted_closes = 50 * np.exp(
        np.cumsum(np.random.default_rng(12).normal(0, 0.01, len(DAYS)))
    )
    rows, expected = make_weekly_history("A", adjusted_closes, events, overlap)
    rebased_pdf = (
        jobs.rebase_adjusted_closes(spark, tables(stock_prices=rows))
        .toPandas()
        .sort_values("process_date")
    )
    assert rebased_pdf["rebased_adjclose"].to_numpy() == pytest.approx(
        expected, rel=1e-7
    )
    assert rebased_pdf["adjclose_growth"].to_numpy()[1:] == pytest.approx(
        expected[1:] / expected[:-1], rel=1e-7
    )
    assert rebased_pdf["split_assumed"].sum() == n_assumed


def test_infers_injected_dividends_and_splits(spark, tables):
    rows, _ = make_weekly_history(
        "A", np.full(len(DAYS), 50.0), {12: 0.99, 45: 1 / 3, 78: 0.98, 103: 5}, 0
    )
    no_event_rows, _ = make_weekly_history(
        "QUIET", np.linspace(40, 60, len(DAYS)), {}, 1
    )
    invalid_rows = [
        make_bar(None, DAYS[0], 1),
        make_bar("A", "N/A", 1),
        make_bar("NEW", DAYS[0], None),
    ]
    actual = sorted_rows(
        jobs.infer_corporate_actions(
            spark, tables(stock_prices=rows * 2 + no_event_rows + invalid_rows)
        )
    )
    assert actual == [
        (
            "A",
            DAYS[12],
            "dividend",
            pytest.approx(0.01 * float(rows[11]["close"])),
            None,
            False,
        ),
        ("A", DAYS[45], "split", None, pytest.approx(3), True),
        (
            "A",
            DAYS[78],
            "dividend",
            pytest.approx(0.02 * float(rows[77]["close"])),
            None,
            False,
        ),
        ("A", DAYS[103], "split", None, pytest.approx(1 / 5), False),
    ]


def test_corrupt_bar_does_not_affect_other_bars(spark, tables):
    rows, expected = make_weekly_history(
        "A", np.full(len(DAYS), 50.0), {12: 0.99, 47: 0.5}, 0
    )
    corrupt_values = {
        20: {"adjclose": "1e3"},
        24: {"close": "5000"},
        28: {"close": ".5"},
        33: {"close": None},
        59: dict.fromkeys(("open", "high", "low", "close", "adjclose"), "100"),
        70: {"create_date": None},
        81: {"adjclose": "-1"},
        86: {"adjclose": "49"},
        90: {"adjclose": "51"},
        95: {"adjclose": "42.5"},
        102: {"adjclose": "57.5"},
        108: {"adjclose": "42.5"},
    }
    rows = [row | corrupt_values.get(day, {}) for day, row in enumerate(rows)]
    source = tables(stock_prices=rows)
    rebased_pdf = (
        jobs.rebase_adjusted_closes(spark, source)
        .toPandas()
        .sort_values("process_date")
    )
    assert np.flatnonzero(
        ~np.isclose(rebased_pdf["rebased_adjclose"], expected)
    ).tolist() == [59]
    actions_df = jobs.infer_corporate_actions(spark, source)
    assert sorted_rows(actions_df, "ex_date", "action") == [
        (DAYS[12], "dividend"),
        (DAYS[47], "split"),
    ]


def test_rebasing_sample_adds_no_price_jumps_and_preserves_dividend_adjustments(
    spark, sample
):
    rebased_pdf = (
        jobs.rebase_adjusted_closes(spark, sample)
        .toPandas()
        .sort_values(["ticker", "process_date"])
    )
    log_diffs = (
        np.log(rebased_pdf[["adjclose", "rebased_adjclose", "factor"]])
        .groupby(rebased_pdf["ticker"])
        .diff()
    )
    assert not (
        (log_diffs["rebased_adjclose"].abs() > 0.5)
        & (log_diffs["adjclose"].abs() <= 0.5)
    ).any()
    assert not log_diffs["factor"].between(-0.1, -1e-9).any()


@pytest.mark.parametrize(
    "job", [jobs.classify_bar_intervals, jobs.rebase_adjusted_closes]
)
def test_edge_case_rows_produce_no_infinite_values(spark, odd, job):
    floats_pdf = job(spark, odd).toPandas().select_dtypes(float)
    assert len(floats_pdf) > 3000
    assert not np.isinf(floats_pdf).any(axis=None)


def test_bars_in_range_resamples_only_requested_tickers(spark, tables):
    rows = [
        make_bar(ticker, DAYS[0] + timedelta(day), day + 1)
        for ticker in "ABC"
        for day in range(14)
    ]
    weekly_df = bars_in_range(
        spark, tables(stock_prices=rows), "1/8/2020", "1/14/2020", "1wk", tickers="B"
    )
    assert sorted_rows(
        weekly_df,
        "ticker",
        "period_start",
        "open",
        "close",
        "n_bars",
        "adjclose_growth",
    ) == [
        ("B", date(2020, 1, 6), 3, 7, 5, None),
        ("B", date(2020, 1, 13), 8, 9, 2, 9 / 7),
    ]
