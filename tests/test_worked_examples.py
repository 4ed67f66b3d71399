"""Small inputs with hand-computed results that cover the edge cases of each job."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.comparing import sorted_rows
from tests.made_up import (
    NOON,
    add_file,
    make_response,
    make_bar,
    make_delivery,
    html_table,
    make_page,
    make_price_series,
    weekdays,
)
from tickmere import jobs

DAYS = weekdays(date(2021, 1, 4), 40)
YEAR_ENDS = [date(year, 12, 31) for year in (2018, 2019, 2020)]


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(pytest.approx(x, abs=1e-7) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


def make_sector_rows(tickers: str, sector: str | None = "Food") -> list[dict]:
    return [{"symbol": ticker, "gics_sector": sector} for ticker in tickers]


def make_stats_snapshot(
    ticker: str,
    create_date: str | None = "2021-01-01",
    cap: str | None = None,
    ratio: str | None = None,
) -> dict:
    return {
        "ticker": ticker,
        "create_date": create_date,
        "market_cap_intraday_5": cap,
        "trailing_p_over_e": ratio,
    }


def statement(
    ticker: str, feed: str, years: list[int], day: int = 0, **line_items: list
) -> dict:
    periods = [f"{year}-12-31" for year in years]
    return make_response(
        ticker,
        feed=feed,
        periods=periods,
        line_items=list(line_items.items()),
        fetched_at=NOON + timedelta(day),
    )


def make_price_response(
    ticker: str, run_id: int, closes: list[tuple[date, float]], attempt: int = 1
) -> dict:
    return make_response(
        ticker,
        attempt,
        run_id,
        bars=[{"bar_date": day, "adjclose": close} for day, close in closes],
    )


def run(run_id: int, interval: str | None = "1d", start_over: bool = False) -> dict:
    params = {
        "start_date": "1/4/2021",
        "end_date": "1/8/2021",
        "price_interval": interval,
    }
    return {
        "run_id": run_id,
        "started_at": NOON + timedelta(run_id),
        "start_over": start_over,
        **params,
    }


def test_momentum_quintiles_of_three_tickers_with_a_tie(spark, tables):
    closes = {
        "A": (10, 20, 10),
        "B": (5, 10, 30),
        "C": (10, 5, 5),
        "NO_JANUARY": (None, 1, 1),
    }
    days = ("2021-01-29", "2021-04-30", "2021-05-31")
    rows = [
        make_bar(ticker, day, price)
        for ticker in closes
        for day, price in zip(days, closes[ticker])
    ]
    result_df = jobs.momentum_backtest(
        spark, tables(stock_prices=[*rows, make_bar("A", "2021-05-03", 99)])
    )
    may = date(2021, 5, 1)
    assert sorted_rows(result_df) == [
        (may, 1, 1, 0.5, 1, 0),
        (may, 2, 1, 2, 0.5, 0),
        (may, 4, 1, 2, 3, 1),
    ]


def test_market_cap_weight_applies_from_day_after_collection(spark, tables):
    closes = {"A": (100, 110, 121), "B": (100, 100, 100), "C": (100, 120, 140)}
    caps = [
        make_stats_snapshot("A", cap="3B"),
        make_stats_snapshot("B", cap="1B"),
        make_stats_snapshot("C", cap="900M"),
    ]
    source = tables(
        stock_prices=[
            make_bar(ticker, day, price)
            for ticker in closes
            for day, price in zip(DAYS, closes[ticker])
        ],
        ticker_stats=[*caps, make_stats_snapshot("A", f"{DAYS[1]} 09:00:00", "1B")],
        ticker_summary=make_sector_rows("ABC"),
    )
    assert sorted_rows(jobs.cap_weighted_sector_index(spark, source)) == approx_rows(
        ("Food", DAYS[1], 2, 1.075, 107.5), ("Food", DAYS[2], 2, 1.05, 112.875)
    )


def test_asof_join_matches_same_day_snapshot_and_does_not_forward_fill_nulls(
    spark, tables
):
    stats = [
        make_stats_snapshot("A", f"{DAYS[1]} 23:00:00", "2T", "5"),
        make_stats_snapshot("A", str(DAYS[3]), "850M"),
        make_stats_snapshot("A", None),
    ]
    source = tables(
        stock_prices=[make_bar("A", DAYS[n], 1) for n in (0, 1, 5)], ticker_stats=stats
    )
    assert sorted_rows(jobs.prices_with_valuation_asof(spark, source)) == [
        ("A", DAYS[0], 1, None, None, None, None),
        ("A", DAYS[1], 1, DAYS[1], 0, 2 * 10**12, 5),
        ("A", DAYS[5], 1, DAYS[3], 4, None, None),
    ]


def test_price_gaps_span_weekends_and_stay_within_ticker_history(spark, tables):
    complete_bars = [make_bar(f"T{i}", day, 1) for i in range(10) for day in DAYS[:9]]
    sparse_bars = [
        make_bar("A", day, None) for day in (DAYS[3], date(2021, 1, 9), DAYS[6])
    ]
    assert sorted_rows(
        jobs.price_gaps(spark, tables(stock_prices=complete_bars + sparse_bars))
    ) == [("A", date(2021, 1, 8), date(2021, 1, 11), 2, "01/08/2021", "01/11/2021")]


def test_peers_share_a_rank_in_a_tie(spark, tables):
    stats = [
        make_stats_snapshot(ticker, ratio=ratio)
        for ticker, ratio in zip("ABCDEFG", ("4", "4.0", "8", "12", "-1", "7", "1"))
    ]
    source = tables(
        ticker_stats=stats,
        ticker_summary=make_sector_rows("ABCDE") + make_sector_rows("F", "Water"),
    )
    result_df = jobs.peer_valuation_ranks(spark, source)
    assert sorted_rows(
        result_df, "ticker", "n_peers", "cheaper_share", "peer_median", "premium"
    ) == approx_rows(
        ("A", 4, 0, 6, 2 / 3),
        ("B", 4, 0, 6, 2 / 3),
        ("C", 4, 2 / 3, 6, 4 / 3),
        ("D", 4, 1, 6, 2),
        ("F", 1, 0, 7, 1),
    )


def test_betas_against_a_market_that_includes_the_ticker(spark, tables):
    returns = [0.01 * math.sin(day) for day in range(30)]
    rows = make_price_series(
        "A", DAYS, [3 * ret + 0.003 for ret in returns]
    ) + make_price_series("B", DAYS, [-0.003] * 30)
    betas = sorted_rows(
        jobs.market_betas(
            spark, tables(stock_prices=rows + make_price_series("FLAT", DAYS, [0] * 30))
        )
    )
    assert [betas[0], betas[2]] == approx_rows(
        ("A", 30, 3.0, 0.003, 1.0), ("FLAT", 30, 0.0, 0.0, None)
    )


def test_value_screen_includes_median_and_uses_latest_complete_period(spark, tables):
    def make_cash_flow(ticker: str, operating: list, capex: list) -> dict:
        return statement(
            ticker,
            "cash_flow",
            [2020, 2019],
            operating_cash_flow=operating,
            capital_expenditure=capex,
        )

    source = tables(
        ticker_stats=[
            make_stats_snapshot(ticker, ratio=ratio)
            for ticker, ratio in zip("ABC", ("5", "10", "20"))
        ],
        ticker_summary=make_sector_rows("ABC"),
        statement_responses=[
            make_cash_flow("A", [5, 9], [-5, -1]),
            make_cash_flow("B", [1, 9], [math.nan, -2]),
            make_cash_flow("C", [9], [-1]),
        ],
    )
    assert sorted_rows(jobs.value_screen(spark, source)) == [
        ("B", "Food", 10, 10, YEAR_ENDS[1], 7)
    ]


def test_statement_history_and_restatements(spark, tables):
    source = tables(
        statement_responses=[
            statement(
                "A",
                "balance_sheet",
                [2018, 2019, 2020],
                cash=[-2, 4, 5],
                inventory=[1, None, 3],
            ),
            statement("A", "balance_sheet", [2020, 2019], day=1, cash=[9, 7]),
            statement(
                "A",
                "balance_sheet",
                [2020, 2019],
                day=2,
                cash=[6, 4],
                inventory=[math.inf],
            ),
        ]
    )
    history_df = jobs.statement_history(spark, source)
    assert sorted_rows(
        history_df, "item_name", "period_rank", "amount", "previous_amount", "growth"
    ) == [
        ("cash", 1, 6, 4, 1.5),
        ("cash", 2, 4, -2, None),
        ("cash", 3, -2, None, None),
        ("inventory", 1, 3, None, None),
        ("inventory", 3, 1, None, None),
    ]
    assert sorted_rows(jobs.statement_restatements(spark, source)) == [
        (
            "A",
            "balance_sheet",
            YEAR_ENDS[2],
            "cash",
            5,
            6,
            1,
            NOON,
            NOON + timedelta(2),
            3,
        )
    ]


def test_ratios_require_positive_denominator_and_balance_gap_of_one_fails_cross_check(
    spark, tables
):
    years = [2018, 2019, 2020]
    statements = [
        statement(
            "A",
            "balance_sheet",
            years,
            total_assets=[9, 9, 7],
            total_liabilities=[6] * 3,
        ),
        statement("A", "balance_sheet", years, total_equity=[3, 2.5, 0]),
        statement(
            "A",
            "income_statement",
            years,
            total_revenue=[4] * 3,
            cost_of_revenue=[3] * 3,
            gross_profit=[1] * 3,
        ),
        statement("A", "income_statement", years, net_income=[1] * 3),
        statement("A", "cash_flow", years[1:], net_income=[1, 1]),
    ]
    source = tables(statement_responses=statements, ticker_summary=[])
    checks = sorted_rows(
        jobs.statement_cross_checks(spark, source),
        "period",
        "balance_gap",
        "n_feeds",
        "status",
    )
    assert [row[1:] for row in checks] == [
        (0, 2, "incomplete"),
        (0.5, 3, "ok"),
        (1, 3, "broken"),
    ]
    ratios = sorted_rows(
        jobs.financial_ratios(spark, source), "period", "net_margin", "debt_to_equity"
    )
    assert [row[1:] for row in ratios] == [(0.25, 2), (0.25, 2.4), (0.25, None)]


def test_company_identity_links_symbols_transitively_by_cik(spark, tables):
    listings = [
        ("C", "1"),
        ("B", "1"),
        ("B", "2"),
        ("A", "2"),
        ("D", "02"),
        ("E", ""),
        ("F", ""),
        ("", "1"),
    ]
    source = tables(
        constituent_pages=[
            make_page(html_table([symbol, *[""] * 6, cik] for symbol, cik in listings))
        ]
    )
    assert sorted_rows(jobs.company_identity(spark, source)) == [
        *[(symbol, "A", 3, 2) for symbol in "ABC"],
        ("D", "D", 1, 1),
        ("E", "E", 1, 0),
        ("F", "F", 1, 0),
    ]


def test_ticker_renames_chain_chronologically_and_allow_symbol_reuse(spark, tables):
    changes = [
        (1, "B", "A"),
        (1, "Z", "A"),
        (1, "SAME_DAY", "B"),
        (2, "C", "B"),
        (3, "D", "C"),
        (4, "E", "D"),
    ]
    rename_rows = [
        [str(DAYS[day]), new, old, "New symbol"] for day, new, old in changes
    ]
    change_log = html_table([*rename_rows, [str(DAYS[9]), "F", "E", "Sold"]])
    responses = [
        make_price_response("E", 1, [(DAYS[4], 6)]),
        make_price_response("E", 2, [(DAYS[4], 7)]),
        make_price_response("B", 1, [(DAYS[1], 0)]),
    ]
    source = tables(
        constituent_pages=[
            make_page(html_table([]) + change_log),
            make_page(html_table([]) + change_log, run_id=2),
        ],
        stock_prices=[
            make_bar("A", DAYS[0], 2),
            make_bar("A", DAYS[1], 50),
            make_bar("B", DAYS[1], 3),
            make_bar("E", DAYS[4], 1),
        ],
        price_responses=responses,
        update_runs=[run(1), run(2, "1wk")],
    )
    assert sorted_rows(jobs.stitch_renamed_histories(spark, source)) == [
        ("A", DAYS[1], "A", 50, None),
        ("E", DAYS[0], "A", 2, None),
        ("E", DAYS[1], "B", 3, 1.5),
        ("E", DAYS[4], "E", 6, 2),
    ]
    assert (
        sorted_rows(jobs.extract_list_changes(spark, source), "last_seen", "n_pages")
        == [(NOON + timedelta(2), 2)] * 7
    )


def test_revisions_compare_numerically_and_coverage_detects_symbol_variants(
    spark, tables
):
    versions = [
        make_bar("a-b", DAYS[0], price, create_date=create_date)
        for price, create_date in ((4, None), ("4.0", "x"), (5, "x"))
    ]
    source = tables(
        stock_prices=[
            *versions,
            make_bar("C", DAYS[2], 4),
            make_bar("C", DAYS[2], "4.0"),
            make_bar("C", DAYS[2], "N/A"),
        ],
        ticker_stats=[make_stats_snapshot("C", "2021-01-05 10:00:00", "850M")],
        ticker_summary=[{"symbol": "A.B"}],
    )
    assert sorted_rows(jobs.price_revisions(spark, source)) == [
        ("a-b", DAYS[0], 3, 2, 4, 5, None, "x", 1.25)
    ]
    assert sorted_rows(jobs.feed_coverage(spark, source)) == [
        ("A.B", 1, 0, 0, None, None, None, None, None),
        ("C", 0, 1, 3, DAYS[2], DAYS[1], 0, 0, None),
        ("a-b", 0, 0, 3, DAYS[0], None, 2, None, "A.B"),
    ]
    profile_df = jobs.number_parse_profile(spark, source).filter(
        "column_name IN ('close', 'market_cap_intraday_5')"
    )
    assert [row[2:] for row in sorted_rows(profile_df)] == [
        (0, 5, 1, 4, 5, "N/A"),
        (0, 0, 1, None, None, "850M"),
    ]


def test_valuation_history_unpivots_periods_and_drift_detects_misplaced_labels(
    spark, tables
):
    line_items = [("Trailing P/E", [" 1.5k ", "2b", "surplus"]), ("New (x)", ["3"])]
    source = tables(
        valuation_responses=[
            make_response("A", periods=["Now", "Then"], line_items=line_items)
        ]
    )
    assert sorted_rows(
        jobs.valuation_history(spark, source), "metric", "period", "amount"
    ) == [
        ("New__x_", "Now", 3),
        ("New__x_", "Then", None),
        ("Trailing_P_over_E", "Now", 1500),
        ("Trailing_P_over_E", "Then", None),
    ]
    assert sorted_rows(
        jobs.valuation_label_drift(spark, source),
        "metric",
        "table_column",
        "n_misplaced",
    ) == [
        ("New__x_", None, None),
        ("Trailing_P_over_E", "trailing_p_over_e", 1),
    ]


def test_file_delivery_report_classifies_each_delivery(spark, tables):
    text = "header\n1,2,3,4,5,6,7,8,9\n"
    files = [
        make_delivery("stock_prices/a", content, minute)
        for minute, content in enumerate([text, text, text + "1,2"])
    ]
    report_df = jobs.file_delivery_report(
        spark, tables(landed_files=[*files, make_delivery("elsewhere/a", text)])
    )
    assert sorted_rows(report_df, "status", "n_fitting", "n_rejected") == [
        ("changed", 1, 1),
        ("first", 1, 0),
        ("repeated", 1, 0),
        ("stray", 0, 0),
    ]


@pytest.fixture
def three_runs(tables) -> str:
    """Create inputs for three runs (incremental, full refresh, incremental) on a lake with one existing price row."""
    return tables(
        update_runs=[run(1), run(2, start_over=True), run(3)],
        constituent_pages=[
            make_page(html_table([["A"], ["B"]]), 1),
            make_page(html_table([["A", "", "", "Food"]] * 2), 2),
        ]
        + [make_page(html_table([["B"]]), 3)],
        valuation_responses=[
            make_response("A", 1, 1, periods=["Now"]),
            make_response("B", 1, 3, periods=[]),
        ],
        price_responses=[
            make_price_response("A", 1, [(DAYS[0], 1), (DAYS[5], 1)]),
            make_price_response(
                "A",
                2,
                [(DAYS[0], 9.5), (DAYS[0], 19), (DAYS[0], 19), (DAYS[1], math.inf)],
            ),
            make_price_response("B", 3, [(DAYS[4], 2)], attempt=4),
            make_price_response("LATE", 3, [(DAYS[4], 2)], attempt=5),
        ],
        ticker_requests=[
            {
                "request_id": 1,
                "requested_at": NOON,
                "ticker": "A",
                "tickers": ["B", "NEVER", None],
            }
        ],
        stock_prices=[make_bar("OLD", "2018-01-02", 1)],
        ticker_stats=[],
        ticker_summary=[{"symbol": "OLD"}],
    )


def test_full_refresh_orders_same_day_versions_lexicographically(spark, three_runs):
    bars = [(DAYS[0], Decimal("9.5"), 0.5), (DAYS[0], 19, None), (DAYS[1], None, None)]
    assert sorted_rows(jobs.update_start_over(spark, three_runs)) == [
        ("A", *row, "Food") for row in bars for _ in range(2)
    ]


def test_incremental_updates_for_all_and_selected_tickers(spark, three_runs, tmp_path):
    assert sorted_rows(jobs.update_incremental(spark, three_runs)) == [
        ("A", 1, 1, 0, DAYS[0]),
        ("B", 0, 1, 1, DAYS[4]),
        ("OLD", 0, 1, 0, date(2018, 1, 2)),
    ]
    assert sorted_rows(
        jobs.update_chosen_tickers(spark, three_runs, out_dir=str(tmp_path))
    ) == [
        ("B", True, 0, 1, 1),
        ("NEVER", True, 0, 0, 0),
        ("OLD", False, 0, 1, 0),
    ]
    uncollected_df = spark.read.parquet(f"{tmp_path}/runs/run-3/collected/uncollected")
    expected = [("prices", "NEVER", 0), ("stats", "B", 1), ("stats", "NEVER", 0)]
    assert sorted_rows(uncollected_df, "feed", "ticker", "n_answers") == expected


def test_resume_after_stop_reports_row_counts_per_run(spark, three_runs):
    counts_df = jobs.update_resume_after_stop(spark, three_runs)
    assert sorted_rows(counts_df) == [(1, 1, 1, 2, 1), (2, 0, 4, 2, 2), (3, 0, 5, 1, 3)]


def test_universe_history_with_late_arriving_page_matches_full_recompute(
    spark, tables, tmp_path
):
    pages = [
        make_page(html_table([["A"], ["B"]]), 1),
        make_page(html_table([["A"]]), 2),
    ]
    source = tables(update_runs=[run(1), run(2)], constituent_pages=pages)
    jobs.universe_history(spark, source, out_dir=str(tmp_path))
    add_file(source, "constituent_pages", [make_page(html_table([["B"]]), 2)])
    history_df = jobs.universe_history(spark, source, out_dir=str(tmp_path))
    assert sorted_rows(history_df, "symbol", "valid_to", "n_runs") == [
        ("A", None, 2),
        ("B", None, 2),
    ]
