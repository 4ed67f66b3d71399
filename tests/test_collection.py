"""Tests for collecting from recorded responses, a live vendor and custom fetch functions. All responses are synthetic."""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from dataclasses import replace
from datetime import date

import pandas as pd
import pytest
from pyspark import TaskContext

from tests.comparing import connect_duckdb, sorted_rows
from tests.made_up import make_response
from tests.made_up_vendor import VENDOR
from tickmere import jobs
from tickmere.plans.collection.collector import Collector
from tickmere.plans.collection.feeds import collect_statements
from tickmere.plans.collection.own_feeds import collect_grids, collect_typed
from tickmere.sources.calls import CallPolicy
from tickmere.sources.vendors import download
from tickmere.sql_checks import with_shared_ctes

VALUATION_BODY = {"periods": ["Current"], "line_items": [("Trailing P/E", ["12"])]}


@pytest.mark.parametrize(
    ("retries", "collected", "uncollected"),
    [
        (3, ["RETRIED"], [("LATE", 1, "fourth"), ("UNUSABLE", 2, "unusable answer")]),
        (0, [], [("LATE", 0, None), ("RETRIED", 1, "first"), ("UNUSABLE", 1, "first")]),
    ],
)
def test_collected_and_uncollected_cover_all_tickers(
    spark, tables, tmp_path, retries, collected, uncollected
):
    responses = [
        *(
            make_response(ticker, 1, error_text="first")
            for ticker in ("RETRIED", "UNUSABLE")
        ),
        make_response("RETRIED", 2, **VALUATION_BODY),
        make_response("UNUSABLE", 2, periods=[]),
        make_response("LATE", 4, error_text="fourth"),
        make_response("LATE", 5, **VALUATION_BODY),
    ]
    result_df = jobs.collect_valuation_stats(
        spark,
        tables(valuation_responses=responses),
        retries=retries,
        out_dir=str(tmp_path),
    )
    assert [row.ticker for row in result_df.collect()] == collected
    assert (
        sorted_rows(
            spark.read.parquet(f"{tmp_path}/uncollected"),
            "ticker",
            "n_answers",
            "last_error",
        )
        == uncollected
    )


@pytest.mark.parametrize(
    ("folder", "period_no"), [("sample", None), ("odd", None), ("odd", 1)]
)
def test_valuation_grids_pivot_all_cells_by_label(spark, request, folder, period_no):
    source = request.getfixturevalue(folder)
    query = with_shared_ctes(
        "SELECT run_id, ticker, periods, line_items FROM first_valuations"
    )
    expected, labels = Counter(), set()
    for run_id, ticker, periods, line_items in (
        connect_duckdb(source).sql(query).fetchall()
    ):
        for period_index, period in enumerate(periods[:period_no]):
            cells = {}
            for line_item in line_items or []:
                label = re.sub("[() ]", "_", line_item["line_label"]).replace(
                    "/", "_over_"
                )
                cells.setdefault(
                    label, dict(enumerate(line_item["cells"] or [])).get(period_index)
                )
            labels.update(cells)
            expected[
                run_id,
                ticker,
                period,
                frozenset(item for item in cells.items() if item[1] is not None),
            ] += 1

    grids_df = jobs.collect_valuation_grids(spark, source, period_no=period_no)
    # When two labels differ only in case, the standard label keeps its name and the other gets a numeric suffix.
    assert {"Trailing_P_over_E", "Market_Cap__intraday__5"} < set(grids_df.columns)
    label_by_column = {
        name: name if name in labels else name.rpartition("_")[0]
        for name in grids_df.columns
    }
    actual = Counter()
    for row in grids_df.drop("create_date").toArrow().to_pylist():
        key = [row.pop(name) for name in ("run_id", "ticker", "process_date")]
        actual[
            (
                *key,
                frozenset(
                    (label_by_column[name], cell)
                    for name, cell in row.items()
                    if cell is not None
                ),
            )
        ] += 1
    assert actual == expected


def test_statement_table_has_one_column_per_distinct_item(spark, tables, tmp_path):
    def make_statement(ticker, names):
        line_items = [(name, [0.0, float(i)]) for i, name in enumerate(names, 1)]
        return make_response(
            ticker, feed="balance_sheet", periods=["new", "old"], line_items=line_items
        )

    source = tables(
        statement_responses=[
            make_statement("A", ["Cash", "cash", "fx.effect", "cash"]),
            make_statement("B", ["ticker", "a`b (net)", ""]),
        ]
    )
    jobs.collect_balance_sheets(spark, source, out_dir=str(tmp_path))
    output_pdf = (
        pd.read_parquet(f"{tmp_path}/collected")
        .set_index("ticker")
        .drop(columns=["run_id", "create_date"])
    )
    assert output_pdf.loc["A"].dropna().to_dict() == {
        "period": "old",
        "cash": 2,
        "Cash_2": 1,
        "fx.effect": 3,
        "other_items": 2,
    }
    assert output_pdf.loc["B"].dropna().to_dict() == {
        "period": "old",
        "ticker_2": 1,
        "a`b (net)": 2,
        "_2": 3,
        "other_items": 3,
    }
    assert sorted_rows(
        collect_statements(spark, source, "balance_sheet", period_no=1),
        "period",
        "cash",
    ) == [("new", None), ("new", 0)]


def test_latest_statements_table_includes_items_from_all_feeds(spark, odd, tmp_path):
    jobs.latest_statements_union(spark, odd, out_dir=str(tmp_path))
    output_pdf = pd.read_parquet(f"{tmp_path}/latest_statements")
    assert {
        "inventory",
        "income_tax",
        "depreciation",
        "Other (net)",
        "fx.effect",
    } < set(output_pdf.columns)
    assert (
        output_pdf.drop(columns=["ticker", "feed", "period", "n_items"]).count(axis=1)
        == output_pdf["n_items"]
    ).all()


@pytest.fixture(scope="module")
def collector(spark) -> Collector:
    return Collector(spark, VENDOR)


def test_live_stats_for_full_universe(collector):
    result_df, failures_df = collector.stats()
    assert sorted_rows(
        result_df,
        "ticker",
        "process_date",
        "market_cap_intraday_5",
        "trailing_p_over_e",
        "enterprise_value_3",
    ) == [(ticker, "Current", "2.10T", "35.2", None) for ticker in ("FLAKY", "GOOD")]
    assert sorted_rows(failures_df, "ticker", "n_answers", "last_error") == [
        ("DOWN", 4, "ConnectionError: no answer for DOWN")
    ]


def test_live_statements_accept_tickers_outside_universe(collector):
    result_df, failures_df = collector.statements("balance_sheet", ["GOOD", "OTHER"])
    assert sorted_rows(
        result_df, "ticker", "period", "cash", "inventory", "Only GOOD"
    ) == [
        ("GOOD", "2019-12-31", 4, None, 8),
        ("OTHER", "2019-12-31", 4, None, None),
    ]
    assert failures_df.isEmpty()
    assert (
        "fewer than 3 periods"
        in collector.statements("cash_flow", "GOOD", period_no=3)
        .failures.first()
        .last_error
    )


def test_live_prices_for_one_ticker(collector):
    result_df, _ = collector.prices("GOOD", "01/1/2019", "02/28/2019", "1mo")
    assert sorted_rows(
        result_df,
        "process_date",
        "open",
        "adjclose",
        "volume",
        "ticker",
        "price_interval",
    ) == [
        (date(2019, month, 1), None, month + 1, 100, "GOOD", "1mo") for month in (1, 2)
    ]


@pytest.mark.parametrize(
    "arguments", [{"start_date": "2019-01-01"}, {"interval": "1h"}]
)
def test_invalid_price_arguments_raise_before_fetching(collector, arguments):
    with pytest.raises(ValueError):
        collector.prices("GOOD", **arguments)


def test_downloads_pages_and_fails_on_missing_page(spark, tmp_path):
    (tmp_path / "list.html").write_text("<table><tr><td>ÅB</table>", encoding="utf-8")
    vendor = replace(
        VENDOR, fetch_page=download, list_urls=[f"file://{tmp_path}/list.html"]
    )
    assert sorted_rows(Collector(spark, vendor).summary, "process_date", "symbol") == [
        ("0", "ÅB")
    ]
    with pytest.raises(Exception, match="cannot fetch"):
        Collector(
            spark, replace(vendor, list_urls=[f"file://{tmp_path}/gone.html"])
        ).stats()


def test_custom_fetch_runs_once_per_attempt_and_failures_are_isolated(
    spark, tables, tmp_path
):
    def fetch(ticker, log):
        os.mkdir(f"{log}/{ticker}-{uuid.uuid4().hex}")
        if ticker == "DOWN":
            raise TimeoutError("no answer")
        return {"MISFIT": [{"n": "text"}], "EMPTY": []}.get(
            ticker, pd.DataFrame({"n": [1, 2], "ticker": "overwritten"})
        )

    source = tables(
        ticker_summary=[
            {"symbol": symbol} for symbol in ("A", "A", None, "DOWN", "MISFIT", "EMPTY")
        ]
    )
    policy = CallPolicy(retries=1, parallel_calls=2)
    result_df, failures_df = collect_typed(
        spark,
        source,
        fetch,
        "n int, ticker string",
        arguments={"log": str(tmp_path)},
        policy=policy,
    )
    assert sorted_rows(result_df, "ticker", "n", "attempts") == [
        ("A", 1, 1),
        ("A", 1, 1),
        ("A", 2, 1),
        ("A", 2, 1),
    ]
    assert result_df.where("create_date IS NULL").isEmpty()
    assert sorted_rows(failures_df, "ticker", "gave_up") == [
        ("DOWN", False),
        ("DOWN", True),
        ("MISFIT", False),
        ("MISFIT", True),
    ]
    assert failures_df.where("error_text = 'TimeoutError: no answer'").count() == 2
    assert sorted(name.split("-")[0] for name in os.listdir(tmp_path)) == [
        "A",
        "A",
        "DOWN",
        "DOWN",
        "EMPTY",
        "MISFIT",
        "MISFIT",
    ]


def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path):
    def fetch(ticker):
        if ticker == "T500" and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            os._exit(1)
        return [(ticker.lower(),)]

    tickers = [f"T{i:03d}" for i in range(1000)]
    policy = CallPolicy(parallel_calls=2)
    result_df, failures_df = collect_typed(
        spark, {}, fetch, "name string", tickers=tickers, policy=policy
    )
    assert (tmp_path / "died").exists()
    assert sorted_rows(result_df, "ticker", "name") == [
        (ticker, ticker.lower()) for ticker in tickers
    ]
    assert failures_df.isEmpty()


def test_collect_grids_transposes_promotes_header_and_unions_by_name(spark):
    def fetch(ticker):
        if ticker == "SHORT":
            return pd.DataFrame({"Label": ["Trailing P/E"]})
        return pd.DataFrame(
            {
                "Label": ["Trailing P/E", f"Own ({ticker})", None],
                "Now": [1, 2, 3],
                "Before": [4, 5, 6],
            }
        )

    options = {"tickers": ["A", "B", "SHORT"], "policy": CallPolicy(retries=0)}
    result_df, failures_df = collect_grids(
        spark, {}, fetch, transpose=True, header_row=True, only_row=1, **options
    )
    assert result_df.columns == [
        "process_date",
        "Own__A_",
        "Own__B_",
        "Trailing_P_over_E",
        "_c2",
        "ticker",
        "attempts",
        "create_date",
    ]
    assert sorted_rows(result_df.drop("attempts", "create_date")) == [
        ("Now", None, "2", "1", "3", "B"),
        ("Now", "2", None, "1", "3", "A"),
    ]
    assert sorted_rows(failures_df, "ticker") == [("SHORT",)]

    raw_df, _ = collect_grids(spark, {}, fetch, tickers="A")
    assert sorted_rows(raw_df, "process_date", "Now") == [
        ("0", "1"),
        ("1", "2"),
        ("2", "3"),
    ]
