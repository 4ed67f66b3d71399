"""Vendors that supply a run's constituent pages and responses, from recorded data or live calls."""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tickmere.functions.markup import has_table
from tickmere.runs import Run
from tickmere.schemas import (
    PRICE_BODY,
    PRICE_VALUES,
    STATEMENT_BODY,
    STATEMENT_ITEMS,
    VALUATION_BODY,
)
from tickmere.sources.calls import (
    WHOLE_UNIVERSE,
    CallPolicy,
    calls_to_responses,
    fetch_with_retries,
    build_work_list,
)
from tickmere.sources.pages import parse_constituents
from tickmere.sources.storage import FileSystemClient
from tickmere.sources.tables import Source, read_table, small_table, table_path

# The tables that the update job requires from a vendor.
RUN_TABLES = ("constituent_pages", "valuation_responses", "price_responses")


class Vendor(Protocol):
    """A data provider for the update job."""

    policy: CallPolicy

    def ask(
        self,
        spark: SparkSession,
        run: Run,
        run_dir: str,
        selected_tickers: DataFrame | None = None,
    ) -> Source:
        """Fetch the ``RUN_TABLES`` for a run. Data that must survive a restart is persisted in ``run_dir``.

        Pages always cover the whole universe. Responses are limited to ``selected_tickers``, if given.
        """


@dataclass(frozen=True)
class ReplayVendor:
    """A vendor that replays the pages and responses recorded in ``source`` for a run."""

    source: Source
    policy: CallPolicy = field(default_factory=CallPolicy)

    def ask(
        self,
        spark: SparkSession,
        run: Run,
        run_dir: str,
        selected_tickers: DataFrame | None = None,
    ) -> Source:
        pages, *responses = (
            read_table(spark, self.source, name).where(f"run_id = {run.run_id}")
            for name in RUN_TABLES
        )
        if selected_tickers is not None:
            responses = [
                df.join(selected_tickers, "ticker", "left_semi") for df in responses
            ]
        return dict(zip(RUN_TABLES, [pages, *responses]))


def download(url: str) -> str:
    """Download a page and return its decoded text."""
    with urllib.request.urlopen(url, timeout=60) as response:
        return response.read().decode(
            response.headers.get_content_charset() or "utf-8", errors="replace"
        )


@dataclass(frozen=True)
class LiveVendor:
    """A vendor that runs user-supplied fetch functions on the executors. Each returns a pandas DataFrame or raises.

    ``fetch_valuation(ticker)`` returns labels in the first column, then one column per period, current period
    first. ``fetch_prices(ticker, first_day, last_day, interval)`` returns one row per bar, indexed by
    date. ``fetch_statement(ticker, feed)`` returns one row per item, indexed by name, and one column per period.

    With ``statements_in_updates``, an update also records the three financial statements for downstream jobs.
    """

    list_urls: Sequence[str]
    fetch_valuation: Callable[[str], pd.DataFrame]
    fetch_prices: Callable[[str, date, date, str], pd.DataFrame]
    fetch_statement: Callable[[str, str], pd.DataFrame] | None = None
    fetch_page: Callable[[str], str] = download
    policy: CallPolicy = field(default_factory=CallPolicy)
    statements_in_updates: bool = False

    def ask(
        self,
        spark: SparkSession,
        run: Run,
        run_dir: str,
        selected_tickers: DataFrame | None = None,
    ) -> Source:
        """Fetch each feed once per run. A restart reuses the responses saved in ``run_dir``."""
        pages = record_calls(self.pages(spark, run), run_dir, "constituent_pages")
        selection = WHOLE_UNIVERSE if selected_tickers is None else selected_tickers
        tickers = build_work_list(
            spark, selection, lambda: parse_constituents(pages.select("html"))
        ).distinct()
        # Fetch the feeds sequentially so that the policy's concurrency limit holds across the whole run.
        record_calls(self.valuations(run, tickers), run_dir, "valuation_responses")
        record_calls(self.prices(run, tickers), run_dir, "price_responses")
        if self.statements_in_updates:
            feeds = [
                self.statements(run, tickers, feed, min_periods=1)
                for feed in STATEMENT_ITEMS
            ]
            statements = reduce(DataFrame.unionByName, feeds).coalesce(
                self.policy.n_tasks(spark)
            )
            record_calls(statements, run_dir, "statement_responses")
        return run_dir

    def pages(self, spark: SparkSession, run: Run) -> DataFrame:
        """Fetch the constituent pages. A failed fetch or missing table fails the job rather than delisting its tickers."""
        urls = small_table(spark, [(url,) for url in self.list_urls], "url string")
        calls = fetch_with_retries(
            urls, lambda url: {"html": self.fetch_page(url)}, "html string", self.policy
        )
        final_attempts = calls_to_responses(calls, run.run_id).where(
            f"error_text IS NULL OR attempt > {self.policy.retries}"
        )
        failure = expr(
            "raise_error(concat('cannot fetch ', url, ': ', coalesce(error_text, 'it has no table')))"
        )
        html = when(has_table("html"), col("html")).otherwise(failure).alias("html")
        return final_attempts.select(
            col("response_id").alias("page_id"), "run_id", "url", "fetched_at", html
        )

    def valuations(self, run: Run, tickers: DataFrame) -> DataFrame:
        """Fetch valuations for ``tickers`` as ``valuation_responses`` rows."""

        def fetch(ticker: str) -> dict:
            return _valuation_body(self.fetch_valuation(ticker))

        return calls_to_responses(
            fetch_with_retries(tickers, fetch, VALUATION_BODY, self.policy), run.run_id
        )

    def statements(
        self, run: Run, tickers: DataFrame, feed: str, min_periods: int
    ) -> DataFrame:
        """Fetch one financial statement feed for ``tickers`` as ``statement_responses`` rows."""
        if self.fetch_statement is None:
            raise ValueError("this vendor has no fetch_statement")

        def fetch(ticker: str) -> dict:
            return _statement_body(self.fetch_statement(ticker, feed), min_periods)

        calls = fetch_with_retries(tickers, fetch, STATEMENT_BODY, self.policy)
        return calls_to_responses(calls, run.run_id).withColumn("feed", lit(feed))

    def prices(self, run: Run, tickers: DataFrame) -> DataFrame:
        """Fetch bars for ``tickers`` as ``price_responses`` rows, using the run's date range and interval."""
        date_range = run.day_range()
        if date_range is None:
            raise ValueError(f"run {run.run_id} has a date that is not month/day/year")

        def fetch(ticker: str) -> dict:
            return _price_body(self.fetch_prices(ticker, *date_range, run.interval))

        return calls_to_responses(
            fetch_with_retries(tickers, fetch, PRICE_BODY, self.policy), run.run_id
        )


def record_calls(calls: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Return the table ``name`` under ``base_dir``, first executing and saving the calls if it does not exist."""
    FileSystemClient(calls.sparkSession, base_dir).publish(
        table_path(base_dir, name), calls.write.parquet
    )
    return read_table(calls.sparkSession, base_dir, name)


def as_text(value: object) -> str | None:
    """Convert a pandas value or label to a string. Midnight timestamps are formatted as dates."""
    if pd.isna(value):
        return None
    return str(
        value.date()
        if isinstance(value, pd.Timestamp) and value == value.normalize()
        else value
    )


def _valuation_body(pdf: pd.DataFrame) -> dict:
    rows = [[as_text(cell) for cell in row] for row in pdf.itertuples(index=False)]
    if pdf.shape[1] < 2 or any(row[0] is None for row in rows):
        raise ValueError("a valuation needs a period and a label on every line")
    return {
        "periods": [as_text(period) for period in pdf.columns[1:]],
        "line_items": [{"line_label": label, "cells": cells} for label, *cells in rows],
    }


def _statement_body(pdf: pd.DataFrame, min_periods: int) -> dict:
    if pdf.shape[1] < min_periods:
        raise ValueError(f"the statement lists fewer than {min_periods} periods")
    amounts = (
        pdf.apply(pd.to_numeric, errors="coerce").astype(float).to_numpy().tolist()
    )
    return {
        "periods": [as_text(period) for period in pdf.columns],
        "line_items": [
            {"item_name": as_text(name), "amounts": row}
            for name, row in zip(pdf.index, amounts)
        ],
    }


def _price_body(bars: pd.DataFrame) -> dict:
    values = bars.reindex(columns=list(PRICE_VALUES)).astype(float)
    typed_bars = values.assign(
        bar_date=pd.to_datetime(bars.index).date,
        volume=values["volume"].round().astype("Int64"),
    )
    return {"bars": typed_bars.to_dict("records")}
