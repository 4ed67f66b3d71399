"""On-demand ingestion of the built-in feeds from a live vendor."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickmere.operators.answers import DEFAULT_STATEMENT_PERIOD
from tickmere.plans.collection.feeds import (
    collect_statements,
    collect_stock_prices,
    collect_valuation_stats,
)
from tickmere.runs import new_run
from tickmere.schemas import STATEMENT_ITEMS, SUMMARY_COLUMNS
from tickmere.sources.calls import WHOLE_UNIVERSE, TickerSelection, build_work_list
from tickmere.sources.pages import parse_constituents
from tickmere.sources.storage import job_folder, write_table
from tickmere.sources.vendors import LiveVendor, record_calls


class CollectionResult(NamedTuple):
    """The collected rows and failed tickers from one collection run."""

    rows: DataFrame
    failures: DataFrame


class Collector:
    """Fetches the feeds for the whole universe, a list of tickers or one ticker.

    Every call queries the vendor again and writes the responses and tables to a new directory under ``out_dir``.
    """

    def __init__(
        self, spark: SparkSession, vendor: LiveVendor, out_dir: str | None = None
    ):
        self._spark = spark
        self._vendor = vendor
        self._root = job_folder(spark, "collector", out_dir)

    @cached_property
    def summary(self) -> DataFrame:
        """The companies on the vendor's constituent pages, fetched on first access."""
        folder = self._new_folder("summary")
        pages = record_calls(
            self._vendor.pages(self._spark, new_run()), folder, "constituent_pages"
        )
        return write_table(
            parse_constituents(pages).select(*SUMMARY_COLUMNS), f"{folder}/collected"
        )

    def stats(self, tickers: TickerSelection = WHOLE_UNIVERSE) -> CollectionResult:
        """Fetch the current valuation metrics."""
        calls = self._vendor.valuations(new_run(), self._work(tickers))
        return self._collect(collect_valuation_stats, "valuation_responses", calls, {})

    def statements(
        self,
        feed: str,
        tickers: TickerSelection = WHOLE_UNIVERSE,
        period_no: int = DEFAULT_STATEMENT_PERIOD,
    ) -> CollectionResult:
        """Fetch one period of the ``balance_sheet``, ``income_statement`` or ``cash_flow`` feed."""
        if feed not in STATEMENT_ITEMS:
            raise ValueError(
                f"feed must be one of {', '.join(STATEMENT_ITEMS)}, not {feed!r}"
            )
        calls = self._vendor.statements(new_run(), self._work(tickers), feed, period_no)
        return self._collect(
            collect_statements,
            "statement_responses",
            calls,
            {},
            feed=feed,
            period_no=period_no,
        )

    def prices(
        self,
        tickers: TickerSelection = WHOLE_UNIVERSE,
        start_date: str | None = None,
        end_date: str | None = None,
        interval: str = "1d",
    ) -> CollectionResult:
        """The bars between two month/day/year dates, both today if not given."""
        run = new_run(start_date, end_date, interval)
        calls = self._vendor.prices(run, self._work(tickers))
        return self._collect(
            collect_stock_prices,
            "price_responses",
            calls,
            {"update_runs": run.as_table(self._spark)},
        )

    def _work(self, tickers: TickerSelection) -> DataFrame:
        return build_work_list(self._spark, tickers, lambda: self.summary).distinct()

    def _new_folder(self, prefix: str) -> str:
        return f"{self._root}/{prefix}-{uuid.uuid4().hex}"

    def _collect(
        self, job: Callable, table: str, calls: DataFrame, extra_tables: dict, **options
    ) -> CollectionResult:
        folder = self._new_folder(table)
        source = {table: record_calls(calls, folder, table), **extra_tables}
        rows = job(
            self._spark,
            source,
            retries=self._vendor.policy.retries,
            out_dir=folder,
            **options,
        )
        return CollectionResult(rows, self._spark.read.parquet(f"{folder}/uncollected"))
