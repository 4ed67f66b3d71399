"""The update job: fetch the universe, stats and prices, land them as CSV and load them.

Every step is idempotent, so an interrupted run can simply be applied again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickmere.functions.numbers import finite_or_null
from tickmere.lake.layout import Lake
from tickmere.operators.answers import (
    ANY_BODY_CONDITION,
    VALID_VALUATION_CONDITION,
    failures,
    extract_price_rows,
    extract_stats_rows,
)
from tickmere.runs import DEFAULT_RUN_INTERVAL, Run, new_run
from tickmere.schemas import FEEDS, PRICE_VALUES, PRICES, STATS, SUMMARY, Feed
from tickmere.session import run_concurrently
from tickmere.sources.calls import WHOLE_UNIVERSE, TickerSelection, get_explicit_tickers
from tickmere.sources.feed_files import batch_name, write_batch
from tickmere.sources.pages import parse_constituents
from tickmere.sources.storage import FileSystemClient
from tickmere.sources.tables import read_table
from tickmere.sources.vendors import RUN_TABLES, Vendor

log = logging.getLogger(__name__)


def update(
    lake: Lake,
    vendor: Vendor,
    start_date: str | None = None,
    end_date: str | None = None,
    interval: str = DEFAULT_RUN_INTERVAL,
    start_over: bool = False,
    tickers: TickerSelection = WHOLE_UNIVERSE,
) -> Run:
    """Update the lake and return the new run.

    Prices are fetched between two month/day/year dates, both defaulting to today. Stats and prices
    are appended and the dimension is replaced. ``start_over`` runs a full refresh that supersedes all earlier data.

    ``tickers`` may be a single ticker, a list or a table, and may include tickers outside the universe. It
    restricts which stats and prices are fetched; the dimension still covers the whole universe.
    """
    run = new_run(start_date, end_date, interval, start_over)
    apply_runs(lake, vendor, [run], tickers)
    return run


def resume(lake: Lake, vendor: Vendor) -> list[Run]:
    """Finish any interrupted runs and return them. Stored responses are not fetched again."""
    runs = lake.stopped_runs()
    apply_runs(lake, vendor, runs)
    return runs


def apply_runs(
    lake: Lake,
    vendor: Vendor,
    runs: Sequence[Run],
    tickers: TickerSelection = WHOLE_UNIVERSE,
) -> None:
    """Execute the unfinished ``runs`` in the given order, then publish the tables and views."""
    finished_ids = set(lake.finished_runs())
    pending_runs = [run for run in runs if run.run_id not in finished_ids]
    collect_runs(lake, vendor, pending_runs, tickers)
    for run in pending_runs:
        land_run(lake, run)
        load_run(lake, run)
    lake.publish()


def collect_runs(
    lake: Lake,
    vendor: Vendor,
    runs: Sequence[Run],
    tickers: TickerSelection = WHOLE_UNIVERSE,
) -> None:
    """Stage each run's three feeds as CSV in its run directory, along with the tickers it failed to fetch.

    The vendor is queried one run at a time. The remaining work modifies no tables, so a backlog of runs is
    processed concurrently.
    """
    fs = FileSystemClient(lake.spark, lake.root)
    write_tasks = []
    for run in runs:
        log.info("run %s: collecting", run.run_id)
        lake.begin(run, get_explicit_tickers(lake.spark, tickers))
        selected_df = lake.chosen_tickers(run)
        response_source = vendor.ask(lake.spark, run, lake.run_folder(run), selected_df)
        response_dfs = [
            read_table(lake.spark, response_source, name) for name in RUN_TABLES
        ]
        write_fn = partial(
            _write_feeds, run, selected_df, vendor.policy.retries, *response_dfs
        )
        write_tasks.append(
            partial(fs.publish, f"{lake.run_folder(run)}/collected", write_fn)
        )
    run_concurrently(lake.spark, *write_tasks)


def land_run(lake: Lake, run: Run) -> None:
    """Move a run's staged batches to the landing directories, using a new generation for a full refresh."""
    generation = lake.generation(run)
    generation.create()
    for feed in (STATS, PRICES, SUMMARY):
        generation.land(run, feed, f"{lake.run_folder(run)}/collected/{feed.folder}")
    log.info("run %s: landed in %s", run.run_id, generation.path)


def load_run(lake: Lake, run: Run) -> None:
    """Load a run's landed batches, skipping any already loaded, and commit the run."""
    generation = lake.generation(run)
    run_concurrently(
        lake.spark, *[partial(generation.load_batch, run, feed) for feed in FEEDS]
    )
    lake.finish(run)
    log.info("run %s: loaded and finished", run.run_id)


def _write_feeds(
    run: Run,
    chosen: DataFrame | None,
    retries: int,
    pages: DataFrame,
    valuations: DataFrame,
    prices: DataFrame,
    folder: str,
) -> None:
    def write_feed(feed: Feed, df: DataFrame) -> None:
        write_batch(
            df, feed, f"{folder}/{feed.folder}/{batch_name(feed, run.started_at)}"
        )

    def write_failed_tickers() -> None:
        failed_stats_df = failures(
            valuations, VALID_VALUATION_CONDITION, retries, chosen
        ).withColumn("feed", lit("stats"))
        failed_prices_df = failures(
            prices, ANY_BODY_CONDITION, retries, chosen
        ).withColumn("feed", lit("prices"))
        failed_df = failed_stats_df.unionByName(failed_prices_df).withColumn(
            "run_id", lit(run.run_id).cast("bigint")
        )
        failed_df.write.parquet(f"{folder}/uncollected")

    run_concurrently(
        pages.sparkSession,
        lambda: write_feed(SUMMARY, parse_constituents(pages.select("html"))),
        lambda: write_feed(STATS, extract_stats_rows(valuations, retries)),
        lambda: write_feed(
            PRICES, _filter_bars_in_range(extract_price_rows(prices, retries), run)
        ),
        write_failed_tickers,
    )


def _filter_bars_in_range(bars_df: DataFrame, run: Run) -> DataFrame:
    date_range = run.day_range()
    in_range_df = bars_df.filter(
        col("process_date").between(*date_range) if date_range else lit(False)
    )
    # Adding zero normalises -0.0 to 0.0, so equal values serialise to the same CSV text.
    return in_range_df.withColumns(
        {name: finite_or_null(name) + 0.0 for name in PRICE_VALUES if name != "volume"}
    )
