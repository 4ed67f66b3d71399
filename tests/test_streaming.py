"""The streaming jobs end with the same tables whatever the batches, and across a stop."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    sorted_rows,
)
from tests.made_up import (
    add_file,
    make_response,
    make_bar,
    make_delivery,
    make_edge_case_tables,
    weekdays,
)
from tickmere import jobs
from tickmere.sources.stored import StoredTable
from tickmere.sql_checks import build_check_sql

RESPONSE_TABLES = ["valuation_responses", "price_responses"]
STREAMING_JOB_INPUTS = {
    jobs.ingest_stats_files: ["landed_files"],
    jobs.ingest_price_files: ["landed_files"],
    jobs.stream_latest_stats: ["ticker_stats"],
    jobs.stream_distinct_bars: ["stock_prices"],
    jobs.stream_price_growth: ["stock_prices"],
    jobs.stream_sector_turnover: ["stock_prices"],
    jobs.stream_fetch_error_rates: RESPONSE_TABLES,
    jobs.stream_paired_feeds: RESPONSE_TABLES,
}


def split_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    rows = random.Random(6).sample(rows, len(rows))
    return [rows[: len(rows) // 2], rows[len(rows) // 2 : -20], rows[-20:]]


@pytest.mark.parametrize("job", STREAMING_JOB_INPUTS, ids=lambda job: job.__name__)
def test_batches_and_a_stop_change_nothing(spark, tables, tmp_path, monkeypatch, job):
    made_up = make_edge_case_tables()
    source = tables(ticker_summary=made_up["ticker_summary"])
    parts = {
        table: split_into_three_batches(made_up[table])
        for table in STREAMING_JOB_INPUTS[job]
    }

    def arrive(part: int) -> None:
        for table in parts:
            add_file(source, table, parts[table][part])

    arrive(0)
    job(spark, source, out_dir=str(tmp_path))

    # The job dies in its second batch, after a table was written and before the batch is committed.
    write = StoredTable._write

    def write_and_die(*arguments, **facts) -> None:
        write(*arguments, **facts)
        raise OSError("stopped by the test")

    arrive(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_write", write_and_die)
        job(spark, source, out_dir=str(tmp_path))

    arrive(2)
    expected = connect_duckdb(source).sql(build_check_sql(job)).to_arrow_table()
    assert_same_rows(job(spark, source, out_dir=str(tmp_path)).toArrow(), expected)
    assert_same_rows(job(spark, source, out_dir=str(tmp_path)).toArrow(), expected)


def test_a_running_job_takes_files_as_they_arrive(spark, tables, tmp_path):
    source = tables(stock_prices=[make_bar("A", "2021-01-04", 1)])
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            jobs.stream_distinct_bars,
            spark,
            source,
            out_dir=str(tmp_path),
            every="1 second",
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # Written elsewhere first, so that the stream cannot see half a file.
            staged = tables(
                stock_prices=[
                    make_bar("A", "2021-01-04", 1),
                    make_bar("B", "2021-01-04", 1),
                ]
            )
            (arriving,) = Path(staged).glob("*/*.parquet")
            arriving.rename(Path(source, "stock_prices.parquet", arriving.name))
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted_rows(running.result(), "ticker") == [("A",), ("B",)]


def test_a_late_bar_corrects_its_neighbour_months_away_and_rewrites_nothing_else(
    spark, tables, tmp_path
):
    days = ["2020-01-06", "2020-02-03", "2020-09-01", "2020-10-01"]
    source = tables(stock_prices=[make_bar("A", day, 10) for day in days])
    jobs.stream_price_growth(spark, source, out_dir=str(tmp_path))
    add_file(source, "stock_prices", [make_bar("A", "2020-05-04", 20)])
    table = jobs.stream_price_growth(spark, source, out_dir=str(tmp_path))
    assert sorted_rows(table, "process_date", "previous_date", "adjclose_growth")[
        2:4
    ] == [
        (date(2020, 5, 4), date(2020, 2, 3), 2),
        (date(2020, 9, 1), date(2020, 5, 4), 0.5),
    ]
    assert sorted(
        path.name for path in (tmp_path / "price_growth/step=1").glob("part=*")
    ) == ["part=202005", "part=202009"]


def test_a_revision_that_voids_a_bar_leaves_no_trace(spark, tables, tmp_path):
    source = tables(
        stock_prices=[make_bar("A", "2021-01-04", 10), make_bar("A", "2021-03-01", 10)],
        ticker_summary=[],
    )
    add_file(
        source,
        "stock_prices",
        [make_bar("A", "2021-01-04", None, create_date="2021-02-01")],
    )
    add_file(source, "stock_prices", [make_bar(None, None, None)])
    turnover = jobs.stream_sector_turnover(
        spark, source, out_dir=str(tmp_path), files_per_batch=1
    )
    assert sorted_rows(turnover) == [(None, date(2021, 3, 1), 1, 1, 10_000)]


def test_rejected_lines_are_set_aside_once_with_their_file(spark, tables, tmp_path):
    first = make_delivery(
        "stock_prices/x/1.csv", "header\r\n1,2,3,4,5,6,7,8,9\r\n\r\n1,2"
    )
    source = tables(landed_files=[first])
    jobs.ingest_price_files(spark, source, out_dir=str(tmp_path))
    add_file(
        source,
        "landed_files",
        [
            make_delivery(
                first["file_path"], first["file_text"] + ",3,4,5,6,7,8,9", minute=1
            )
        ],
    )
    assert sorted_rows(
        jobs.ingest_price_files(spark, source, out_dir=str(tmp_path)), "line_no"
    ) == [(2,)]
    rejected = StoredTable(
        spark,
        f"{tmp_path}/rejected_lines",
        "file_path string, line_no int, reason string",
    )
    assert sorted_rows(rejected.read()) == [("stock_prices/x/1.csv", 4, "too_short")]


def test_a_first_delivery_that_is_announced_late_replaces_the_grown_file(spark, tables):
    path = "stock_prices/x/1.csv"
    line = "1,2,3,4,5,6,7,8,9\n"
    source = tables(
        landed_files=[make_delivery(path, f"header\n{line}{line}", minute=1)]
    )
    add_file(source, "landed_files", [make_delivery(path, f"header\n{line}")])
    assert sorted_rows(
        jobs.ingest_price_files(spark, source, files_per_batch=1), "line_no"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (jobs.stream_price_growth, "price_growth"),
        (jobs.stream_sector_turnover, "bars"),
        (jobs.stream_distinct_bars, "distinct_bars"),
        (jobs.stream_latest_stats, "latest_stats"),
        (jobs.stream_paired_feeds, "pairs"),
    ],
)
def test_one_tickers_backfill_writes_only_its_own_rows(
    spark, tables, tmp_path, job, stored
):
    def rows(tickers: str, price: int) -> dict[str, list[dict]]:
        return {
            "stock_prices": [
                make_bar(ticker, day, price)
                for ticker in tickers
                for day in weekdays(date(2021, 1, 4), 50)
            ],
            "ticker_stats": [{"ticker": ticker} for ticker in tickers],
            **{
                table: [make_response(ticker) for ticker in tickers]
                for table in RESPONSE_TABLES
            },
        }

    source = tables(**rows("ABCDEFGHIJ", 10), ticker_summary=[])
    job(spark, source, out_dir=str(tmp_path))
    for table, backfill in rows("C", 11).items():
        add_file(source, table, backfill)
    assert_matches_sql(spark, job, source, out_dir=str(tmp_path))
    assert set(
        sorted_rows(StoredTable(spark, f"{tmp_path}/{stored}").read_step(1), "ticker")
    ) == {("C",)}
