"""Tests for the update job, views and CLI, using a fake vendor."""

from __future__ import annotations

import os
import re
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tests.comparing import sorted_rows
from tests.made_up import add_file, make_bar
from tests.made_up_vendor import VENDOR
from tickmere import cli, jobs
from tickmere.lake.layout import Generation, Lake
from tickmere.lake.standing import load_landed_files, loaded_per_ticker, standing_load
from tickmere.lake.update import apply_runs, collect_runs, land_run, resume, update
from tickmere.runs import new_run, collect_sorted_runs
from tickmere.schemas import PRICES, STATS, SUMMARY, Feed


@pytest.fixture
def lake(spark, tables, tmp_path) -> Lake:
    """Return a lake seeded with one existing row per table."""
    lake = Lake(spark, str(tmp_path / "my lake"))
    seed_source = tables(
        stock_prices=[make_bar("OLD", "2018-01-02", 1)],
        ticker_stats=[{"ticker": "OLD"}],
        ticker_summary=[{"symbol": "OLD"}],
    )
    lake.adopt(seed_source)
    return lake


def table_row_counts(lake: Lake) -> list[int]:
    return [
        lake.tables()[name].count()
        for name in ("ticker_stats", "stock_prices", "ticker_summary")
    ]


def test_updates_append_facts_and_replace_dimension(spark, lake):
    first_run = update(lake, VENDOR, "1/1/2019", "2/28/2019")
    second_run = update(lake, VENDOR, "2/1/2019", "3/31/2019")
    assert table_row_counts(lake) == [1 + 2 + 2, 1 + 4 + 4, 3]

    assert sorted_rows(
        spark.table("stats_view"),
        "ticker",
        "security",
        "trailing_p_over_e",
        "market_cap_intraday_5_expanded",
    ) == [
        ("FLAKY", "FLAKY, Inc.", Decimal("35.2"), Decimal("2.1e12")),
        ("GOOD", "GOOD, Inc.", Decimal("35.2"), Decimal("2.1e12")),
        ("OLD", None, None, None),
    ]
    growth_df = spark.sql(
        "SELECT process_date, adjclose_growth FROM stock_prices_view WHERE ticker = 'GOOD'"
    )
    assert sorted_rows(growth_df) == [
        ("2019-01-01", None),
        ("2019-02-01", 3 / 2),
        ("2019-03-01", 4 / 3),
    ]
    assert spark.table("unique_date_view").count() == 4
    assert (
        spark.table("ticker_stats").filter("forward_p_over_e_1 = '1,234'").count() == 4
    )

    assert sorted_rows(lake.uncollected(second_run), "feed", "ticker") == [
        ("prices", "DOWN"),
        ("stats", "DOWN"),
    ]
    assert jobs.weekly_bars(spark, lake).count() == 7
    assert lake.superseded_folders() == lake.generation().dimension_folders(
        first_run.run_id
    )


def test_full_refresh_is_visible_only_after_completion_and_deletes_no_files(lake):
    update(lake, VENDOR, "1/1/2019", "2/28/2019")
    counts_before = table_row_counts(lake)
    files_before = set(Path(lake.root).rglob("*"))
    run = new_run("1/1/2020", "1/1/2020", start_over=True)
    collect_runs(lake, VENDOR, [run])
    land_run(lake, run)
    assert (table_row_counts(lake), lake.superseded_folders()) == (counts_before, [])

    apply_runs(lake, VENDOR, [run])
    assert table_row_counts(lake) == [2, 2, 3]
    assert files_before < set(Path(lake.root).rglob("*"))
    landed_files = Path(lake.generation().path).glob("landing/*/*/*.csv/part-*")
    assert {path.parent.parent.name for path in landed_files} == {f"run-{run.run_id}"}
    assert lake.superseded_folders() == [f"{lake.root}/initial"]


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Generation, "land"), (Generation, "load_batch"), (Lake, "finish")],
)
def test_failed_run_resumes_without_refetching_from_vendor(
    spark, lake, monkeypatch, owner, step
):
    original_method = getattr(owner, step)

    def inject_failure(self, *args):
        if step == "finish" or PRICES in args:
            raise OSError("stopped by the test")
        original_method(self, *args)

    run = new_run("1/1/2019", "2/28/2019")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, inject_failure)
        apply_runs(lake, VENDOR, [run])
    assert (lake.finished_runs(), lake.stopped_runs()) == ([], [run])

    unreachable_vendor = replace(
        VENDOR, fetch_page=None, fetch_valuation=None, fetch_prices=None
    )
    assert resume(Lake(spark, lake.root), unreachable_vendor) == [run]
    assert (table_row_counts(lake), lake.finished_runs()) == ([3, 5, 3], [run.run_id])

    apply_runs(Lake(spark, lake.root), unreachable_vendor, [run])
    assert (table_row_counts(lake), lake.finished_runs(), lake.stopped_runs()) == (
        [3, 5, 3],
        [run.run_id],
        [],
    )


def test_interrupted_run_is_not_resumed_after_later_run_finishes(lake):
    lake.begin(new_run(start_over=True))
    update(lake, VENDOR, "1/1/2019", "1/1/2019")
    assert resume(lake, VENDOR) == []
    assert table_row_counts(lake) == [3, 3, 3]


def drop(lake: Lake, feed: Feed, name: str, text: str) -> Path:
    """Atomically write a file to a feed's landing directory."""
    path = Path(lake.generation().landing(feed), name)
    temp_path = path.with_name(".arriving")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(text.encode())
    return temp_path.rename(path)


def test_external_files_load_once_by_column_position_regardless_of_age(lake):
    update(lake, VENDOR, "1/1/2019", "1/1/2019")
    lines = [
        "a,header,that,has,the,right,number,of,fields",
        '2019-05-01,1,2,3,4,5,"6,NEW,',
        "",
        "1,2",
    ]
    lines += [
        '2019-05-02,1,2,3,4,5,"6,000",NEW,now',
        "2019-05-03,1,2,3,4,5, 7 ,NEW,cut off\r",
    ]
    os.utime(drop(lake, PRICES, "from elsewhere.csv", "\r\n".join(lines)), (1e9, 1e9))
    drop(lake, PRICES, "empty header.csv", "\n2019-05-04,1,2,3,4,5,8,NEW,now\r\n")
    for _ in range(2):
        load_landed_files(lake)
    loaded_rows = sorted_rows(
        lake.tables()["stock_prices"].filter("ticker = 'NEW'"), "volume", "create_date"
    )
    assert loaded_rows == [(" 7 ", "cut off\r"), ('"6', None), ("8", "now")]
    assert sorted_rows(lake.rejected_lines(PRICES), "misfit_line") == [
        (lines[3],),
        (lines[4],),
    ]
    assert table_row_counts(lake) == [3, 1 + 2 + 3, 3]


def test_large_external_file_is_split_across_tasks(lake, setting):
    setting("spark.sql.files.maxPartitionBytes", 20_000)
    drop(
        lake,
        STATS,
        "large.csv",
        "".join(f"{i},1,2,3,4,5,6,7,8,9,NEW,now\r\n" for i in range(3001)),
    )
    load_landed_files(lake)
    assert sorted_rows(
        loaded_per_ticker(lake), "folder", "ticker", "n_rows", "n_distinct"
    ) == [("stat", "NEW", 3000, 3000)]
    assert len(lake.generation().loaded(STATS, None).inputFiles()) >= 4


def test_streaming_load_ingests_all_feeds_in_bounded_batches(spark, lake):
    for day in range(3, 8):
        drop(
            lake, PRICES, f"{day}.csv", f"header\n2018-01-0{day},1,1,1,1,1,1,NEW,now\n"
        )
    with standing_load(lake, every="100 milliseconds", files_per_batch=2) as streams:
        drop(
            lake,
            SUMMARY,
            "new.csv",
            'header\n0,NEW,"New ""Inc"", Ltd",,Food,,,,,\n1,BAD,"open,,,,,,,\n',
        )
        drop(lake, STATS, "new.csv", "header\nCurrent,2B,,,,,,,,,NEW,now")
        for stream in streams * 2:
            stream.processAllAvailable()
        assert sorted_rows(spark.table("stats_view"), "ticker", "security") == [
            ("NEW", 'New "Inc", Ltd'),
            ("OLD", None),
        ]
    assert len(list(Path(lake.generation().path).glob("raw/stock_prices/load=*"))) == 3

    drop(lake, PRICES, "while stopped.csv", "header\n2018-01-07,1,1,1,1,1,1,NEW,now\n")
    load_landed_files(lake)
    assert sorted_rows(loaded_per_ticker(lake).filter("folder = 'stock_prices'")) == [
        ("stock_prices", "NEW", 6, 5, 6, 132)
    ]
    assert lake.rejected_lines(SUMMARY).count() == 1
    update(lake, VENDOR)
    assert sorted_rows(lake.read("ticker_summary"), "symbol") == [
        ("DOWN",),
        ("FLAKY",),
        ("GOOD",),
    ]


def test_small_file_backlog_does_not_launch_task_per_file_or_directory(spark, lake):
    n_files = 20 * spark.sparkContext.defaultParallelism + 40
    for i in range(n_files):
        drop(
            lake,
            STATS,
            f"sender {i}/stats.csv",
            f"header\n{i},1,2,3,4,5,6,7,8,9,NEW,now\n",
        )
    with standing_load(lake, every=None) as streams:
        for stream in streams:
            stream.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    job_infos = [
        tracker.getJobInfo(job_id)
        for stream in streams
        for job_id in tracker.getJobIdsForGroup(stream.runId)
    ]
    stages = filter(
        None,
        (
            tracker.getStageInfo(stage_id)
            for job in job_infos
            for stage_id in job.stageIds
        ),
    )
    assert 0 < sum(stage.numCompletedTasks for stage in stages) < n_files / 2
    assert sorted_rows(loaded_per_ticker(lake), "n_rows", "n_files") == [
        (n_files, n_files)
    ]


def test_views_reflect_each_batch_without_relisting_all_earlier_batches(
    spark, lake, monkeypatch
):
    n_batches = 12
    listed_load_counts = []
    visible_row_counts = []
    original_read = DataFrameReader.parquet
    original_load = Generation.load_dropped

    def count_loads(reader, *paths):
        stats_paths = [Path(path) for path in paths if "/raw/ticker_stats" in path]
        listed_load_counts.extend(
            len(list(path.rglob("_SUCCESS"))) for path in stats_paths
        )
        return original_read(reader, *paths)

    def count_rows(*args) -> None:
        visible_row_counts.append(
            spark.table("ticker_stats").filter("ticker = 'NEW'").count()
        )
        original_load(*args)

    for i in range(n_batches):
        drop(lake, STATS, f"{i}.csv", f"header\n{i},1,2,3,4,5,6,7,8,9,NEW,now\n")
    monkeypatch.setattr(DataFrameReader, "parquet", count_loads)
    monkeypatch.setattr(Generation, "load_dropped", count_rows)
    load_landed_files(lake, files_per_batch=1)
    assert visible_row_counts == list(range(n_batches))
    assert spark.table("ticker_stats").count() == 1 + n_batches
    assert sum(listed_load_counts) < 3 * n_batches


def test_streaming_load_picks_up_dimension_replaced_by_another_job(spark, lake):
    with standing_load(lake, every="100 milliseconds") as streams:

        def ingest_and_get_symbols(symbol: str) -> list[tuple]:
            drop(lake, SUMMARY, f"{symbol}.csv", f"header\n0,{symbol},,,,,,,,\n")
            for stream in streams * 2:
                stream.processAllAvailable()
            return sorted_rows(spark.table("ticker_summary"), "symbol")

        assert ingest_and_get_symbols("EARLY") == [("EARLY",), ("OLD",)]
        update(Lake(spark, lake.root), VENDOR)
        assert ingest_and_get_symbols("LATE") == [
            ("DOWN",),
            ("FLAKY",),
            ("GOOD",),
            ("LATE",),
        ]


def test_update_fetches_only_selected_tickers_even_when_resumed(spark, lake):
    run = new_run("1/1/2019", "1/1/2019")
    lake.begin(
        run, spark.sql("SELECT explode(array('GOOD', 'GOOD', 'DOWN')) AS ticker")
    )
    assert resume(lake, VENDOR) == [run]
    update(lake, VENDOR, "1/1/2019", "1/1/2019", tickers="UNLISTED")
    for response_table in ("valuation_responses", "price_responses"):
        assert set(sorted_rows(lake.read(response_table), "ticker")) == {
            ("DOWN",),
            ("GOOD",),
            ("UNLISTED",),
        }
    assert sorted_rows(lake.read("stock_prices"), "ticker") == [
        ("GOOD",),
        ("OLD",),
        ("UNLISTED",),
    ]
    assert sorted_rows(lake.read("ticker_summary"), "symbol") == [
        ("DOWN",),
        ("FLAKY",),
        ("GOOD",),
    ]
    assert sorted_rows(lake.uncollected(run), "feed", "ticker") == [
        ("prices", "DOWN"),
        ("stats", "DOWN"),
    ]


def test_growth_is_computed_per_interval_and_date_range_prunes_partitions(
    spark, lake, capsys
):
    update(lake, VENDOR, "1/1/2019", "2/28/2019", "1mo", tickers=["GOOD"])
    update(lake, VENDOR, "1/31/2019", "2/1/2019", "1d", tickers=["GOOD"])
    assert sorted_rows(
        spark.table("interval_prices_view"),
        "price_interval",
        "process_date",
        "adjclose_growth",
    ) == [
        ("1d", date(2019, 1, 31), None),
        ("1d", date(2019, 2, 1), 3 / 32),
        ("1mo", date(2019, 1, 1), None),
        ("1mo", date(2019, 2, 1), 3 / 2),
    ]
    february_df = jobs.bars_in_range(spark, lake, "2/1/2019", "2/28/2019")
    february_df.explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ >= 201902", capsys.readouterr().out
    )
    assert february_df.count() == 1


def test_views_reflect_raw_table_changes(spark, tables):
    source = tables(stock_prices=[make_bar("A", "2021-01-04", 2)], ticker_summary=[])
    jobs.stock_prices_view(spark, source)
    add_file(
        source,
        "stock_prices",
        [
            make_bar("A", "2021-01-04", 2, create_date="again"),
            make_bar("A", "2021-01-05", 3),
        ],
    )
    spark.sql("REFRESH TABLE stock_prices")
    assert sorted_rows(spark.table("stock_prices_view"), "adjclose_growth") == [
        (None,),
        (1.5,),
    ]


def test_jobs_read_lake_tables_and_run_history(spark, lake, tmp_path):
    vendor = replace(VENDOR, statements_in_updates=True)
    for month in (1, 2):
        run = update(lake, vendor, f"{month}/1/2019", f"{month}/1/2019")
        growth_df = jobs.stream_price_growth(spark, lake, out_dir=f"{tmp_path}/growth")
    assert sorted_rows(growth_df, "ticker", "adjclose_growth")[2:] == [
        ("GOOD", None),
        ("GOOD", 1.5),
        ("OLD", None),
    ]

    assert collect_sorted_runs(lake.read("update_runs"))[-1] == run
    assert (
        sorted_rows(jobs.uncollected_tickers(spark, lake), "ticker") == [("DOWN",)] * 4
    )
    assert (
        sorted_rows(jobs.fetch_outcome_report(spark, lake), "n_tickers", "n_failed")
        == [(3, 1)] * 10
    )
    assert sorted_rows(jobs.universe_history(spark, lake), "n_runs") == [(2,)] * 3
    pairs = sorted_rows(
        jobs.stream_paired_feeds(spark, lake), "valuation_id", "price_id"
    )
    assert (
        len({response_id for pair in pairs for response_id in pair})
        == 2 * len(pairs)
        == 8
    )


def test_list_page_without_table_fails_run_and_preserves_dimension(lake):
    with pytest.raises(Exception, match="it has no table"):
        update(lake, replace(VENDOR, fetch_page=str.upper))
    assert sorted_rows(lake.read("ticker_summary"), "symbol") == [("OLD",)]


def test_catalog_views_reflect_lake_changes_across_sessions(spark, lake):
    lake = Lake(spark, lake.root, database="market")
    reader_session = spark.newSession()
    update(lake, VENDOR, "1/2/2019", "1/3/2019")
    assert sorted_rows(reader_session.table("market.unique_date_view")) == [
        ("2018-01-02",)
    ]

    Path(lake.generation().landing(PRICES), "late.csv").write_text(
        "header\n2018-01-03,3,3,3,3,3,3,OLD,now\n"
    )
    load_landed_files(lake)
    assert sorted_rows(
        reader_session.table("market.stock_prices_view"), "adjclose_growth"
    ) == [(None,), (3,)]

    update(lake, VENDOR, "1/1/2020", "1/1/2020", start_over=True)
    assert sorted_rows(reader_session.table("market.unique_date_view")) == [
        ("2020-01-01",)
    ]
    assert sorted_rows(reader_session.table("market.stats_view")) == sorted_rows(
        spark.table("stats_view")
    )


def test_cli_commands(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    lake_args = ["--lake", f"{tmp_path}/lake"]
    vendor_args = ["--vendor", "tests.made_up_vendor:VENDOR"]
    cli.main(
        [
            "update",
            *lake_args,
            *vendor_args,
            "--start-date",
            "1/1/2019",
            "--end-date",
            "3/31/2019",
        ]
    )
    for command in (["resume", *vendor_args], ["load"], ["superseded"]):
        cli.main([*command, *lake_args])
    cli.main(
        [
            "run",
            "monthly_bars_in_range",
            *lake_args,
            "--set",
            "start_date=2/1/2019",
            "--result",
            f"{tmp_path}/bars",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/bars").count() == 4

    cli.main(["sql", *lake_args, "SELECT max(security) FROM stats_view"])
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "GOOD, Inc." in stdout
    assert all(name in stdout for name in jobs.__all__)


def test_cli_rejects_missing_lake_and_invalid_date(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="no lake"):
        cli.main(["sql", "--lake", f"{tmp_path}/mistyped", "SELECT * FROM stats_view"])
    with pytest.raises(SystemExit):
        cli.main(
            [
                "update",
                "--lake",
                str(tmp_path),
                "--vendor",
                "a:b",
                "--start-date",
                "2019-01-01",
            ]
        )
    assert "month/day/year" in capsys.readouterr().err
