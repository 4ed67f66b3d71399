"""Tests for CSV round trips and the tables written by the landing jobs. Edge-case field values are synthetic."""

from __future__ import annotations

import csv
import random
from collections import Counter
from datetime import date, timedelta

from tests.comparing import assert_same_rows, sorted_rows
from tests.made_up import NOON, add_file, make_bar, make_delivery
from tickmere import jobs
from tickmere.schemas import PRICE_COLUMNS, PRICES
from tickmere.sources.feed_files import MISFIT, read_batches, write_batch
from tickmere.sources.stored import StoredTable
from tickmere.sources.tables import read_table, small_table

TEXT_FRAGMENTS = [
    ",",
    '"',
    '""',
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\\",
    "#",
    "a",
    "é",
    "😀",
    "﻿",
    "\x00",
    " ",
    "null",
    "\\N",
]


def file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        tuple(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 4)))
            for _ in PRICE_COLUMNS
        )
        for _ in range(3000)
    ]
    rows += [(None,) * 9, PRICE_COLUMNS, ("x" * 200_000,) * 9]
    write_batch(small_table(spark, rows, PRICES.schema), PRICES, f"{tmp_path}/batch")

    assert Counter(
        sorted_rows(read_batches(spark, PRICES, f"{tmp_path}/batch").drop(MISFIT))
    ) == Counter(rows)

    csv.field_size_limit(10**6)
    stdlib_row_counts = Counter()
    for path in (tmp_path / "batch").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert tuple(header) == PRICE_COLUMNS
        stdlib_row_counts.update(
            tuple(cell or None for cell in record) for record in records
        )
    assert stdlib_row_counts == Counter(
        tuple(cell or None for cell in row) for row in rows
    )


def test_landing_does_not_modify_earlier_batches(spark, tables, tmp_path):
    run = {"run_id": 1, "started_at": NOON, "start_over": False}
    source = tables(
        stock_prices=[make_bar("A", "2021-01-04", 1)],
        ticker_stats=[],
        ticker_summary=[],
        update_runs=[run],
    )
    jobs.land_feed_files(spark, source, out_dir=str(tmp_path))
    mtimes_before = file_mtimes(tmp_path)

    add_file(
        source, "update_runs", [{**run, "run_id": 0, "started_at": NOON + timedelta(1)}]
    )
    jobs.land_feed_files(spark, source, out_dir=str(tmp_path))
    assert mtimes_before.items() < file_mtimes(tmp_path).items()
    assert sorted(path.name for path in (tmp_path / "stat").iterdir()) == [
        f"stats 2021-04-0{day}  12 00 00 .csv" for day in (1, 2)
    ]


def test_dimension_is_fully_overwritten_only_when_source_files_change(
    spark, tables, tmp_path
):
    def make_summary_file(path, *symbols):
        return make_delivery(
            f"tickers_summary/{path}",
            "\n".join(
                [
                    "header",
                    "short",
                    *(f'0,{symbol},"a, ""b""",,,,,,,' for symbol in symbols),
                ]
            ),
        )

    def refresh():
        return sorted_rows(
            jobs.refresh_ticker_summary(spark, source, out_dir=str(tmp_path)),
            "symbol",
            "security",
        )

    def read_report(name, schema):
        return sorted_rows(StoredTable(spark, f"{tmp_path}/{name}", schema).read())

    source = tables(
        ticker_summary=[{"symbol": "OLD"}],
        landed_files=[
            make_summary_file("x/1.csv", "GONE"),
            make_summary_file("x/2.csv", "A", "A"),
        ],
    )
    assert refresh() == [("A", 'a, "b"')] * 2
    assert read_report("repeated_symbols", "symbol string, n_rows bigint") == [("A", 2)]
    assert read_report("rejected_lines", "file_path string, line_text string") == [
        ("tickers_summary/x/2.csv", "short")
    ]

    mtimes_before = file_mtimes(tmp_path)
    assert len(refresh()) == 2
    assert file_mtimes(tmp_path) == mtimes_before

    add_file(source, "landed_files", [make_summary_file("late/2.csv", "B")])
    assert [symbol for symbol, _ in refresh()] == ["A", "A", "B"]


def test_compaction_reconciles_row_counts_and_partitions_by_month(spark, odd, tmp_path):
    bars_df = jobs.compact_latest_bars(spark, odd, out_dir=str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/set_aside")
    assert (
        bars_df.groupBy().sum("n_rows").first()[0] + rejected_df.count()
        == read_table(spark, odd, "stock_prices").count()
    )
    assert sorted_rows(rejected_df.select("reason").distinct()) == [
        ("bad_date",),
        ("no_ticker",),
    ]
    march_df = spark.read.parquet(f"{tmp_path}/bars/month=202003")
    assert (
        march_df.count()
        == bars_df.filter("trunc(process_date, 'month') = '2020-03-01'").count()
        > 0
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tables, tmp_path
):
    existing_bars = [
        make_bar("A", "2021-01-04", 1),
        make_bar("A", "2021-02-01", 2),
        make_bar("A", "2021-02-02", 3),
    ]
    incoming_bars = [
        make_bar("A", "2021-02-01", 20, create_date="2021-03-01"),
        make_bar("A", "2021-02-02", 30),
        make_bar("A", "2021-03-01", 40),
    ]
    csv_text = "\n".join(
        [
            "header",
            *(",".join(row[name] for name in PRICE_COLUMNS) for row in incoming_bars),
        ]
    )
    source = tables(
        stock_prices=existing_bars,
        landed_files=[make_delivery("stock_prices/x/1.csv", csv_text)],
    )

    first_df = jobs.merge_landed_prices(spark, source, out_dir=str(tmp_path))
    assert sorted_rows(first_df, "process_date", "close", "action") == [
        (date(2021, 1, 4), 1, "kept"),
        (date(2021, 2, 1), 20, "updated"),
        (date(2021, 2, 2), 3, "kept"),
        (date(2021, 3, 1), 40, "inserted"),
    ]
    assert sorted(
        path.name for path in (tmp_path / "current_bars/step=1").glob("part=*")
    ) == ["part=202102", "part=202103"]

    second_df = jobs.merge_landed_prices(spark, source, out_dir=str(tmp_path))
    assert_same_rows(
        second_df.drop("action").toArrow(), first_df.drop("action").toArrow()
    )
    assert sorted_rows(second_df.select("action").distinct()) == [("kept",)]


def test_quarantine_contains_invalid_raw_rows(spark, tables, tmp_path):
    rows = [
        make_bar("SOUND", "2021-01-04", 5),
        make_bar("A", "2021-01-04", 5, high=4, volume="N/A"),
    ]
    jobs.bar_violations(spark, tables(stock_prices=rows), out_dir=str(tmp_path))
    (quarantined_row,) = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert quarantined_row.asDict() == {
        **rows[1],
        "violations": ["missing_value", "high_below_low", "outside_range"],
    }
