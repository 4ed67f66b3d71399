"""Tests that shuffle partition counts scale with the price history, even when the session configures fewer."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date, datetime
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from tests.made_up import make_bar, weekdays, write_tables
from tickmere import jobs
from tickmere.shuffles import sized_shuffles
from tickmere.sources.prices import read_bars
from tickmere.sources.tables import read_table

N_FILES, N_PARTITIONS = 12, 6
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def prices(tmp_path_factory) -> str:
    """Return a directory of synthetic price files with a stock split, revisions, ties, nulls and many duplicates."""
    days = weekdays(date(2021, 1, 25), 10)
    bars = [
        make_bar(
            f"T{i}",
            day,
            price * (2 if day < days[5] else 1),
            create_date=create_time and f"{day} {create_time}",
        )
        for price, create_time in (
            (100, "21:00"),
            (103, None),
            (102, "22:00"),
            (101, "22:00"),
        )
        for i in range(7)
        for day in days
    ]
    edge_case_bars = [
        bars[0] | {"ticker": None},
        bars[0] | {"process_date": "soon"},
        *[bars[0]] * 100,
    ]
    tables = {
        "stock_prices": bars + edge_case_bars,
        "ticker_summary": [],
        "landed_files": [],
    }
    return write_tables(tmp_path_factory.mktemp("prices"), tables, n_files=N_FILES)


@pytest.fixture(autouse=True)
def one_partition_and_a_task_per_file(setting):
    setting("spark.sql.shuffle.partitions", 1)
    setting("spark.sql.files.maxPartitionBytes", "1m")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


def shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan.getvalue()
        )
    ]


@pytest.fixture
def written_sizes(monkeypatch) -> list[int]:
    """Record the ``shuffle_partition_counts`` of every DataFrame written to Parquet."""
    partition_counts = []
    original_parquet = DataFrameWriter.parquet
    lock = Lock()

    def record_and_write(writer, path: str) -> None:
        with lock:
            partition_counts.extend(shuffle_partition_counts(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return partition_counts


def test_compaction_scales_shuffle_partitions_with_input(spark, prices, written_sizes):
    original_conf = spark.conf.getAll
    assert jobs.compact_latest_bars(spark, prices).selectExpr(
        "count(*)", "sum(n_rows)"
    ).first() == (70, 380)
    assert written_sizes == [N_PARTITIONS] * 2
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("own", "inside"), [("3", "6"), ("50", "50")])
def test_configured_partition_count_is_never_lowered_and_is_restored_on_failure(
    spark, own, inside
):
    spark.conf.set(INITIAL_PARTITIONS, own)
    try:
        with pytest.raises(OSError), sized_shuffles(spark, N_FILES):
            assert spark.conf.get(INITIAL_PARTITIONS) == inside
            raise OSError
        assert spark.conf.get(INITIAL_PARTITIONS) == own
    finally:
        spark.conf.unset(INITIAL_PARTITIONS)


def test_merge_scales_shuffle_partitions_with_prices_and_deliveries(
    spark, prices, tables, written_sizes
):
    lines = [f"2021-02-01,1,1,1,1,1,1,{ticker},2021-03-01" for ticker in ("T0", "NEW")]
    delivery = {
        "delivery_id": 1,
        "file_path": "stock_prices/late.csv",
        "arrived_at": datetime(2021, 3, 1),
        "file_text": "\n".join(["header", *lines]),
    }
    source = {
        "stock_prices": read_table(spark, prices, "stock_prices"),
        "landed_files": read_table(
            spark, tables(landed_files=[delivery]), "landed_files"
        ),
    }
    action_counts_df = jobs.merge_landed_prices(spark, source).groupBy("action").count()
    assert dict(action_counts_df.collect()) == {"kept": 69, "updated": 1, "inserted": 1}
    assert set(written_sizes) == {N_PARTITIONS + 1}


def test_rebasing_scales_both_shuffles_with_input(spark, prices):
    assert (
        shuffle_partition_counts(jobs.rebase_adjusted_closes(spark, prices))
        == [N_PARTITIONS] * 2
    )


@pytest.mark.parametrize(
    "job",
    [
        read_bars,
        jobs.adjusted_bars,
        jobs.rebase_adjusted_closes,
        jobs.rolling_price_measures,
        jobs.exponential_averages,
    ],
)
def test_scaling_shuffle_partitions_does_not_change_results(
    spark, prices, setting, job
):
    result_df = job(spark, prices)
    assert shuffle_partition_counts(result_df)[0] == N_PARTITIONS
    rows = sorted(result_df.collect())
    setting("spark.sql.shuffle.partitions", N_FILES)
    assert len(rows) == 70
    assert rows == sorted(job(spark, prices).collect())


def test_scaled_shuffle_never_partitions_raw_rows_by_ticker_alone(
    spark, prices, capsys
):
    read_bars(spark, prices).explain()
    _, aggregate_stage, scan_stage = capsys.readouterr().out.split("Exchange")
    assert "max(" in aggregate_stage and "_split" in scan_stage.splitlines()[0]


def test_corporate_action_inference_scales_shuffle_partitions_with_input(spark, prices):
    actions_df = jobs.infer_corporate_actions(spark, prices)
    assert shuffle_partition_counts(actions_df) == [N_PARTITIONS] * 3
    actual = sorted(
        actions_df.select("ticker", "ex_date", "action", "split_ratio").collect()
    )
    assert actual == [
        (f"T{i}", date(2021, 2, 1), "split", pytest.approx(2)) for i in range(7)
    ]


def test_turnover_scales_shuffle_partitions_with_backlog(spark, prices, written_sizes):
    original_conf = spark.conf.getAll
    assert [
        row.n_bars for row in jobs.stream_sector_turnover(spark, prices).collect()
    ] == [35, 35]
    assert set(written_sizes) == {N_PARTITIONS}
    assert spark.conf.getAll == original_conf


def test_turnover_aggregation_scales_with_stored_files_affected_by_small_batch(
    spark, tables, written_sizes
):
    monthly_bars = [
        make_bar("A", date(2021, month + 1, 15), 1) for month in range(N_FILES)
    ]
    assert (
        jobs.stream_sector_turnover(
            spark, tables(stock_prices=monthly_bars, ticker_summary=[])
        ).count()
        == N_FILES
    )
    assert (written_sizes[0], written_sizes[-1]) == (1, N_PARTITIONS)
