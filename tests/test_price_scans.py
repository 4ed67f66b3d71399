"""Tests that scan parallelism scales with the price history, which bounds the data each task has to sort."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.made_up import SCHEMAS, make_bar, weekdays, write_tables
from tickmere import jobs
from tickmere.session import build_session
from tickmere.sources.tables import read_table
from tickmere.streaming.job import StreamJob

N_BARS, N_SPLITS = 3000, 4


@pytest.fixture(scope="module")
def heavy_prices(tmp_path_factory) -> str:
    """Return a source directory whose synthetic prices are padded with spaces to form a single 60 MB file."""
    source_dir = write_tables(
        tmp_path_factory.mktemp("heavy"), {"ticker_summary": [], "landed_files": []}
    )
    days = weekdays(date(2021, 1, 4), 10)
    padded_create_date = "2021-02-01".ljust(20_000)
    bars = [
        make_bar(f"T{i}", day, 10, create_date=padded_create_date)
        for i in range(N_BARS // 10)
        for day in days
    ]
    table = pa.Table.from_pylist(bars, pa.schema(SCHEMAS["stock_prices"]))
    pq.write_table(
        table,
        f"{source_dir}/stock_prices.parquet",
        row_group_size=50,
        compression="none",
        use_dictionary=False,
    )
    return source_dir


@pytest.fixture(autouse=True)
def one_task_unless_split(spark, setting):
    setting("spark.sql.shuffle.partitions", 1)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (jobs.adjusted_bars, N_BARS),
        (jobs.compact_latest_bars, N_BARS),
        (jobs.infer_corporate_actions, 0),
        (jobs.merge_landed_prices, N_BARS),
        (jobs.rebase_adjusted_closes, N_BARS),
    ],
)
def test_bar_deduplication_reads_bounded_input_splits(spark, heavy_prices, job, n_rows):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        assert job(spark, heavy_prices).count() == n_rows
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job.__name__))
    stages = filter(
        None,
        (
            tracker.getStageInfo(stage_id)
            for job_info in job_infos
            for stage_id in job_info.stageIds
        ),
    )
    assert max(stage.numTasks for stage in stages) == N_SPLITS


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [(jobs.stream_distinct_bars, N_BARS), (jobs.stream_sector_turnover, 2)],
)
def test_streaming_backlog_is_read_in_bounded_input_splits(
    spark, heavy_prices, monkeypatch, job, n_rows
):
    task_counts, original_run = [], StreamJob.run

    def run_counting_tasks(self, stream, apply) -> None:
        def count_and_apply(batch_df, step: int) -> None:
            task_counts.append(batch_df.rdd.getNumPartitions())
            apply(batch_df, step)

        original_run(self, stream, count_and_apply)

    monkeypatch.setattr(StreamJob, "run", run_counting_tasks)
    assert job(spark, heavy_prices).count() == n_rows
    assert task_counts == [N_SPLITS]


def test_reading_prices_preserves_session_state_and_cache(spark, tables):
    source = tables(stock_prices=[make_bar("A", "2021-01-04", 1)])
    original_conf = spark.conf.getAll
    cached_df = read_table(spark, source, "stock_prices").cache()
    try:
        reread_df = read_table(spark, source, "stock_prices")
        assert reread_df.sparkSession is spark and reread_df.storageLevel.useMemory
    finally:
        cached_df.unpersist()
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "tickmere_*")


def test_prices_are_readable_after_session_is_reused_with_different_config(
    spark, tables
):
    build_session(settings=spark.conf.getAll | {"spark.executor.memory": "3g"})
    assert (
        read_table(
            spark, tables(stock_prices=[make_bar("A", "2021-01-04", 1)]), "stock_prices"
        ).count()
        == 1
    )
