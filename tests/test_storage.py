"""Tests that writes are atomic and idempotent, and that scratch data goes to the configured shared directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tests.comparing import assert_matches_sql, sorted_rows
from tickmere import jobs
from tickmere.sources.storage import job_folder, materialise, shared_folder
from tickmere.sources.stored import StoredTable
from tickmere.sources.tables import small_table

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, f"{tmp_path}/table", SCHEMA, part="key div 10")


def test_upsert_writes_only_incoming_rows(spark, table):
    table.upsert(
        0,
        small_table(spark, [(1, "a"), (2, "b"), (11, "c"), (-15, "d")], SCHEMA),
        ["key"],
    )
    table.upsert(1, small_table(spark, [(2, "B"), (21, "e")], SCHEMA), ["key"])
    assert sorted_rows(table.read()) == [
        (-15, "d"),
        (1, "a"),
        (2, "B"),
        (11, "c"),
        (21, "e"),
    ]
    assert sorted_rows(table.read_step(1)) == [(2, "B"), (21, "e")]
    assert sorted_rows(table.read(parts=[0], before=1)) == [(1, "a"), (2, "b")]


def test_superseded_folders_exclude_those_needed_for_restart(spark, table):
    for step, key in enumerate((1, 11, 1, 1)):
        table.replace_parts(step, small_table(spark, [(key, "a")], SCHEMA))
    assert table.superseded_folders() == [f"{table.path}/step=0/part=0"]


def test_compaction_preserves_all_rows_and_limits_directory_count(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for step in range(100):
        table.append(step, spark.sql(f"SELECT {step} AS key, 'a' AS value"))
    reloaded_df = StoredTable(spark, table.path).read()
    assert sorted_rows(reloaded_df, "key") == [(key,) for key in range(100)]
    steps = {
        int(path.split("/")[-3].removeprefix("step="))
        for path in reloaded_df.inputFiles()
    }
    assert steps == {0, 64, 72, 80, 88, 96, 97, 98, 99}


def test_compaction_keeps_only_latest_rows_per_key(spark, table):
    for step, key in enumerate((1, 2, 1, 12, 2, 2, 3, 12, 3, 1)):
        for _ in range(2):
            table.upsert(
                step, small_table(spark, [(key, str(step))] * key, SCHEMA), ["key"]
            )
    reloaded_df = StoredTable(spark, table.path).read()
    assert sorted_rows(reloaded_df) == [
        (1, "9"),
        *[(2, "5")] * 2,
        *[(3, "8")] * 3,
        *[(12, "7")] * 12,
    ]


def test_deleting_rows_rewrites_only_affected_directories(spark, table):
    for step, keys in enumerate([(1, 2, 11), (3, 4)]):
        table.append(step, small_table(spark, [(key, "a") for key in keys], SCHEMA))
    table.append(
        2,
        small_table(spark, [(1, "b")], SCHEMA),
        withdrawn=small_table(spark, [(1,)], "key int"),
    )
    assert sorted_rows(table.read()) == [
        (1, "b"),
        (2, "a"),
        (3, "a"),
        (4, "a"),
        (11, "a"),
    ]
    assert sorted_rows(table.read_step(2), "key") == [(1,), (2,)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.collect_valuation_stats,
        jobs.collect_cash_flows,
        jobs.collect_stock_prices,
        jobs.extract_ticker_universe,
        jobs.latest_statements_union,
        jobs.rejected_file_lines,
        jobs.bar_violations,
        jobs.compact_latest_bars,
    ],
)
def test_rerun_into_same_directory_keeps_previous_version(
    spark, empty, odd, tmp_path, job
):
    job(spark, empty, out_dir=str(tmp_path))
    first_run_outputs = {path.name for path in tmp_path.iterdir()}
    assert_matches_sql(spark, job, odd, out_dir=str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == first_run_outputs | {
        f"{name}.version-1" for name in first_run_outputs
    }


def test_opening_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{tmp_path}/mistyped")


def test_append_is_idempotent_per_step(spark, table):
    for step in (0, 0, 1, 1):
        table.append(step, small_table(spark, [(1, "a")], SCHEMA))
    assert table.read().count() == 2


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.replace(0, small_table(spark, [(1, "a")], SCHEMA), note="first")
    failing_df = spark.range(40).select(
        expr("int(id) AS key"), expr("IF(id = 39, raise_error('lost'), 'x') AS value")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(1, failing_df, note="second")
    assert (sorted_rows(table.read()), table.note()) == ([(1, "a")], "first")
    table.replace(1, small_table(spark, [(30, "b")], SCHEMA), note="second")
    assert (sorted_rows(table.read()), table.note()) == ([(30, "b")], "second")


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert job_folder(spark, "job").startswith(checkpoint_dir)
    assert job_folder(spark, "job") != job_folder(spark, "job")
    assert materialise(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
