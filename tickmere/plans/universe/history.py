"""Type 2 slowly changing dimension (SCD) that preserves the history lost when the dimension is overwritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    lit,
    max_by,
    min_by,
    row_number,
    xxhash64,
)

from tickmere.operators.picks import least_per_key_nulls_last
from tickmere.runs import Run, collect_sorted_runs
from tickmere.sources.pages import parse_constituents
from tickmere.sources.storage import job_folder
from tickmere.sources.stored import StoredTable
from tickmere.sources.tables import Source, read_table, small_table

HISTORY_SCHEMA = (
    "symbol string, first_run_id bigint, security string, gics_sector string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, n_runs int"
)
_TRACKED_COLUMNS = ("security", "gics_sector")


def universe_history(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Return one row per symbol version: consecutive runs that list it with the same name and sector.

    The ``history`` table records its applied runs with a fingerprint of their pages. Each call merges only
    new runs, so it is idempotent. An out-of-order run, or a late-arriving page for an applied run,
    triggers a full rebuild.
    """
    table = StoredTable(
        spark,
        f"{job_folder(spark, 'universe-history', out_dir)}/history",
        HISTORY_SCHEMA,
    )
    pages = read_table(spark, source, "constituent_pages")
    fingerprints_df = pages.groupBy("run_id").agg(bit_xor(xxhash64("page_id")))
    # Safe to collect: one fingerprint per update run, regardless of universe size.
    fingerprints = dict(fingerprints_df.collect())
    runs = [
        run
        for run in collect_sorted_runs(read_table(spark, source, "update_runs"))
        if run.run_id in fingerprints
    ]

    applied, expected = table.note() or [], [
        [run.run_id, fingerprints[run.run_id]] for run in runs
    ]
    new_runs = [run for run, entry in zip(runs, expected) if entry not in applied]
    if not new_runs:
        return table.read()
    history = table.read()
    if new_runs != runs[-len(new_runs) :] or any(
        run.run_id in dict(applied) for run in new_runs
    ):
        applied, new_runs, history = [], runs, table.read(parts=())
    table.replace(
        table.next_step(),
        merge_runs(history, pages, new_runs),
        note=applied + expected[-len(new_runs) :],
    )
    return table.read()


def merge_runs(history: DataFrame, pages: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Merge ``runs`` into the history. They must be in order and follow the last applied run.

    The current version is extended while the runs list its symbol unchanged. A change or removal closes it,
    and a change or reappearance opens a new version.
    """
    end_times = [run.started_at for run in runs[1:]] + [None]
    run_intervals = small_table(
        history.sparkSession,
        [
            (run.run_id, position, run.started_at, end)
            for position, (run, end) in enumerate(zip(runs, end_times), 1)
        ],
        "run_id bigint, place int, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    run_pages = pages.filter(col("run_id").isin([run.run_id for run in runs])).select(
        "run_id", "html"
    )
    constituents = least_per_key_nulls_last(
        parse_constituents(run_pages).filter("symbol IS NOT NULL"),
        ["symbol", "run_id"],
        _TRACKED_COLUMNS,
    )
    # Safe to broadcast: one row per update run, regardless of universe size.
    with_intervals = constituents.join(broadcast(run_intervals), "run_id")
    updates = with_intervals.withColumnRenamed("run_id", "first_run_id").withColumn(
        "n_runs", lit(1)
    )

    # Give open versions position 0, just before the first new run, so that run can extend them.
    first_run_start = lit(runs[0].started_at.isoformat()).cast("timestamp_ntz")
    open_versions = history.filter("valid_to IS NULL").withColumns(
        {"place": lit(0), "valid_to": first_run_start}
    )

    # Gaps and islands: run position minus row number is constant across consecutive unchanged runs.
    window = Window.partitionBy("symbol", *_TRACKED_COLUMNS).orderBy("place")
    numbered = updates.unionByName(open_versions).withColumn(
        "stretch", col("place") - row_number().over(window)
    )
    versions = numbered.groupBy("symbol", *_TRACKED_COLUMNS, "stretch").agg(
        min_by("first_run_id", "place").alias("first_run_id"),
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "place").alias("valid_to"),
        F.sum("n_runs").cast("int").alias("n_runs"),
    )
    return history.filter("valid_to IS NOT NULL").unionByName(versions.drop("stretch"))
