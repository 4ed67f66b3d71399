"""Ingest each delivered CSV file exactly once into the string-typed raw tables as delivery notifications arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmere.schemas import PRICES, STATS, Feed
from tickmere.session import run_concurrently
from tickmere.sources.deliveries import (
    LINE_SCHEMA,
    REJECTED_SCHEMA,
    select_valid_rows,
    parse_file_lines,
    deduplicate_deliveries,
    filter_feed_deliveries,
    rejected_lines,
)
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source
from tickmere.streaming.job import StreamJob

_ARRIVAL_ORDER = "struct(arrived_at, delivery_id)"


def ingest_stats_files(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load each delivered stats file once and return the raw stats table.

    See :func:`ingest_files` for the load rules, options and output tables.
    """
    return ingest_files(spark, source, STATS, **options)


def ingest_price_files(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Load each delivered price file once and return the raw price table.

    See :func:`ingest_files` for the load rules, options and output tables.
    """
    return ingest_files(spark, source, PRICES, **options)


def ingest_files(
    spark: SparkSession, source: Source, feed: Feed, **options
) -> DataFrame:
    """Append a feed's files to its raw table, mapping columns by position and recording the source file and line.

    Each path is loaded from its earliest delivery and tracked in ``loaded_files``. Later deliveries are ignored,
    but an earlier delivery reported out of order replaces the loaded one. Lines with the wrong field count go
    to ``rejected_lines``, and the rest of the file still loads.
    """
    job = StreamJob(spark, source, f"ingest-{feed.folder}", **options)
    raw_table = job.table(feed.table, f"{LINE_SCHEMA}, {feed.schema}")
    rejected_table = job.table("rejected_lines", REJECTED_SCHEMA)
    loaded_table = job.table(
        "loaded_files", "file_path string, delivery_id bigint, arrived_at timestamp_ntz"
    )

    def load_batch(deliveries: DataFrame, step: int) -> None:
        existing = loaded_table.read_beside(
            deliveries, ["file_path"], before=step
        ).selectExpr("file_path", f"{_ARRIVAL_ORDER} AS known")
        candidates = deduplicate_deliveries(deliveries).join(
            existing, "file_path", "left"
        )
        files = materialise(
            candidates.filter(f"known IS NULL OR {_ARRIVAL_ORDER} < known")
        )
        superseded_paths = files.filter("known IS NOT NULL").select("file_path")
        deletes = (
            superseded_paths
            if loaded_table.parts(before=step) and not superseded_paths.isEmpty()
            else None
        )
        lines = parse_file_lines(files, feed)
        run_concurrently(
            spark,
            lambda: raw_table.append(step, select_valid_rows(lines, feed), deletes),
            lambda: rejected_table.append(step, rejected_lines(lines), deletes),
            lambda: loaded_table.append(step, files, deletes),
        )

    job.run(filter_feed_deliveries(job.read("landed_files"), feed), load_batch)
    return raw_table.read()
