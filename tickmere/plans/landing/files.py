"""Export feeds as CSV and validate incoming CSV deliveries."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, expr, posexplode, sha2, when

from tickmere.operators.picks import least_per_key
from tickmere.runs import new_run
from tickmere.schemas import FEEDS, Feed
from tickmere.session import run_concurrently
from tickmere.sources.deliveries import (
    parse_file_lines,
    deduplicate_deliveries,
    filter_feed_deliveries,
    is_in_folder,
    rejected_lines,
)
from tickmere.sources.feed_files import batch_name, read_batches, write_batch
from tickmere.sources.storage import job_folder, write_table
from tickmere.sources.tables import Source, read_table, small_table


def land_feed_files(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Write the three raw tables as CSV, each to its own folder in a batch named for the latest run time.

    Nulls and empty strings both become empty fields, and batches from earlier runs are left unchanged. Returns
    statistics on the written files, per folder and column, so that consumers can check for data loss.
    """
    root = job_folder(spark, "landing", out_dir)
    (latest_start,) = (
        read_table(spark, source, "update_runs").agg(F.max("started_at")).first()
    )
    run_time = latest_start or new_run().started_at

    def write_feed(feed: Feed) -> DataFrame:
        path = f"{root}/{feed.folder}/{batch_name(feed, run_time)}"
        write_batch(read_table(spark, source, feed.table).replace("", None), feed, path)
        return read_batches(spark, feed, path)

    written_batches = run_concurrently(
        spark, *[partial(write_feed, feed) for feed in FEEDS]
    )
    fields = reduce(DataFrame.unionByName, map(_explode_fields, written_batches, FEEDS))
    column_stats = _compute_column_stats(fields)
    columns = small_table(
        spark,
        [
            (FEEDS.index(feed), feed.folder, batch_name(feed, run_time), name, position)
            for feed in FEEDS
            for position, name in enumerate(feed.columns, 1)
        ],
        "feed_no int, folder string, batch_name string, column_name string, position int",
    )
    report = columns.join(column_stats, ["feed_no", "position"], "left").fillna(0)
    return report.select(
        "folder", "batch_name", "column_name", "position", *column_stats.columns[2:]
    )


def _explode_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Explode records into one row per field, with the feed index and 1-based column position."""
    fields = records.select(posexplode(array(*feed.columns)).alias("place", "field"))
    return fields.selectExpr(
        f"{FEEDS.index(feed)} AS feed_no", "place + 1 AS position", "field"
    )


def _compute_column_stats(fields: DataFrame) -> DataFrame:
    """Compute row, non-null, distinct and character counts per feed and column position."""
    return (
        fields.groupBy("feed_no", "position", "field")
        .count()
        .groupBy("feed_no", "position")
        .agg(
            F.sum("count").alias("n_rows"),
            expr("sum(count) FILTER (WHERE field IS NOT NULL) AS n_filled"),
            count("field").alias("n_distinct"),
            expr("sum(count * length(field)) AS n_chars"),
        )
    )


def rejected_file_lines(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Write delivered lines with the wrong field count or an unclosed quote to ``quarantine`` and return them."""
    deliveries = read_table(spark, source, "landed_files")
    rejected = [
        rejected_lines(
            parse_file_lines(
                deduplicate_deliveries(filter_feed_deliveries(deliveries, feed)), feed
            )
        )
        for feed in FEEDS
    ]
    folder = job_folder(spark, "rejected-lines", out_dir)
    return write_table(reduce(DataFrame.unionByName, rejected), f"{folder}/quarantine")


def file_delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the status of every delivery, with its valid and rejected line counts.

    The ``status`` is ``first`` for the delivery that gets loaded, ``repeated`` for a redelivery with the
    same content and ``stray`` for a file outside the feed folders. It is ``changed`` for a redelivery with
    different content, whose new lines are not loaded until they are delivered under a new name.
    """
    deliveries = read_table(spark, source, "landed_files")
    parsed_lines = [
        parse_file_lines(filter_feed_deliveries(deliveries, feed), feed)
        for feed in FEEDS
    ]
    line_counts = (
        reduce(DataFrame.unionByName, parsed_lines)
        .groupBy("delivery_id")
        .agg(
            expr("count_if(reason IS NULL) AS n_fitting"),
            count("reason").alias("n_rejected"),
        )
    )

    # Compare by digest to avoid shuffling file contents.
    digests = deliveries.select(
        "delivery_id", "file_path", "arrived_at", sha2("file_text", 256).alias("digest")
    )
    first_deliveries = least_per_key(
        digests, ["file_path"], ["arrived_at", "delivery_id", "digest"]
    )
    joined = digests.join(
        first_deliveries.toDF("file_path", "first_arrival", "first_id", "first_digest"),
        "file_path",
    )
    table_name = coalesce(*[when(is_in_folder(feed), feed.table) for feed in FEEDS])
    status = """CASE WHEN table_name IS NULL THEN 'stray'
                     WHEN delivery_id = first_id THEN 'first'
                     WHEN digest = first_digest THEN 'repeated'
                     ELSE 'changed' END AS status"""
    with_table_name = joined.withColumn("table_name", table_name)
    report = with_table_name.selectExpr(
        "delivery_id", "file_path", "arrived_at", "table_name", status
    )
    return report.join(line_counts, "delivery_id", "left").fillna(
        0, ["n_fitting", "n_rejected"]
    )
