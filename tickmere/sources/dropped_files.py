"""Line-based ingestion of CSV files that external producers drop into a feed's folder.

Records never span lines, so an unclosed quote affects only one line and large files can be split across tasks.
Fields are parsed with the same rules as in :mod:`tickmere.sources.deliveries`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from tickmere.schemas import Feed
from tickmere.session import read_with_settings
from tickmere.sources.deliveries import field_values, with_validated_fields
from tickmere.sources.feed_files import MISFIT
from tickmere.sources.tables import file_stream_reader

_BOM_BYTES = 3

# Fraction of cores used per file listing, so polling idle folders does not starve other streams' batches.
_LISTING_FRACTION = 0.25
_MAX_BACKLOG_FILES = 2**31 - 1

# With Spark's default 4 MiB open cost, every 32 small files would produce a task and a file in the raw table.
_OPEN_COST_BYTES = 128 * 2**10


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the files under ``folder`` with their ``file_path``, processing each file once.

    A backlog is listed once, with limited parallelism. By default, Spark would relist the whole folder after
    every 10,000 files and launch a task for every subfolder and every file in a batch.
    """

    def read_lines(session: SparkSession) -> DataFrame:
        reader = file_stream_reader(session, "value string", files_per_batch).option(
            "maxCachedFiles", _MAX_BACKLOG_FILES
        )
        lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
        return lines.select(
            "value",
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start",
        )

    n_listing_tasks = math.ceil(
        spark.sparkContext.defaultParallelism * _LISTING_FRACTION
    )
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_listing_tasks,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    return read_with_settings(spark, settings, read_lines)


def parse_feed_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a micro-batch from :func:`stream_lines` into feed rows, skipping file headers and empty lines.

    The raw text of a malformed line is preserved in ``misfit_line``.
    """
    indexed_lines = lines.withColumn(
        "place", struct("file_block_start", monotonically_increasing_id().alias("row"))
    )
    # Assuming one line feed per line overcounts by one byte when the file has no trailing newline.
    excess_bytes = F.sum(octet_length("value") + 1) - F.max("file_size")
    file_bounds = indexed_lines.groupBy("file_path").agg(
        F.min("place").alias("header"),
        when(excess_bytes.isin(1, 1 - _BOM_BYTES), F.max("place")).alias("unended"),
    )
    # Safe to broadcast: one row per file in the batch, and the stream already holds that file list in memory.
    data_lines = indexed_lines.join(broadcast(file_bounds), "file_path").filter(
        "place > header"
    )
    ends_in_crlf = "endswith(value, '\\r') AND NOT place <=> unended"
    stripped_lines = data_lines.selectExpr(
        "file_path",
        f"IF({ends_in_crlf}, left(value, length(value) - 1), value) AS line_text",
    )
    validated_lines = with_validated_fields(
        stripped_lines.filter("line_text != ''"), feed
    )
    return validated_lines.select(
        *field_values(feed),
        expr(f"IF(reason IS NULL, NULL, line_text) AS {MISFIT}"),
        "file_path",
    )
