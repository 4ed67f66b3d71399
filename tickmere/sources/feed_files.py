"""Lossless writing and reading of the CSV batches that the lake produces for each feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickmere.schemas import BATCH_TIME_FORMAT, Feed
from tickmere.sources.storage import FileSystemClient

# Holds the raw text of any line whose field count does not match the feed schema.
MISFIT = "misfit_line"

# Standard quoting with no whitespace trimming. Null is written as an empty field, and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted fields may contain newlines, so files are not splittable. Cap the records per file instead.
_WRITE_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": 1_000_000}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "recursiveFileLookup": True,
    "columnNameOfCorruptRecord": MISFIT,
    # Empty fields are read as null regardless. The default would also turn quoted empty strings into null.
    "nullValue": "\0no cell holds this\0",
    # If this is unset, the parser drops NUL characters from fields that contain a quote.
    "charToEscapeQuoteEscaping": '"',
}


def batch_name(feed: Feed, run_time: datetime) -> str:
    """Return the feed's landing batch name for a run started at ``run_time``."""
    return feed.batch_name.format(time=run_time.strftime(BATCH_TIME_FORMAT))


def write_batch(df: DataFrame, feed: Feed, path: str) -> None:
    """Publish ``df`` as a folder of CSV files in the feed's column order, unless ``path`` exists."""
    string_df = df.selectExpr(
        *[f"CAST({name} AS string) AS {name}" for name in feed.columns]
    )
    FileSystemClient(df.sparkSession, path).publish(
        path, string_df.write.options(**_WRITE_OPTIONS).csv
    )


def read_batches(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read the batches under ``path``, mapping columns by position. Corrupt records go to ``misfit_line``."""
    return (
        spark.read.schema(f"{feed.schema}, {MISFIT} string")
        .options(**_READ_OPTIONS)
        .csv(path, lineSep="\n")
    )
