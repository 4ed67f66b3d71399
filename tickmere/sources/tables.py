"""Read input tables by name, using their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from os import PathLike
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickmere.schemas import PRICES, TABLE_SCHEMAS
from tickmere.session import read_with_settings

# Each task sorts or hashes all the raw prices it scans, which expands them to about 15 times their size on disk.
PRICE_SPLIT_BYTES = 16 * 2**20
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


class TableStore(Protocol):
    """A backend that stores input tables in its own layout, such as a data lake."""

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of appended rows."""


# A job's input: a directory containing NAME.parquet (a file or a directory) for each required table,
# a mapping of table names to DataFrames, or a table store.
Source = str | PathLike | Mapping[str, DataFrame] | TableStore


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table lazily. No data is scanned until an action runs."""
    if isinstance(source, (str, PathLike)):
        schema = TABLE_SCHEMAS[name]
        path = table_path(source, name)
        return scan_table(
            spark, name, lambda session: session.read.schema(schema).parquet(path)
        )
    return source[name] if isinstance(source, Mapping) else source.read(name)


def scan_table(
    spark: SparkSession, name: str, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Scan the table ``name`` with ``read_fn``, capping input splits of raw prices at ``PRICE_SPLIT_BYTES``.

    A longer history then produces more tasks rather than larger ones. A Parquet row group is never split, however.
    """
    if name != PRICES.table:
        return read_fn(spark)
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_bytes, open_cost = (
        as_bytes(spark.conf.get(setting)) for setting in _SPLIT_SETTINGS
    )
    if split_bytes <= PRICE_SPLIT_BYTES:
        return read_fn(spark)
    # Scale the file open cost with the split size so that each task still packs the same number of small files.
    sizes = (PRICE_SPLIT_BYTES, open_cost * PRICE_SPLIT_BYTES // split_bytes)
    return read_with_settings(spark, dict(zip(_SPLIT_SETTINGS, sizes)), read_fn)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` if it has fewer partitions than the default parallelism; otherwise return it unchanged.

    Meant for rows that explode into many, such as pages. They compress so well that file size understates the work.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < n_cores else df


def stream_table(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each file once, in place.

    If ``source`` is a mapping, it must hold a streaming DataFrame for ``name``, which can use any streaming source.
    """
    if isinstance(source, (str, PathLike)):
        # A glob pattern can match a single file, whereas a plain path must be a directory.
        schema = TABLE_SCHEMAS[name]
        path = table_path(source, f"{{{name}}}")
        return scan_table(
            spark,
            name,
            lambda session: file_stream_reader(
                session, schema, files_per_batch
            ).parquet(path),
        )
    return (
        source[name]
        if isinstance(source, Mapping)
        else source.stream(name, files_per_batch)
    )


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of parameters whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
