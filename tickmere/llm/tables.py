"""Read corpus tables and persist intermediate results so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from tickmere.sources.storage import FileSystemClient, job_folder, materialise
from tickmere.sources.tables import table_path

# Session config key for the maximum size of a broadcast table in bytes, and its default.
BROADCAST_LIMIT_KEY = "spark.tickmere.llm.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20

_TASK_BYTES, _UNSPLIT_BYTES = 2**20, 64 * 2**20

# Use small row groups and check their size from the first row, so tables with very wide rows stay readable.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder on any file system that Spark supports.

    Text processing is CPU-intensive, so a single file too small for Spark to split is repartitioned across cores.
    """
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    n_bytes = FileSystemClient(spark, path).file_bytes(path) or 0
    n_partitions = min(n_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < _UNSPLIT_BYTES
        else df
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a large intermediate DataFrame to shared storage as Parquet and read it back.

    Unlike a checkpoint, this supports column pruning. Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    with _temporarily_enable(spark, _SHUFFLE_CLEANUP_KEY):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a broadcast hint if it fits within the size limit.

    ``df`` must have a flat schema. Larger tables use a sort-merge join. Because the table is then read from
    storage rather than directly from an aggregation, adaptive query execution can split skewed keys on the
    other side.
    """
    checkpointed = materialise(df)
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in variable_width_cols),
        lit(16 * len(df.columns)),
    )
    n_bytes = checkpointed.select(F.sum(row_bytes)).first()[0] or 0
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return broadcast(checkpointed) if n_bytes <= limit else checkpointed.hint("merge")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, using a null-safe anti join."""
    excluded_ids = checkpoint_and_maybe_broadcast(
        excluded.select(col("doc_id").alias("unwanted_id"))
    )
    return docs.join(
        excluded_ids,
        docs["doc_id"].eqNullSafe(excluded_ids["unwanted_id"]),
        "left_anti",
    )


@contextmanager
def _temporarily_enable(spark: SparkSession, config_key: str) -> Iterator[None]:
    previous_value = spark.conf.get(config_key, "false")
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
