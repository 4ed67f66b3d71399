"""Scale the shuffle partition count with input size to bound the data sorted by each task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SPLITS_PER_PARTITION = 2

# AQE coalesces small partitions afterwards. Unlike spark.sql.shuffle.partitions, streaming checkpoints do not pin this.
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def count_splits(*dfs: DataFrame) -> int:
    """Return the total number of input splits in ``dfs``. For a plain scan, this reads no rows."""
    return sum(df.rdd.getNumPartitions() for df in dfs)


def estimate_shuffle_partitions(spark: SparkSession, n_splits: int) -> int | None:
    """Return the shuffle partition count needed for ``n_splits``, or None if the session setting is sufficient."""
    required = math.ceil(n_splits / SPLITS_PER_PARTITION)
    configured = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return required if required > int(configured) else None


@contextmanager
def sized_shuffles(spark: SparkSession, n_splits: int) -> Iterator[None]:
    """Increase the shuffle partition count if ``n_splits`` requires it, restoring the previous setting on exit."""
    required = estimate_shuffle_partitions(spark, n_splits)
    previous = spark.conf.get(_INITIAL_PARTITIONS, None)
    if required is None:
        yield
        return
    spark.conf.set(_INITIAL_PARTITIONS, required)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_INITIAL_PARTITIONS)
        else:
            spark.conf.set(_INITIAL_PARTITIONS, previous)
