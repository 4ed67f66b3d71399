"""Helpers for building a SparkSession, reading with config overrides and running actions concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# None of these affect results, so jobs can also run in an externally created session.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A long-running stream would otherwise leak one checkpoint per micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Runs and batches repeat the same plans, whose generated code would be evicted at the default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_ACTIONS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tickmere").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, int],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read a table or stream with ``read_fn``, applying ``settings`` to file listing and split planning.

    Spark takes these settings from the session that opened the files and has no equivalent reader options, so
    the read uses a separate session. The result is bound to ``spark``, whose configuration is unchanged.
    """
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        # A later getOrCreate call can leave static configs in a session, and setting those here fails.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    for key, value in settings.items():
        reader_session.conf.set(key, value)
    view_name = f"tickmere_{uuid.uuid4().hex}"
    qualified_name = f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    read_fn(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(qualified_name)
    finally:
        # Unlike dropGlobalTempView, this preserves the caller's cached data for the same files.
        spark.sql(f"DROP VIEW {qualified_name}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    Their stages share the cluster, so one write can start while another is finishing. Waits for all
    actions to complete before returning or raising.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
