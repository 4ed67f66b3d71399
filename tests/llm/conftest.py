"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tickmere.llm.tables import BROADCAST_LIMIT_KEY


@pytest.fixture
def without_broadcasts(spark, setting):
    """Disable size-based broadcasts so that joins use the same strategy as on a large corpus."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set(BROADCAST_LIMIT_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_KEY)


@pytest.fixture
def without_python_workers(spark, monkeypatch):
    """Make any Python function that is sent to the executors fail."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")


@pytest.fixture
def small_tasks(setting, without_broadcasts):
    """Spread a few thousand rows over many tasks to expose unhandled data skew."""
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
