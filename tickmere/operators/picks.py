"""Deduplication helpers that select one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest tuple of ``order_by`` columns per key, plus ``extra_aggs``. Nulls sort lowest.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _select_row_per_key(df, keys, F.max(struct(*order_by)), extra_aggs)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like :func:`greatest_per_key`, but select the smallest row."""
    return _select_row_per_key(df, keys, F.min(struct(*order_by)), extra_aggs)


def least_per_key_nulls_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`least_per_key`, but sort nulls last."""
    flagged = df.withColumns({f"_no_{name}": isnull(name) for name in order_by})
    nulls_last_order = [column for name in order_by for column in (f"_no_{name}", name)]
    return least_per_key(flagged, keys, nulls_last_order).select(*keys, *order_by)


def mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return the mode of ``value_col`` per key and its frequency as ``count_col``. Ties go to the smallest value."""
    counts = df.groupBy(*keys, value_col).agg((-count("*")).alias(count_col))
    return least_per_key(counts, keys, [count_col, value_col]).select(
        *keys, value_col, (-col(count_col)).alias(count_col)
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(row_agg.alias("_winner"), *extra_aggs)
    return grouped.select(*keys, "_winner.*", *grouped.columns[len(keys) + 1 :])
