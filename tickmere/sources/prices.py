"""Readers for the current bars and closing prices used by the price analyses.

Deriving them from raw prices takes two shuffles and dominates the cost of an analysis. Use
:func:`store_bars` to compute them once and reuse them across analyses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession

from tickmere.operators.bars import BAR_KEY, current_bars, get_daily_closes
from tickmere.shuffles import count_splits, estimate_shuffle_partitions
from tickmere.sources.storage import FileSystemClient, job_folder
from tickmere.sources.tables import Source, read_table, stream_table


@runtime_checkable
class MonthPartitionedSource(Protocol):
    """A source, such as a lake, that supports partition pruning of prices by month."""

    def prices_around(self, start_date: date, end_date: date) -> DataFrame:
        """Return raw prices covering the date range. The result may include rows outside it."""


@dataclass(frozen=True)
class WithBars:
    """A source with precomputed current ``bars``, so jobs need not derive them from raw prices."""

    source: Source
    bars: DataFrame

    def read(self, name: str) -> DataFrame:
        return read_table(self.bars.sparkSession, self.source, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(self.bars.sparkSession, self.source, name, files_per_batch)


def read_bars(
    spark: SparkSession,
    source: Source,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Return one typed bar per ticker and day.

    ``filter_fn`` filters on ``ticker`` and ``process_date`` before any shuffle. ``process_date`` may be a date
    or a string, so compare it with yyyy-MM-dd strings. ``date_range`` enables partition pruning and must
    cover every date that ``filter_fn`` keeps.
    """
    if isinstance(source, WithBars):
        return filter_fn(source.bars)
    if date_range and isinstance(source, MonthPartitionedSource):
        prices = source.prices_around(*date_range)
    else:
        prices = read_table(spark, source, "stock_prices")
    return current_bars(
        filter_fn(prices), estimate_shuffle_partitions(spark, count_splits(prices))
    )


def estimate_history_partitions(spark: SparkSession, source: Source) -> int | None:
    """Estimate the shuffle partition count for the full price history.

    Returns None if the session setting or the stored bars' partitioning is sufficient.
    """
    if isinstance(source, WithBars):
        return None
    return estimate_shuffle_partitions(
        spark, count_splits(read_table(spark, source, "stock_prices"))
    )


def read_closes(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``adjclose`` per ticker and day, keeping only positive values."""
    if isinstance(source, WithBars):
        return source.bars.select(*BAR_KEY, "adjclose").filter("adjclose > 0")
    return get_daily_closes(read_table(spark, source, "stock_prices"))


def store_bars(
    spark: SparkSession, source: Source, table_name: str, *, out_dir: str | None = None
) -> WithBars:
    """Save the current bars as a new catalog table bucketed by ticker, and return a source backed by it.

    Per-ticker windows and aggregations then need no shuffle. The table is a snapshot and does not reflect
    later changes to the raw prices.
    """
    path = f"{job_folder(spark, 'stored-bars', out_dir)}/bars"
    if FileSystemClient(spark, path).exists(path):
        # Creating the table would delete the folder's existing contents.
        raise FileExistsError(path)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bars = read_bars(spark, source).repartition(n_buckets, "ticker")
    writer = bars.write.bucketBy(n_buckets, "ticker").sortBy(*BAR_KEY)
    writer.saveAsTable(table_name, format="parquet", path=path)
    return WithBars(source, spark.table(table_name))
