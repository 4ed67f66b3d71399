"""Process each ticker's daily history within a task, for metrics a window function cannot compute in one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickmere.operators.bars import BAR_KEY, repartition_by_ticker


def map_histories(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of complete ticker histories, sorted by ticker and day.

    The input must have one row per ticker and day, so that a history's size is bounded by its date range.
    Each batch holds many tickers, because per-call overhead would dominate at a few hundred rows per ticker.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            last_ticker_start = pc.index(
                combined["ticker"], combined["ticker"][-1]
            ).as_py()
            if last_ticker_start > 0:
                yield func(combined.slice(0, last_ticker_start))
            pending = [combined.slice(last_ticker_start)]
        yield from map(func, pending)

    return (
        repartition_by_ticker(df, n_partitions)
        .sortWithinPartitions(*BAR_KEY)
        .mapInArrow(process_partition, schema)
    )


def history_start_offsets(histories: pa.RecordBatch) -> np.ndarray:
    """For each row of a batch sorted by ticker, return the index of its ticker's first row."""
    codes = histories["ticker"].dictionary_encode().indices.to_numpy()
    return np.searchsorted(codes, codes)


def compute_range_extrema(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Reduce each range ``values[first : last + 1]`` with ``reducer``, either ``np.maximum`` or ``np.minimum``.

    Uses a sparse table: any range is the union of two precomputed ranges whose length is a power of two.
    """
    level = np.log2(last - first + 1).astype(int)
    table_rows = [values]
    for step in range(level.max()):
        table_rows.append(reducer(table_rows[-1], np.roll(table_rows[-1], -(2**step))))
    sparse_table = np.array(table_rows)
    return reducer(sparse_table[level, first], sparse_table[level, last + 1 - 2**level])
