"""Helpers for running NumPy code on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2**20

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_MAX_BYTES = 6 * 2**20
_ROW_BYTES = 64


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to wide rows.

    With Spark's default limit, a batch of documents can exceed a small executor's off-heap memory, so this sets
    a lower limit on the session unless one is already configured. The limit does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        conf.set(_ARROW_MAX_BYTES_KEY, str(_ARROW_MAX_BYTES))
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows containing about ``target_bytes`` in the ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches, target_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key``. Callers must keep groups small.

    ``applyInArrow`` would make one call per group, and that overhead dominates when groups have only a few rows.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def slice_text_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``target_bytes`` of ``text``, excluding each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // target_bytes)
        ):
            yield batch[start:stop]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array into a binary column, with rows delimited by ``offsets``."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array and its row offsets."""
    binary_column = column.cast(pa.large_binary())
    byte_offsets = np.frombuffer(
        binary_column.buffers()[1],
        np.int64,
        len(binary_column) + 1,
        8 * binary_column.offset,
    )
    data = np.frombuffer(binary_column.buffers()[2] or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ]
    return (
        data.view(dtype),
        (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize,
    )


def _rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
