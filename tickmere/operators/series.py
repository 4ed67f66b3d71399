"""Task-local matrix operations on return series: per-tile correlations and dense ticker blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tickers per dense matrix. With forty years of daily data, one matrix takes 80 MB.
BLOCK_SIZE = 1024


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``BLOCK_SIZE`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_SIZE):
            yield batch.slice(start, BLOCK_SIZE)


def to_returns_matrix(
    returns: pa.Array | pa.ChunkedArray, days: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per (day, value) list and NaN for missing days, along with its sorted days."""
    entries = pc.list_flatten(returns)
    day, value = (
        pc.struct_field(entries, name).to_numpy() for name in ("day", "value")
    )
    days = np.unique(day) if days is None else days
    matrix = np.full((len(returns), len(days)), np.nan)
    row_indices = np.repeat(
        np.arange(len(returns)), pc.list_value_length(returns).to_numpy()
    )
    matrix[row_indices, np.searchsorted(days, day)] = value
    return matrix, days


@dataclass(frozen=True)
class TileCorrelations:
    """Pairwise Pearson correlations between a tile's ``left`` and ``right`` rows, over their overlapping days.

    ``tile`` is sorted by ticker. The correlation is NaN for self-pairs, pairs with too few overlapping
    days, and pairs where either series is constant over the overlap.
    """

    tile: pa.Table
    left: np.ndarray
    right: np.ndarray
    n_days: np.ndarray
    correlation: np.ndarray

    def sides(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Return (source rows, target rows, n_days, correlation) per direction; each ticker is a source once."""
        forward = (self.left, self.right, self.n_days, self.correlation)
        if self.left is self.right:
            return [forward]
        return [forward, (self.right, self.left, self.n_days.T, self.correlation.T)]


def correlate_tile(tile: pa.Table, min_days: int) -> TileCorrelations:
    """Correlate the tickers in a tile using matrix multiplication, without creating a row per pair."""
    tile = tile.sort_by("ticker")
    block = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(block == low_block)
    right = left if low_block == high_block else np.flatnonzero(block == high_block)

    matrix, _ = to_returns_matrix(tile["returns"])
    valid_mask = (~np.isnan(matrix)).astype(float)
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    x = centred[left]
    y = centred[right]
    mask_x = valid_mask[left]
    mask_y = valid_mask[right]
    n = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        correlation = (x @ y.T - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)

    valid_pairs = (n >= min_days) & (left[:, None] != right[None, :])
    # Near-zero variance over the overlap causes catastrophic cancellation, so recompute those few pairs directly.
    unstable_pairs = valid_pairs & (
        (sq_dev_x <= 1e-4 * sum_sq_x) | (sq_dev_y <= 1e-4 * sum_sq_y)
    )
    for i, j in np.argwhere(unstable_pairs):
        correlation[i, j] = _pearson(matrix[left[i]], matrix[right[j]])
    correlation = np.where(valid_pairs, np.clip(correlation, -1, 1), np.nan)
    return TileCorrelations(tile, left, right, n.astype(np.int64), correlation)


def top_n_per_row(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``n`` entries, ignoring NaN. Ties go to the leftmost."""
    remaining = np.where(np.isnan(matrix), -np.inf, matrix)
    for _ in range(min(n, matrix.shape[1])):
        remaining[np.arange(len(remaining)), remaining.argmax(axis=1)] = -np.inf
    return np.nonzero(remaining < matrix)


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    overlap = ~np.isnan(x + y)
    x, y = x[overlap], y[overlap]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
