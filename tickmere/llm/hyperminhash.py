"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle hashes to one bucket, which stores its minimum hash in a 16-bit register: the leading zero count
and the bits after the first set bit. One more bit flags registers that densification copied into empty buckets,
which lets LSH banding work on short texts too (Shrivastava, "Optimal Densification", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from tickmere.llm.batches import sizes_to_offsets, segment_ids, pack, run_offsets
from tickmere.llm.words import Words, extend_hashes, factorize_rows, split_words

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"
N_BUCKETS = 256

_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_BORROWED = 1 << 15
# For a pair exactly at the threshold: the maximum false negative rate of banding, and the number of standard
# deviations by which the Jaccard estimate must fall short before the pair is rejected.
_MISS_CHANCE, _DEVIATIONS = 1e-4, 4.5


@dataclass(frozen=True)
class HyperMinHash:
    """Sketching, LSH banding and estimation for finding texts with shingle Jaccard similarity >= ``threshold``."""

    shingle_words: int
    threshold: float

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie between 0.1 and 1"
            )

    @property
    def band_rows(self) -> int:
        """Maximum registers per band that keeps the false negative rate at the threshold within ``_MISS_CHANCE``."""
        sizes = range(1, N_BUCKETS + 1)
        return max(
            rows
            for rows in sizes
            if (1 - self.threshold**rows) ** (N_BUCKETS // rows) <= _MISS_CHANCE
        )

    def band_keys(self, registers: str) -> Column:
        """Return one hash per LSH band of a sketch's compressed registers."""
        width = 2 * self.band_rows
        n_bands = N_BUCKETS // self.band_rows
        return array(
            *[
                xxhash64(lit(i), substring(registers, i * width + 1, width))
                for i in range(n_bands)
            ]
        )

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the shingle set size, set digest and registers for each (``doc_id``, ``text``) row."""
        words = split_words(pc.ascii_lower(batch["text"]))
        shingle_codes, counts = self._shingles(words)
        word_hashes = np.append(words.vocabulary_hashes(), np.uint64(1))
        hashes = np.zeros(counts.sum(), np.uint64)
        for codes in shingle_codes:
            hashes = extend_hashes(hashes, word_hashes[codes])
        shingle_sets = _distinct_per_segment(hashes, counts)
        registers = _compute_registers(hashes, counts)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.array(
                    [len(shingle_set) for shingle_set in shingle_sets], np.int64
                ),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "registers": pack(
                    registers.reshape(-1), np.arange(len(shingle_sets) + 1) * N_BUCKETS
                ),
            }
        )

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as small integer IDs, equal if and only if the shingles are equal."""
        shingle_codes, counts = self._shingles(split_words(pc.ascii_lower(texts)))
        return _distinct_per_segment(
            factorize_rows(np.column_stack(shingle_codes)), counts
        )

    def first_shared_band(
        self, query: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first band each candidate sketch shares with ``query``, or -1 if there is none."""
        n_banded = N_BUCKETS - N_BUCKETS % self.band_rows
        is_shared = (
            (query == candidates)[:, :n_banded]
            .reshape(len(candidates), -1, self.band_rows)
            .all(axis=2)
        )
        return np.where(is_shared.any(axis=1), is_shared.argmax(axis=1), -1)

    def may_reach(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates that may meet the threshold, based on Jaccard estimates and set sizes."""
        estimates, n_filled = estimate_jaccard(query, query_size, candidates, sizes)
        margin = (
            _DEVIATIONS * np.sqrt(self.threshold * (1 - self.threshold) / n_filled)
            + 1 / n_filled
        )
        size_ratio = np.minimum(query_size, sizes) / np.maximum(query_size, sizes)
        return (estimates >= self.threshold - margin) & (size_ratio >= self.threshold)

    def _shingles(self, words: Words) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one array of word codes per position within a shingle, and the shingle count of each text."""
        padding = self.shingle_words - 1
        padded = np.full(
            len(words.codes) + padding * len(words.counts),
            len(words.vocabulary),
            np.int32,
        )
        padded[np.arange(len(words.codes)) + padding * words.text_of] = words.codes
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        skipped = sizes_to_offsets(words.counts + padding - counts)[:-1]
        starts = np.arange(counts.sum()) + np.repeat(skipped, counts)
        return [padded[starts + i] for i in range(self.shingle_words)], counts


def estimate_jaccard(
    query: np.ndarray, query_size: int, candidates: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates and the number of non-empty buckets each is based on."""
    is_filled = query < _BORROWED
    n_equal = np.count_nonzero((query == candidates) & is_filled, axis=1)
    n_filled = np.count_nonzero(is_filled | (candidates < _BORROWED), axis=1)
    return (n_equal - expected_collisions(query_size, sizes)) / n_filled, n_filled


def expected_collisions(query_size: int, sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes."""
    rate = (query_size + sizes)[:, None] / N_BUCKETS
    lower = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    # With n leading zeros, the minimum hash is in one of 2 ** bits equal intervals between lower[n] and 2 * lower[n].
    collision_terms = (
        lower / 2**_MANTISSA_BITS * (np.exp(-rate * lower) - np.exp(-2 * rate * lower))
    )
    return query_size * sizes / (query_size + sizes) * collision_terms.sum(axis=1)


def _distinct_per_segment(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    sorted_segments = (
        np.sort(values[start:stop])
        for start, stop in pairwise(sizes_to_offsets(counts))
    )
    return [segment[run_offsets(segment)[:-1]] for segment in sorted_segments]


def _compute_registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    min_hashes = np.ones(len(counts) * N_BUCKETS)
    buckets = segment_ids(counts) * N_BUCKETS + (hashes % np.uint64(N_BUCKETS)).astype(
        np.int32
    )
    np.minimum.at(min_hashes, buckets, ((hashes >> np.uint64(12)) + 0.5) / 2**52)
    fraction, exponent = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.uint16)
    registers = (
        np.clip(-exponent, 0, _MAX_ZEROS).astype(np.uint16) << _MANTISSA_BITS | mantissa
    )

    # Densify: each empty bucket probes the others in its own random order, which is the same for all texts.
    is_filled = min_hashes < 1
    empty = np.flatnonzero(~is_filled & np.repeat(counts > 0, N_BUCKETS))
    probe_hashes = extend_hashes(
        np.ones(N_BUCKETS**2, np.uint64), np.arange(N_BUCKETS**2, dtype=np.uint64)
    )
    for probes in probe_hashes.reshape(N_BUCKETS, N_BUCKETS).argsort(axis=0):
        if not len(empty):
            break
        sources = empty - empty % N_BUCKETS + probes[empty % N_BUCKETS]
        is_hit = is_filled[sources]
        registers[empty[is_hit]] = registers[sources[is_hit]] | _BORROWED
        empty = empty[~is_hit]
    return registers.reshape(-1, N_BUCKETS)
