"""Approximate similarity join that finds tickers with near-identical returns without comparing all pairs.

Each series is hashed with random-hyperplane locality-sensitive hashing (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Exact cosine similarity is computed only
for candidate pairs, which match on a full LSH band and on most of their signature bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tickmere.operators.bars import build_return_series
from tickmere.operators.series import BLOCK_SIZE, split_batches
from tickmere.operators.tiles import TILE_KEY, assign_tiles
from tickmere.sources.prices import read_closes
from tickmere.sources.storage import materialise
from tickmere.sources.tables import Source

# Number of 64-bit words in the signature used to filter candidate pairs.
_N_SIGNATURE_WORDS = 8
_SIGNATURE_COLUMNS = [f"word_{i}" for i in range(_N_SIGNATURE_WORDS)]

# Near-duplicates collide in almost every band. A pair that collides in these leading bands is skipped in later ones.
_EARLY_BANDS = 3

_ENTRY_DTYPE = np.dtype([("day", "<i4"), ("value", "<f8")])


@dataclass(frozen=True)
class LshParams:
    """LSH settings: ``n_bands`` keys of ``band_bits`` bits per series, and the maximum signature Hamming distance."""

    band_bits: int
    n_bands: int
    max_differing_bits: int

    @classmethod
    def choose(cls, n_series: int, threshold: float, recall: float) -> LshParams:
        """Scale the band width with ``n_series`` to keep buckets small, and use enough bands to reach ``recall``."""
        mismatch_prob = max(math.acos(threshold) / math.pi, 1e-3)
        band_bits = math.ceil(math.log2(max(n_series, 64))) + 2
        n_bands = math.ceil(
            math.log(1 - recall) / math.log1p(-((1 - mismatch_prob) ** band_bits))
        )
        n_bits = 64 * _N_SIGNATURE_WORDS
        return cls(
            band_bits,
            n_bands,
            math.ceil(
                n_bits * mismatch_prob
                + 4 * math.sqrt(n_bits * mismatch_prob * (1 - mismatch_prob))
            ),
        )


def approx_twin_series(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    min_returns: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find ticker pairs, such as share classes, whose returns have a cosine similarity of at least ``threshold``.

    There are no false positives, and ``similarity`` is exact. A pair at the threshold is found
    with probability ``recall``; more similar pairs are found with higher probability.
    """
    series = build_return_series(read_closes(spark, source), min_returns).filter(
        "length > 0"
    )
    pack_udf = arrow_udf(_pack_unit_vectors, "binary")
    vectors = materialise(
        series.select("ticker", pack_udf("returns", "length").alias("vector"))
    )
    lsh_params = LshParams.choose(vectors.count(), threshold, recall)

    pairs = _find_candidate_pairs(
        _compute_signatures(vectors, lsh_params), lsh_params, block_size
    )
    for side in "ab":
        # Force a sort-merge join: Spark underestimates the size of the vectors and would broadcast them all.
        pairs = pairs.join(
            vectors.toDF(f"ticker_{side}", f"vector_{side}").hint("merge"),
            f"ticker_{side}",
        )
    # Mark the UDF nondeterministic so that the filter does not evaluate it a second time.
    cosine_udf = arrow_udf(_dot_products, "double").asNondeterministic()
    scored_pairs = pairs.select(
        "ticker_a", "ticker_b", cosine_udf("vector_a", "vector_b").alias("similarity")
    )
    return scored_pairs.filter(col("similarity") >= threshold)


def _pack_unit_vectors(returns: pa.Array, length: pa.Array) -> pa.Array:
    """L2-normalise each series and serialise it as one binary value of ``_ENTRY_DTYPE`` records sorted by day."""
    flat_returns = pc.list_flatten(returns)
    n_entries = pc.list_value_length(returns).to_numpy()
    row_idx = np.repeat(np.arange(len(returns)), n_entries)
    entries = np.empty(len(flat_returns), _ENTRY_DTYPE)
    entries["day"] = flat_returns.field("day").to_numpy()
    entries["value"] = (
        flat_returns.field("value").to_numpy() / length.to_numpy()[row_idx]
    )
    sorted_entries = entries[np.lexsort((entries["day"], row_idx))]
    return pa.array(
        [
            vector.tobytes()
            for vector in np.split(sorted_entries, n_entries.cumsum()[:-1])
        ],
        pa.binary(),
    )


def _unpack_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all vectors and the vector index of each entry."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vectors)], vectors),
        pa.scalar(b"", vectors.type),
    )
    n_entries = pc.binary_length(vectors).to_numpy() // _ENTRY_DTYPE.itemsize
    return np.frombuffer(concatenated[0].as_buffer(), _ENTRY_DTYPE), np.repeat(
        np.arange(len(vectors)), n_entries
    )


def _dot_products(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute sparse dot products for a batch of pairs by merging their entries, which are sorted by pair and day."""
    (left_entries, left_pair_idx), (right_entries, right_pair_idx) = _unpack_vectors(
        left
    ), _unpack_vectors(right)
    left_keys = (left_pair_idx << 32) + left_entries["day"]
    right_keys = (right_pair_idx << 32) + right_entries["day"]
    match_idx = np.minimum(np.searchsorted(right_keys, left_keys), len(right_keys) - 1)
    products = (
        left_entries["value"]
        * right_entries["value"][match_idx]
        * (right_keys[match_idx] == left_keys)
    )
    return pa.array(np.minimum(np.bincount(left_pair_idx, products, len(left)), 1.0))


def _compute_signatures(vectors: DataFrame, lsh_params: LshParams) -> DataFrame:
    """Compute each ticker's signature words and its bucket ``keys``, one per band."""
    n_signature_bits = 64 * _N_SIGNATURE_WORDS
    n_planes = n_signature_bits + lsh_params.n_bands * lsh_params.band_bits

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Seed the coefficients by day alone so that all tasks use the same hyperplanes.
        get_coefficients = cache(
            lambda day: np.random.default_rng(day % 2**32).standard_normal(
                n_planes, np.float32
            )
        )
        for block in split_batches(batches):
            entries, row_idx = _unpack_vectors(block["vector"])
            days, col_idx = np.unique(entries["day"], return_inverse=True)
            matrix = np.zeros((block.num_rows, len(days)), np.float32)
            matrix[row_idx, col_idx] = entries["value"]

            bits = (
                matrix @ np.array([get_coefficients(day) for day in days.tolist()]) > 0
            )
            words = np.packbits(bits[:, :n_signature_bits], axis=1).view(np.int64)
            bands = bits[:, n_signature_bits:].reshape(
                len(bits), lsh_params.n_bands, lsh_params.band_bits
            )
            keys = bands @ (1 << np.arange(lsh_params.band_bits))
            yield pa.record_batch(
                {
                    "ticker": block["ticker"],
                    **dict(zip(_SIGNATURE_COLUMNS, words.T)),
                    "keys": list(keys),
                }
            )

    signature_ddl = ", ".join(f"{word} bigint" for word in _SIGNATURE_COLUMNS)
    return materialise(
        vectors.mapInArrow(
            hash_batches, f"ticker string, {signature_ddl}, keys array<bigint>"
        )
    )


def _find_candidate_pairs(
    signatures: DataFrame, lsh_params: LshParams, block_size: int
) -> DataFrame:
    """Find pairs that share a bucket and are within the Hamming distance limit. Skewed buckets are split into tiles."""
    early_bands = range(min(_EARLY_BANDS, lsh_params.n_bands))
    early_keys = [f"keys[{band}] AS key_{band}" for band in early_bands]
    bucket_entries = signatures.selectExpr(
        "ticker", *_SIGNATURE_COLUMNS, *early_keys, "posexplode(keys) AS (band, key)"
    )
    tiled = assign_tiles(bucket_entries, ["band", "key"], block_size)
    low, high = (
        tiled.filter(f"block = {side}_block").alias(side) for side in ("low", "high")
    )

    hamming_distance = " + ".join(
        f"bit_count(low.{word} ^ high.{word})" for word in _SIGNATURE_COLUMNS
    )
    conditions = [
        "(low_block < high_block OR low.ticker < high.ticker)",
        *(
            f"NOT (band > {band} AND low.key_{band} = high.key_{band})"
            for band in early_bands
        ),
        f"{hamming_distance} <= {lsh_params.max_differing_bits}",
    ]
    candidates = low.join(high.hint("merge"), ["band", "key", *TILE_KEY]).filter(
        " AND ".join(conditions)
    )
    ordered_pair = [
        "least(low.ticker, high.ticker) AS ticker_a",
        "greatest(low.ticker, high.ticker) AS ticker_b",
    ]
    return candidates.selectExpr(*ordered_pair).distinct()
