"""Likelihood-ratio scoring with a pair of byte-level variable-order Markov models.

Each model interpolates from the empty context up to the longest observed context using Witten-Bell smoothing
(Witten and Bell, "The Zero-Frequency Problem", 1991).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tickmere.llm.batches import map_texts, run_offsets, unpack
from tickmere.llm.words import extend_hashes

# Bytes are encoded as symbols 1 to 256. This extra symbol terminates a text and pads contexts before its start.
_BOUNDARY_SYMBOL = 257


@dataclass(frozen=True)
class MarkovModelPair:
    """Models of accepted and rejected texts. Count arrays have a column per model and a final zero row for unseen keys."""

    order: int
    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    context_counts: np.ndarray
    n_followers: np.ndarray

    def log_ratio(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood ratio (rejected over accepted), in bits per symbol."""
        symbols, offsets = _encode_symbols(texts)
        probability = np.full((len(symbols), 2), 1 / _BOUNDARY_SYMBOL)
        for hashes in _context_hashes(symbols, offsets, self.order):
            context_idx = _lookup_indices(self.contexts, hashes)
            ngram_idx = _lookup_indices(self.grams, extend_hashes(hashes, symbols))
            escape = np.maximum(self.n_followers[context_idx], 1)
            probability = (self.gram_counts[ngram_idx] + escape * probability) / (
                self.context_counts[context_idx] + escape
            )
        return np.add.reduceat(
            np.log2(probability[:, 1] / probability[:, 0]), offsets[:-1]
        ) / np.diff(offsets)


def fit_markov_pair(examples: DataFrame, order: int) -> MarkovModelPair:
    """Fit both models on a non-empty sample of ``text`` and ``rejected``, with contexts of up to ``order`` bytes.

    The counts are collected to the driver: at most ``order`` + 1 entries for each byte and each row of the sample.
    """
    ngrams = map_texts(
        examples,
        partial(_extract_ngrams, order),
        "context long, gram long, rejected boolean",
    )
    count_exprs = count_if(~col("rejected")).alias("accepted"), count_if(
        "rejected"
    ).alias("rejected")
    count_table = (
        ngrams.groupBy("context", "gram").agg(*count_exprs).toArrow().sort_by("context")
    )
    contexts = count_table["context"].to_numpy()
    keys = count_table["gram"].to_numpy()
    counts = np.column_stack(
        [count_table["accepted"].to_numpy(), count_table["rejected"].to_numpy()]
    ).astype(np.float32)
    starts = run_offsets(contexts)[:-1]
    sort_indices = keys.argsort()
    totals, n_followers = (
        np.add.reduceat(values, starts) for values in (counts, np.sign(counts))
    )
    counts, totals, n_followers = (
        np.pad(table, ((0, 1), (0, 0)))
        for table in (counts[sort_indices], totals, n_followers)
    )
    return MarkovModelPair(
        order, keys[sort_indices], counts, contexts[starts], totals, n_followers
    )


def _extract_ngrams(order: int, examples: pa.RecordBatch) -> pa.RecordBatch:
    symbols, offsets = _encode_symbols(examples["text"])
    contexts = np.concatenate(list(_context_hashes(symbols, offsets, order)))
    ngrams = extend_hashes(contexts, np.tile(symbols, order + 1))
    rejected = np.tile(
        np.repeat(
            examples["rejected"].to_numpy(zero_copy_only=False), np.diff(offsets)
        ),
        order + 1,
    )
    return pa.record_batch(
        {
            "context": contexts.view(np.int64),
            "gram": ngrams.view(np.int64),
            "rejected": rejected,
        }
    )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text_bytes, offsets = unpack(texts.fill_null(""), np.uint8)
    return np.insert(
        text_bytes.astype(np.uint64) + 1, offsets[1:], _BOUNDARY_SYMBOL
    ), offsets + np.arange(len(offsets))


def _context_hashes(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hash of every symbol's preceding context, for each context length from 0 to ``order``."""
    position_in_text = np.arange(len(symbols)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    hashes = np.ones(len(symbols), np.uint64)
    yield hashes
    for lag in range(1, order + 1):
        hashes = extend_hashes(
            hashes,
            np.where(position_in_text >= lag, np.roll(symbols, lag), _BOUNDARY_SYMBOL),
        )
        yield hashes


def _lookup_indices(sorted_keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``sorted_keys``, or -1 if it is not found."""
    signed_hashes = hashes.view(np.int64)
    indices = np.minimum(
        np.searchsorted(sorted_keys, signed_hashes), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == signed_hashes, indices, -1)
