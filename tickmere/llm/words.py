"""Tokenise batches of text into NumPy arrays of words, and hash word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickmere.llm.batches import segment_ids


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, flattened in text order."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    text_of: np.ndarray  # source text index of each word
    counts: np.ndarray  # word count of each text

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    text_indices = segment_ids(token_lists.value_lengths().to_numpy())[is_word]
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], text_indices, counts
    )


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each distinct matrix row a zero-based code in order of appearance. Rows are compared in full."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1).view(np.uint8))
    rows = pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), [None, buffer]
    )
    return rows.dictionary_encode().indices.to_numpy()


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash with one more symbol, given as an unsigned 64-bit integer."""
    # The multipliers and shifts come from the SplitMix64 generator.
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + symbols
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
