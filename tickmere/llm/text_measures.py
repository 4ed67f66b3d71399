"""Per-document text metrics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickmere.llm.batches import map_texts, segment_ids
from tickmere.llm.columns import SYMBOL
from tickmere.llm.words import Words, factorize_rows, split_words

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
)

_WINDOW_WORDS = 5


def compute_text_metrics(docs: DataFrame, stratum: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum`` as a string and the following metrics, which are 0 for null text.

    ``n_words``          words, delimited by ASCII whitespace
    ``word_chars``       code points in words
    ``n_symbols``        characters typical of markup and spam
    ``n_dup_lines``      non-blank lines that duplicate an earlier line of the document
    ``n_repeat_words``   words covered by a 5-gram that repeats in the document, including its first occurrence
    ``n_lines``          non-blank lines
    ``n_capital_words``  words whose letters are all uppercase
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        stratum.cast("string").alias("stratum"),
        col("text").cast("string"),
    )
    return map_texts(
        texts,
        _compute_batch_metrics,
        "doc_id long, stratum string, "
        + ", ".join(f"{name} long" for name in TEXT_METRICS),
    )


def _compute_batch_metrics(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])

    def sum_per_doc(vocab_values: pa.Array) -> np.ndarray:
        weights = vocab_values.to_numpy(zero_copy_only=False).astype(float)[words.codes]
        return np.bincount(words.text_of, weights, len(batch)).astype(np.int64)

    n_lines, n_distinct_lines = _count_lines(batch["text"])
    metrics = {
        "n_words": words.counts,
        "word_chars": sum_per_doc(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_doc(pc.count_substring_regex(words.vocabulary, SYMBOL)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capital_words": sum_per_doc(pc.utf8_is_upper(words.vocabulary)),
    }
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "stratum": batch["stratum"], **metrics}
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the total and distinct non-blank lines in each document."""
    lines_per_doc = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_doc.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    doc_indices = segment_ids(lines_per_doc.value_lengths().to_numpy())[
        has_word
    ].astype(np.int64)
    distinct_keys = np.unique(
        doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    last_offset = _WINDOW_WORDS - 1
    starts = np.flatnonzero(words.text_of[:-last_offset] == words.text_of[last_offset:])
    ngram_words = [words.codes[starts + i] for i in range(_WINDOW_WORDS)]
    ngram_ids = factorize_rows(np.column_stack([words.text_of[starts], *ngram_words]))
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return np.bincount(words.text_of[is_repeated], minlength=len(words.counts))
