"""Document scoring with a backoff n-gram automaton trained on the corpus itself.

The model keeps every n-gram of every training document, so it grows with the corpus and does not fit in a single
task. Instead, each block of a few megabytes of text builds only the part of the automaton that it can reach:

1. Each block sends its distinct n-grams and their training counts to shards, partitioned by n-gram hash. An
   n-gram is shuffled only once per block, however frequent it is.
2. Each shard aggregates the counts and returns the global totals to each block.
3. Each block builds states and arcs from its n-grams and their totals, then scores its texts from left to right.

N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)

from tickmere.llm.automaton import BackoffAutomaton, NGrams
from tickmere.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    map_texts,
    segment_ids,
    pack,
    run_offsets,
    unpack,
)
from tickmere.llm.tables import stored
from tickmere.llm.words import extend_hashes, split_words

# Text bytes per block and corpus tokens per shard. These bound the memory used by a task.
BLOCK_BYTES, SHARD_TOKENS = 8 * 2**20, 2**20

_BLOCKS_SCHEMA = "ids array<long>, training array<boolean>, lengths array<long>, symbols binary, tokens binary"
_REQUESTS_SCHEMA = "block long, shard long, keys binary, counts binary"
_RESPONSES_SCHEMA = "block long, shard long, totals binary, n_seen long"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_START, _END = 0, 1


def score_texts(
    docs: DataFrame, held_out: Column, order: int = 3, prior: float = 1000.0
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Each ``text`` is ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigram log10 probability with add-0.5 smoothing) and ``score`` (log10 probability under the
    automaton). A larger ``prior`` smooths more strongly towards shorter contexts.

    Returns one row per input row. Rows with null or duplicate ids also count in training. A null or empty text
    consists of just the end token, long texts are never truncated, and other columns are dropped. If there are no
    training documents, every token is out of vocabulary and all scores are 0.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order must be at least 1 and prior must be positive")
    is_training = ~coalesce(held_out, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"),
        is_training.alias("training"),
        col("text").cast("string"),
    )
    blocks = map_texts(texts, _tokenise, _BLOCKS_SCHEMA, BLOCK_BYTES).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = stored(blocks, "token-blocks")
    doc_lengths = blocks.select(inline(arrays_zip("lengths", "training")))
    n_tokens, n_train_tokens = (
        doc_lengths.selectExpr("sum(lengths)", "sum(IF(training, lengths - 1, 0))")
        .fillna(0)
        .first()
    )

    responses = []
    for length in range(1, order + 1):
        requests = map_batches(
            blocks,
            partial(_build_count_requests, length, n_tokens // SHARD_TOKENS + 1),
            _REQUESTS_SCHEMA,
        )
        totals = stored(
            requests.groupBy("shard").applyInArrow(
                _aggregate_shard_counts, _RESPONSES_SCHEMA
            ),
            "ngram-totals",
        )
        responses.append(totals.withColumn("length", lit(length)))
    # The count includes the start symbol, which accounts for the vocabulary slot reserved for unknown tokens.
    n_symbols = responses[0].select(F.sum("n_seen")).first()[0] or 1

    def score_group(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(
            _TokenBlock(block.combine_chunks().to_batches()[0]),
            totals,
            order,
            prior,
            n_train_tokens,
            n_symbols,
        )

    all_responses = reduce(DataFrame.unionByName, responses)
    return (
        blocks.groupBy("block")
        .cogroup(all_responses.groupBy("block"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )


class _TokenBlock:
    """Concatenated tokens of several documents, each delimited by a start and an end symbol."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.ids = row["ids"].flatten()
        self.lengths = row["lengths"].flatten().to_numpy()
        self.training = row["training"].flatten().to_numpy(zero_copy_only=False)
        self.tokens = unpack(row["tokens"], np.int32)[0]
        self.symbols = unpack(row["symbols"], np.uint64)[0]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram hashes and end positions for n = 1, 2 and so on. N-grams never cross document boundaries."""
        hashes = np.zeros(len(self.tokens), np.uint64)
        is_valid = np.ones(len(self.tokens), bool)
        while True:
            hashes = extend_hashes(np.roll(hashes, 1), self.symbols[self.tokens])
            yield hashes[is_valid], np.flatnonzero(is_valid).astype(np.int32)
            is_valid = np.roll(is_valid, 1) & (self.tokens != _START)


def _tokenise(texts: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(texts["text"]))
    lengths = words.counts + 2
    tokens = np.full(lengths.sum(), _END, np.int32)
    tokens[sizes_to_offsets(lengths)[:-1]] = _START
    tokens[np.arange(len(words.codes)) + 2 * words.text_of + 1] = words.codes + 2
    symbols = np.concatenate([np.array([1, 2], np.uint64), words.vocabulary_hashes()])
    list_cols = {
        "ids": texts["doc_id"],
        "training": texts["training"],
        "lengths": pa.array(lengths),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(texts)], values)
            for name, values in list_cols.items()
        }
        | {
            "symbols": pack(symbols, [0, len(symbols)]),
            "tokens": pack(tokens, [0, len(tokens)]),
        }
    )


def _build_count_requests(length: int, n_shards: int, batches: Batches) -> Batches:
    """Emit one request row per block and shard. Shards are hash ranges, so each block's rows are in hash order."""
    for block in (
        _TokenBlock(batch[n : n + 1]) for batch in batches for n in range(len(batch))
    ):
        hashes, positions = next(islice(block.ngrams(), length - 1, None))
        sort_indices, group_offsets = _sort_and_group(hashes)
        keys = hashes[sort_indices[group_offsets[:-1]]]
        counts = np.add.reduceat(
            np.repeat(block.training, block.lengths)[positions[sort_indices]],
            group_offsets[:-1],
            dtype=np.int32,
        )
        shards = (
            (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        ).astype(np.int64)
        shard_offsets = run_offsets(shards)
        routing_cols = {
            "block": np.full(len(shard_offsets) - 1, block.number),
            "shard": shards[shard_offsets[:-1]],
        }
        yield pa.record_batch(
            {
                **routing_cols,
                "keys": pack(keys, shard_offsets),
                "counts": pack(counts, shard_offsets),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return totals for one shard's requests. The first row's ``n_seen`` counts its distinct training n-grams."""
    keys, request_offsets = unpack(requests["keys"].combine_chunks(), np.uint64)
    counts = unpack(requests["counts"].combine_chunks(), np.int32)[0]
    sort_indices, group_offsets = _sort_and_group(keys)
    sums = np.add.reduceat(counts[sort_indices], group_offsets[:-1], dtype=np.int64)
    totals = np.empty(len(keys), np.int64)
    n_seen = np.zeros(len(requests), np.int64)
    totals[sort_indices], n_seen[0] = np.repeat(
        sums, np.diff(group_offsets)
    ), np.count_nonzero(sums)
    routing_cols = {"block": requests["block"], "shard": requests["shard"]}
    return pa.table(
        {**routing_cols, "totals": pack(totals, request_offsets), "n_seen": n_seen}
    )


def _score_block(
    block: _TokenBlock,
    responses: pa.Table,
    order: int,
    prior: float,
    n_train_tokens: int,
    n_symbols: int,
) -> pa.Table:
    levels = list(islice(_iter_ngram_levels(block, responses), order))
    unigram_mass = n_train_tokens + 0.5 * n_symbols
    counts = np.zeros(len(block.symbols), np.int64)
    counts[levels[0].token] = levels[0].count
    weights = BackoffAutomaton.build(levels, unigram_mass, prior).traverse(block.tokens)

    def sum_per_document(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(block.tokens == _START, 0, token_values),
            sizes_to_offsets(block.lengths)[:-1],
        )

    return pa.table(
        {
            "doc_id": block.ids,
            "held_out": ~block.training,
            "n_tokens": block.lengths - 1,
            "n_known": sum_per_document((counts > 0)[block.tokens]),
            "train_tokens": np.full(len(block.ids), n_train_tokens),
            "base_score": sum_per_document(
                np.log10((counts + 0.5) / unigram_mass)[block.tokens]
            ),
            "score": sum_per_document(weights),
        }
    )


def _iter_ngram_levels(block: _TokenBlock, responses: pa.Table) -> Iterator[NGrams]:
    """Yield the block's distinct n-grams for n = 1, 2 and so on, with the global counts returned by the shards."""
    ngram_ids = np.zeros(len(block.tokens), np.int32)
    for length, (hashes, positions) in enumerate(block.ngrams(), 1):
        sort_indices, group_offsets = _sort_and_group(hashes)
        end_positions = positions[sort_indices[group_offsets[:-1]]]
        totals = (
            responses.filter(pc.equal(responses["length"], length))
            .sort_by("shard")["totals"]
            .combine_chunks()
        )
        yield NGrams(
            ngram_ids[end_positions - 1],
            ngram_ids[end_positions],
            block.tokens[end_positions],
            unpack(totals, np.int64)[0],
        )
        ngram_ids[positions[sort_indices]] = segment_ids(np.diff(group_offsets))


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the offsets of the runs of equal keys in sorted order."""
    sort_indices = keys.argsort()
    return sort_indices, run_offsets(keys[sort_indices])
