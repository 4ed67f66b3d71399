"""Test the n-gram automaton's scores against the smoothing formula applied directly to raw counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tickmere.llm import lm_scoring
from tickmere.llm.lm_scoring import score_texts

START, END = " start", " end"


def brute_force(texts: list[str | None], order: int, prior: float) -> list[tuple]:
    sequences = [(START, *split_words(text, lower=True), END) for text in texts]
    counts = Counter(
        tokens[pos : pos + ngram_size]
        for i, tokens in enumerate(sequences)
        for ngram_size in range(1, order + 1)
        for pos in range(len(tokens) - ngram_size + 1)
        if i % 3
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (START,)
    ]
    total_tokens = sum(unigram_counts)
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def smoothed_prob(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / smoothed_total
        return (counts[ngram] + prior * smoothed_prob(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    def score(tokens: tuple, ngram_size: int) -> float:
        return sum(
            math.log10(smoothed_prob(tokens[max(0, end - ngram_size) : end]))
            for end in range(2, len(tokens) + 1)
        )

    n_in_vocab = [
        sum(counts[(token,)] > 0 for token in sequence[1:]) for sequence in sequences
    ]
    return [
        (
            i,
            i % 3 == 0,
            len(sequence) - 1,
            n_in_vocab[i],
            total_tokens,
            score(sequence, 1),
            score(sequence, order),
        )
        for i, sequence in enumerate(sequences)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_matches_brute_force_across_blocks_and_shards(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(lm_scoring, "SHARD_TOKENS", 5000)
    rng = random.Random(order)
    texts = EDGE_CASE_TEXTS * 2 + [
        random_text(rng, rng.randrange(60), rng.choice([4, 300])).upper()
        for _ in range(120)
    ]
    texts += [random_text(rng, 20_000, 40), "only here"]
    actual = sorted_rows(
        score_texts(
            table(spark, enumerate(texts)), col("doc_id") % 3 == 0, order, prior=3
        )
    )
    assert actual == [pytest.approx(row) for row in brute_force(texts, order, prior=3)]


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(9)
    cycles = [[f"w{(start + i) % 20}" for i in range(200)] for start in range(300)]
    texts = [" ".join(rng.sample(cycles[1], 200)), *map(" ".join, cycles[1:])]
    shuffled, ordered = (
        score_texts(table(spark, enumerate(texts)), col("doc_id") < 2)
        .orderBy("doc_id")
        .take(2)
    )
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < ordered.base_score < ordered.base_score / 4 < ordered.score


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, None), (1, ""), (1, "")]), "training block score held_out"
    )
    assert [row[:5] for row in sorted_rows(score_texts(docs, col("doc_id") < 0))] == [
        (doc_id, False, 1, 1, 3) for doc_id in (None, 1, 1)
    ]
    assert sorted_rows(score_texts(table(spark, [(1, "a b")]), lit(True))) == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(table(spark, []), lit(False)).collect() == []
