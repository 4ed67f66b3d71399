"""Test near-duplicate clusters against brute force, and HyperMinHash estimates against exact Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_component_ids,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tickmere.llm import near_dedup
from tickmere.llm.batches import unpack
from tickmere.llm.hyperminhash import (
    N_BUCKETS,
    HyperMinHash,
    estimate_jaccard,
    expected_collisions,
)
from tickmere.llm.near_dedup import find_near_duplicates


def brute_force(texts: list[str | None], width: int, threshold_pct: int) -> list[tuple]:
    tokenized = [tuple(split_words(text, lower=True)) for text in texts]
    shingles = [
        {words[pos : pos + width] for pos in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    pairs = combinations(
        [i for i, doc_shingles in enumerate(shingles) if doc_shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = reference_component_ids(range(len(texts)), edges)
    return [(i, len(shingles[i]), roots[i], roots[i] == i) for i in range(len(texts))]


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


def compute_sketches(texts: list[str]) -> np.ndarray:
    sketches = HyperMinHash(1, 0.8).sketch(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    return unpack(sketches["registers"], np.uint16)[0].reshape(-1, N_BUCKETS)


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_matches_brute_force_when_clusters_span_many_tiles(
    spark, monkeypatch, without_broadcasts, width, percent
):
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 8)
    rng = random.Random(width)
    base = random_text(rng, 100)
    passage = random_text(rng, 60)
    chain_words = random_text(rng, 300).split()
    long_text = random_text(rng, 60_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        "A b",
        "a\nB",
        "a b c",
        long_text,
        replace_random_words(rng, long_text, 300),
        *[passage.upper()] * 40,
    ]
    texts += [replace_random_words(rng, base, rng.randrange(1, 4)) for _ in range(120)]
    texts += [f"{random_text(rng, rng.randrange(30))} {passage}" for _ in range(60)]
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 200, 6)] + [
        random_text(rng, 40) for _ in range(40)
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        table(spark, enumerate(texts)), width, percent / 100
    )
    assert sorted_rows(result_df) == brute_force(texts, width, percent)


def test_applies_exact_threshold_and_preserves_edge_case_rows(spark):
    def make_text(n_words: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text(102, "a")),
        (2, make_text(87, "a")),
        (2, make_text(87, "a")),
        (3, make_text(102, "b")),
        (4, make_text(86, "b")),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (None, make_text(102, "a"))]),
        "node root bucket component_id registers",
    )
    expected = [(None, 100, None, True), (1, 100, 1, True), *[(2, 85, 1, False)] * 2]
    expected += [(3, 100, 3, True), (4, 84, 4, True)]
    assert sorted_rows(find_near_duplicates(docs, 3, 0.85)) == expected


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("size", [30, 3000])
def test_jaccard_estimates_are_unbiased(size):
    estimates = []
    for trial in range(60):
        words = [f"{trial}-{i}" for i in range(size * 4 // 3)]
        left, right = compute_sketches(
            [" ".join(words[:size]), " ".join(words[-size:])]
        )
        estimates.append(estimate_jaccard(left, size, right[None], np.array([size]))[0])
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.015) and np.std(estimates) < 0.04
    )


def test_collision_correction_matches_observed_collisions():
    registers = compute_sketches(
        [" ".join(f"{doc_id}-{i}" for i in range(2000)) for doc_id in range(200)]
    )
    collision_counts = [
        (left == right).sum() for left, right in combinations(registers, 2)
    ]
    assert np.mean(collision_counts) == pytest.approx(
        expected_collisions(2000, np.array([2000]))[0], rel=0.15
    )
