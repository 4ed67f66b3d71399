"""Test embedding near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np

from tests.comparing import sorted_rows
from tests.llm.corpora import reference_component_ids, table, with_conflicting_columns
from tickmere.llm.embedding_dedup import find_similar_embeddings
from tickmere.llm.nn_descent import (
    NNDescentConfig,
    quantise_vectors,
    run_nn_descent,
    build_projection_trees,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def pairwise_cosines(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 2 * np.eye(len(vectors))


def test_matches_brute_force_on_pairs_chains_duplicates_and_oversized_clusters(
    spark, without_broadcasts
):
    rng = np.random.default_rng(6)
    base_vectors = rng.normal(size=(300, 16))
    centres = rng.normal(size=(5, 16))
    angles = np.linspace(0, 2, 60)[:, None]
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                base_vectors[:60] + rng.normal(scale=0.3, size=(60, 16)),
                centres[0] + rng.normal(scale=0.05, size=(400, 16)),
                centres[1] + rng.normal(scale=0.25, size=(100, 16)),
                np.tile(centres[2], (50, 1)),
                np.cos(angles) * centres[2] + np.sin(angles) * centres[3],
            ]
        )
    )
    labels = rng.integers(2, size=len(vectors))
    adjacency = (pairwise_cosines(vectors) >= 0.93) & (labels[:, None] == labels)
    roots = reference_component_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))

    df = table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result_df = find_similar_embeddings(
        df, effort=NNDescentConfig(list_size=5, n_trees=12, leaf_size=128)
    )
    assert sorted_rows(result_df) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i, 1.0)
        for i in range(len(vectors))
    ]


def test_nn_descent_finds_neighbours_missed_by_projection_trees(spark):
    vectors = np.random.default_rng(7).normal(size=(500, 6))
    config = NNDescentConfig(list_size=8, n_trees=2, leaf_size=8)
    exact_knn = {
        (i, j)
        for i, row in enumerate(pairwise_cosines(vectors).argsort()[:, -5:])
        for j in row
    }
    rows = [(i, 0, vector) for i, vector in enumerate(vectors.tolist())]
    codes_df = quantise_vectors(
        table(spark, rows, "node long, space long, vector array<double>")
    )
    initial_df = build_projection_trees(codes_df, config, floor=2, seed=0).drop("tree")
    assert len(exact_knn & set(sorted_rows(initial_df, "node", "other"))) < 0.6 * len(
        exact_knn
    )
    assert len(
        exact_knn
        & set(
            sorted_rows(run_nn_descent(initial_df, codes_df, config), "node", "other")
        )
    ) > 0.95 * len(exact_knn)


def test_search_continues_until_audited_recall_reaches_minimum(spark):
    rng = np.random.default_rng(8)
    base_vectors = rng.normal(size=(150, 32))
    vectors = np.concatenate(
        [base_vectors, base_vectors + rng.normal(scale=0.25, size=base_vectors.shape)]
    )
    true_degrees = (pairwise_cosines(vectors) >= 0.93).sum(axis=1)
    df = table(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    actual = sorted_rows(
        find_similar_embeddings(
            df, effort=NNDescentConfig(2, 2, 32, tolerance=1), min_recall=0.95
        )
    )
    recall = np.mean(
        [row[1] / degree for row, degree in zip(actual, true_degrees) if degree]
    )
    assert recall >= 0.95 and math.isclose(recall, actual[0][4])


def test_handles_edge_case_rows(spark):
    sine = math.sqrt(1 - 0.93**2)
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [0.93 + 1e-9, sine], 1),
        (3, [0.93 - 1e-9, -sine], 1),
    ]
    rows += [
        (4, [1e300, 0.0], 1),
        (5, [1.0, 0.0, 0.0], 1),
        (6, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    rows += [(7, [1.0, 0.0], None), (8, [1.0, 0.0], None)]
    result_df = find_similar_embeddings(
        with_conflicting_columns(
            table(spark, rows, SCHEMA), "node space vector kept content"
        )
    )
    singletons = [(i, 0, i, True) for i in (None, 3, 5, 6, 7, 8, *range(100, 112))]
    clustered = [(1, 2, 1, True), (2, 2, 1, False), (4, 2, 1, False)]
    assert sorted(sorted_rows(result_df.drop("audited_recall")), key=repr) == sorted(
        singletons + clustered, key=repr
    )


def test_empty_table(spark):
    assert find_similar_embeddings(table(spark, [], SCHEMA)).collect() == []
