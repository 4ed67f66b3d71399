"""Build an approximate k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialised from the leaves of random-projection trees. Each iteration then compares every
node's neighbours pairwise and keeps the top k per list. All steps use int8-quantised vectors, so similarities
have an error of less than :data:`MARGIN` and are only used for candidate generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
    xxhash64,
)

from tickmere.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    map_groups,
    pack,
    run_offsets,
    unpack,
)
from tickmere.llm.tables import stored
from tickmere.operators.components import find_local_component_roots

MARGIN = 0.01

_CODES_SCHEMA = "node long, space long, code binary"
_EDGES_SCHEMA = "node long, other long, similarity float"
_TREE_DEPTH = 48
_HUBS_PER_BATCH = 512
_MASKED_SIMILARITY = np.float32(-2)


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters. The search stops when an iteration updates at most a ``tolerance`` fraction of edges."""

    list_size: int = 10
    n_trees: int = 8
    leaf_size: int = 512
    tolerance: float = 0.05


def quantise_vectors(vectors: DataFrame) -> DataFrame:
    """Quantise each ``vector`` to int8 and return ``node``, ``space`` and the resulting ``code``."""
    return map_batches(
        vectors.select("node", "space", "vector"), _quantise_batches, _CODES_SCHEMA
    )


def build_projection_trees(
    codes: DataFrame, effort: NNDescentConfig, floor: float, seed: int
) -> DataFrame:
    """Build random-projection trees and compare the nodes that share a leaf and a ``space``.

    Each output row has ``node``, ``other`` and either ``similarity`` or ``tree``. Rows with ``similarity`` are
    candidate neighbours. In rows with ``tree``, ``other`` is the root (first node) of the node's connected
    component within its leaf, using edges with a similarity of at least ``floor``.

    Leaves are fixed-size slices of the rows sorted by tree path, so clustered data does not skew their size.
    """
    paths = map_batches(
        codes,
        partial(_find_paths, effort.n_trees, seed),
        f"{_CODES_SCHEMA}, tree int, path long",
    )
    sort_cols = ["tree", "space", "path", "node"]
    sorted_paths = paths.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_paths,
        partial(_compare_leaves, effort, floor),
        f"{_EDGES_SCHEMA}, tree int",
    )


def run_nn_descent(
    candidates: DataFrame, codes: DataFrame, effort: NNDescentConfig
) -> DataFrame:
    """Refine candidate neighbours until convergence and return edges of ``node``, ``other`` and ``similarity``."""
    graph = stored(
        _top_neighbours(candidates.withColumn("is_new", lit(True)), effort.list_size),
        "neighbour-lists",
    )
    while True:
        new_edges = _neighbours_of_neighbours(
            graph, codes, effort.list_size
        ).withColumn("is_new", lit(True))
        merged = graph.withColumn("is_new", lit(False)).unionByName(new_edges)
        graph = stored(_top_neighbours(merged, effort.list_size), "neighbour-lists")
        n_new, n_edges = graph.select(count_if("is_new"), count("*")).first()
        if n_new <= effort.tolerance * n_edges:
            return graph.drop("is_new")


def _top_neighbours(edges: DataFrame, list_size: int) -> DataFrame:
    pairs = edges.repartition("node").groupBy("node", "other")
    deduplicated = pairs.agg(
        F.max("similarity").alias("similarity"), F.min("is_new").alias("is_new")
    )
    return _top_k_per_node(deduplicated, list_size, desc("similarity"))


def _top_k_per_node(edges: DataFrame, list_size: int, *sort_cols: Column) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("node").orderBy(*sort_cols, xxhash64("node", "other"))
    )
    return (
        edges.withColumn("place", rank).filter(col("place") <= list_size).drop("place")
    )


def _neighbours_of_neighbours(
    graph: DataFrame, codes: DataFrame, list_size: int
) -> DataFrame:
    """Compare each hub's neighbours pairwise. Reverse neighbours are capped at ``list_size``, preferring new ones."""
    reversed_edges = graph.selectExpr(
        "other AS node", "node AS other", "similarity", "is_new"
    )
    reverse_sample = _top_k_per_node(reversed_edges, list_size, desc("is_new"))
    neighbours = graph.unionByName(reverse_sample).selectExpr(
        "node AS hub", "other AS node", "is_new"
    )
    neighbours = (
        neighbours.repartition("node")
        .groupBy("node", "hub")
        .agg(F.max("is_new").alias("is_new"))
    )
    threshold = when(count("*") == list_size, F.min("similarity")).otherwise(
        lit(float(_MASKED_SIMILARITY)).cast("float")
    )
    members = neighbours.join(
        graph.groupBy("node").agg(threshold.alias("to_beat")), "node"
    ).join(codes.drop("space"), "node")
    return map_groups(members, "hub", _local_join, _EDGES_SCHEMA)


def _quantise_batches(batches: Batches) -> Batches:
    for batch in batches:
        values = batch["vector"].flatten().to_numpy()
        sizes = batch["vector"].value_lengths().to_numpy()
        max_abs = np.maximum.reduceat(np.abs(values), sizes_to_offsets(sizes)[:-1])
        codes = np.rint(values / np.repeat(max_abs, sizes) * 127).astype(np.int8)
        yield batch.drop_columns("vector").append_column(
            "code", pack(codes, sizes_to_offsets(sizes))
        )


def _codes_to_matrix(codes: pa.Array) -> np.ndarray:
    """Unpack codes into a matrix with one row per code, zero-padding shorter ones."""
    values, offsets = unpack(codes, np.int8)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max()), np.float32)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = values
    return matrix


def _pairwise_cosines(vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of a matrix, or of each matrix in a stack."""
    inv_norms = 1 / np.sqrt((vectors * vectors).sum(axis=-1))
    return (
        vectors
        @ vectors.swapaxes(-1, -2)
        * (inv_norms[..., :, None] * inv_norms[..., None, :])
    )


def _find_paths(n_trees: int, seed: int, batches: Batches) -> Batches:
    for batch in batches:
        matrix = _codes_to_matrix(batch["code"])
        for tree in range(n_trees):
            planes = np.random.default_rng([seed, tree]).standard_normal(
                (matrix.shape[1], _TREE_DEPTH), np.float32
            )
            paths = (matrix @ planes > 0) @ (1 << np.arange(_TREE_DEPTH))
            tree_batch = batch.append_column(
                "tree", pa.array(np.full(len(batch), tree, np.int32))
            )
            yield tree_batch.append_column("path", pa.array(paths))


def _compare_leaves(effort: NNDescentConfig, floor: float, batches: Batches) -> Batches:
    for leaf in (
        batch[i : i + effort.leaf_size]
        for batch in batches
        for i in range(0, len(batch), effort.leaf_size)
    ):
        nodes, spaces, trees = (
            leaf[name].to_numpy() for name in ("node", "space", "tree")
        )
        cosines = _pairwise_cosines(_codes_to_matrix(leaf["code"]))
        cosines[(spaces[:, None] != spaces) | (trees[:, None] != trees)] = (
            _MASKED_SIMILARITY
        )
        np.fill_diagonal(cosines, _MASKED_SIMILARITY)

        top_k = min(effort.list_size, len(leaf))
        left = np.repeat(np.arange(len(leaf)), top_k)
        right = cosines.argpartition(-top_k)[:, -top_k:].reshape(-1)
        pairs = {
            "node": nodes[left],
            "other": nodes[right],
            "similarity": cosines[left, right],
        }
        yield pa.record_batch(
            {**pairs, "tree": pa.nulls(len(left), pa.int32())}
        ).filter(pairs["similarity"] > _MASKED_SIMILARITY)

        adjacency = cosines >= floor
        roots = nodes[
            find_local_component_roots(len(leaf), *np.nonzero(np.triu(adjacency)))
        ]
        root_edges = {
            "node": nodes,
            "other": roots,
            "similarity": pa.nulls(len(leaf), pa.float32()),
            "tree": trees,
        }
        yield pa.record_batch(root_edges).filter(nodes != roots)


def _local_join(members: pa.RecordBatch) -> Batches:
    """Yield the pairs within each hub that include a new member and are similar enough to enter a neighbour list."""
    hub_offsets = run_offsets(members["hub"].to_numpy())
    for start in range(0, len(hub_offsets) - 1, _HUBS_PER_BATCH):
        batch_offsets = hub_offsets[start : start + _HUBS_PER_BATCH + 1]
        batch, sizes = members[batch_offsets[0] : batch_offsets[-1]], np.diff(
            batch_offsets
        )
        is_valid = np.arange(sizes.max()) < sizes[:, None]
        row_indices = np.zeros(is_valid.shape, np.intp)
        row_indices[is_valid] = np.arange(len(batch))
        nodes, is_new, thresholds = (
            batch[name].to_numpy(False)[row_indices]
            for name in ("node", "is_new", "to_beat")
        )

        cosines = _pairwise_cosines(_codes_to_matrix(batch["code"])[row_indices])
        is_pair = (
            is_valid[:, :, None]
            & is_valid[:, None, :]
            & ~np.eye(sizes.max(), dtype=bool)
        )
        is_candidate = (
            is_pair
            & (is_new[:, :, None] | is_new[:, None, :])
            & (cosines > thresholds[:, :, None])
        )
        hub, left, right = np.nonzero(is_candidate)
        yield pa.record_batch(
            {
                "node": nodes[hub, left],
                "other": nodes[hub, right],
                "similarity": cosines[is_candidate],
            }
        )
