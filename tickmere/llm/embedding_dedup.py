"""Cluster near-duplicate embeddings by cosine similarity, using a nearest-neighbour graph built with NN-descent.

1. Identical vectors are deduplicated into a single node, weighted by their count.
2. :mod:`tickmere.llm.nn_descent` builds a nearest-neighbour list for every node.
3. Candidate edges, those near or above the threshold, are verified in double precision and kept if they meet it.
4. A list filled with candidates is saturated: the node may have more links than the list can hold. It is expanded
   with neighbours of neighbours until no new links are found.
5. Recall is audited against brute force on a sample of nodes. The search retries with more trees until it is met.

Steps 3 and 4 operate on patches: groups of nearby nodes within one leaf of the first tree. Nodes in a patch
share their expanded list. Each pair of patches forms a tile of bounded size, which produces link counts and a
spanning forest. This avoids collecting a whole cluster or materialising its pairs, however large it is.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    first,
    forall,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tickmere.llm.batches import Batches, map_batches
from tickmere.llm.nn_descent import (
    MARGIN,
    NNDescentConfig,
    quantise_vectors,
    run_nn_descent,
    build_projection_trees,
)
from tickmere.llm.tables import checkpoint_and_maybe_broadcast, stored
from tickmere.operators.components import (
    find_component_roots,
    find_local_component_roots,
)
from tickmere.sources.storage import materialise

_VECTOR_KEY_COLUMNS = ["space", "wide_hash", "narrow_hash"]
_MEMBER_COLUMNS = ("nodes", "weights", "vectors")
_LINKS_SCHEMA = "patch long, other_patch long, node long, n_links long, root long"
_AUDIT_ROWS = 1024


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    effort: NNDescentConfig = NNDescentConfig(),
    min_recall: float = 0.95,
    audit_size: int = 2000,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``, ``label``) rows with the same label and cosine similarity >= ``threshold``.

    Returns one row per ID with ``n_links`` (number of directly linked vectors), ``component_id`` (minimum ID in the
    connected component), ``kept`` (whether this is that ID) and ``audited_recall``. There are no false positives.
    Recall is the mean fraction of true links found for a random sample of ``audit_size`` vectors, each compared
    against all rows.

    Rows with a null ID or label are never linked, nor are vectors that are null, empty, all zero or contain a null
    or non-finite element. Vectors of different dimensions are not compared. Rows are deduplicated by ID, keeping
    the vector that sorts first. Other columns are dropped.
    """
    if not (0 < threshold <= 1 and 0 <= min_recall < 1):
        raise ValueError("threshold must lie between 0 and 1, and min_recall below 1")
    vectors = stored(_deduplicate_by_id(embeddings), "vectors")
    agg_exprs = (
        F.min("vec_id").alias("node"),
        F.count("*").alias("weight"),
        first("vector").alias("vector"),
    )
    nodes = stored(
        vectors.filter("space IS NOT NULL")
        .groupBy(_VECTOR_KEY_COLUMNS)
        .agg(*agg_exprs),
        "distinct-vectors",
    )
    links, recall = _search_links(nodes, threshold, effort, min_recall, audit_size)

    duplicates = checkpoint_and_maybe_broadcast(
        nodes.filter("weight > 1").select(*_VECTOR_KEY_COLUMNS, "node", "weight")
    )
    assignments = vectors.join(duplicates, _VECTOR_KEY_COLUMNS, "left").withColumn(
        "node", coalesce("node", "vec_id")
    )
    node_stats = _count_links(links).join(
        find_component_roots(links.select("node", "root")), "node", "left"
    )
    return assignments.join(
        checkpoint_and_maybe_broadcast(node_stats), "node", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(weight - 1, 0) AS n_links",
        "coalesce(root, node) AS component_id",
        "vec_id <=> component_id AS kept",
        f"{recall!r}D AS audited_recall",
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one vector and its hash keys per ID. ``space`` groups comparable vectors and is null for invalid rows."""
    content = struct(col("embedding").cast("array<double>").alias("vector"), "label")
    deduplicated = embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(content).alias("content")
    )
    vector = col("content.vector")
    label = col("content.label")
    is_finite_nonzero = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    is_valid = is_finite_nonzero & label.isNotNull() & col("vec_id").isNotNull()
    return deduplicated.select(
        "vec_id",
        when(is_valid, xxhash64(label, size(vector))).alias("space"),
        when(is_valid, xxhash64(vector)).otherwise(col("vec_id")).alias("wide_hash"),
        F.hash(vector).alias("narrow_hash"),
        vector.alias("vector"),
    )


def _search_links(
    nodes: DataFrame,
    threshold: float,
    effort: NNDescentConfig,
    min_recall: float,
    audit_size: int,
) -> tuple[DataFrame, float]:
    """Return verified links and their audited recall, doubling the number of trees until ``min_recall`` is met."""
    codes = stored(quantise_vectors(nodes), "vector-codes")
    prior_neighbours = []
    for attempt in count():
        leaves = stored(
            build_projection_trees(codes, effort, threshold - MARGIN, attempt), "leaves"
        )
        initial_edges = reduce(
            DataFrame.unionByName,
            [leaves.filter("tree IS NULL").drop("tree"), *prior_neighbours],
        )
        neighbours = run_nn_descent(initial_edges, codes, effort)
        candidates = neighbours.filter(col("similarity") >= threshold - MARGIN)
        patches, patch_edges = _build_patches(
            nodes, candidates, leaves.filter("tree IS NOT NULL"), effort.list_size
        )
        links = _verify_and_expand(patches, patch_edges, threshold)
        recall = _estimate_recall(nodes, links, threshold, audit_size, attempt)
        if recall >= min_recall:
            return links, recall
        effort = replace(effort, n_trees=2 * effort.n_trees)
        prior_neighbours = [neighbours]


def _build_patches(
    nodes: DataFrame, candidates: DataFrame, leaf_edges: DataFrame, list_size: int
) -> tuple[DataFrame, DataFrame]:
    """Group nodes with a candidate or leaf edge into patches. Return the patches and their symmetric edge list."""
    edges = candidates.select("node", "other").union(leaf_edges.select("node", "other"))
    adjacency = edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    node_records = [
        adjacency.select("node"),
        candidates.selectExpr("node", "other AS listed"),
        leaf_edges.filter("tree = 0").selectExpr("node", "other AS patch"),
    ]
    patch_map = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), node_records
    ).groupBy("node")
    patch_map = patch_map.agg(
        coalesce(F.max("patch"), "node").alias("patch"),
        F.count("listed").alias("n_listed"),
    )
    patch_map = materialise(patch_map)

    members = nodes.join(patch_map, "node").groupBy("patch")
    members = members.agg(
        collect_list(struct("node", "weight", "vector")).alias("member"),
        (F.max("n_listed") == list_size).alias("is_saturated"),
    )
    patches = members.selectExpr(
        "patch",
        "is_saturated",
        "member.node AS nodes",
        "member.weight AS weights",
        "flatten(member.vector) AS vectors",
    )
    patch_edges = adjacency.join(patch_map, "node").join(
        patch_map.selectExpr("node AS other", "patch AS other_patch"), "other"
    )
    return materialise(patches), materialise(
        patch_edges.select("patch", "other_patch").distinct()
    )


def _verify_and_expand(
    patches: DataFrame, patch_edges: DataFrame, threshold: float
) -> DataFrame:
    """Compare adjacent patches, then iteratively compare saturated patches with neighbours of their linked patches."""
    pair_columns = ["patch", "other_patch"]
    other_patches = patches.select(
        *[col(name).alias(f"other_{name}") for name in ("patch", *_MEMBER_COLUMNS)]
    )
    next_hops = patch_edges.toDF("other_patch", "further")
    frontier = visited = patch_edges.filter("patch <= other_patch")
    results = []
    while True:
        tiles = frontier.join(patches, "patch").join(other_patches, "other_patch")
        results.append(
            stored(
                map_batches(tiles, partial(_compare_patches, threshold), _LINKS_SCHEMA),
                "vector-links",
            )
        )
        linked = (
            results[-1]
            .select(pair_columns)
            .distinct()
            .join(patches.filter("is_saturated"), "patch", "left_semi")
        )
        two_hop = linked.join(next_hops, "other_patch").select(
            least("patch", "further"), greatest("patch", "further")
        )
        frontier = materialise(two_hop.toDF(*pair_columns).subtract(visited))
        if frontier.isEmpty():
            return reduce(DataFrame.union, results)
        visited = visited.union(frontier)


def _count_links(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _estimate_recall(
    nodes: DataFrame, links: DataFrame, threshold: float, audit_size: int, seed: int
) -> float:
    """Estimate recall by comparing a sample against all nodes in blocks. Return 1 if the sample has no true links."""
    vectors = nodes.select("node", "space", "weight", "vector")
    sample = vectors.orderBy(xxhash64(lit(seed), "node")).limit(audit_size).toArrow()
    count_links = partial(
        _count_true_links, nodes.sparkSession.sparkContext.broadcast(sample), threshold
    )
    true_counts = (
        map_batches(vectors, count_links, "node long, n long")
        .groupBy("node")
        .agg(F.sum("n").alias("n_true"))
    )
    recalls = true_counts.join(_count_links(links), "node", "left").selectExpr(
        "coalesce(n_links, 0) / n_true AS share"
    )
    return recalls.selectExpr("coalesce(avg(share), 1D)").first()[0]


def _count_true_links(shared: Broadcast, threshold: float, batches: Batches) -> Batches:
    sample = shared.value
    query_nodes = sample["node"].to_numpy()
    query_spaces = sample["space"].to_numpy()
    counts = np.zeros(len(sample), np.int64)
    for batch in batches:
        nodes, spaces, weights = (
            batch[name].to_numpy() for name in ("node", "space", "weight")
        )
        for space in np.intersect1d(spaces, query_spaces):
            query_rows = np.flatnonzero(query_spaces == space)
            batch_rows = np.flatnonzero(spaces == space)
            queries = _normalise_rows(
                sample["vector"].take(query_rows).combine_chunks().flatten(),
                len(query_rows),
            )
            for block in np.array_split(batch_rows, len(batch_rows) // _AUDIT_ROWS + 1):
                is_link = _meets_threshold(
                    queries,
                    _normalise_rows(batch["vector"].take(block).flatten(), len(block)),
                    threshold,
                )
                counts[query_rows] += (
                    is_link & (query_nodes[query_rows, None] != nodes[block])
                ) @ weights[block]
    yield pa.record_batch({"node": query_nodes, "n": counts}).filter(counts > 0)


def _compare_patches(threshold: float, batches: Batches) -> Batches:
    for tiles in batches:
        columns = zip(
            *[_compare_tile(tiles, index, threshold) for index in range(len(tiles))]
        )
        links = pa.record_batch(
            list(map(np.concatenate, columns)),
            ["patch", "other_patch", "node", "n_links", "root"],
        )
        yield links.filter(links["n_links"].to_numpy() > 0)


def _compare_tile(
    tiles: pa.RecordBatch, index: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the patch, other patch, node ID, link count and local component root for each node in a tile."""
    patch = tiles["patch"][index].as_py()
    other_patch = tiles["other_patch"][index].as_py()
    nodes, weights, vectors = (tiles[name][index].values for name in _MEMBER_COLUMNS)
    other_nodes, other_weights, other_vectors = (
        tiles[f"other_{name}"][index].values for name in _MEMBER_COLUMNS
    )
    is_link = _meets_threshold(
        _normalise_rows(vectors, len(nodes)),
        _normalise_rows(other_vectors, len(other_nodes)),
        threshold,
    )
    if patch == other_patch:
        is_link = np.triu(is_link, 1)
    all_nodes = np.concatenate([nodes.to_numpy(), other_nodes.to_numpy()])
    sizes = is_link.shape
    n_links = np.concatenate(
        [is_link @ other_weights.to_numpy(), weights.to_numpy() @ is_link]
    )
    left, right = np.nonzero(is_link)
    roots = all_nodes[
        find_local_component_roots(len(all_nodes), left, right + len(nodes))
    ]
    return (
        np.repeat([patch, other_patch], sizes),
        np.repeat([other_patch, patch], sizes),
        all_nodes,
        n_links,
        roots,
    )


def _normalise_rows(values: pa.Array, n_rows: int) -> np.ndarray:
    matrix = values.to_numpy().reshape(n_rows, -1)
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _meets_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the unit vector pairs whose cosine similarity meets the threshold.

    Borderline values are recomputed with exact summation so that results are consistent across tiles.
    """
    cosines = left @ right.T
    for row, column in zip(*np.nonzero(np.abs(cosines - threshold) < 1e-12)):
        cosines[row, column] = math.fsum(left[row] * right[column])
    return cosines >= threshold
