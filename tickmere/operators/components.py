"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickmere.sources.storage import materialise


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of the same type. Each batch of edges is first contracted locally.
    Components that span batches are merged with the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which take a logarithmic number of iterations
    and access a node's neighbours only through aggregations and joins.
    """
    non_loop_edges = input_edges.toDF("node", "root").filter("node != root")
    edges = materialise(
        non_loop_edges.mapInArrow(_contract_edges, non_loop_edges.schema)
    )
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def find_local_component_roots(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph of nodes 0 to ``n_nodes`` - 1."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        root = find_local_component_roots(
            len(nodes), *(pc.index_in(col, nodes).to_numpy() for col in batch.columns)
        )
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(root[non_roots])], names=["node", "root"]
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and none has both incoming and outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, points)")
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("n_out"), count("*").alias("n_edges")
    )
    return degrees.filter("n_out > 0 AND n_edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    # Reusing the aggregation's partitioning would prevent AQE from splitting the skewed join on a high-degree node.
    repartitioned = min_neighbours.repartition("least", "root").hint("merge")
    return edges.join(repartitioned, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        edges.join(min_roots, "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
