"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.workers import distribute_library

# Number of edges that a task contracts at a time (16 MB).
LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``links`` must be a materialized edge list with two non-null ``bigint`` columns. Order and duplicates do not
    matter. Each task first contracts its own edges. Small-star and large-star iterations (Kiveris et al., 2014) then
    merge the results across tasks until every component is a star around its root. The number of iterations is
    logarithmic in the length of the longest path. They use only min aggregations and joins, so a high-degree node
    does not overload a single task. Each iteration is materialized and used as input to the next.
    """
    distribute_library(links.sparkSession)
    num_partitions = links.count() // LINKS_PER_TASK + 1
    edges = _contract_partitions(links, num_partitions)
    while not _is_star_forest(edges):
        edges = _contract_partitions(
            _large_star(_small_star(edges)).distinct(), num_partitions
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_columns(lowest="min(root)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return lookup(edges, _min_neighbours(edges), ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    root_minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, root_minima, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (side, node)")
    degrees = endpoints.groupBy("node").agg(
        *named_columns(points="min(side) = 0", degree="count(*)")
    )
    return degrees.filter("points AND degree > 1").count() == 0


def _contract_partitions(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Contract each partition's edges into stars, preserving the connected components."""
    return truncate_lineage(
        edges.coalesce(num_partitions).mapInArrow(
            _contract_local_edges, "node bigint, root bigint"
        )
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    (left, right), roots = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
