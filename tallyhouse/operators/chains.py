"""Resolve the root ancestors in a parent-child hierarchy."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import truncate_lineage


def find_roots(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Return each node's ``root`` (its first ancestor with no parent) and ``depth`` (the distance to that root).

    ``edges`` must have one row per node, with a non-null parent. Both results are null if the chain reaches a cycle.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of n edges takes about log2(n)
    iterations. Every unresolved acyclic chain has a node that resolves in the next iteration, so once an iteration
    makes no progress, only cycles and the nodes leading into them remain.
    """
    paths = truncate_lineage(
        edges.selectExpr(node, f"{parent} AS root", "1L AS depth", "false AS is_done")
    )
    unresolved_count = None
    while unresolved_count != 0:
        next_hops = paths.selectExpr(
            f"{node} AS root",
            "root AS next_root",
            "depth AS next_depth",
            "is_done AS next_is_done",
        )
        paths = truncate_lineage(
            lookup(paths, next_hops, ["root"]).selectExpr(
                node,
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_is_done, true) AS is_done",
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT is_done").count()
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        node, "if(is_done, root, NULL) AS root", "if(is_done, depth, NULL) AS depth"
    )
