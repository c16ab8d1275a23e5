"""Greedy one-to-one matching, closest pairs first.

The result is equivalent to scanning all candidate pairs from best to worst and accepting each pair whose rows are
both still unmatched. Rows that differ only in ID form a group, identified by the ``kind`` column. Candidates are edges
between groups, so a million identical rows need no more edges than a single row. The edges are computed once.

When two groups are connected only to each other, as nearly all are, their rows are paired in ID order. When many
edges compete, mutual best matches are accepted in a few distributed rounds, which breaks large connected components
into small ones. The rest is inherently sequential: Spark sorts each component's edges, and a task streams through
them while holding only that component's unmatched IDs in memory.
"""

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit, monotonically_increasing_id

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import (
    Tolerance,
    anti_join,
    with_match_flag,
    semi_join,
    lookup,
    tolerance_join,
    skew_aware_join,
)
from tallyhouse.operators.pairing import pair_in_order
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.sources.folders import truncate_lineage

_GROUP_COLUMNS = ("is_left", "key", "amount", "day")
_GAPS = {
    "amount_gap": "bigint(abs(left_amount - right_amount))",
    "day_gap": "int(abs(left_day - right_day))",
}
_PAIR_SCHEMA = pa.schema(
    {
        "amount_gap": pa.int64(),
        "day_gap": pa.int32(),
        "left_id": pa.int64(),
        "right_id": pa.int64(),
    }
)
_PAIRS_PER_BATCH = 10_000

# With at most this many competing edges, sequential matching is faster than another distributed round.
# Rounds also stop when the fraction of edges remaining after a round is at least _PROGRESS_THRESHOLD.
FEW_LINKS = 100_000
_PROGRESS_THRESHOLD = 0.9


def pair_closest(
    left: DataFrame, right: DataFrame, amount_limit: int, day_limit: int
) -> DataFrame:
    """Return matched pairs as ``amount_gap``, ``day_gap``, ``left_id`` and ``right_id``, which is also the ranking key.

    Both sides must have a ``key`` column and integer ``id``, ``amount`` and ``day`` columns. Rows with the same key
    are candidates if both gaps are below their limits.
    """
    combined = union_by_name(
        [left.withColumn("is_left", lit(True)), right.withColumn("is_left", lit(False))]
    )
    records = truncate_lineage(
        combined.selectExpr(*_GROUP_COLUMNS, "bigint(id) AS id").dropna()
    )
    group_stats = records.groupBy(*_GROUP_COLUMNS).agg(
        *named_columns(id="min(id)", rows="count(*)")
    )
    groups = truncate_lineage(
        group_stats.withColumn("kind", monotonically_increasing_id())
    )
    tolerances = (
        Tolerance("left_amount", "right_amount", amount_limit),
        Tolerance("left_day", "right_day", day_limit),
    )
    candidates = tolerance_join(
        _select_side(groups, "left"), _select_side(groups, "right"), ["key"], tolerances
    )
    edges = truncate_lineage(
        candidates.select(
            "left_kind",
            "right_kind",
            "left_id",
            "right_id",
            *named_columns(
                **_GAPS,
                has_more="least(left_rows, right_rows) > 1",
                is_one_pair="left_rows = 1 AND right_rows = 1",
            ),
        )
    )

    ambiguous_groups = (
        _explode_endpoints(edges).groupBy("kind").count().filter("count > 1")
    )
    for side in ("left", "right"):
        edges = with_match_flag(
            edges,
            ambiguous_groups.selectExpr(f"kind AS {side}_kind"),
            [f"{side}_kind"],
            f"{side}_has_choice",
        )
    edges = truncate_lineage(
        edges.selectExpr("*", "left_has_choice OR right_has_choice AS competes")
    )
    # Each edge carries the minimum ID of both groups, so fetch members only if it competes or yields multiple pairs.
    unresolved_groups = semi_join(
        groups, _explode_endpoints(edges.filter("competes OR has_more")), ["kind"]
    ).select(*_GROUP_COLUMNS, "kind")
    members = truncate_lineage(
        skew_aware_join(records, unresolved_groups, _GROUP_COLUMNS).select(
            "kind", "is_left", "id"
        )
    )
    accepted, remaining_edges = _match_mutual_best(edges.filter("competes"))
    return union_by_name(
        [
            _pair_by_id_order(edges.filter("NOT competes"), members),
            *accepted,
            _match_by_component(remaining_edges, members),
        ]
    )


def _select_side(groups: DataFrame, side: str) -> DataFrame:
    side_groups = groups.filter("is_left" if side == "left" else "NOT is_left")
    return side_groups.selectExpr(
        "key",
        *(
            f"{name} AS {side}_{name}"
            for name in ("kind", "id", "rows", "amount", "day")
        ),
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("*", "explode(array(left_kind, right_kind)) AS kind")


def _pair_by_id_order(edges: DataFrame, members: DataFrame) -> DataFrame:
    edge_keys = ["left_kind", *_GAPS]
    edge_members = skew_aware_join(
        members,
        _explode_endpoints(edges.filter("has_more")).select("kind", *edge_keys),
        ["kind"],
    )
    left_members = edge_members.filter("is_left").selectExpr(
        *edge_keys, "id AS left_id"
    )
    right_members = edge_members.filter("NOT is_left").selectExpr(
        *edge_keys, "id AS right_id"
    )
    member_pairs = pair_in_order(
        left_members, right_members, edge_keys, "left_id", "right_id"
    )
    return union_by_name(
        pairs.select(*_PAIR_SCHEMA.names)
        for pairs in (edges.filter("NOT has_more"), member_pairs)
    )


def _match_mutual_best(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the mutual best matches from each round, and the remaining edges between unmatched rows."""
    accepted, previous_count = [], float("inf")
    while FEW_LINKS < (count := edges.count()) < _PROGRESS_THRESHOLD * previous_count:
        rank = f"struct({', '.join(_PAIR_SCHEMA.names)}, left_kind, right_kind, is_one_pair)"
        best_edges = (
            _explode_endpoints(edges)
            .groupBy("kind")
            .agg(*named_columns(link=f"min({rank})"))
            .filter("link.is_one_pair")
        )
        mutual_best = truncate_lineage(
            best_edges.groupBy("link").count().filter("count = 2").select("link.*")
        )
        accepted.append(mutual_best.select(*_PAIR_SCHEMA.names))
        remaining_edges = anti_join(
            anti_join(edges, mutual_best, ["left_kind"]), mutual_best, ["right_kind"]
        )
        edges = truncate_lineage(remaining_edges)
        previous_count = count
    return accepted, edges


def _match_by_component(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Run sequential greedy matching within each connected component.

    A component's members sort first, using sentinel gaps of -1, followed by its edges from best to worst.
    """
    roots = connected_components(
        edges.select("left_kind", "right_kind")
    ).withColumnRenamed("node", "left_kind")
    edges = lookup(edges, roots, ["left_kind"]).withColumn(
        "root", coalesce("root", "left_kind")
    )
    component_members = skew_aware_join(
        members, _explode_endpoints(edges).select("kind", "root").distinct(), ["kind"]
    )
    stream = union_by_name(
        [
            component_members.selectExpr(
                "root", "-1L AS amount_gap", "-1 AS day_gap", "kind", "id AS other"
            ),
            edges.selectExpr(
                "root", *_GAPS, "left_kind AS kind", "right_kind AS other"
            ),
        ]
    )
    return (
        stream.repartition("root")
        .sortWithinPartitions("root", *_GAPS, desc("other"))
        .mapInArrow(
            _match_partition,
            "amount_gap bigint, day_gap int, left_id bigint, right_id bigint",
        )
    )


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stream = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    pairs = (
        pair
        for _, component in groupby(stream, itemgetter(0))
        for pair in _match_component(component)
    )
    for pair_batch in batched(pairs, _PAIRS_PER_BATCH):
        yield pa.record_batch(list(zip(*pair_batch)), schema=_PAIR_SCHEMA)


def _match_component(stream: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the greedy matches for one component, breaking ties by the smallest unmatched left ID.

    Each group's unmatched IDs are stored in descending order, so the smallest is last.
    """
    unmatched_ids = defaultdict(lambda: array("q"))
    rows_by_gaps = groupby(stream, itemgetter(1, 2))
    for *_, group, row_id in next(rows_by_gaps)[1]:
        unmatched_ids[group].append(row_id)
    for gaps, tied_edges in rows_by_gaps:
        candidates = defaultdict(list)
        for *_, left_group, right_group in tied_edges:
            if unmatched_ids[left_group]:
                candidates[left_group].append(unmatched_ids[right_group])
        heap = sorted((unmatched_ids[group][-1], group) for group in candidates)
        while heap:
            _, group = heapq.heappop(heap)
            if right_ids := min(
                filter(None, candidates[group]), default=None, key=itemgetter(-1)
            ):
                yield *gaps, unmatched_ids[group].pop(), right_ids.pop()
                if unmatched_ids[group]:
                    heapq.heappush(heap, (unmatched_ids[group][-1], group))
