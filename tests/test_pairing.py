"""Tests for one-to-one matching and graph operators against pure Python reference implementations."""

from itertools import pairwise, product
from random import Random

import pytest

from tallyhouse.banking import one_to_one_deposit_match
from tallyhouse.definitions import get_definition_sql
from tallyhouse.operators import components
from tallyhouse.operators.chains import find_roots
from tallyhouse.operators.greedy import pair_closest
from tallyhouse.operators.pairing import pair_in_order
from tests.building import make_df
from tests.comparing import sort_rows, query_tables, collect_sorted_rows

ITEM_COLUMNS = "id bigint, key string, amount int, day int"


def greedy(candidates) -> list[tuple]:
    matched_left_ids = set()
    matched_right_ids = set()
    matches = []
    for *distances, left_id, right_id in sorted(candidates):
        if left_id not in matched_left_ids and right_id not in matched_right_ids:
            matched_left_ids.add(left_id)
            matched_right_ids.add(right_id)
            matches.append((*distances, left_id, right_id))
    return matches


def assert_matches_greedy_pairing(
    spark, left_rows: list[tuple], right_rows: list[tuple]
) -> None:
    candidates = (
        (abs(a[2] - b[2]), abs(a[3] - b[3]), a[0], b[0])
        for a, b in product(left_rows, right_rows)
        if a[1] == b[1]
    )
    expected = greedy(pair for pair in candidates if pair[0] < 2 and pair[1] < 3)
    rows_with_nulls = [(-1, None, 0, 0), (-2, "a", None, 0), (-3, "a", 0, None)]
    input_dfs = (
        make_df(spark, ITEM_COLUMNS, rows + rows_with_nulls)
        for rows in (left_rows, right_rows)
    )
    assert collect_sorted_rows(pair_closest(*input_dfs, 2, 3)) == expected


def test_pair_closest_handles_many_ties(spark):
    rng = Random(11)
    left_rows, right_rows = (
        [
            (row_id, rng.choice("abcdefgh"), rng.randrange(4), rng.randrange(4))
            for row_id in range(size)
        ]
        for size in (70, 60)
    )
    assert_matches_greedy_pairing(spark, left_rows, right_rows)


def test_best_matches_shrink_graph_before_connected_components(spark, monkeypatch):
    edge_counts = []
    find_components = components.connected_components
    monkeypatch.setattr("tallyhouse.operators.greedy.FEW_LINKS", 300)
    monkeypatch.setattr(
        "tallyhouse.operators.greedy.connected_components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or find_components(edges_df),
    )
    rng = Random(5)
    cells = list(product(range(24), repeat=2))
    left_rows, right_rows = (
        [(n, "a", *cell) for n, cell in enumerate(rng.sample(cells, 350) + cells[:9])]
        for _ in range(2)
    )
    assert_matches_greedy_pairing(spark, left_rows, right_rows)
    assert 0 < edge_counts[0] <= 300


def test_pair_closest_handles_duplicate_groups_with_overlapping_candidates(spark):
    rng = Random(2)
    left_rows = [(row_id, "a", 0, 2 * rng.randrange(4)) for row_id in range(500)]
    right_rows = [(row_id, "a", 0, 2 * rng.randrange(4) + 1) for row_id in range(450)]
    assert_matches_greedy_pairing(spark, left_rows, right_rows)


def test_pair_closest_resolves_tied_chain_with_sublinear_job_count(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sc, job_counts = spark.sparkContext, {}
    for length in (1000, 100_000):
        monkeypatch.setattr(components, "LINKS_PER_TASK", length // 2)
        left_df, right_df = (
            spark.range(length).selectExpr(
                "id", "'a' AS key", f"2 * id + {offset} AS amount", "0 AS day"
            )
            for offset in (0, 1)
        )
        sc.setJobGroup(f"chain-{length}", "each pair waits for the one before it")
        counts_df = pair_closest(left_df, right_df, 2, 3).selectExpr(
            "count(DISTINCT left_id)", "count_if(left_id != right_id)"
        )
        assert tuple(counts_df.first()) == (length, 0)
        job_counts[length] = len(
            sc.statusTracker().getJobIdsForGroup(f"chain-{length}")
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[100_000] < 2.5 * job_counts[1000]


@pytest.mark.parametrize(
    "day", ["5", "int(4 + id % 2 * 2)"], ids=["one_kind", "two_tied_kinds"]
)
def test_pair_closest_avoids_cartesian_product_for_duplicate_values(spark, day):
    left_df = spark.range(60_000).selectExpr(
        "id", "'a' AS key", "1 AS amount", "5 AS day"
    )
    right_df = spark.range(50_000).selectExpr(
        "id + 7 AS id", "'a' AS key", "1 AS amount", f"{day} AS day"
    )
    pairs_df = pair_closest(left_df, right_df, 2, 3)
    assert tuple(
        pairs_df.selectExpr("count(*)", "count_if(right_id = left_id + 7)").first()
    ) == (50_000, 50_000)


def test_connected_components_handles_chains_stars_and_cycles_across_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(6)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    chain = nodes[:300]
    star = nodes[300:600]
    tree = nodes[600:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        (5, 5),
        (6, 7),
        (7, 6),
        (6, 7),
    ]
    edges += [(tree[i], rng.choice(tree[:i])) for i in range(1, 300) for _ in range(2)]
    expected = [
        (node, min(component))
        for component in (chain, star, tree, [6, 7])
        for node in component
        if node != min(component)
    ]
    edges_df = make_df(spark, "a bigint, b bigint", edges).repartition(8)
    assert collect_sorted_rows(components.connected_components(edges_df)) == sorted(
        expected
    )


@pytest.mark.parametrize("data", ["sample_dir", "hostile_dir"])
def test_one_to_one_deposit_match_equals_greedy_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    candidates = query_tables(
        data_dir, get_definition_sql("strict_match_candidates")
    ).fetchall()
    matches_df = one_to_one_deposit_match(spark, data_dir).select(
        "amount_gap", "day_gap", "line_id", "batch_id"
    )
    assert collect_sorted_rows(matches_df) == greedy(candidates) != sorted(candidates)


def test_pair_in_order_drops_unmatched_rows(spark):
    left_df = make_df(
        spark, "key int, a bigint", [(1, 30), (1, 10), (1, 20), (2, 40), (None, 50)]
    )
    right_df = make_df(spark, "key int, b bigint", [(1, 9), (1, 8), (None, 7)])
    assert collect_sorted_rows(pair_in_order(left_df, right_df, ["key"], "a", "b")) == [
        (1, 1, 10, 8),
        (1, 2, 20, 9),
    ]


def test_find_roots_resolves_long_chains_and_returns_null_for_cyclic_paths(spark):
    chain_edges = [(node, node - 1) for node in range(1, 41)]
    rootless_edges = [
        (100, 100),
        (101, 102),
        (102, 103),
        (103, 101),
        (104, 101),
        (105, 104),
    ]
    roots_df = find_roots(
        make_df(spark, "node bigint, parent bigint", chain_edges + rootless_edges),
        "node",
        "parent",
    )
    expected = [(node, 0, node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in rootless_edges
    ]
    assert collect_sorted_rows(roots_df) == sort_rows(expected)
