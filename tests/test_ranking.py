"""Tests for first, last and top-N rows per key, row numbering and running totals."""

from collections import Counter
from random import Random

import pytest

from tallyhouse.operators.ranking import (
    first_per_key,
    last_per_key,
    number_by_id,
    running_total,
    top_per_key,
)
from tests.building import make_df
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows


def test_first_and_last_per_key_return_entire_rows(spark):
    df = make_df(
        spark,
        "value string, key int, at int",
        [("z", 1, 1), (None, 1, 2), ("a", None, 5), ("a", None, 5)],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["at"])) == [
        ("a", None, 5),
        ("z", 1, 1),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["at"])) == [
        (None, 1, 2),
        ("a", None, 5),
    ]


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_key_is_exact_below_and_above_salting_threshold(spark, count):
    df = spark.range(0, 6000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    expected = [
        (key, 5998 + key - 2 * i, i + 1) for key in (0, 1) for i in range(count)
    ]
    assert collect_sorted_rows(
        top_per_key(df, ["key"], "id DESC", count, "place")
    ) == sort_rows(expected)


def test_top_per_key_applies_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], "id", 3, "place"
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df).partition("Exchange")[2]


def test_number_by_id_handles_dense_sparse_and_negative_ids(spark):
    rng = Random(5)
    ids = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (6, 23, 44, 63)
            for _ in range(80)
        }
    )
    rows = [(rng.choice("aab"), row_id) for row_id in ids]
    key_counts = Counter()
    expected = []
    for key, row_id in rows:
        key_counts[key] += 1
        expected.append((key, row_id, key_counts[key]))
    numbered_df = number_by_id(
        make_df(spark, "key string, id bigint", rng.sample(rows, len(rows))),
        ["key"],
        "id",
        "n",
    )
    assert collect_sorted_rows(numbered_df) == sort_rows(expected)


def test_blockwise_running_total_matches_plain_running_total(spark):
    df = spark.range(500).selectExpr("id % 3 AS key", "id", "id % 7 - 3 AS value")
    expected_df = running_total(df, ["key"], "id", "value", "total")
    blockwise_df = running_total(
        df, ["key"], "id", "value", "total", blocks=["id DIV 100", "id DIV 10"]
    )
    assert collect_sorted_rows(blockwise_df) == collect_sorted_rows(expected_df)
