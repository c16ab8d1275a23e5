"""Tests for join operators, including skew handling when one key holds a third of the rows."""

from itertools import product
from random import Random

import pytest

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.cascade import MatchStep, match_cascade
from tallyhouse.operators.joins import (
    Tolerance,
    anti_join,
    with_match_flag,
    semi_join,
    lookup,
    tolerance_join,
    skew_aware_join,
    with_group_aggregates,
)
from tallyhouse.operators.salting import find_hot_keys, salted_join
from tests.building import make_df
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and lower the thresholds to trigger skew handling."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def count_skew_joins(df) -> int:
    df.collect()
    return get_physical_plan(df).count("skew=true")


def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    totals_df = skewed.groupBy("key").agg(*named_columns(rows="count(*)"))

    def summarize(joined_df):
        return (
            joined_df.groupBy("key")
            .agg(*named_columns(top="max(value DIV rows)"))
            .agg(*named_columns(top="max(top)"))
        )

    assert count_skew_joins(summarize(skewed.join(totals_df, "key", "left"))) == 0
    assert count_skew_joins(summarize(lookup(skewed, totals_df, ["key"]))) == 1


def test_skew_join_applies_to_consecutive_joins(skewed):
    counted_df = with_group_aggregates(skewed, ["key"], rows="count(*)")
    flagged_df = with_match_flag(
        counted_df, skewed.filter("key < 5000"), ["key"], "is_listed"
    )
    assert (
        count_skew_joins(
            flagged_df.groupBy("is_listed").agg(
                *named_columns(top="max(value DIV rows)")
            )
        )
        == 2
    )


def test_salted_join_splits_hot_key_without_aqe_and_matches_plain_join(
    skewed, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    lookup_df = skewed.selectExpr("key", "-key AS detail").distinct()
    hot_keys = find_hot_keys(skewed, "key")
    assert hot_keys == {0: 86}
    assert (
        find_hot_keys(skewed.filter("false"), "key")
        == find_hot_keys(skewed.selectExpr("nullif(key, 0) AS key"), "key")
        == {}
    )

    def get_max_partition_size(df) -> int:
        return max(
            count
            for _, count in df.groupBy(*named_columns(task="spark_partition_id()"))
            .count()
            .collect()
        )

    unsalted_df, salted_df = (
        salted_join(skewed, lookup_df, "key", keys, "value") for keys in ({}, hot_keys)
    )
    assert (
        get_max_partition_size(salted_df) < 6_000
        and get_max_partition_size(unsalted_df) > 30_000
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key")
    )


def test_existence_joins_ignore_null_and_duplicate_right_keys(spark):
    left_df = make_df(spark, "key int", [(1,), (2,), (None,)])
    right_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(semi_join(left_df, right_df, ["key"])) == [(1,)]
    assert collect_sorted_rows(anti_join(left_df, right_df, ["key"])) == [(None,), (2,)]
    assert collect_sorted_rows(with_match_flag(left_df, right_df, ["key"], "hit")) == [
        (None, False),
        (1, True),
        (2, False),
    ]


def test_null_safe_lookup_is_opt_in(spark):
    df = make_df(spark, "a string, b string", [(None, "x"), ("x", None), ("", "x")])
    lookup_df = make_df(spark, "a string, b string, value int", [(None, "x", 1)])
    assert [
        row[2] for row in collect_sorted_rows(lookup(df, lookup_df, ["a", "b"]))
    ] == [None, None, None]
    assert [
        row[2]
        for row in collect_sorted_rows(
            lookup(df, lookup_df, ["a", "b"], nulls_match=True)
        )
    ] == [1, None, None]


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_aware_join(
            make_df(spark, "key int", []), make_df(spark, "key bigint", []), ["key"]
        )


def test_tolerance_join_matches_brute_force(spark):
    rng = Random(3)
    left_rows, right_rows = (
        [
            (rng.choice("ab"), row_id, rng.randrange(-90, 90), rng.randrange(-40, 40))
            for row_id in range(300)
        ]
        for _ in range(2)
    )
    expected = [
        (left[1], right[1])
        for left, right in product(left_rows, right_rows)
        if left[0] == right[0]
        and abs(left[2] - right[2]) < 5
        and abs(left[3] - right[3]) < 3
    ]
    joined_df = tolerance_join(
        make_df(
            spark,
            "key string, left_id int, x int, y int",
            [*left_rows, ("a", -1, None, 0)],
        ),
        make_df(
            spark,
            "key string, right_id int, u int, v int",
            [*right_rows, ("a", -1, None, 0)],
        ),
        ["key"],
        [Tolerance("x", "u", 5), Tolerance("y", "v", 3)],
    )
    assert collect_sorted_rows(joined_df.select("left_id", "right_id")) == sort_rows(
        expected
    )


def test_tolerance_join_avoids_cartesian_product_within_key(spark):
    left_df = spark.range(300_000).selectExpr("'same' AS key", "id * 10 AS x")
    right_df = spark.range(300_000).selectExpr("'same' AS key", "id * 10 + 1 AS y")
    assert (
        tolerance_join(left_df, right_df, ["key"], [Tolerance("x", "y", 5)]).count()
        == 300_000
    )


def test_cascade_keeps_all_matches_from_first_successful_step(spark):
    left_df = make_df(
        spark,
        "id int, code string, x int",
        [(1, "AB", 0), (2, "AZ", 0), (3, "AZ", 50), (4, "", 0), (5, None, 0)],
    )
    right_df = make_df(
        spark,
        "target int, name string, y int",
        [(10, "AB", 99), (11, "AC", 1), (12, "AD", 2), (13, "", 0)],
    )
    steps = [
        MatchStep("code", "name"),
        MatchStep("left(code, 1)", "left(name, 1)", (Tolerance("x", "y", 3),)),
    ]
    matches_df = match_cascade(left_df, right_df, "id", steps).select(
        "id", "target", "match_step"
    )
    assert collect_sorted_rows(matches_df) == [(1, 10, 1), (2, 11, 2), (2, 12, 2)]
