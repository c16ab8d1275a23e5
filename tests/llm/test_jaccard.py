"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tallyhouse.definitions import get_definition_sql
from tallyhouse.llm import jaccard, near_duplicate_groups, steps, tiles
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    count_similar_docs,
    find_similar_pairs,
    find_similarity_groups,
)
from tallyhouse.llm.tiles import Similarity
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents,
    replace_words,
    generate_near_miss_texts,
    generate_words,
    generate_text,
    with_clashing_columns,
)


def reference_shingles(text: str | None, shingle_size: int) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def reference_similar_pairs(
    shingle_sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a
        and (100 + threshold_percent) * len(a & b)
        >= threshold_percent * (len(a) + len(b))
    ]


def reference_groups(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for _, text in rows
    ]
    roots = find_connected_components(
        len(rows), reference_similar_pairs(shingle_sets, similarity.percent)
    )
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min(row[0] for row, other_root in zip(rows, roots) if other_root == root),
            roots.count(root),
        )
        for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots)
    )


def make_similarity_cases() -> list[tuple]:
    """Build rows on both sides of the threshold and size-band boundaries, plus transitive chains and boilerplate."""
    rng = Random(5)
    texts = [*EDGE_CASE_TEXTS, None, "", "ONE", "two\nwords", "été ÉTÉ", "ÉTÉ été"]
    for seed, length in enumerate((9, 20, 36, 37, 68, 70, 132, 140, 260)):
        words = generate_words(seed, length)
        texts += [
            replace_words(
                words, rng.sample(range(length), rng.randrange(length // 25 + 2))
            )
            for _ in range(7)
        ]
        texts += [
            " ".join(words[: round(length * fraction)])
            for fraction in (0.62, 0.78, 0.81, 0.84)
        ]
    chain = generate_words(20, 400)
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 296, 11)]
    texts += [
        f"{generate_text(21, 100)} {generate_text(30 + suffix_length, suffix_length)}"
        for suffix_length in range(8, 40)
    ]
    texts += [
        generate_text(22, 30_000),
        replace_words(generate_words(22, 30_000), range(0, 30_000, 50)),
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def test_groups_match_brute_force(spark):
    rows = make_similarity_cases()
    assert collect_sorted_rows(
        find_similarity_groups(with_clashing_columns(make_documents(spark, rows)))
    ) == reference_groups(rows, Similarity())


def test_groups_are_independent_of_slice_bucket_and_broadcast_settings(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(tiles, "SLICE_SETS", 3)
    monkeypatch.setattr(jaccard, "_LIKELY_BUCKETS", 1)
    monkeypatch.setattr(steps, "BROADCAST_ROWS", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = make_similarity_cases()
    similarity = Similarity(shingle_words=3, percent=75)
    assert collect_sorted_rows(
        find_similarity_groups(make_documents(spark, rows), similarity)
    ) == reference_groups(rows, similarity)


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SLICE_SETS", 4)
    texts = list(dict.fromkeys(text for _, text in make_similarity_cases()))
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in reference_similar_pairs(shingle_sets, 80)
    ]
    assert 0.8 in [pair[-1] for pair in expected]
    assert_same_rows(
        collect_sorted_rows(
            find_similar_pairs(make_documents(spark, enumerate(texts + texts[20:30])))
        ),
        expected,
    )


def test_similar_doc_counts_match_brute_force(spark):
    rows = make_similarity_cases()
    rows += [
        *rows[20:30],
        *((2000 + i, rows[40][1]) for i in range(5)),
        (None, rows[41][1]),
    ]
    shingle_sets = [reference_shingles(text, 5) for _, text in rows]
    degrees = Counter(
        node for pair in reference_similar_pairs(shingle_sets, 80) for node in pair
    )
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(rows[:-1], key=lambda row: -row[0])
    }
    expected = [
        (doc_id, min_id_by_text[text] if shingle_sets[i] else None, degrees[i])
        for i, (doc_id, text) in enumerate(rows)
    ]
    assert collect_sorted_rows(
        count_similar_docs(with_clashing_columns(make_documents(spark, rows)))
    ) == sort_rows(expected)


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    original_verify, pair_counts = tiles._verified, []
    monkeypatch.setattr(
        tiles,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    words = generate_words(1, 120)
    near_duplicates = [
        (doc_id, replace_words(words, [doc_id % 120], f"copy{doc_id}-"))
        for doc_id in range(3000)
    ]
    assert collect_sorted_rows(
        find_similarity_groups(make_documents(spark, near_duplicates))
        .select("component_id", "group_size")
        .distinct()
    ) == [(0, 3000)]
    assert sum(pair_counts) < 8 * len(near_duplicates)


def test_templated_pages_just_below_threshold_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    original_verify, pair_counts = tiles._verified, []
    monkeypatch.setattr(
        tiles,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    pages = generate_near_miss_texts(10_000)
    groups = find_similarity_groups(
        make_documents(spark, enumerate([*pages, f"{pages[7]} more"]))
    )
    assert collect_sorted_rows(
        groups.filter("group_size > 1").select("doc_id", "component_id")
    ) == [(7, 7), (10_000, 7)]
    assert sum(pair_counts) < 8 * len(pages)


@pytest.fixture(scope="module")
def odd_rows(spark):
    base_words = generate_words(1, 60)
    null_id_text = generate_text(2, 60)
    unique_text = generate_text(3, 60)
    return make_documents(
        spark,
        [
            (5, replace_words(base_words, [59]), "en", "b"),
            (5, replace_words(base_words, [59]), "en", "a"),
            (7, replace_words(base_words, []), None, None),
            (None, replace_words(base_words, [])),
            (None, null_id_text),
            (None, null_id_text),
            (7, unique_text),
            (8, None),
            (8, None),
            (9, None),
            (10, " "),
        ],
    )


def test_groups_preserve_rows_with_null_and_duplicate_ids(odd_rows):
    assert Counter(collect_sorted_rows(find_similarity_groups(odd_rows))) == {
        (5, 56, 5, 4): 2,
        (7, 56, 5, 4): 1,
        (None, 56, 5, 4): 1,
        (None, 56, None, 2): 2,
        (7, 56, 7, 1): 1,
        (8, 0, 8, 2): 2,
        (9, 0, 9, 1): 1,
        (10, 0, 10, 1): 1,
    }


@pytest.mark.parametrize(
    "broadcast_rows", [steps.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    odd_rows, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", broadcast_rows)
    docs = with_clashing_columns(odd_rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated.select("doc_id", "source")) == [
        (None, "web"),
        (5, "a"),
        *((doc_id, "web") for doc_id in (7, 8, 9, 10)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_similarity_groups(make_documents(spark, []))) == []


def test_job_matches_sql_definition(spark, sample_dir):
    assert assert_matches_sql(
        near_duplicate_groups(spark, sample_dir),
        sample_dir,
        get_definition_sql("near_duplicate_groups"),
    )
