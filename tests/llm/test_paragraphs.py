"""Tests for paragraph and passage deduplication."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import paragraph_dedup, paragraphs, steps, tiles
from tallyhouse.llm.paragraphs import Banding, remove_duplicate_spans
from tests.comparing import collect_sorted_rows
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


def shingles_of(line: str) -> set[tuple]:
    words = line.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(5)))) or {tuple(words)}


def test_tuned_lsh_banding_reaches_target_recall():
    banding = Banding.tuned(0.8, 0.999)
    assert banding == Banding(bands=14, rows=4)
    assert Banding.tuned(0.05, 0.999).recall(0.05) >= 0.999

    def measure_collision_rate(
        n_shared: int, n_unique: int, n_pairs: int = 4000
    ) -> float:
        hashes = np.random.default_rng(1).integers(
            0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
        )
        sizes = np.full(n_pairs, n_shared + n_unique)
        left, right = (
            banding.buckets(sizes, side.ravel())
            for side in (hashes[:, :-n_unique], hashes[:, n_unique:])
        )
        return (left == right).any(axis=1).mean()

    assert measure_collision_rate(n_shared=40, n_unique=5) >= 0.997
    assert measure_collision_rate(n_shared=10, n_unique=20) == pytest.approx(
        banding.recall(0.2), abs=0.01
    )


@pytest.mark.parametrize(
    "broadcast_rows", [steps.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_keeps_first_paragraph_of_each_similarity_cluster(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", broadcast_rows)
    rng, lines = Random(3), []
    for seed, length in enumerate((3, 29, 30, 45, 64, 70, 130, 200)):
        lines += [
            replace_words(
                generate_words(seed, length),
                rng.sample(range(length), rng.randrange(length // 30 + 2)),
            )
            for _ in range(9)
        ]
    rng.shuffle(lines)
    shingle_sets = list(map(shingles_of, lines))
    pairs = combinations(range(len(lines)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if 5 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * len(shingle_sets[i] | shingle_sets[j])
    ]
    expected_lines = [
        line
        for index, (line, root) in enumerate(
            zip(lines, find_connected_components(len(lines), edges))
        )
        if root == index
    ]
    assert len(set(expected_lines)) < len(set(lines))

    # Windows are only compared across documents, so a single document isolates paragraph-level deduplication.
    ((text,),) = collect_sorted_rows(
        remove_duplicate_spans(make_documents(spark, [(1, "\n".join(lines))])).select(
            "text"
        )
    )
    assert text.splitlines() == expected_lines


PARAGRAPH = generate_words(1, 200)
PASSAGE = generate_text(2, 50)
SHORT_LINES = "\n".join(generate_text(seed, 11) for seed in range(3, 8))
FOOTER = generate_text(8, 29)
LONG_TEXT = "\n".join(generate_text(seed, 100) for seed in range(1000, 1400))
CASES = {
    1: f"{replace_words(PARAGRAPH, [])}\n{generate_text(10, 90)} {PASSAGE} {generate_text(11, 90)}\n{SHORT_LINES}\nbetween\n{FOOTER}",
    2: f"héllo\n{replace_words(PARAGRAPH, [0, 100, 199]).title().replace('É', 'é')}\n\nwörld",
    3: f"before{generate_text(13, 90)}before {PASSAGE} after{generate_text(14, 90)}",
    4: f"above\n{SHORT_LINES}\nbelow\n{FOOTER}",
    5: LONG_TEXT,
    6: LONG_TEXT,
    7: f"intro {LONG_TEXT[-900:]}",
    8: f"own words\n{FOOTER}",
}


@pytest.fixture(scope="module")
def results(spark) -> dict:
    id_edge_cases = [
        (None, f"no id\n{replace_words(PARAGRAPH, [50])}"),
        (2, CASES[2]),
        (1, CASES[1]),
        (None, None),
    ]
    docs = make_documents(
        spark, [*CASES.items(), *enumerate(EDGE_CASE_TEXTS, start=100), *id_edge_cases]
    )
    rows = remove_duplicate_spans(with_clashing_columns(docs)).collect()
    assert len(rows) == docs.count()
    return {
        doc_id: [row for row in rows if row.doc_id == doc_id]
        for doc_id in {row.doc_id for row in rows}
    }


def test_preserves_first_occurrences_and_edge_case_texts(results):
    for doc_id, text in [
        (1, CASES[1]),
        (5, LONG_TEXT),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]:
        assert {
            (row.has_repeats, row.removed_bytes, row.text) for row in results[doc_id]
        } == {(False, 0, text)}


def test_removes_whole_near_duplicate_paragraph_from_duplicate_and_null_id_rows(
    results,
):
    assert [row.text for row in results[2]] == ["héllo\nwörld"] * 2
    assert {row.text for row in results[None]} == {"no id\n", None}
    n_bytes = len(CASES[2].encode())
    assert (
        [tuple(span) for span in results[2][0].removed],
        results[2][0].removed_bytes,
    ) == ([(7, n_bytes - 6)], n_bytes - 13)


def test_removes_inline_passage_and_preserves_surrounding_text(results):
    ((start, end),) = results[3][0].removed
    removed_text = CASES[3].encode()[start:end].decode()
    assert removed_text in f"{PASSAGE} " and len(removed_text.split()) >= 30


def test_removes_multiline_passage_and_short_boilerplate(results):
    assert (results[4][0].text, results[4][0].has_passages) == ("above\nbelow\n", True)
    assert (
        results[8][0].text,
        results[8][0].has_repeats,
        results[8][0].has_passages,
    ) == ("own words\n", True, False)


def test_empties_exact_duplicate_and_scans_long_texts_in_full(results):
    assert results[6][0].text == ""
    assert results[7][0].text.startswith("intro") and len(results[7][0].text) < 200


def test_job_removes_reference_duplicates_and_preserves_unique_lines(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            steps.read_corpus(spark, sample_dir).select("doc_id", "text")
        )
    )
    lines = [
        (doc_id, match)
        for doc_id, text in texts.items()
        for match in re.finditer(rb"\S.*", text.encode())
    ]
    shingle_sets, inverted_index, edges = (
        [shingles_of(match[0].decode()) for _, match in lines],
        defaultdict(list),
        [],
    )
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(j for shingle in shingles for j in inverted_index[shingle])
        edges += [
            (j, i)
            for j, n_shared in overlaps.items()
            if 9 * n_shared >= 4 * (len(shingles) + len(shingle_sets[j]))
        ]
        for shingle in shingles:
            inverted_index[shingle].append(i)
    is_duplicate = [
        root < i for i, root in enumerate(find_connected_components(len(lines), edges))
    ]

    removed_spans = dict(
        paragraph_dedup(spark, sample_dir).select("doc_id", "removed").collect()
    )
    is_removed = [
        any(
            start <= match.start() and match.end() <= end
            for start, end in removed_spans[doc_id]
        )
        for doc_id, match in lines
    ]
    assert sum(map(min, is_removed, is_duplicate)) >= 0.99 * sum(is_duplicate) > 1000
    is_novel = [
        all(inverted_index[shingle][0] == i for shingle in shingles)
        for i, shingles in enumerate(shingle_sets)
    ]
    assert sum(map(min, is_removed, is_novel)) <= 0.001 * sum(is_novel)


def test_templated_lines_just_below_threshold_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    original_verify, pair_counts = tiles._verified, []
    monkeypatch.setattr(
        tiles,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    lines = generate_near_miss_texts(1500)
    assert (
        not remove_duplicate_spans(make_documents(spark, [(1, "\n".join(lines))]))
        .first()
        .has_repeats
    )
    assert sum(pair_counts) < 30 * len(lines)


def test_candidate_passages_are_verified_by_similarity(spark, monkeypatch):
    # Simulate a hash collision: every window gets the same key and spans the first 700 bytes of its text.
    original_passages = paragraphs._passages
    collision_columns = {"key": lit(0), "start": lit(0), "end": lit(700)}
    monkeypatch.setattr(
        paragraphs,
        "_passages",
        lambda windows, removed_spans: original_passages(
            windows.withColumns(collision_columns), removed_spans
        ),
    )
    prefixes = [
        replace_words(PARAGRAPH, []),
        generate_text(20, 200),
        replace_words(PARAGRAPH, [40]),
    ]
    texts = [
        f"{prefix} {generate_text(seed, 200)}"
        for seed, prefix in enumerate(prefixes, start=21)
    ]
    result = remove_duplicate_spans(make_documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(result.select("doc_id", "removed_bytes")) == [
        (0, 0),
        (1, 0),
        (2, 700),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_duplicate_spans(make_documents(spark, []))) == []
