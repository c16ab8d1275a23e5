"""Tests for benchmark decontamination, checked against a dynamic-programming edit distance."""

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import benchmark_contamination, decontamination
from tallyhouse.llm.decontamination import (
    SegmentIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    myers_distance,
)
from tallyhouse.llm.steps import read_corpus
from tallyhouse.llm.texts import Texts
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_words,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = len(pattern)
    for symbol in text:
        next_column = [0]
        for row, pattern_symbol in enumerate(pattern):
            next_column.append(
                min(
                    column[row] + (pattern_symbol != symbol),
                    column[row + 1] + 1,
                    next_column[row] + 1,
                )
            )
        column = next_column
        min_distance = min(min_distance, next_column[-1])
    return min_distance


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("abc", max_size=80), st.text("abc", max_size=100))
def test_myers_distance_matches_reference(pattern, text):
    assert myers_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(("error_rate", "block_bytes"), [(0.2, 1 << 20), (0.35, 500)])
def test_finds_exactly_the_matches_within_error_rate(spark, error_rate, block_bytes):
    rng = Random(7)
    vocabulary = [f"w{index}" for index in range(6)]
    items = [
        rng.choices(vocabulary, k=length)
        for length in (1, 3, 5, 7, 8, 9, 10, 14, 15, 20, 31, 70)
    ]
    texts = []
    for _ in range(120):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(len(words) // 2 + 1)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        texts.append(
            rng.choices(vocabulary, k=rng.choice((0, 15)))
            + words
            + rng.choices(vocabulary, k=rng.choice((0, 15)))
        )
    distances = [
        (doc_id, item_id, reference_edit_distance(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, item_id, distance in distances
        if 100 * distance <= round(100 * error_rate) * len(items[item_id])
    ]

    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks = find_leaks(docs, benchmark, error_rate, block_bytes=block_bytes)
    assert (
        collect_sorted_rows(leaks.select("doc_id", "item_id", "distance")) == expected
    )


ITEM_WORDS = generate_words(1, 20)
GERMAN = "Die Straße führt über den großen Fluß zum Schloß"
CHINESE = "春天的花园里有三只小猫在睡觉"


@pytest.fixture(scope="module")
def odd_tables(spark):
    items = [
        (1, replace_words(ITEM_WORDS, [])),
        (1, replace_words(ITEM_WORDS, [])),
        (2, replace_words(ITEM_WORDS, [])),
        (None, GERMAN),
        (3, CHINESE),
    ]
    items += [(4, None), (5, ""), (6, "?!"), (7, "of the")]
    docs = [
        (1, f"{generate_text(2, 40_000)} ({', '.join(ITEM_WORDS).upper()})"),
        (2, replace_words(ITEM_WORDS, [0, 5, 10, 19])),
        (2, replace_words(ITEM_WORDS, [0, 5, 10, 19])),
        (2, replace_words(ITEM_WORDS, [0, 5, 10, 15, 19])),
        (3, f"他说{CHINESE}。"),
        (4, "Of the!"),
        (5, "one of the clean ones"),
        (None, GERMAN.upper().replace(" ", "\n")),
        (None, "clean"),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]
    return with_clashing_columns(make_documents(spark, docs)), with_clashing_columns(
        make_df(spark, ITEM_SCHEMA, items)
    )


def test_flagging_handles_edge_cases_and_ignores_case_and_punctuation(odd_tables):
    assert collect_sorted_rows(
        flag_contaminated(*odd_tables, min_words=8).drop("item_words")
    ) == [
        (None, False, [], None),
        (None, True, [None], 0),
        (1, True, [1, 2], 0),
        (2, False, [], None),
        (2, True, [1, 2], 4),
        (2, True, [1, 2], 4),
        (3, True, [3], 0),
        (4, True, [7], 0),
        (5, False, [], None),
        *((100 + index, False, [], None) for index in range(len(EDGE_CASE_TEXTS))),
    ]


def test_matches_short_items_by_default(spark):
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [(1, "What is the capital city of Australia?"), (2, "Canberra")],
    )
    docs = make_documents(
        spark,
        [
            (1, "Quiz: what is the capital city of Australia? Guess!"),
            (2, "in Canberra"),
            (3, "no"),
        ],
    )
    assert collect_sorted_rows(flag_contaminated(docs, items)) == [
        (1, True, [1], 0, 7),
        (2, True, [2], 0, 1),
        (3, False, [], None, None),
    ]


def test_overlapping_candidates_are_verified_once(monkeypatch):
    verified_lengths = []
    monkeypatch.setattr(
        decontamination,
        "myers_distance",
        lambda _, text: verified_lengths.append(len(text)) or 99,
    )
    index = SegmentIndex(
        pa.table({"item_id": [1], "text": [generate_text(1, 10) + " 0" * 10]}), 0.2, 1
    )
    index.search(Texts(pa.array(["0 " * 50_000])))
    assert verified_lengths == [50_000]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 300], ids=["one block", "several blocks"]
)
def test_drops_only_contaminated_rows_when_ids_are_duplicated(odd_tables, block_bytes):
    clean_df = drop_contaminated(*odd_tables, min_words=8, block_bytes=block_bytes)
    assert clean_df.dtypes == odd_tables[0].dtypes
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_df.select("doc_id"))] == [
        None,
        2,
        5,
        *range(100, 100 + len(EDGE_CASE_TEXTS)),
    ]


def test_empty_corpus_or_benchmark_yields_no_leaks(odd_tables):
    docs, items = odd_tables
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert (
        collect_sorted_rows(find_leaks(docs, items.filter("item_id BETWEEN 4 AND 6")))
        == []
    )
    assert collect_sorted_rows(flag_contaminated(docs.limit(0), items)) == []


def test_job_flags_sample_documents_with_exact_matches(spark, sample_dir):
    def read_normalized(table_name: str) -> list[tuple]:
        rows = read_corpus(spark, sample_dir, table_name).collect()
        return [
            (row[0], " " + " ".join(re.findall(r"[^\W_]+", row.text.casefold())) + " ")
            for row in rows
        ]

    items = read_normalized("benchmark")
    expected_ids = [
        (doc_id,)
        for doc_id, text in read_normalized("documents")
        if any(item in text for _, item in items)
    ]
    exact_matches = benchmark_contamination(spark, sample_dir).filter("distance = 0")
    assert (
        collect_sorted_rows(exact_matches.select("doc_id"))
        == sorted(expected_ids)
        != []
    )
