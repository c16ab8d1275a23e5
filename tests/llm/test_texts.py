"""Tests for vectorized text splitting and hashing, compared with plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import chunk_by_size, find_in_sorted, concat_ranges
from tallyhouse.llm.texts import Texts, character_class, apply_text_udf
from tests.comparing import collect_sorted_rows

batches = st.lists(st.text("ab\x00Zé日😀 \n\t\u00a0!#7", max_size=40), max_size=6)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def make_texts(strings: list[str]) -> Texts:
    return Texts(pa.array(["cut off", *strings], pa.string())[1:])


def words_of(text: str) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text)


def assert_hashes_match_one_to_one(hashes: np.ndarray, values: list) -> None:
    assert len(hashes) == len(values)
    assert (
        len(set(hashes.tolist()))
        == len(set(values))
        == len(set(zip(hashes.tolist(), values)))
    )


@hypothesis_settings
@given(batches)
def test_words_respect_text_boundaries_and_hash_by_content(strings):
    texts = make_texts(strings)
    words = texts.words()
    expected = [word for text in strings for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in strings]
    assert [
        texts.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert_hashes_match_one_to_one(words.hashes, expected)


@hypothesis_settings
@given(batches, st.integers(1, 3))
def test_window_hashes_depend_on_words_not_position(strings, width):
    expected = [
        tuple(words[i : i + width])
        for words in map(words_of, strings)
        for i in range(len(words) - width + 1)
    ]
    assert_hashes_match_one_to_one(
        make_texts(strings).words().windows(width)[1], expected
    )


@hypothesis_settings
@given(batches)
def test_every_byte_has_the_class_of_its_character(strings):
    expected = [
        character_class(character)
        for character in "".join(strings)
        for _ in character.encode()
    ]
    assert make_texts(strings).classes.tolist() == expected


def test_long_word_hashes_are_sensitive_to_byte_position_and_block_order():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * 8 + suffix for suffix in ("b" * 8 + "c" * 8, "c" * 8 + "b" * 8)
    ]
    assert_hashes_match_one_to_one(make_texts([" ".join(words)]).words().hashes, words)


def test_array_helpers():
    assert concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]
    assert list(chunk_by_size(np.array([2, 2, 9, 1, 3]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert find_in_sorted(np.array([2, 4]), np.array([1, 2, 3, 4, 5])).tolist() == [
        -1,
        0,
        -1,
        1,
        -1,
    ]


def test_text_udf_sanitizes_nulls_and_invalid_utf8(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (NULL), (string(X'61FF62')) AS corrupted_on_purpose (text)"
    )
    result = df.select(
        apply_text_udf(spark, lambda texts: texts.strings.cast(pa.string()), "string")
    )
    assert collect_sorted_rows(result) == [("",), ("a\ufffdb",)]
