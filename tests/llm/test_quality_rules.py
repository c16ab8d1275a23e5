"""Tests for quality rules: metrics against a pure Python reference, and filtering on synthetic and labelled data."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import quality_rules, quality_verdicts
from tallyhouse.llm.quality_rules import (
    assess_quality,
    drop_poor_quality,
    fit_references,
    jensen_shannon,
)
from tallyhouse.llm.steps import read_corpus
from tallyhouse.llm.texts import CLASSES, character_class
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    generate_text,
    with_clashing_columns,
)

ENGLISH = [generate_text(seed, 300) for seed in range(30)]
OTHER_LANGUAGE = [
    " ".join(word[::-1] + "x" for word in text.split()) for text in ENGLISH
]


def measures_of(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [(0, text, "en") for text in ENGLISH] + [
        (0, text, "xx") for text in OTHER_LANGUAGE
    ]
    ignored_rows = [
        (0, "buy now " * 9000, "en"),
        (0, generate_text(99, 200), "rare"),
        (0, None, None),
    ]
    return fit_references(
        with_clashing_columns(make_documents(spark, rows + ignored_rows)),
        common_words=len(COMMON_WORDS),
    )


def test_counts_match_python_reference(spark, references):
    rng, fragments = Random(1), [
        "a",
        "A",
        "é#",
        "<b>",
        "日本",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "a b a b a ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)),
        generate_text(1, 200_000),
    ]
    texts += [
        f"v w x y z {generate_text(2, filler_length)} v w x y z"
        for filler_length in (39, 40)
    ] + [generate_text(3, 9), generate_text(3, 10)]
    assessed = assess_quality(
        with_clashing_columns(make_documents(spark, enumerate(texts))), references
    )
    rows = collect_sorted_rows(assessed.drop("class_distance", "word_distance"))
    assert [row[1:-1] for row in rows] == list(map(measures_of, texts))
    assert [row[-2:] for row in rows[-4:]] == [(True, False), (False, True)] * 2
    assert not any(base_failed and kept for *_, base_failed, kept in rows)


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(
        np.array([[3, 3, 0], [0, 0, 7], [2, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_references_use_all_valid_texts_of_languages_with_enough_data(references):
    word_counts = Counter(" ".join(ENGLISH).split())
    class_counts = Counter(map(character_class, "".join(ENGLISH)))
    expected_shares = [
        class_counts[char_class] / class_counts.total() for char_class in CLASSES
    ]
    (english,) = [
        reference
        for reference in references
        if reference.class_shares.tolist() == pytest.approx(expected_shares)
    ]
    assert len(references) == 2
    assert sorted(english.word_shares) == pytest.approx(
        [
            *sorted(word_counts[word] / word_counts.total() for word in COMMON_WORDS),
            2 / 3,
        ]
    )


def test_smallest_of_many_languages_uses_its_own_reference(spark, monkeypatch):
    def generate_language_text(language_id: int, seed: int, n_words: int) -> str:
        suffix = "".join(chr(ord("a") + int(digit)) for digit in f"{language_id:03}")
        return " ".join(word + suffix for word in generate_words(seed, n_words))

    corpus = make_documents(
        spark, [(i, generate_language_text(i, i, 600 + i), f"x{i}") for i in range(300)]
    )
    language_references = fit_references(
        corpus, common_words=len(COMMON_WORDS), min_language_words=600
    )
    docs = make_documents(
        spark,
        [
            (1, generate_language_text(0, 999, 300), "x0"),
            (2, generate_language_text(0, 999, 300).upper(), "x0"),
        ],
    )
    assert len(language_references) == 300
    assert collect_sorted_rows(
        assess_quality(docs, language_references).select("doc_id", "kept")
    ) == [(1, True), (2, False)]

    monkeypatch.setattr(quality_rules, "MAX_REFERENCE_WORDS", 1000)
    with pytest.raises(ValueError, match="300 languages"):
        fit_references(corpus, min_language_words=600)


def test_drops_low_quality_docs_and_keeps_those_too_short_to_assess(spark, references):
    words = generate_words(77, 300)
    uppercase_spam = "!! ".join(words).upper()
    accepted_rows = [
        (1, " ".join(words), "en"),
        (1, " ".join(words), "en"),
        (None, " ".join(words), None),
        (2, OTHER_LANGUAGE[0], "en"),
        (3, uppercase_spam[:90], "en"),
        (4, " ".join(words), "rare"),
    ]
    rejected_rows = [
        (5, uppercase_spam, "en"),
        (6, uppercase_spam, None),
        (7, "### ".join(words), "en"),
        (8, None, "en"),
        (9, " ".join(word for word in words if word not in COMMON_WORDS), "en"),
        *((10, uppercase_spam, lang) for lang in ("rare", "EN", "")),
    ]
    docs = with_clashing_columns(make_documents(spark, accepted_rows + rejected_rows))
    result = drop_poor_quality(docs, references)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result.select("doc_id")) == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_small_corpus_falls_back_to_largest_language(spark):
    rows = [(n, generate_text(n, 300), "en") for n in range(3)] + [
        (9, "#! ".join(generate_words(9, 99)), "xx")
    ]
    docs = make_documents(spark, rows)
    assert collect_sorted_rows(
        drop_poor_quality(docs, fit_references(docs)).select("doc_id")
    ) == [(0,), (1,), (2,)]


def test_distances_and_verdicts_match_python_reference(spark, references):
    def compute_js_distance(left: Counter, right: Counter) -> float:
        probability_pairs = [
            (left[key] / left.total(), right[key] / right.total())
            for key in left | right
        ]
        return math.sqrt(
            sum(
                p * math.log2(2 * p / sum(pair))
                for pair in probability_pairs
                for p in pair
                if p
            )
            / 2
        )

    def assess_text(text: str) -> tuple:
        distances = []
        for language_texts in (ENGLISH, OTHER_LANGUAGE):
            common_words = dict(
                Counter(" ".join(language_texts).split()).most_common(len(COMMON_WORDS))
            )
            class_counts = (
                Counter(map(character_class, "".join(sample)))
                for sample in ([text], language_texts)
            )
            word_counts = (
                Counter(
                    word * (word in common_words) for word in " ".join(sample).split()
                )
                for sample in ([text], language_texts)
            )
            distances.append(
                (compute_js_distance(*class_counts), compute_js_distance(*word_counts))
            )
        (class_distance, word_distance), (n_words, n_characters, *_, base_failed) = min(
            distances, key=sum
        ), measures_of(text)
        is_class_outlier = (
            n_characters >= 150 and class_distance**2 > 0.22**2 + 10 / n_characters
        )
        is_word_outlier = n_words >= 25 and word_distance**2 > 0.3**2 + 6 / n_words
        return (
            not (base_failed or is_class_outlier or is_word_outlier),
            class_distance,
            word_distance,
        )

    rng, corruptions = Random(8), (str.upper, "{}##".format, "q{}".format)
    texts = [
        " ".join(
            corrupt(word) if rng.random() < corruption_rate else word
            for word in generate_words(rng.randrange(99), length)
        )
        for corrupt in corruptions
        for corruption_rate in (0, 0.2, 0.4, 0.9)
        for length in (12, 30, 200)
    ]
    expected = [(doc_id, *assess_text(text)) for doc_id, text in enumerate(texts)]
    result = assess_quality(make_documents(spark, enumerate(texts)), references)
    assert_same_rows(
        collect_sorted_rows(
            result.select("doc_id", "kept", "class_distance", "word_distance")
        ),
        expected,
    )
    assert 5 < sum(kept for _, kept, *_ in expected) < len(texts) - 5


def test_only_base_rules_apply_without_references(spark):
    empty_references = fit_references(make_documents(spark, []))
    assessed = assess_quality(
        make_documents(spark, [(1, "#! ".join(generate_words(1, 99))), (2, "short")]),
        empty_references,
    )
    assert collect_sorted_rows(assessed.select("kept", "class_distance")) == [
        (False, None),
        (True, None),
    ]
    assert (
        collect_sorted_rows(assess_quality(make_documents(spark, []), empty_references))
        == []
    )


def test_distance_rules_agree_with_sample_labels(spark, sample_dir):
    assessed = (
        quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(read_corpus(spark, sample_dir, "labels"), "doc_id")
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_sorted_rows(
        assessed.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    assert low_quality_pass_rate < 0.15 and high_quality_pass_rate > 0.99
