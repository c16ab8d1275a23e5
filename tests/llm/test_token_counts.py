"""Tests for token counting, compared with running the tokenizer libraries on the full texts."""

import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import document_token_counts, token_counts
from tallyhouse.llm.pre_tokens import HashTable, encode_texts
from tallyhouse.llm.steps import read_corpus
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.token_counts import count_tokens, build_token_count_lookup
from tallyhouse.llm.vocabulary import Vocabulary
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

PIECES = (
    *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2028\u3000\u200b",
    " ",
    " ",
    "the",
    "The",
    "'s",
    "'",
    "ll",
    "12",
    "é",
    "\u0301",
    "Σ",
    "İ",
    "ß",
    "日本",
    "😀",
    "...",
    "<|endoftext|>",
    "<|",
    "|>",
    "<|ENDOFTEXT|>",
    "\x00",
)


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".json"):
        return list(
            map(
                len,
                Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False),
            )
        )
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(map(len, Vocabulary.read(name).encoder().encode(texts)))


@pytest.mark.parametrize(
    "name",
    [
        "word_bpe_49k.json",
        "byte_bpe_50k.json",
        "byte_bpe_50k.tiktoken",
        "piece_bpe_32k.model",
    ],
)
def test_counts_match_tokenizer_library_on_edge_cases(spark, name):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *("".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(3000)),
    ]
    doc_ids = [None, None, 1, 1, *range(len(texts) - 4)]
    vocabulary = Vocabulary.read(name)
    non_null_texts = [text or "" for text in texts]
    assert vocabulary.encoder().respects_word_ends == (not name.endswith(".model"))
    counts_df = count_tokens(
        with_clashing_columns(make_documents(spark, zip(doc_ids, texts))), vocabulary
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        zip(
            doc_ids,
            (len(text.encode()) for text in non_null_texts),
            reference_token_counts(name, non_null_texts),
        )
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"]
)
def test_token_ids_match_full_text_encoding_with_cold_and_warm_cache(name):
    rng = Random(3)
    vocabulary = Vocabulary.read(name, quote_special=True)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(3000)),
    ]
    for batch in (texts, texts, [""]):
        counts, ids = encode_texts(vocabulary, Texts(pa.array(batch)))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == vocabulary.encoder().encode(batch)


def test_broadcast_lookup_contains_frequent_pre_tokens_and_takes_precedence(spark):
    vocabulary = Vocabulary.read("word_bpe_49k.json")
    docs = make_documents(spark, [(1, "see the cat, the cat, the end")])
    hashes = Texts(pa.array([" the", " cat,", " end"])).lines().hashes
    table = build_token_count_lookup(docs, vocabulary)
    assert table.get(hashes).tolist() == [1, 2, -1]
    for lookup in (table, HashTable(1)):
        assert collect_sorted_rows(count_tokens(docs, vocabulary, lookup)) == [
            (1, 29, 9)
        ]
    table.put(hashes[:1], np.array([100]))
    assert collect_sorted_rows(count_tokens(docs, vocabulary, table)) == [(1, 29, 306)]


def test_per_partition_top_pre_tokens_merge_into_global_top_k(spark, monkeypatch):
    monkeypatch.setattr(
        token_counts, "_ROWS_PER_MERGE", 2 * token_counts.FREQUENT_PRE_TOKENS
    )
    # Within each document, the shared word is less frequent than any document-specific word.
    texts = [
        "".join(f" w{doc_id}x{word_id}" * 3 for word_id in range(30_000)) + " the" * 2
        for doc_id in range(8)
    ]
    table = build_token_count_lookup(
        make_documents(spark, enumerate(texts)).repartition(8),
        Vocabulary.read("word_bpe_49k.json"),
    )
    pre_tokens = [
        " the",
        *(f" w{doc_id}x{word_id}" for doc_id in range(8) for word_id in range(30_000)),
    ]
    lengths = table.get(Texts(pa.array(pre_tokens)).lines().hashes)
    assert lengths[0] == 1
    assert 50_000 < np.count_nonzero(lengths > 0) <= token_counts.FREQUENT_PRE_TOKENS


def test_full_hash_table_evicts_entries_without_returning_wrong_values():
    hashes = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
    table = HashTable(4)
    table.put(hashes, np.arange(500))
    values = table.get(hashes)
    assert (
        np.flatnonzero(values >= 0).tolist() == values[values >= 0].tolist()
        and np.count_nonzero(values >= 0) == 16
    )


def test_empty_input_returns_no_rows_and_unknown_vocabulary_format_raises(spark):
    assert (
        collect_sorted_rows(
            count_tokens(
                make_documents(spark, []), Vocabulary.read("word_bpe_49k.json")
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="choose from"):
        Vocabulary.read("vocabulary.txt")


def test_job_counts_sample_corpus_tokens_without_shuffle(spark, sample_dir):
    docs = collect_sorted_rows(read_corpus(spark, sample_dir).select("doc_id", "text"))
    counts = reference_token_counts("word_bpe_49k.json", [text for _, text in docs])
    result = document_token_counts(spark, sample_dir)
    assert collect_sorted_rows(result) == [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(docs, counts)
    ]
    assert "Exchange" not in get_physical_plan(result)
