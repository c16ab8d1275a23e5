"""Tests for tokenizer alignment, compared with brute-force boundaries and links. The garbled texts are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import token_alignment, tokenizer_alignment, vocabulary_map
from tallyhouse.llm.steps import read_corpus, store
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.token_alignment import (
    Alignment,
    align_tokens,
    coalesce_intervals,
    pair_counts,
    score_links,
    token_groups,
)
from tallyhouse.llm.vocabulary import Vocabulary
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = (
    *"   \t\n\r\x00\x1c\u00a0\u3000",
    "the",
    "'s",
    "1234",
    "é",
    "日本語",
    "😀",
    "🫠",
    "...",
    "<|endoftext|>",
    "<s>",
)


@pytest.fixture(scope="module")
def sides() -> list[Vocabulary]:
    return [
        Vocabulary.read(name, quote_special=True)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


@pytest.fixture(scope="module")
def groups_of(sides):
    """Return a function that computes a text's aligned token groups as (start, end, ids_a, ids_b) tuples."""
    tokenizer = Tokenizer.from_buffer(sides[0].content)
    processor = SentencePieceProcessor(model_proto=sides[1].content)
    tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text: str | None) -> list[tuple]:
        encoding_a = tokenizer.encode(f" {text}", add_special_tokens=False)
        ids_b = processor.encode(text or "")
        token_bytes_b = [
            piece_to_bytes(processor.id_to_piece(piece_id)) for piece_id in ids_b
        ]
        if not text or b"".join(token_bytes_b) != f" {text}".encode():
            return []
        boundaries_a, boundaries_b = (
            {
                offset: index
                for index, offset in enumerate(accumulate(map(len, tokens), initial=-1))
            }
            for tokens in (encoding_a.tokens, token_bytes_b)
        )
        ids_a = encoding_a.ids
        return [
            (
                start,
                end,
                ids_a[boundaries_a[start] : boundaries_a[end]],
                ids_b[boundaries_b[start] : boundaries_b[end]],
            )
            for start, end in pairwise(
                sorted(boundaries_a.keys() & boundaries_b.keys())
            )
        ]

    return compute_groups


def links_of(groups: list[tuple]) -> Counter:
    links = Counter()
    for _, _, ids_a, ids_b in groups:
        for (id_a, count_a), (id_b, count_b) in product(
            Counter(ids_a).items(), Counter(ids_b).items()
        ):
            links[id_a, id_b] += count_a * count_b
    return links


def expected_rows(rows: list[tuple], groups_of) -> tuple[list[tuple], list[tuple]]:
    """Return the expected document scores and token pair counts."""
    doc_groups = [groups_of(text) for _, text in rows]
    doc_links = list(map(links_of, doc_groups))
    counts = Counter(pair for links in doc_links for pair in links)
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    scores = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (2, 3)),
            len(groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group[2:])
                for group in groups
            ),
            links.total(),
            sum(
                link_count
                for pair, link_count in links.items()
                if counts[pair] == max_counts[pair[0]]
            ),
            sum(link_count * counts[pair] for pair, link_count in links.items()),
        )
        for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links)
    ]
    return sort_rows(scores), sort_rows(
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a literal ▁ reads as a space",
        generate_text(1, 150_000),
        "-" * 5000 + "=" * 5000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(1500)]
    return [*enumerate(texts), (None, "no id"), (None, None), (3, "one"), (3, "other")]


def test_coalesces_overlapping_but_not_adjacent_intervals():
    starts, ends = np.array(
        [[0, 2, 9, 12, 0, 3, 4, 9, 10], [2, 9, 12, 13, 3, 4, 9, 10, 13]]
    )
    assert coalesce_intervals(starts, ends, np.repeat([0, 1], [4, 5])).tolist() == [
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
    ]


def test_groups_end_at_shared_token_boundaries(spark, sides, groups_of, odd_rows):
    rows = [row for row in odd_rows if len(row[1] or "") < 100_000]
    groups = token_groups(with_clashing_columns(make_documents(spark, rows)), *sides)
    assert collect_sorted_rows(groups) == sort_rows(
        (doc_id, *group) for doc_id, text in rows for group in groups_of(text)
    )
    assert "Exchange" not in get_physical_plan(groups)


def test_counts_and_scores_are_independent_of_broadcast_limit(
    spark, sides, groups_of, odd_rows
):
    aligned_df = store(
        align_tokens(with_clashing_columns(make_documents(spark, odd_rows)), *sides)
    )
    counts_df, (expected_scores, expected_pairs) = pair_counts(
        aligned_df
    ), expected_rows(odd_rows, groups_of)
    assert collect_sorted_rows(counts_df) == expected_pairs
    assert (
        max(Counter(id_a for id_a, _, _, is_best in expected_pairs if is_best).values())
        > 1
    )
    for broadcast_pairs in (len(expected_pairs), len(expected_pairs) // 2, 0):
        assert (
            collect_sorted_rows(score_links(aligned_df, counts_df, broadcast_pairs))
            == expected_scores
        )


def test_partial_pair_counts_sum_to_partition_totals(sides, monkeypatch):
    text_batches = [
        Texts(pa.array([generate_text(seed, 300), "shared words"])) for seed in range(5)
    ]
    batches = [
        pa.record_batch({"packed": Alignment.of(*sides, texts).pack()})
        for texts in text_batches
    ]
    (total_counts,) = token_alignment._count_partition_pairs(iter(batches))
    monkeypatch.setattr(token_alignment, "_PAIRS_AT_ONCE", 50)
    partial_counts = pa.Table.from_batches(
        token_alignment._count_partition_pairs(iter(batches))
    )
    merged_counts = partial_counts.group_by(["id_a", "id_b"]).aggregate([("n", "sum")])
    assert len(partial_counts) > len(total_counts)
    assert set(zip(*merged_counts.to_pydict().values())) == set(
        zip(*total_counts.to_pydict().values())
    )


def test_long_run_without_shared_boundary_avoids_pair_explosion(sides):
    alignment = Alignment.of(
        *sides, Texts(pa.array([char * 100_000 for char in "axX=-*."]))
    )
    pairs, link_counts, _ = alignment.links()
    assert link_counts.max() > 10**7 and len(pairs) < len(alignment.codes)


def test_supports_tiktoken_and_swapped_order_but_rejects_lossy_tokenizer(
    spark, sides, groups_of
):
    text = "Rank files hold 12,345 entries 🫠"
    groups = token_groups(
        make_documents(spark, [(1, text)]),
        sides[1],
        Vocabulary.read("byte_bpe_50k.tiktoken"),
    )
    assert collect_sorted_rows(
        groups.select("start", "end", "ids_b", "ids_a")
    ) == groups_of(text)
    with pytest.raises(ValueError, match="exact bytes"):
        align_tokens(
            make_documents(spark, []), Vocabulary.read("word_bpe_49k.json"), sides[1]
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_alignment_handles_empty_input(spark, sides, rows):
    aligned_df = align_tokens(make_documents(spark, rows), *sides)
    assert collect_sorted_rows(score_links(aligned_df, pair_counts(aligned_df))) == [
        (1, 0, 0, 0, "", 0, 0, 0)
    ] * len(rows)


def test_jobs_match_reference_on_sample_corpus(spark, sample_dir, groups_of):
    scores, expected_pairs = expected_rows(
        collect_sorted_rows(read_corpus(spark, sample_dir).select("doc_id", "text")),
        groups_of,
    )
    expected_alignment = [
        (*row[:4], *row[5:], row[4] and sha256(row[4].encode()).hexdigest())
        for row in scores
    ]
    assert (
        collect_sorted_rows(tokenizer_alignment(spark, sample_dir))
        == expected_alignment
    )
    assert collect_sorted_rows(vocabulary_map(spark, sample_dir)) == expected_pairs
