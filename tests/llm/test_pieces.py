"""Tests for encoding, byte spans and decoding against the SentencePiece library. Fuzz inputs are synthetic."""

from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from tallyhouse.llm import piece_round_trips
from tallyhouse.llm.pieces import PieceModel, decode_pieces, encode_pieces, piece_spans
from tallyhouse.llm.steps import read_corpus
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.vocabulary import Vocabulary
from tests.building import make_df
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = (
    *"   \t\n\r\x00\x01\x7f\u00a0\u200b\u3000\ufeff▁\ufffd",
    "the",
    "The",
    "12",
    "é",
    "e",
    "\u0301",
    "\u0323",
    "A\u030a",
    "ﬁ",
    "½",
    "㍿",
    "ﷺ",
    "¨",
    "ｶ",
    "ﾞ",
    "İ",
    "ß",
    "\u1112",
    "\u1161",
    "\u11ab",
    "日本",
    "😀",
    "🫠",
    "<s>",
    "<0x41>",
    "<ﬁ>",
    "<ﬁ>  x",
    ");",
)

# Overrides for the published model: (precompiled charsmap rule, normalizer_spec fields, trainer_spec fields).
VARIANTS = {
    "as published": (None, {}, {}),
    "nfkc": ("nfkc", {}, {}),
    "folded and squeezed": ("nmt_nfkc_cf", {"remove_extra_whitespaces": True}, {}),
    "no added space": ("nmt_nfkc", {"add_dummy_prefix": False}, {}),
    "only squeezed": (
        None,
        {"add_dummy_prefix": False, "remove_extra_whitespaces": True},
        {},
    ),
    "space last": (
        "nmt_nfkc",
        {"remove_extra_whitespaces": True},
        {"treat_whitespace_as_suffix": True},
    ),
    "unknown pieces": ("nfkc", {}, {"byte_fallback": False}),
    "unigram": (
        "nmt_nfkc",
        {"remove_extra_whitespaces": True},
        {"model_type": "UNIGRAM"},
    ),
}


@pytest.fixture(scope="module")
def published() -> Vocabulary:
    return Vocabulary.read("piece_bpe_32k.model")


def load_precompiled_charsmap(rule_name: str) -> bytes:
    serialized_spec = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    return NormalizerSpec.FromString(serialized_spec).precompiled_charsmap


@pytest.fixture(params=VARIANTS)
def variant(request, published) -> Vocabulary:
    rule_name, normalizer_overrides, trainer_overrides = VARIANTS[request.param]
    model = ModelProto.FromString(published.content)
    model.MergeFrom(
        ModelProto(normalizer_spec=normalizer_overrides, trainer_spec=trainer_overrides)
    )
    if rule_name:
        model.normalizer_spec.precompiled_charsmap = load_precompiled_charsmap(
            rule_name
        )
        for symbol in ("<ﬁ>", "<ﬁ>  x"):
            model.pieces.add(piece=symbol, type="USER_DEFINED")
    if not model.trainer_spec.byte_fallback:
        del model.pieces[3:259]
        model.denormalizer_spec.MergeFrom(
            NormalizerSpec(
                precompiled_charsmap=load_precompiled_charsmap("nfkc_cf"),
                add_dummy_prefix=False,
                remove_extra_whitespaces=False,
                escape_whitespaces=False,
            )
        )
    return Vocabulary(published.name, model.SerializeToString(), False)


def generate_fuzz_texts(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def reference_spans(processor: SentencePieceProcessor, text: str) -> list[tuple]:
    return [
        (piece.id, piece.begin, piece.end)
        for piece in processor.encode_as_proto(text).pieces
    ]


def test_ids_and_spans_match_sentencepiece_for_each_normalizer(variant):
    strings = generate_fuzz_texts(1, 4000)
    model = PieceModel(variant)
    texts = Texts(pa.array(strings))
    processor = SentencePieceProcessor(model_proto=variant.content)
    pieces = model.encode(texts)
    assert pieces.normalized.texts.strings.to_pylist() == processor.normalize(strings)
    ids_per_text = np.split(pieces.ids, np.cumsum(pieces.counts)[:-1])
    offsets_per_text = np.split(
        model.borders(pieces), np.cumsum(pieces.counts + 1)[:-1]
    )
    for text, start, ids, offsets in zip(
        strings, texts.offsets, ids_per_text, offsets_per_text
    ):
        spans = [
            (piece_id, *span)
            for piece_id, span in zip(ids, pairwise(offsets - start), strict=True)
        ]
        assert spans == reference_spans(processor, text), text


def test_decoding_arbitrary_ids_matches_sentencepiece(variant):
    rng = Random(2)
    processor = SentencePieceProcessor(model_proto=variant.content)
    edge_case_ids = [
        0,
        1,
        2,
        *map(processor.piece_to_id, ("▁", "▁▁", "▁the", "▁The")),
        *processor.encode("a \n🫠 \u11ab"),
    ]
    sequences = [
        rng.choices(rng.choice((edge_case_ids, range(300))), k=rng.randrange(7))
        for _ in range(5000)
    ]
    sequences += processor.encode(generate_fuzz_texts(3, 500))
    flat_ids = np.array([piece_id for ids in sequences for piece_id in ids])
    assert PieceModel(variant).decode(
        np.array(list(map(len, sequences))), flat_ids
    ).to_pylist() == [processor.decode(ids) for ids in sequences]


def test_encodes_and_decodes_edge_case_rows_without_shuffle(spark, published):
    processor = SentencePieceProcessor(model_proto=published.content)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        " " * 5000,
        "again",
        "again",
        *generate_fuzz_texts(4, 200),
    ]
    rows = list(zip([None, None, 1, 1, *[2] * 9, *range(3, 203)], texts, strict=True))
    encoded = encode_pieces(
        with_clashing_columns(make_documents(spark, rows)), published, decoded=True
    )
    expected = [
        (doc_id, ids := processor.encode(text or ""), processor.decode(ids))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded.drop("borders")) == sort_rows(expected)
    assert collect_sorted_rows(
        decode_pieces(encoded, published).select("doc_id", "ids", "text")
    ) == sort_rows(expected)
    assert get_physical_plan(encoded).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded)
    assert (
        collect_sorted_rows(
            decode_pieces(
                encode_pieces(make_documents(spark, []), published), published
            )
        )
        == []
    )
    assert collect_sorted_rows(
        encode_pieces(make_documents(spark, [(1, None)]), published, decoded=True)
    ) == [(1, [], [0], "")]


def test_piece_spans_map_to_bytes_before_normalization(spark, published):
    model = ModelProto.FromString(published.content)
    model.normalizer_spec.MergeFrom(
        NormalizerSpec(
            precompiled_charsmap=load_precompiled_charsmap("nmt_nfkc_cf"),
            remove_extra_whitespaces=True,
        )
    )
    text = "  ＴＨＥ \t ﬁnal 🫠 "
    casefold_vocab = Vocabulary(published.name, model.SerializeToString(), False)
    spans = collect_sorted_rows(
        piece_spans(make_documents(spark, [(1, text), (2, " ")]), casefold_vocab)
    )
    assert [
        (model.pieces[piece_id].piece, text.encode()[start:end].decode())
        for _, _, piece_id, start, end in spans
    ] == [
        ("▁the", "ＴＨＥ"),
        ("▁final", " \t ﬁnal"),
        ("▁", " "),
        ("<0xF0>", ""),
        ("<0x9F>", ""),
        ("<0xAB>", ""),
        ("<0xA0>", "🫠"),
    ]


def test_decoding_handles_null_control_and_invalid_ids(spark, published):
    sequences = [None, [], [1, 264, 2], [264, None, -1, 2**40], [243, 162]]
    encoded = with_clashing_columns(
        make_df(spark, "ids array<bigint>, text int", [(ids, 0) for ids in sequences])
    )
    texts = [row.text for row in decode_pieces(encoded, published).collect()]
    assert texts == [None, "", "a", "a ⁇  ⁇  ⁇ ", "\ufffd\ufffd"]
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        decode_pieces(encoded, Vocabulary.read("byte_bpe_50k.json"))


def test_job_digests_match_sentencepiece_on_sample(spark, sample_dir, published):
    processor = SentencePieceProcessor(model_proto=published.content)
    expected = []
    for row in read_corpus(spark, sample_dir).collect():
        ids = processor.encode(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((row.doc_id, len(ids), *digests, len(row.text.encode())))
    assert collect_sorted_rows(
        piece_round_trips(spark, sample_dir).drop("borders_hash")
    ) == sort_rows(expected)
