"""SentencePiece encoding with byte offsets into the original text, and decoding of token ids.

Labels such as PII or quoted answers are byte ranges in the raw text, but models consume pieces of the normalized
text. This module tracks each byte's source offset during normalization, tokenizes the normalized text, and maps
the piece boundaries back to the original. No shuffle is required.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from tallyhouse.llm.arrays import (
    concat_by_offsets,
    list_array,
    counts_to_offsets,
    concat_ranges,
    struct_array,
)
from tallyhouse.llm.normalization import SPACE_MARK, Aligned, CharacterMap, Normalizer
from tallyhouse.llm.pre_tokens import encode_pre_tokens
from tallyhouse.llm.steps import DOC_ID, prepare_workers, read_corpus
from tallyhouse.llm.texts import Spans, Texts, apply_text_udf
from tallyhouse.llm.vocabulary import Vocabulary

_INNER_SPACE_MARK_PATTERN = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")


@dataclass(frozen=True)
class Pieces:
    """An encoded batch: per-text piece counts, flattened token ids, and the normalized texts."""

    counts: np.ndarray
    ids: np.ndarray
    normalized: Aligned


class PieceModel:
    """A parsed SentencePiece model: its normalizer, its vocabulary with normalization disabled, and piece strings."""

    def __init__(self, vocabulary: Vocabulary):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        if not vocabulary.name.endswith(".model"):
            raise ValueError(f"{vocabulary.name} is not a SentencePiece model")
        model = ModelProto.FromString(vocabulary.content)
        piece_proto = ModelProto.SentencePiece
        trainer_spec = model.trainer_spec
        spec = model.normalizer_spec
        strings = [entry.piece for entry in model.pieces]
        piece_types = np.array([entry.type for entry in model.pieces])
        protected = [
            string
            for string, piece_type in zip(strings, piece_types)
            if piece_type == piece_proto.USER_DEFINED
        ]
        self.normalizer = _build_normalizer(
            spec, trainer_spec.treat_whitespace_as_suffix, protected
        )
        self._denormalizer = (
            model.denormalizer_spec.precompiled_charsmap
            and _build_normalizer(model.denormalizer_spec)
        )

        byte_mask = piece_types == piece_proto.BYTE
        self.unknown_id = int(np.argmax(piece_types == piece_proto.UNKNOWN))
        self._bytes = np.array(
            [
                int(string[1:-1], 16) if is_byte else 0
                for string, is_byte in zip(strings, byte_mask)
            ],
            np.uint8,
        )
        self._widths = np.where(
            byte_mask, 1, [len(string.encode()) for string in strings]
        ).astype(np.int32)
        special_surfaces = {
            piece_proto.CONTROL: b"",
            piece_proto.UNKNOWN: trainer_spec.unk_surface.encode(),
        }

        def to_surface_forms(pieces: list[str]) -> list[bytes]:
            return [
                (
                    bytes([byte])
                    if piece_type == piece_proto.BYTE
                    else special_surfaces.get(
                        piece_type, piece.replace(SPACE_MARK, " ").encode()
                    )
                )
                for piece, piece_type, byte in zip(
                    pieces, piece_types.tolist(), self._bytes.tolist()
                )
            ]

        self.spellings = pa.array(to_surface_forms(strings), pa.large_binary())
        # Decoding table layout: all surface forms, then their start-of-text variants, then U+FFFD for invalid bytes.
        prefix = (
            SPACE_MARK if spec.add_dummy_prefix or spec.remove_extra_whitespaces else ""
        )
        stripped_surfaces = pa.array(
            to_surface_forms([string.removeprefix(prefix) for string in strings]),
            pa.large_binary(),
        )
        self._surfaces = pa.concat_arrays(
            [self.spellings, stripped_surfaces, pa.array(["\ufffd"], pa.large_binary())]
        )
        initial_surfaces = (
            stripped_surfaces if spec.remove_extra_whitespaces else self.spellings
        )
        self._opens_text = pc.binary_length(initial_surfaces).to_numpy() > 0

        # BPE merges only produce vocabulary pieces. If none spans a word end, words can be encoded independently.
        self._keeps_words_apart = (
            trainer_spec.model_type == trainer_spec.BPE
            and SPACE_MARK in strings
            and not any(map(_INNER_SPACE_MARK_PATTERN.search, strings))
        )
        identity_spec = {
            "add_dummy_prefix": False,
            "remove_extra_whitespaces": False,
            "escape_whitespaces": False,
        }
        encoder_model = ModelProto(
            pieces=model.pieces,
            trainer_spec=trainer_spec,
            normalizer_spec=identity_spec,
        )
        self._bare = Vocabulary(
            vocabulary.name, encoder_model.SerializeToString(), vocabulary.quote_special
        )

    @classmethod
    @lru_cache(maxsize=2)
    def of(cls, vocabulary: Vocabulary) -> "PieceModel":
        """Return the parsed model, cached per process."""
        return cls(vocabulary)

    def encode(self, texts: Texts) -> Pieces:
        """Normalize and tokenize the texts without adding BOS or EOS ids."""
        normalized = self.normalizer.normalize(texts)
        return Pieces(
            *encode_pre_tokens(self._bare, self._words(normalized.texts)), normalized
        )

    def borders(self, pieces: Pieces) -> np.ndarray:
        """Return source byte offsets for each text: the start of every piece, followed by the end of the last."""
        starts = counts_to_offsets(self._piece_widths(pieces))[:-1]
        return np.insert(
            pieces.normalized.origins[starts],
            np.cumsum(pieces.counts),
            pieces.normalized.ends,
        )

    def decode(self, counts: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode flattened token ids into texts, given the token count of each text."""
        offsets = counts_to_offsets(counts)
        surface_ids = ids.astype(np.int32)
        nonempty_indices = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
        prefix_ends = np.minimum(
            nonempty_indices[np.searchsorted(nonempty_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        surface_ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += len(
            self.spellings
        )
        surface_ids[_find_invalid_utf8_bytes(self._bytes[ids], offsets)] = (
            len(self._surfaces) - 1
        )
        texts = concat_by_offsets(self._surfaces.take(surface_ids), offsets).cast(
            pa.large_string()
        )
        if self._denormalizer:
            texts = self._denormalizer.normalize(Texts(texts)).texts.strings
        return texts.cast(pa.string())

    def _words(self, texts: Texts) -> Spans:
        """Return spans covering all bytes: one per word with its leading spaces if safe, otherwise one per text."""
        is_boundary, (first, second, third) = (
            np.zeros(len(texts.data), bool),
            SPACE_MARK.encode(),
        )
        if self._keeps_words_apart:
            is_boundary[:-2] = (
                (texts.data[:-2] == first)
                & (texts.data[1:-1] == second)
                & (texts.data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        return texts.runs(np.ones(len(is_boundary), bool), is_boundary)

    def _piece_widths(self, pieces: Pieces) -> np.ndarray:
        """Return each piece's normalized byte length. Unknown pieces vary in length, so their texts are re-encoded."""
        widths = self._widths[pieces.ids]
        offsets = counts_to_offsets(pieces.counts)
        for text_index in np.unique(
            np.searchsorted(
                offsets, np.flatnonzero(pieces.ids == self.unknown_id), "right"
            )
            - 1
        ):
            strings = self._processor.encode_as_pieces(
                pieces.normalized.texts.strings[text_index].as_py()
            )
            widths[offsets[text_index] : offsets[text_index + 1]] = [
                len(string.encode()) for string in strings
            ]
        return widths

    @cached_property
    def _processor(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._bare.content)


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids``, and zero-based UTF-8 byte offsets (``borders``).

    Piece ``i`` covers the byte range ``[borders[i], borders[i + 1])``. If one character or rule produces several
    pieces, the last covers its bytes and the others have empty ranges, as does any space added by the model. If
    ``decoded`` is true, a ``decoded`` column holds the text decoded from the ids.

    Null text is treated as empty and has no pieces. Long texts are not truncated. Rows are encoded independently, so
    null ids, duplicate ids and duplicate rows are preserved. Other columns are ignored, and empty input produces
    empty output.
    """
    spark = docs.sparkSession
    schema = "ids array<int>, borders array<int>" + ", decoded string" * decoded
    PieceModel.of(vocabulary)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    pieces_col = apply_text_udf(
        spark,
        lambda texts: _encode_batch(
            PieceModel.of(broadcast_vocab.value), texts, decoded
        ),
        schema,
    )
    return docs.select(expr(DOC_ID), pieces_col.alias("pieces")).select(
        "doc_id", "pieces.*"
    )


def piece_spans(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode :func:`encode_pieces` into one row per piece: ``doc_id``, ``position``, ``id``, ``start`` and ``end``."""
    spans_expr = "transform(ids, (id, i) -> struct(i AS position, id, borders[i] AS start, borders[i + 1] AS end))"
    return encode_pieces(docs, vocabulary).selectExpr("doc_id", f"inline({spans_expr})")


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing column of that name.

    BOS and EOS ids are skipped. Each byte piece that is not part of a valid UTF-8 sequence decodes to U+FFFD. Null and
    out-of-vocabulary ids decode as the unknown piece. Null lists produce null, and empty lists an empty string. Long
    lists are not truncated, rows are decoded independently, and empty input produces empty output.
    """
    prepare_workers(df.sparkSession)
    PieceModel.of(vocabulary)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        model = PieceModel.of(broadcast_vocab.value)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(model.spellings)), ids, model.unknown_id
        )
        return pc.if_else(
            id_lists.is_valid(),
            model.decode(id_lists.value_lengths().fill_null(0).to_numpy(), valid_ids),
            None,
        )

    return df.withColumn(
        "text", arrow_udf(decode, "string")(col("ids").cast("array<bigint>"))
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Return each document's token count, spanned byte count, and hashes of its ids, decoded text and offsets.

    Two runs or model versions process a document identically if and only if these values match.
    """
    return encode_pieces(
        read_corpus(spark, data_dir), Vocabulary.read(tokenizer), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(borders, -1) - borders[0]) AS spanned_bytes",
        "xxhash64(borders) AS borders_hash",
    )


def _build_normalizer(
    spec, whitespace_as_suffix: bool = False, protected: Sequence[str] = ()
) -> Normalizer:
    whitespace_options = (
        spec.add_dummy_prefix,
        spec.remove_extra_whitespaces,
        spec.escape_whitespaces,
        whitespace_as_suffix,
    )
    return Normalizer(
        CharacterMap(spec.precompiled_charsmap), *whitespace_options, protected
    )


def _encode_batch(model: PieceModel, texts: Texts, decoded: bool) -> pa.Array:
    pieces = model.encode(texts)
    boundaries = model.borders(pieces) - np.repeat(
        texts.offsets[:-1].astype(np.int32), pieces.counts + 1
    )
    return struct_array(
        ids=list_array(pieces.counts, pieces.ids.astype(np.int32)),
        borders=list_array(pieces.counts + 1, boundaries),
        **({"decoded": model.decode(pieces.counts, pieces.ids)} if decoded else {}),
    )


def _find_invalid_utf8_bytes(
    byte_values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the positions of byte pieces that do not form valid UTF-8. ``byte_values`` is 0 for non-byte pieces."""
    positions = np.flatnonzero(byte_values >= 0x80)
    continues_run = (np.diff(positions, prepend=-2) == 1) & ~np.isin(positions, offsets)
    buffer_indices = np.arange(len(positions)) + np.cumsum(~continues_run)
    buffer = np.zeros(2 * len(positions), np.uint8)
    buffer[buffer_indices] = byte_values[positions]
    sanitized = np.frombuffer(
        buffer.tobytes().decode(errors="surrogateescape").encode(errors="replace"),
        np.uint8,
    )
    return positions[sanitized[buffer_indices] < 0x80]
