"""Align the tokens of two tokenizers on the same text, and count token id co-occurrences across a corpus.

Distilling one model into another, or transferring embeddings to a new vocabulary, requires knowing which tokens cover
the same bytes. Tokens from both sides are sorted by start offset. A group ends where the next token starts at or
after the running maximum end offset, that is, at a token boundary shared by both tokenizers. Within a group, every
token of side A is linked to every token of side B.

Texts are encoded once, and neither texts nor tokens are shuffled. Id pair counts are pre-aggregated in each task.
"""

import base64
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id, struct

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.arrays import (
    concat_by_offsets,
    list_array,
    counts_to_offsets,
    chunk_by_size,
    find_in_sorted,
    concat_ranges,
    struct_array,
)
from tallyhouse.llm.pieces import PieceModel
from tallyhouse.llm.pre_tokens import encode_texts
from tallyhouse.llm.steps import DOC_ID, prepare_workers, read_corpus, store
from tallyhouse.llm.texts import Texts, apply_text_udf, text_slices
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.joins import skew_aware_join

# Maximum number of id pairs whose counts are broadcast, at 17 bytes each. Counts for rarer pairs are joined instead.
BROADCAST_PAIRS = 1 << 21

# Number of pairs a task buffers before aggregating them, and of aggregated rows it holds before flushing them.
_PAIRS_AT_ONCE = 1 << 20

# The allocator reuses arrays for this many bytes of text, or tokens. Larger ones need a new memory mapping each time.
_SLICE_BYTES = _TOKENS_AT_ONCE = 1 << 18

# An id pair is packed into a single integer key, with this many bits per id.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
_PAIR_MASK = (1 << 2 * _ID_BITS) - 1
_PAIR_KEY = f"shiftleft(bigint(id_a), {_ID_BITS}) + id_b"

# A token's code is four times its id, plus these bit flags. The flags also select its separator in the string form.
_ENDS_SIDE, _ON_SIDE_B = 1, 2
_SEPARATORS = ",|,;"

# Bytes that byte-level vocabularies map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_ALIGNMENT_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, groups string, packed binary"
)
_GROUPS_SCHEMA = (
    "array<struct<start: int, end: int, ids_a: array<int>, ids_b: array<int>>>"
)
_SCORES_SCHEMA = "n_links bigint, n_best bigint, count_sum bigint, rare array<struct<pair: bigint, n: bigint>>"


def coalesce_intervals(
    starts: np.ndarray, ends: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Group overlapping intervals and return each one's zero-based group id. Adjacent intervals do not overlap."""
    order = np.lexsort((sides, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    group_ids = np.zeros(len(order), np.int32)
    group_ids[order[1:]] = np.cumsum(
        starts[order[1:]] >= running_max_end[:-1], dtype=np.int32
    )
    return group_ids


@dataclass(frozen=True)
class Alignment:
    """Token ``codes`` for a batch of texts, ordered by group with side A first, and each text's start offset."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, a: Vocabulary, b: Vocabulary, texts: Texts) -> "Alignment":
        """Encode and align texts. A text has no tokens if it is empty or fails to round-trip on either side."""
        prefixed = Texts(pc.utf8_replace_slice(texts.strings, 0, 0, " "))
        encoded = [_encode_batch(vocabulary, texts, prefixed) for vocabulary in (a, b)]
        is_valid = np.diff(texts.offsets) > 0
        for vocabulary, (counts, ids) in zip((a, b), encoded):
            decoded = concat_by_offsets(
                spellings(vocabulary).take(ids), counts_to_offsets(counts)
            )
            is_valid &= pc.equal(
                decoded, prefixed.strings.cast(pa.large_binary())
            ).to_numpy(zero_copy_only=False)

        valid_ids = [ids[np.repeat(is_valid, counts)] for counts, ids in encoded]
        widths = [
            _widths(vocabulary)[ids] for vocabulary, ids in zip((a, b), valid_ids)
        ]
        ends = np.concatenate(
            [np.cumsum(side_widths, dtype=np.int32) for side_widths in widths]
        )
        sides = np.repeat(np.int32([0, 1]), list(map(len, valid_ids)))
        segment_ids = (
            2 * coalesce_intervals(ends - np.concatenate(widths), ends, sides) + sides
        )
        order = np.argsort(segment_ids, kind="stable")
        codes = (4 * np.concatenate(valid_ids, dtype=np.int32) + _ON_SIDE_B * sides)[
            order
        ]
        codes += np.diff(segment_ids[order], append=np.int32(-1)) != 0
        return cls(
            codes, counts_to_offsets(sum(counts for counts, _ in encoded) * is_valid)
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Alignment":
        """Deserialize the output of :meth:`pack`."""
        offsets = counts_to_offsets(pc.binary_length(packed).to_numpy()) // 4
        return cls(
            np.frombuffer(
                pa.concat_arrays([packed]).buffers()[2] or b"", "<i4", offsets[-1]
            ),
            offsets,
        )

    def pack(self) -> pa.Array:
        """Serialize each text's codes as one binary value."""
        buffers = (
            None,
            pa.py_buffer((4 * self.offsets).astype(np.int32)),
            pa.py_buffer(self.codes.astype("<i4")),
        )
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    @cached_property
    def side_offsets(self) -> np.ndarray:
        """Start offsets in ``codes`` of each group's side A and side B, followed by the final end offset."""
        return np.append(0, np.flatnonzero((self.codes & _ENDS_SIDE).astype(bool)) + 1)

    @cached_property
    def group_counts(self) -> np.ndarray:
        """The number of groups in each text."""
        return np.diff(np.searchsorted(self.side_offsets, self.offsets)) // 2

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the linked id pairs, the link count of each entry, and the start offset of each text's entries.

        A long text, which forms its own batch, is aggregated one chunk of groups at a time.
        """
        if len(self.offsets) > 2 or len(self.codes) <= _TOKENS_AT_ONCE:
            return self._links_by_group()
        group_offsets = self.side_offsets[::2]
        count_tables = []
        for chunk in chunk_by_size(np.diff(group_offsets), _TOKENS_AT_ONCE):
            codes = self.codes[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            pairs, link_counts, _ = Alignment(
                codes, np.array([0, len(codes)])
            )._links_by_group()
            count_tables = [
                _merge_counts(
                    [*count_tables, pa.table({"pair": pairs, "n": link_counts})]
                )
            ]
        return (
            count_tables[0]["pair"].to_numpy(),
            count_tables[0]["n"].to_numpy(),
            np.array([0, len(count_tables[0])]),
        )

    def _links_by_group(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each group's links, aggregating duplicate ids on each side before taking the cross product.

        A long run of one letter with no shared token boundary therefore yields only a few pairs, rather than a
        number quadratic in its length.
        """
        sizes = np.diff(self.side_offsets)
        keys, counts = _value_counts(
            np.repeat(np.arange(len(sizes)) << _ID_BITS, sizes) | self.codes >> 2
        )
        segment_ids = keys >> _ID_BITS
        ids = keys & _ID_MASK
        segment_offsets = counts_to_offsets(
            np.bincount(segment_ids, minlength=len(sizes))
        )
        left = np.flatnonzero(segment_ids & 1 == 0)
        right_segments = segment_ids[left] + 1
        right_starts = segment_offsets[right_segments]
        right_sizes = segment_offsets[right_segments + 1] - right_starts
        offsets = counts_to_offsets(right_sizes)[
            np.searchsorted(right_segments, 2 * counts_to_offsets(self.group_counts))
        ]
        left = np.repeat(left, right_sizes)
        right = concat_ranges(right_starts, right_sizes)
        return ids[left] << _ID_BITS | ids[right], counts[left] * counts[right], offsets


@lru_cache(maxsize=2)
def spellings(vocabulary: Vocabulary) -> pa.Array:
    """The bytes that each id stands for. A SentencePiece model or a byte-level vocabulary is needed."""
    suffix = Path(vocabulary.name).suffix
    if suffix == ".model":
        return PieceModel.of(vocabulary).spellings
    if suffix == ".tiktoken":
        lines = map(bytes.split, vocabulary.content.splitlines())
        bytes_by_id = {int(rank): base64.b64decode(token) for token, rank in lines}
    else:
        config = json.loads(vocabulary.content)
        if (config["decoder"] or {}).get("type") != "ByteLevel" or config["model"].get(
            "end_of_word_suffix"
        ):
            raise ValueError(
                f"the tokens of {vocabulary.name} do not stand for exact bytes"
            )
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        entries = config["model"]["vocab"].items()
        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in entries
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


def align_tokens(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Return each document's ``doc_id``, token counts (``n_a``, ``n_b``), group count and groups in two formats.

    ``groups`` is a string like ``a1,a2|b1;a3|b2,b3``. ``packed`` is the binary form used by :func:`pair_counts` and
    :func:`score_links`. Both sides encode the text with one leading space, as SentencePiece does by itself.

    A text has no tokens if it is null or empty, or if either side's tokens do not decode to its exact bytes. Long
    texts are not truncated. Rows are aligned independently, so null ids, duplicate ids and duplicate rows pass
    through. Other columns are ignored, and empty input produces empty output.
    """
    return _map_alignments(docs, a, b, _summarize_alignment, _ALIGNMENT_SCHEMA).select(
        "doc_id", "aligned.*"
    )


def token_groups(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Return one row per group: ``doc_id``, byte offsets ``start`` and ``end`` (exclusive), ``ids_a`` and ``ids_b``.

    The added leading space is at offset -1. Edge cases are handled as in :func:`align_tokens`.
    """
    return _map_alignments(docs, a, b, _build_group_lists, _GROUPS_SCHEMA).selectExpr(
        "doc_id", "inline(aligned)"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Count the :func:`align_tokens` rows that link each ``id_a`` and ``id_b`` pair, as ``n_documents``.

    ``is_best`` flags the pairs with the highest count for their ``id_a``, including ties. Duplicate rows all count.
    """
    prepare_workers(aligned.sparkSession)
    partial_counts = aligned.select("packed").mapInArrow(
        _count_partition_pairs, "id_a int, id_b int, n bigint"
    )
    counts = partial_counts.groupBy("id_a", "id_b").agg(
        *named_columns(n_documents="sum(n)")
    )
    # Each window partition holds the pairs of one id_a, so it is bounded by the size of the other vocabulary.
    return store(
        counts.selectExpr(
            "*", "n_documents = max(n_documents) OVER (PARTITION BY id_a) AS is_best"
        )
    )


def score_links(
    aligned: DataFrame, counts: DataFrame, max_broadcast_pairs: int = BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``packed`` with ``n_links``, ``n_best`` (links whose pair is best) and ``count_sum`` (summed counts).

    ``counts`` is the output of :func:`pair_counts` for these or other rows; missing pairs count as 0. Up to
    ``max_broadcast_pairs`` of the most frequent pairs are looked up map-side, so only rare pairs are shuffled.
    """
    spark = aligned.sparkSession
    passthrough = struct("*").dropFields("packed", "n_links", "n_best", "count_sum")
    prepare_workers(spark)
    keyed = counts.selectExpr(
        f"{_PAIR_KEY} AS pair",
        "n_documents",
        "is_best",
        "length(bin(n_documents)) AS magnitude",
    )
    histogram = sorted(keyed.groupBy("magnitude").count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    rare_cutoff = next(
        (
            magnitude
            for (magnitude, _), total in zip(histogram, totals)
            if total > max_broadcast_pairs
        ),
        0,
    )
    frequent_pairs = (
        keyed.filter(f"magnitude > {rare_cutoff}")
        .drop("magnitude")
        .toArrow()
        .sort_by("pair")
    )
    broadcast = spark.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_pairs.columns]
    )

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _score_alignment(alignment, *broadcast.value)
            for packed in batches
            for alignment in _unpack_alignments(packed)
        )

    scores = arrow_udf(score, _SCORES_SCHEMA).asNondeterministic()("packed")
    scored = aligned.select(passthrough.alias("row"), scores.alias("scores")).select(
        "row", "scores.*"
    )
    if rare_cutoff:
        scored = _add_rare_pair_scores(
            scored, keyed.filter(f"magnitude <= {rare_cutoff}")
        )
    return scored.select("row.*", "n_links", "n_best", "count_sum")


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align two tokenizers on each document and score its id pairs by their frequency in the whole corpus."""
    aligned = align_tokens(
        read_corpus(spark, data_dir), *_read_vocabularies(tokenizer_a, tokenizer_b)
    )
    stored = store(
        aligned.selectExpr(
            "* EXCEPT (groups)",
            "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
        )
    )
    return score_links(stored, pair_counts(stored)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def vocabulary_map(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Map one tokenizer's ids to the aligned ids of another, with document counts and each id's best matches."""
    return pair_counts(
        align_tokens(
            read_corpus(spark, data_dir), *_read_vocabularies(tokenizer_a, tokenizer_b)
        )
    )


def _read_vocabularies(*tokenizers: str) -> list[Vocabulary]:
    return [Vocabulary.read(tokenizer, quote_special=True) for tokenizer in tokenizers]


def _map_alignments(
    docs: DataFrame, a: Vocabulary, b: Vocabulary, formatter: Callable, schema: str
) -> DataFrame:
    """Return ``doc_id`` and an ``aligned`` column, which ``formatter`` builds from both vocabularies and an alignment."""
    if max(len(spellings(vocabulary)) for vocabulary in (a, b)) > _ID_MASK:
        raise ValueError(f"a vocabulary may have at most {_ID_MASK} ids")
    broadcast = docs.sparkSession.sparkContext.broadcast((a, b))

    def align(texts: Texts) -> pa.Array:
        return formatter(*broadcast.value, Alignment.of(*broadcast.value, texts))

    return docs.select(
        expr(DOC_ID),
        apply_text_udf(docs.sparkSession, align, schema, _SLICE_BYTES).alias("aligned"),
    )


def _encode_batch(
    vocabulary: Vocabulary, texts: Texts, prefixed: Texts
) -> tuple[np.ndarray, np.ndarray]:
    if not vocabulary.name.endswith(".model"):
        return encode_texts(vocabulary, prefixed)
    model = PieceModel.of(vocabulary)
    pieces = model.encode(texts if model.normalizer.adds_space else prefixed)
    return pieces.counts, pieces.ids


@lru_cache(maxsize=2)
def _widths(vocabulary: Vocabulary) -> np.ndarray:
    return pc.binary_length(spellings(vocabulary)).to_numpy().astype(np.int32)


@lru_cache(maxsize=1)
def _build_token_labels(ids: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(ids)
            for separator in _SEPARATORS
        ],
        pa.large_binary(),
    )


def _summarize_alignment(
    a: Vocabulary, b: Vocabulary, alignment: Alignment
) -> pa.Array:
    n_b = _segment_sums(
        np.diff(alignment.side_offsets)[1::2], counts_to_offsets(alignment.group_counts)
    )
    labels = _build_token_labels(
        max(len(spellings(vocabulary)) for vocabulary in (a, b))
    ).take(alignment.codes)
    return struct_array(
        n_a=np.diff(alignment.offsets) - n_b,
        n_b=n_b,
        n_groups=alignment.group_counts,
        groups=pc.ascii_rtrim(
            concat_by_offsets(labels, alignment.offsets).cast(pa.string()), _SEPARATORS
        ),
        packed=alignment.pack(),
    )


def _build_group_lists(a: Vocabulary, b: Vocabulary, alignment: Alignment) -> pa.Array:
    counts = alignment.group_counts
    sizes = np.diff(alignment.side_offsets)
    ids_a, ids_b = (
        alignment.codes[alignment.codes & _ON_SIDE_B == side] >> 2
        for side in (0, _ON_SIDE_B)
    )
    byte_offsets = counts_to_offsets(_widths(a)[ids_a])[counts_to_offsets(sizes[::2])]
    text_starts = np.repeat(byte_offsets[counts_to_offsets(counts)[:-1]] + 1, counts)
    return list_array(
        counts,
        struct_array(
            start=(byte_offsets[:-1] - text_starts).astype(np.int32),
            end=(byte_offsets[1:] - text_starts).astype(np.int32),
            ids_a=list_array(sizes[::2], ids_a),
            ids_b=list_array(sizes[1::2], ids_b),
        ),
    )


def _unpack_alignments(packed: pa.Array) -> Iterator[Alignment]:
    return (Alignment.unpack(packed[rows]) for rows in text_slices(packed))


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts in this partition that link each pair. May yield several partial counts for the same pair."""
    count_tables, n_buffered = [], 0
    for alignment in (
        alignment
        for batch in batches
        for alignment in _unpack_alignments(batch["packed"])
    ):
        pairs, _, offsets = alignment.links()
        text_keys = np.repeat(
            np.arange(len(offsets) - 1) << 2 * _ID_BITS, np.diff(offsets)
        )
        distinct_text_pairs, _ = _value_counts(text_keys | pairs)
        count_tables.append(
            pa.table(
                list(_value_counts(distinct_text_pairs & _PAIR_MASK)), ["pair", "n"]
            )
        )
        if (n_buffered := n_buffered + len(count_tables[-1])) > _PAIRS_AT_ONCE:
            count_tables = [_merge_counts(count_tables)]
            n_buffered = 0
            if len(count_tables[0]) > _PAIRS_AT_ONCE:
                yield _unpack_pair_counts(count_tables.pop())
    if count_tables:
        yield _unpack_pair_counts(_merge_counts(count_tables))


def _merge_counts(count_tables: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(count_tables)
        .group_by("pair", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.rename_columns({"n_sum": "n"})


def _unpack_pair_counts(counts: pa.Table) -> pa.RecordBatch:
    id_a, id_b = np.divmod(counts["pair"].to_numpy(), 1 << _ID_BITS)
    return pa.record_batch(
        {
            "id_a": id_a.astype(np.int32),
            "id_b": id_b.astype(np.int32),
            "n": counts["n"].to_numpy(),
        }
    )


def _score_alignment(
    alignment: Alignment,
    frequent_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.Array:
    """Return each text's scores over ``frequent_pairs``, plus its unmatched pairs and their link counts."""
    pairs, link_counts, offsets = alignment.links()
    encoded = pa.array(pairs).dictionary_encode()
    positions = find_in_sorted(frequent_pairs, encoded.dictionary.to_numpy())
    inverse = encoded.indices.to_numpy()
    pair_stats = np.zeros((2, len(positions)), np.int64)
    pair_stats[:, positions >= 0] = (
        is_best[positions[positions >= 0]],
        counts[positions[positions >= 0]],
    )
    rare = np.flatnonzero((positions < 0)[inverse])
    return struct_array(
        n_links=_segment_sums(link_counts, offsets),
        n_best=_segment_sums(link_counts * pair_stats[0][inverse], offsets),
        count_sum=_segment_sums(link_counts * pair_stats[1][inverse], offsets),
        rare=list_array(
            np.diff(np.searchsorted(rare, offsets)),
            struct_array(pair=pairs[rare], n=link_counts[rare]),
        ),
    )


def _add_rare_pair_scores(scored: DataFrame, counts: DataFrame) -> DataFrame:
    with_row_id = store(scored.withColumn("number", monotonically_increasing_id()))
    # Spark's size estimates ignore rows added by generators, so they are unreliable for choosing a broadcast join.
    matched = skew_aware_join(
        with_row_id.selectExpr("number", "inline(rare)"), counts.hint("merge"), ["pair"]
    )
    rare_scores = matched.groupBy("number").agg(
        *named_columns(
            more_best="sum(if(is_best, n, 0))", more_counts="sum(n * n_documents)"
        )
    )
    return with_row_id.join(rare_scores, "number", "left").select(
        "row",
        "n_links",
        *named_columns(
            n_best="n_best + coalesce(more_best, 0)",
            count_sum="count_sum + coalesce(more_counts, 0)",
        ),
    )
