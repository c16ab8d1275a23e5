"""Detect benchmark contamination in documents with approximate, word-level string matching.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, any occurrence with at most k
edits contains one segment unchanged, so exact segment matches locate every candidate span. Overlapping candidates
are merged and verified with the bit-parallel edit distance algorithm of Myers (1999). There are no false negatives
within the edit budget, and document text is never shuffled.

Texts are NFKC-normalized, case-folded and tokenized into runs of letters and digits, so punctuation and formatting
are ignored. Each Chinese or Japanese character counts as one word.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.arrays import (
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    struct_array,
)
from tallyhouse.llm.steps import DOC_ID, DOCUMENT_KEY, TEXT_HASH, read_corpus, store
from tallyhouse.llm.texts import (
    DIGIT,
    IDEOGRAPH,
    TEXT,
    Spans,
    Texts,
    apply_text_udf,
    text_slices,
)
from tallyhouse.operators.joins import lookup

ERROR_RATE = 0.2
BLOCK_BYTES = 16 << 20

# Index overhead per item, added to its text size when sizing blocks.
_ITEM_BYTES = 64

_HASH_FILTER_BITS = 22
_WORD_FILTER_BITS = 512
_WORDS_PER_BATCH = 1 << 20

_MATCH_AGGREGATES = {"distance": "min(distance)", "item_words": "max(item_words)"}


def myers_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    # Encode each column of the distance matrix as two bit vectors: its positive and negative vertical deltas.
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


class SegmentIndex:
    """Search index over one block of benchmark items.

    Stores the items' word hashes, their segments sorted by hash, a bitmap that quickly rejects most non-matching
    hashes, and a small Bloom filter of each item's words.
    """

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        self.ids = items["item_id"].combine_chunks()
        self.min_words = min_words
        strings = items["text"].combine_chunks()
        chunks = []
        for rows in text_slices(strings):
            words = _words(Texts(strings[rows]))
            max_edits = np.where(
                words.counts < min_words, 0, (words.counts * error_rate).round(9)
            ).astype(int)
            hashes, item_indices, positions, widths = _split_into_segments(
                words, max_edits
            )
            filters = np.zeros((len(words.texts), _WORD_FILTER_BITS), bool)
            filters[words.owners, words.hashes % _WORD_FILTER_BITS] = True
            packed = np.packbits(filters, axis=1, bitorder="little")
            chunks.append(
                (
                    words.hashes,
                    words.counts,
                    max_edits,
                    packed,
                    hashes,
                    item_indices + rows.start,
                    positions,
                    widths,
                )
            )
        self.words, self.counts, self.budgets, self.filters, *segments = map(
            np.concatenate, zip(*chunks)
        )
        self.offsets = counts_to_offsets(self.counts)

        order = np.argsort(segments[0])
        self.piece_hashes, self.piece_items, self.piece_places, widths = (
            column[order] for column in segments
        )
        self.widths = np.unique(widths)
        self.sieve = np.zeros(1 << _HASH_FILTER_BITS, bool)
        self.sieve[self.piece_hashes >> (64 - _HASH_FILTER_BITS)] = True

    def search(self, texts: Texts) -> pa.Array:
        """Return the matching items for each text, each with its minimum edit distance."""
        words, matches = _words(texts), {}
        for text_idx, item_idx, start, end in self._likely_stretches(words):
            if (
                min_distance := matches.get(
                    (text_idx, item_idx), self.budgets[item_idx] + 1
                )
            ) > 0:
                pattern = self.words[
                    self.offsets[item_idx] : self.offsets[item_idx + 1]
                ]
                if (
                    distance := myers_distance(
                        pattern.tolist(), words.hashes[start:end].tolist()
                    )
                ) < min_distance:
                    matches[text_idx, item_idx] = distance
        text_indices, item_indices, distances = (
            np.array([(*pair, matches[pair]) for pair in sorted(matches)], int)
            .reshape(-1, 3)
            .T
        )
        distances = distances.astype(np.int32)
        lengths = self.counts[item_indices].astype(np.int32)
        leaks = struct_array(
            item_id=self.ids.take(item_indices), distance=distances, item_words=lengths
        )
        return list_array(np.bincount(text_indices, minlength=len(texts)), leaks)

    def _likely_stretches(self, words: Spans) -> Iterator[list[int]]:
        """Yield ``[text_idx, item_idx, start, end]`` for each merged candidate span that passes the word filter."""
        for positions, segments in self._hits(words):
            text_indices = words.owners[positions]
            item_indices = self.piece_items[segments]
            lengths = self.counts[item_indices]
            max_edits = self.budgets[item_indices]
            aligned_starts = positions - self.piece_places[segments]
            starts = np.maximum(aligned_starts - max_edits, words.offsets[text_indices])
            ends = np.minimum(
                aligned_starts + lengths + max_edits, words.offsets[text_indices + 1]
            )
            is_eligible = (lengths >= self.min_words) | (
                lengths == words.counts[text_indices]
            )
            spans = _merge_overlapping_spans(
                np.column_stack([text_indices, item_indices, starts, ends])[
                    is_eligible
                ],
                len(words),
            )
            for batch in chunk_by_size(spans[:, 3] - spans[:, 2], _WORDS_PER_BATCH):
                yield from spans[batch][
                    self._has_enough_words(words, *spans[batch].T[1:])
                ].tolist()

    def _hits(self, words: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of exact segment matches as word positions and segment indices."""
        for width in self.widths:
            positions, hashes = words.windows(width)
            is_candidate = self.sieve[
                (hashes >> (64 - _HASH_FILTER_BITS)).view(np.int64)
            ]
            positions = positions[is_candidate]
            hashes = hashes[is_candidate]
            starts = np.searchsorted(self.piece_hashes, hashes)
            counts = np.searchsorted(self.piece_hashes, hashes, side="right") - starts
            for batch in chunk_by_size(counts, _WORDS_PER_BATCH):
                yield np.repeat(positions[batch], counts[batch]), concat_ranges(
                    starts[batch], counts[batch]
                )

    def _has_enough_words(
        self,
        words: Spans,
        item_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Check whether each span shares enough words with its item to be a possible match.

        Each edit removes at most one of the item's words. This bound prunes most false positives before verification.
        """
        bits = (
            words.hashes[concat_ranges(starts, ends - starts)] % _WORD_FILTER_BITS
        ).view(np.int64)
        in_filter = (
            self.filters[np.repeat(item_indices, ends - starts), bits >> 3]
            >> (bits & 7)
            & 1
        )
        return (
            np.add.reduceat(in_filter, counts_to_offsets(ends - starts)[:-1])
            >= self.counts[item_indices] - self.budgets[item_indices]
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document key and matching ``item_id``, with the minimum word ``distance`` and ``item_words``.

    An item of n words allows up to ``floor(n * error_rate)`` edits. Items of every length are searched for. Raise
    ``min_words`` if short items cause false positives: an item below that length only matches a document consisting
    of exactly its words. Items are broadcast in blocks of about ``block_bytes``, with one document scan per block.

    Texts and items that are null or have no words never match, and long ones are not truncated. Null ids are
    preserved. Duplicate rows and items count once, but distinct items with identical text are each reported. Other
    columns are ignored. The result is empty if either input is empty.
    """
    null_item_id = f"cast(NULL AS {_get_item_id_type(items)}) AS item_id"
    leaks = [
        docs.selectExpr(
            DOC_ID, TEXT_HASH, null_item_id, "0 AS distance", "0 AS item_words"
        ).filter("false")
    ]
    for matches_col in _iter_search_columns(items, error_rate, min_words, block_bytes):
        doc_matches = docs.select(
            *map(expr, (DOC_ID, TEXT_HASH)), matches_col.alias("found")
        )
        leaks.append(store(doc_matches.selectExpr(*DOCUMENT_KEY, "inline(found)")))
    return (
        reduce(DataFrame.union, leaks)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(*named_columns(**_MATCH_AGGREGATES))
    )


def flag_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Flag each input row that contains a benchmark item.

    Returns ``doc_id``, ``contaminated``, the sorted ``item_ids``, the minimum ``distance`` and the maximum
    ``item_words``. The last two are null for clean rows. See :func:`find_leaks` for options and edge cases.
    """
    leaks = (
        find_leaks(docs, items, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *named_columns(
                item_ids="sort_array(collect_list(struct(item_id))).item_id",
                **_MATCH_AGGREGATES,
            )
        )
    )
    return lookup(
        docs.selectExpr(DOC_ID, TEXT_HASH), leaks, DOCUMENT_KEY, nulls_match=True
    ).selectExpr(
        "doc_id",
        "distance IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        *_MATCH_AGGREGATES,
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop the rows that :func:`find_leaks` would match, preserving all columns.

    Rows are filtered map-side, with no join or shuffle regardless of how many are dropped. If the items span
    several blocks, the remaining rows are materialized between blocks.
    """
    for block_idx, matches_col in enumerate(_iter_search_columns(items, **options)):
        docs = (store(docs) if block_idx else docs).filter(size(matches_col) == 0)
    return docs


def benchmark_contamination(
    spark: SparkSession, data_dir: str, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Report the benchmark items in each document, allowing a word error rate of up to ``error_rate``."""
    docs = read_corpus(spark, data_dir)
    items = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(docs, items, error_rate=error_rate)


def _iter_search_columns(
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Column]:
    """Broadcast each block of items in turn and yield a column listing its matches in ``text``."""
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    spark = items.sparkSession
    return_type = f"array<struct<item_id: {_get_item_id_type(items)}, distance: int, item_words: int>>"
    distinct_items = store(items.selectExpr("item_id", f"{TEXT} AS text").distinct())
    total_bytes = distinct_items.selectExpr(
        f"coalesce(sum(octet_length(text) + {_ITEM_BYTES}), 0)"
    ).first()[0]
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(n_blocks):
        block = distinct_items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_idx}"
        ).toArrow()
        if block.num_rows:
            broadcast_index = spark.sparkContext.broadcast(
                SegmentIndex(block, error_rate, min_words)
            )
            yield apply_text_udf(
                spark,
                lambda texts, index=broadcast_index: index.value.search(texts),
                return_type,
            )
            broadcast_index.unpersist()


def _get_item_id_type(items: DataFrame) -> str:
    return items.select("item_id").dtypes[0][1]


def _words(texts: Texts) -> Spans:
    normalized = [
        unicodedata.normalize("NFKC", text).casefold()
        for text in texts.strings.to_pylist()
    ]
    texts = Texts(pa.array(normalized, pa.large_string()))
    is_ideograph = texts.classes == IDEOGRAPH
    return texts.runs(
        texts.classes >= DIGIT,
        texts.first_bytes & (is_ideograph | np.roll(is_ideograph, 1)),
    )


def _merge_overlapping_spans(spans: np.ndarray, n_words: int) -> np.ndarray:
    """Merge overlapping ``[text_idx, item_idx, start, end]`` spans of the same item."""
    spans = spans[np.lexsort(spans.T[[2, 1]])]
    item_offsets = spans[:, 1] * n_words
    running_max_end = np.maximum.accumulate(np.append(0, item_offsets + spans[:, 3]))
    group_starts = np.flatnonzero(item_offsets + spans[:, 2] >= running_max_end[:-1])
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(spans[:, 3], group_starts)]
    )


def _split_into_segments(words: Spans, max_edits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split each item evenly into ``max_edits + 1`` segments; return their hashes, item indices, starts and widths."""
    counts = np.where(words.counts > 0, max_edits + 1, 0)
    item_indices = counts_to_parent_indices(counts)
    segment_indices = concat_ranges(np.zeros_like(counts), counts)
    starts, ends = (
        words.counts[item_indices] * boundary // counts[item_indices]
        for boundary in (segment_indices, segment_indices + 1)
    )
    item_offsets = words.offsets[item_indices]
    return (
        words.hash_ranges(item_offsets + starts, item_offsets + ends),
        item_indices,
        starts,
        ends - starts,
    )
