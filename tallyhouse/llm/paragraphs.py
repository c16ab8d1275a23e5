"""Deduplicate paragraphs using MinHash LSH to find candidates and exact Jaccard similarity to verify them.

Every line containing a word is a paragraph. Paragraphs whose signatures match in a band are compared in
:mod:`tallyhouse.llm.tiles`, similar pairs are clustered transitively, and each cluster keeps its first paragraph.

Passages copied into the middle of a line need content-defined boundaries. Word windows are selected from each text by
winnowing (Schleimer et al., 2003) and at line boundaries. If a run of windows remains after line deduplication and also
occurs in an earlier document, that span is treated as a paragraph in both. A second pass applies the same banding,
verification and clustering to these paragraphs. Text is never removed based on a window hash alone.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import inline_structs, named_columns, struct_of
from tallyhouse.llm.arrays import list_array, mix64, counts_to_offsets, struct_array
from tallyhouse.llm.steps import (
    DOC_ID,
    DOCUMENT_KEY,
    TEXT_HASH,
    broadcast_if_small,
    read_corpus,
    store,
)
from tallyhouse.llm.texts import TEXT, Spans, Texts, apply_text_udf
from tallyhouse.llm.tiles import (
    Similarity,
    contested,
    cluster_similar_sets,
    store_shingle_sets,
    with_root_keys,
)
from tallyhouse.operators.joins import semi_join, lookup, skew_aware_join
from tallyhouse.operators.ranking import first_per_key

_SIGNATURE_FIELDS = "n_words: bigint, key: binary, buckets: array<bigint>"
_TEXT_UNITS_SCHEMA = f"""
    lines array<struct<start: int, end: int, {_SIGNATURE_FIELDS}>>,
    windows array<struct<start: int, end: int, key: bigint>>"""
_SPAN_KEY = [*DOCUMENT_KEY, "start", "end"]

# Range join bin size. A window is only compared with the removed spans overlapping its bin, regardless of text length.
_CELL_BYTES = 4096

# Documents with lower ids take precedence. Null ids sort last.
_DOC_ORDER = f"coalesce(doc_id, {2**63 - 1})"


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters: ``bands`` bands with ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given similarity.

        Uses at most ``max_hashes`` hashes, unless even single-row bands require more.
        """
        if not 0 < recall < 1:
            raise ValueError("recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, counts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return bucket hashes of shape (sets, bands) for flattened shingle sets. Every set must be non-empty."""
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        values = shingles.astype(np.uint32)
        starts = counts_to_offsets(counts)[:-1]
        buckets = np.repeat(seeds[:, :1], len(counts), axis=1)
        for band, multipliers in enumerate(seeds.astype(np.uint32) | 1):
            for multiplier in multipliers:
                buckets[band] = mix64(
                    buckets[band] + np.minimum.reduceat(values * multiplier, starts)
                )
        return buckets.T


def find_duplicate_spans(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = 0.999,
    min_words: int = 1,
    window_words: int = 30,
    passage_words: int = 50,
) -> DataFrame:
    """Return the byte ranges (``start``, ``end``) that duplicate earlier text, by document key. Ranges may overlap.

    A paragraph is a duplicate unless it is first in its cluster, ordered by id and then position. Pairs at the
    threshold are detected with probability ``recall``, more similar pairs with higher probability, and exact matches
    always. Lines shorter than ``min_words`` do not count as paragraphs.

    A passage is a duplicate if its cluster includes a document with a lower id. Every shared span of ``passage_words``
    words is detected, though up to ``passage_words - window_words`` words may be missed at an end that falls mid-line.

    Ranges include trailing whitespace, and adjacent lines are merged. ``is_passage`` distinguishes ranges of at least
    ``window_words`` words from short repeated lines.
    """
    if min_words < 1 or not 1 <= window_words <= passage_words < 2 * window_words:
        raise ValueError(
            "a paragraph needs a word, and a passage from one up to two windows' words"
        )
    sign = partial(
        _compute_signatures, similarity, Banding.tuned(similarity.percent / 100, recall)
    )
    units_col = apply_text_udf(
        docs.sparkSession,
        partial(_extract_text_units, sign, min_words, window_words, passage_words),
        _TEXT_UNITS_SCHEMA,
    )
    units = store(
        docs.select(*map(expr, (DOC_ID, TEXT_HASH)), units_col.alias("units")).select(
            *DOCUMENT_KEY, "units.*"
        )
    )
    lines, windows = (
        units.selectExpr(*DOCUMENT_KEY, f"inline({column})")
        for column in ("lines", "windows")
    )

    duplicate_lines = _select_duplicates(
        lines,
        _cluster_paragraphs(docs, lines, similarity),
        f"struct({_DOC_ORDER}, text_hash, start)",
    )
    line_spans = store(
        _merge_ranges(duplicate_lines, is_passage=f"sum(n_words) >= {window_words}")
    )

    signature_col = apply_text_udf(
        docs.sparkSession,
        partial(_paragraph_signatures, sign),
        f"struct<{_SIGNATURE_FIELDS}>",
    ).alias("signed")
    passages = store(
        _with_span_text(docs, _passages(windows, line_spans))
        .select(*_SPAN_KEY, signature_col)
        .select(*_SPAN_KEY, "signed.*")
    )
    if passages.isEmpty():
        return line_spans
    # Every passage has duplicates, sometimes very many. LSH only needs one representative per key.
    groups = _cluster_paragraphs(
        docs, store(first_per_key(passages, ["key"], _SPAN_KEY)), similarity
    )
    return line_spans.union(
        store(_select_duplicates(passages, groups, _DOC_ORDER)).selectExpr(
            *_SPAN_KEY, "true"
        )
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans and return each ``doc_id``, its merged ``removed`` byte ranges, their size, and the remaining text.

    ``has_passages`` is true if a duplicate passage was removed. ``has_repeats`` is true for any removal, even a footer.
    """
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        *named_columns(spans="collect_set(struct(start, end))", long="any(is_passage)")
    )
    # With starts and ends sorted independently, any gap between an end and the next start lies outside all spans.
    boundaries = lookup(
        docs.selectExpr(DOC_ID, TEXT_HASH, "text"),
        spans_by_doc,
        DOCUMENT_KEY,
        nulls_match=True,
    ).selectExpr(
        "doc_id",
        "long IS TRUE AS has_passages",
        f"if(text IS NULL, NULL, binary({TEXT})) AS bytes",
        "sort_array(coalesce(spans.start, array())) AS starts",
        "sort_array(coalesce(spans.end, array())) AS ends",
    )
    merged = boundaries.selectExpr(
        "doc_id",
        "has_passages",
        "bytes",
        "filter(starts, (border, i) -> i = 0 OR border > get(ends, i - 1)) AS start",
        "filter(ends, (border, i) -> coalesce(border < get(starts, i + 1), true)) AS end",
    )
    retained_segments = """zip_with(
        concat(array(0), end), concat(start, array(length(bytes))),
        (from_byte, to_byte) -> string(substring(bytes, from_byte + 1, to_byte - from_byte)))"""
    return merged.selectExpr(
        "doc_id",
        "has_passages",
        "size(start) > 0 AS has_repeats",
        "aggregate(zip_with(start, end, (s, e) -> e - s), 0L, (total, n) -> total + n) AS removed_bytes",
        "arrays_zip(start, end) AS removed",
        f"if(bytes IS NULL, NULL, array_join({retained_segments}, '')) AS text",
    )


def remove_duplicate_spans(
    docs: DataFrame, similarity: Similarity = Similarity(), **options: float
) -> DataFrame:
    """Run :func:`find_duplicate_spans` with ``options`` and pass the result to :func:`remove_spans`.

    Returns one row per input row. Null and empty texts are unchanged, and long texts are not truncated. An exact
    duplicate of an earlier document has all its words removed. Duplicate rows count as one document and get the same
    result. Between different texts with the same id or null ids, only whole lines are removed, with the text hash as
    the tiebreaker. Other columns are ignored, and empty input produces empty output.
    """
    return remove_spans(docs, find_duplicate_spans(docs, similarity, **options))


def paragraph_dedup(
    spark: SparkSession, data_dir: str, percent: int = 80, min_words: int = 1
) -> DataFrame:
    """Deduplicate lines and long passages across the corpus, returning the remaining text and removed ranges."""
    return remove_duplicate_spans(
        read_corpus(spark, data_dir), Similarity(percent=percent), min_words=min_words
    )


def _cluster_paragraphs(
    docs: DataFrame, paragraphs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find paragraphs that share an LSH bucket, fetch their text, and cluster the similar ones."""
    entries = paragraphs.selectExpr(
        "explode(buckets) AS bucket", "xxhash64(key) AS key_hash"
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(*named_columns(collides="min(key_hash) < max(key_hash)"))
        .filter("collides")
    )
    collisions = store(
        skew_aware_join(
            entries, broadcast_if_small(store(shared_buckets)), ["bucket"], "left_semi"
        ).distinct()
    )

    candidates = semi_join(
        paragraphs.selectExpr("*", "xxhash64(key) AS key_hash"),
        collisions,
        ["key_hash"],
    )
    spans = (
        candidates.groupBy("key")
        .agg(*named_columns(place=f"min(struct({', '.join(_SPAN_KEY)}))"))
        .select("key", "place.*")
    )
    shingle_sets = store_shingle_sets(
        _with_span_text(docs, spans).select("key", "text"), similarity
    )

    nodes = shingle_sets.selectExpr("xxhash64(key) AS key_hash", "node", "size")
    buckets = store(collisions.join(nodes, "key_hash").select("bucket", "node", "size"))
    return cluster_similar_sets(
        shingle_sets, buckets, partial(contested, shingle_sets, buckets), similarity
    )


def _select_duplicates(
    paragraphs: DataFrame, groups: DataFrame, order: str
) -> DataFrame:
    """Return the span and ``n_words`` of each paragraph that sorts after the first in its cluster by ``order``."""
    clustered = store(with_root_keys(paragraphs.drop("buckets"), groups).drop("key"))
    duplicate_clusters = (
        clustered.groupBy("root_key")
        .agg(*named_columns(first=f"min({order})", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    duplicates = skew_aware_join(
        clustered,
        duplicate_clusters.hint("merge"),
        ["root_key"],
        "left_semi",
        f"{order} > first",
    )
    return duplicates.select(*_SPAN_KEY, "n_words")


def _passages(windows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Find window runs not covered by ``cuts`` that also occur in an earlier document, and return both spans."""
    doc_id_bounds = windows.groupBy("key").agg(
        *named_columns(eldest=f"min({_DOC_ORDER})", youngest=f"max({_DOC_ORDER})")
    )
    shared_keys = store(
        doc_id_bounds.filter("eldest < youngest").drop("youngest")
    ).hint("merge")
    shared_windows = skew_aware_join(windows, shared_keys, ["key"]).selectExpr(
        *_SPAN_KEY,
        "key",
        f"{_DOC_ORDER} > eldest AS is_later",
        f"start div {_CELL_BYTES} AS cell",
    )
    bins_expr = (
        f"explode(sequence(start div {_CELL_BYTES}, end div {_CELL_BYTES})) AS cell"
    )
    binned_spans = cuts.selectExpr(
        *DOCUMENT_KEY, "start AS cut_start", "end AS cut_end", bins_expr
    ).hint("merge")
    is_removed = "is_later AND cut_start <= start AND end <= cut_end"
    remaining = store(
        skew_aware_join(
            shared_windows,
            binned_spans,
            [*DOCUMENT_KEY, "cell"],
            "left_anti",
            is_removed,
            nulls_match=True,
        )
    )

    origins = (
        remaining.filter("NOT is_later")
        .groupBy("key")
        .agg(*named_columns(origin="min(struct(doc_id, text_hash, start, end))"))
    )
    duplicates = skew_aware_join(
        remaining.filter("is_later"), origins.hint("merge"), ["key"]
    ).select(
        *_SPAN_KEY,
        *named_columns(
            origin_id="origin.doc_id",
            origin_hash="origin.text_hash",
            shift="origin.start - start",
            origin_end="origin.end",
        ),
    )
    runs = _merge_ranges(
        duplicates, ["origin_id", "origin_hash", "shift"], origin_end="max(origin_end)"
    )
    origin_span = struct_of(
        doc_id="origin_id",
        text_hash="origin_hash",
        start="start + shift",
        end="origin_end",
    )
    return runs.selectExpr(
        inline_structs([f"struct({', '.join(_SPAN_KEY)})", origin_span])
    ).distinct()


def _merge_ranges(
    ranges: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Merge distinct ranges that are adjacent or overlap, per document and ``keys``. Ranges must not be nested."""
    partition_cols = [*DOCUMENT_KEY, *keys]
    over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY start)"
    flagged = ranges.distinct().selectExpr(
        "*", f"start > lag(end) {over_clause} AS opens_run"
    )
    runs = flagged.selectExpr("*", f"count_if(opens_run) {over_clause} AS run").groupBy(
        *partition_cols, "run"
    )
    return runs.agg(
        *named_columns(start="min(start)", end="max(end)", **aggregates)
    ).drop("run")


def _with_span_text(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``text`` of each span. Each document is converted to bytes once for all its spans."""
    fields = ", ".join(spans.drop(*DOCUMENT_KEY).columns)
    spans_by_doc = (
        broadcast_if_small(store(spans))
        .groupBy(*DOCUMENT_KEY)
        .agg(*named_columns(own=f"collect_list(struct({fields}))"))
    )
    joined = skew_aware_join(
        docs.selectExpr(DOC_ID, TEXT_HASH, "text"),
        spans_by_doc,
        DOCUMENT_KEY,
        nulls_match=True,
    )
    text_expr = "string(substring(bytes, place.start + 1, place.end - place.start))"
    spans_expr = f"transform(array(binary({TEXT})), bytes -> transform(own, place -> {struct_of(place='place', text=text_expr)}))"
    return joined.selectExpr(*DOCUMENT_KEY, f"inline(flatten({spans_expr}))").select(
        *DOCUMENT_KEY, "place.*", "text"
    )


def _compute_signatures(
    similarity: Similarity,
    banding: Banding,
    words: Spans,
    first: np.ndarray,
    end: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the word count, exact-match key and LSH buckets of each word range."""
    buckets = (
        banding.buckets(*words.shingles(first, end, similarity.shingle_words))
        .ravel()
        .view(np.int64)
    )
    return {
        "n_words": end - first,
        "key": pa.array(
            [xxhash.xxh3_128_digest(words.hashes[a:b]) for a, b in zip(first, end)],
            pa.binary(),
        ),
        "buckets": list_array(np.full(len(first), banding.bands), buckets),
    }


def _paragraph_signatures(sign: Callable, texts: Texts) -> pa.Array:
    words = texts.lower_ascii().words()
    return struct_array(**sign(words, words.offsets[:-1], words.offsets[1:]))


def _extract_text_units(
    sign: Callable, min_words: int, window_words: int, passage_words: int, texts: Texts
) -> pa.Array:
    words = texts.lower_ascii().words()
    lines = texts.lines()
    line_starts = np.searchsorted(words.starts, lines.starts)
    line_ends = np.searchsorted(words.starts, lines.ends)

    has_min_words = line_ends - line_starts >= min_words
    first = line_starts[has_min_words]
    end = line_ends[has_min_words]
    paragraphs = _to_byte_spans(words, first, end, **sign(words, first, end))

    first, hashes = words.windows(window_words)
    is_line_start = np.zeros(len(words) + 1, bool)
    is_line_start[line_starts] = is_line_start[-1] = True
    selected = _winnow(hashes, words.owners[first], passage_words - window_words + 1)
    selected |= is_line_start[first] | is_line_start[first + window_words]
    windows = _to_byte_spans(
        words,
        first[selected],
        first[selected] + window_words,
        key=hashes[selected].view(np.int64),
    )
    return struct_array(lines=paragraphs, windows=windows)


def _to_byte_spans(
    words: Spans, first: np.ndarray, end: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Convert word ranges to per-text lists of byte spans with ``fields``. Spans end at the next word or text end."""
    text_indices = words.owners[first]
    offsets = words.texts.offsets
    span_ends = np.minimum(
        np.append(words.starts, offsets[-1])[end], offsets[text_indices + 1]
    )
    start, end = (
        (positions - offsets[text_indices]).astype(np.int32)
        for positions in (words.starts[first], span_ends)
    )
    return list_array(
        np.bincount(text_indices, minlength=len(words.texts)),
        struct_array(start=start, end=end, **fields),
    )


def _winnow(
    hashes: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the hashes that are the minimum of at least one sliding window within a single text."""
    if len(hashes) < window_size:
        return np.zeros(len(hashes), bool)
    minima = _sliding_extreme(np.minimum, hashes, window_size)
    minima = np.where(
        text_indices[: len(minima)] == text_indices[window_size - 1 :], minima, 0
    )
    return hashes == _sliding_extreme(
        np.maximum, np.pad(minima, window_size - 1), window_size
    )


def _sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a sliding-window minimum or maximum, doubling the window width at each step up to ``window_size``."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = ufunc(values[:-step], values[step:])
        width = width + step
    return values
