"""Exact set similarity join within buckets, without materializing every pair in a bucket.

Each bucket is split into bands by set size, and each band into slices of bounded length. A tile is a pair of
slices. Tiles carry bitmaps instead of full sets, with each shingle toggling one bit. Every bit that differs between
two bitmaps implies a shingle found in only one set, so Hamming distance gives an upper bound on the overlap
(Sandes et al., 2020). Sorted shingles are fetched and intersected only for pairs that pass this filter.

Before tiling, a second bound prunes pages that only share a template. A set's overlap with another is limited to
the shingles it shares with any set at all, while the unique shingles of both always count toward their union.

Clustering takes two passes. The first links each set to one close neighbor, at a cost linear in the bucket size.
The second is exhaustive, but only compares sets that the first left in different clusters. A million
near-duplicates therefore need about a million intersections rather than half a trillion.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, monotonically_increasing_id

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.arrays import (
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    chunk_by_size,
    find_in_sorted,
    struct_array,
)
from tallyhouse.llm.steps import store
from tallyhouse.llm.texts import Texts, apply_text_udf
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup, skew_aware_join
from tallyhouse.session import get_shuffle_task_count

# Target number of sets per slice.
SLICE_SETS = 1024

# Maximum bitmap width in 64-bit words. Widths are powers of two that allow four to eight bits per shingle.
_BITMAP_WORDS = 256
# Number of bitmap words compared per chunk.
_WORDS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold (``percent``) over shingles of ``shingle_words`` consecutive words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap a set of this size needs to meet the threshold."""
        return f"(({size} * {self.percent} + 99) div 100)"

    def sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and sorted shingle hashes, ignoring ASCII case."""
        words = texts.lower_ascii().words()
        counts, hashes = words.shingles(
            words.offsets[:-1], words.offsets[1:], self.shingle_words
        )
        hashes = hashes.view(np.int64)
        text_indices = counts_to_parent_indices(counts)
        for start, end in pairwise(counts_to_offsets(counts)):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return (
            np.bincount(text_indices[is_first], minlength=len(texts)),
            hashes[is_first],
        )


def store_shingle_sets(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Shingle ``text`` and materialize one row per ``key``: ``node`` id, ``size``, ``shingles`` and ``bitmap``."""
    schema = "size bigint, shingles array<bigint>, bitmap binary"
    signature = apply_text_udf(
        rows.sparkSession, partial(_build_shingle_sets, similarity), schema
    )
    sets = rows.dropDuplicates(["key"]).select("key", signature.alias("signed"))
    return store(
        sets.select(monotonically_increasing_id().alias("node"), "key", "signed.*")
    )


def all_links(sets: DataFrame, entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``a``, ``b``, ``overlap`` and ``total`` for all similar pairs that share a bucket but not a label.

    ``entries`` must be materialized, with distinct rows of ``bucket``, ``node``, ``size``, ``label`` and ``shared``
    (the number of the set's shingles that also occur in a set with a different label).
    """
    bucket_minimums = (
        entries.groupBy("bucket")
        .agg(*named_columns(fewest_own="min(size - shared)"))
        .hint("merge")
    )
    can_match = f"100 * shared >= {similarity.percent} * (size + fewest_own)"
    candidates = store(
        skew_aware_join(entries, bucket_minimums, ["bucket"], "left_semi", can_match)
    )
    return _verified(
        _find_candidate_pairs(sets, candidates, similarity, exhaustive=True),
        sets,
        similarity,
    )


def shared_shingles(labeled_sets: DataFrame) -> DataFrame:
    """Return ``node``, ``size``, ``label`` and set count (``holders``) for each ``shingle`` shared across labels."""
    postings = labeled_sets.selectExpr(
        "node", "size", "label", "explode(shingles) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        *named_columns(holders="count(*)", is_shared="min(label) < max(label)")
    )
    # Spark's size estimates ignore rows added by generators, so an automatic broadcast would be unsafe.
    return skew_aware_join(
        postings,
        shingle_stats.filter("is_shared").drop("is_shared").hint("merge"),
        ["shingle"],
    )


def contested(sets: DataFrame, buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Build entries for :func:`all_links` from the ``buckets`` that still contain multiple clusters."""
    entries = with_labels(buckets, roots)
    mixed_buckets = (
        entries.groupBy("bucket")
        .agg(*named_columns(is_mixed="min(label) < max(label)"))
        .filter("is_mixed")
    )
    mixed_entries = store(
        skew_aware_join(entries, mixed_buckets.hint("merge"), ["bucket"], "left_semi")
    )
    labeled_sets = sets.join(mixed_entries.select("node", "label").distinct(), "node")
    return mixed_entries.join(
        shared_shingles(labeled_sets)
        .groupBy("node")
        .agg(*named_columns(shared="count(*)")),
        "node",
    )


def cluster_similar_sets(
    sets: DataFrame,
    seed_buckets: DataFrame,
    build_entries: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Cluster similar sets into connected components and return the ``root_key`` of each non-root ``key``.

    ``seed_buckets`` (``bucket``, ``node``, ``size``) groups sets that are likely to be similar; it only affects
    performance. ``build_entries`` receives the first-pass roots, for use with :func:`with_labels`, and must return
    entries in which every similar pair with different labels shares a bucket.
    """
    closest_pairs = _find_candidate_pairs(
        sets,
        seed_buckets.selectExpr("*", "node AS label", "size AS shared"),
        similarity,
        exhaustive=False,
    )
    roots = connected_components(
        store(_verified(closest_pairs, sets, similarity).select("a", "b"))
    )
    extra_edges = store(
        all_links(sets, store(build_entries(roots)), similarity).select("a", "b")
    )
    if extra_edges.count():
        roots = connected_components(roots.union(extra_edges))
    keys = sets.select("node", "key")
    root_keys = keys.selectExpr("node AS root", "key AS root_key")
    return skew_aware_join(roots.join(keys, "node"), root_keys, ["root"]).select(
        "key", "root_key"
    )


def with_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a cluster ``label``: the node's root, or the node itself if it has none."""
    return lookup(rows, roots, ["node"]).selectExpr(
        *rows.columns, "coalesce(root, node) AS label"
    )


def with_root_keys(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``root_key`` from :func:`cluster_similar_sets`, defaulting to the row's own ``key``."""
    return lookup(rows, groups, ["key"]).withColumn(
        "root_key", coalesce("root_key", "key")
    )


def _build_shingle_sets(similarity: Similarity, texts: Texts) -> pa.Array:
    sizes, shingles = similarity.sets(texts)
    widths = 64 * np.clip(
        2 ** np.frexp(sizes)[1].astype(np.int64) // 16, 1, _BITMAP_WORDS
    )
    bit_offsets = counts_to_offsets(widths)
    text_indices = counts_to_parent_indices(sizes)
    flip_counts = np.bincount(
        bit_offsets[text_indices] + (shingles & (widths[text_indices] - 1)),
        minlength=bit_offsets[-1],
    )
    bits = np.packbits(flip_counts & 1)
    bitmaps = pa.array(
        [bits[start:end].tobytes() for start, end in pairwise(bit_offsets // 8)],
        pa.binary(),
    )
    return struct_array(
        size=sizes, shingles=list_array(sizes, shingles), bitmap=bitmaps
    )


def _find_candidate_pairs(
    sets: DataFrame, entries: DataFrame, similarity: Similarity, exhaustive: bool
) -> DataFrame:
    """Return pairs that pass the bitmap filter: all if ``exhaustive``, else each set's closest match in slice 0."""
    if exhaustive:
        # Slices at index ``mixed`` and above all hold the same label, so they need not be compared with each other.
        partner_slices = "sequence(0, if(slice < mixed, slices, mixed) - 1)"
    else:
        partner_slices = "sequence(0, if(slice = 0, slices - 1, 0))"
    members = _assign_slices(entries, similarity).join(
        sets.select("node", "bitmap"), "node"
    )
    tile_members = members.selectExpr(
        "*", f"explode({partner_slices}) AS partner"
    ).selectExpr(
        "struct(bucket, band, least(slice, partner) AS low, greatest(slice, partner) AS high) AS tile",
        "struct(node, label, size, shared, slice > partner AS is_high, bitmap) AS member",
    )
    # Set the partition count explicitly, since a tile's compute cost is not proportional to its byte size.
    repartitioned = tile_members.repartition(
        get_shuffle_task_count(sets.sparkSession), "tile"
    )
    tiles = repartitioned.groupBy("tile").agg(
        *named_columns(members="collect_list(member)")
    )
    compare = partial(_compare_tiles, similarity.percent, exhaustive)
    pairs = tiles.selectExpr("tile.low = tile.high AS diagonal", "members").mapInArrow(
        compare, "a bigint, b bigint"
    )
    return pairs.distinct()


def _assign_slices(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign a ``slice`` to each entry, keeping only bands with multiple labels.

    A band groups set sizes of the same bit length. Each set goes into its own band and those of larger potential
    matches. Buckets with identical members are deduplicated. The most frequent label fills the last slices.
    """
    bands_expr = (
        f"sequence(length(bin(size)), length(bin(size * 100 div {similarity.percent})))"
    )
    banded = entries.selectExpr(
        "bucket", f"explode({bands_expr}) AS band", "node", "size", "label", "shared"
    )
    label_stats = banded.groupBy("bucket", "band", "label").agg(
        *named_columns(n="count(*)", nodes="bit_xor(xxhash64(node))")
    )
    band_stats = label_stats.groupBy("bucket", "band").agg(
        *named_columns(
            top="max(struct(n, label))", total="sum(n)", nodes="bit_xor(nodes)"
        )
    )
    distinct_bands = (
        band_stats.filter("total > top.n")
        .groupBy("band", "top", "total", "nodes")
        .agg(*named_columns(bucket="min(bucket)"))
    )
    slice_plans = distinct_bands.selectExpr(
        "bucket",
        "band",
        "top.label AS top_label",
        f"(total - top.n - 1) div {SLICE_SETS} + 1 AS mixed",
        f"mixed + top.n div {SLICE_SETS} AS slices",
    )
    hash_expr = "xxhash64(bucket, node)"
    return skew_aware_join(banded, slice_plans, ["bucket", "band"]).selectExpr(
        "*",
        f"if(label = top_label, mixed - 1 + pmod({hash_expr}, slices - mixed + 1), pmod({hash_expr}, mixed)) AS slice",
    )


def _compare_tiles(
    percent: int, exhaustive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *member_columns, bitmaps = batch["members"].flatten().flatten()
        members = np.rec.fromarrays(
            [column.to_numpy(zero_copy_only=False) for column in member_columns],
            names="node,label,size,shared,is_high",
        ).view(np.ndarray)
        tile_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        tiles = list(
            zip(batch["diagonal"].to_pylist(), pairwise(counts_to_offsets(tile_sizes)))
        )
        for chunk in chunk_by_size(tile_sizes**2, SLICE_SETS**2):
            pairs = [
                _compare_tile(
                    members[start:end],
                    _fold_bitmaps(bitmaps[start:end]),
                    is_diagonal,
                    percent,
                    exhaustive,
                )
                for is_diagonal, (start, end) in tiles[chunk]
            ]
            yield pa.record_batch(
                list(np.sort(np.hstack(pairs), axis=0)), names=["a", "b"]
            )


def _compare_tile(
    members: np.ndarray,
    bitmaps: np.ndarray,
    is_diagonal: bool,
    percent: int,
    exhaustive: bool,
) -> np.ndarray:
    """Return node pairs, shape (2, n_pairs), whose overlap upper bound meets the similarity threshold."""
    is_low = ~members["is_high"]
    is_high = is_low if is_diagonal else members["is_high"]
    high = members[is_high, None]
    low = members[is_low]
    size_sum = high["size"] + low["size"]
    max_overlap = (
        size_sum - _hamming_distances(bitmaps[is_high], bitmaps[is_low])
    ) // 2
    max_overlap = np.minimum(max_overlap, np.minimum(high["shared"], low["shared"]))
    is_candidate = (100 * max_overlap >= percent * (size_sum - max_overlap)) & (
        high["label"] != low["label"]
    )
    if is_diagonal:
        is_candidate &= high["node"] > low["node"]
    if not exhaustive and is_candidate.any():
        is_candidate &= _is_closest(
            np.where(is_candidate, max_overlap / size_sum, 0), low["node"]
        )
    rows, columns = np.nonzero(is_candidate)
    return np.array([high["node"][rows, 0], low["node"][columns]])


def _fold_bitmaps(bitmaps: pa.Array) -> np.ndarray:
    """XOR-fold bitmaps to the narrowest width, one per row. This is equivalent to building them at that width."""
    rows = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps.to_pylist()]
    width = min(map(len, rows))
    return np.array(
        [
            row if len(row) == width else np.bitwise_xor.reduce(row.reshape(-1, width))
            for row in rows
        ]
    )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = np.empty((len(left), len(right)), np.int64)
    chunk_size = max(1, _WORDS_PER_CHUNK // max(right.size, 1))
    for row in range(0, len(left), chunk_size):
        distances[row : row + chunk_size] = np.bitwise_count(
            left[row : row + chunk_size, None] ^ right
        ).sum(axis=2)
    return distances


def _is_closest(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return a mask of each row's top-scoring column. Ties go to the smallest node so retries are deterministic."""
    is_max = scores == scores.max(axis=1, keepdims=True)
    return nodes == np.where(is_max, nodes, nodes.max()).min(axis=1, keepdims=True)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    for side in ("b", "a"):
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS size_{side}", f"shingles AS shingles_{side}"
        )
        pairs = skew_aware_join(pairs, side_sets, [side])
    overlap = arrow_udf(_intersection_sizes, "bigint").asNondeterministic()(
        "shingles_a", "shingles_b"
    )
    scored = pairs.withColumn("overlap", overlap).withColumn(
        "total", expr("size_a + size_b - overlap")
    )
    return scored.filter(f"100 * overlap >= {similarity.percent} * total").select(
        "a", "b", "overlap", "total"
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size for each pair of sorted lists."""
    lists = (
        np.split(side.flatten().to_numpy(), np.cumsum(side.value_lengths())[:-1])
        for side in (left, right)
    )
    return pa.array(
        [
            np.count_nonzero(find_in_sorted(set_a, set_b) >= 0)
            for set_a, set_b in zip(*lists)
        ],
        pa.int64(),
    )
