"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Sets are compared in the size-banded tiles of :mod:`tallyhouse.llm.tiles`. Tiling a whole band would be quadratic in
the corpus size, so two lossless filters select the sets that share a tile:

- Unique-shingle filter: a text with too many shingles found in no other text cannot match. This prunes most texts.
- Prefix filter: with shingles ordered by increasing frequency, two similar sets must share one in their prefixes
  (Chaudhuri et al., 2006). Only prefix shingles are bucket keys, so common boilerplate generates no candidate pairs.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size produces one
shingle. Shingles are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.arrays import list_array, counts_to_parent_indices, struct_array
from tallyhouse.llm.steps import (
    DOC_ID,
    DOCUMENT_KEY,
    TEXT_HASH,
    broadcast_if_small,
    digest,
    drop_documents,
    keep_documents,
    read_corpus,
    store,
)
from tallyhouse.llm.texts import TEXT, Texts, apply_text_udf
from tallyhouse.llm.tiles import (
    Similarity,
    all_links,
    cluster_similar_sets,
    shared_shingles,
    store_shingle_sets,
    with_root_keys,
    with_labels,
)
from tallyhouse.operators.joins import lookup, skew_aware_join

# Number of smallest hashes used as first-pass bucket keys. Similar sets almost always share one of them.
_LIKELY_BUCKETS = 3


def find_similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each document to its connected component in the similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``group_size``.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated. Every input row
    produces one output row, including duplicate rows and ids. Rows with null ids are matched normally, and a group
    with only null ids has a null ``component_id``. Other columns are ignored. Empty input gives an empty result.
    """
    return _grouped(docs, similarity).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "group_size"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id`` < ``other_id``, with ``overlap`` and ``jaccard``.

    Each text is identified by its smallest id. The output is quadratic in the size of a near-duplicate group; use
    :func:`find_similarity_groups` to avoid that. Both functions handle edge cases the same way.
    """
    pairs = _find_similar_text_pairs(
        docs, _build_profiles(docs, similarity), similarity
    )
    return pairs.selectExpr(
        "*", "array_sort(array(text_a.text_id, text_b.text_id)) AS ids"
    ).selectExpr(
        "ids[0] AS doc_id",
        "ids[1] AS other_id",
        "overlap",
        "overlap / total AS jaccard",
    )


def count_similar_docs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_id`` (as used by :func:`find_similar_pairs`) and ``n_links``.

    ``n_links`` is the number of other similar rows. It includes exact duplicates, which are counted without
    generating pairs. A text with no words has a null ``text_id``. See :func:`find_similarity_groups` for edge cases.
    """
    profiles = _build_profiles(docs, similarity)
    endpoints_expr = "array(struct(text_a.key AS key, text_b.n_rows AS n), struct(text_b.key AS key, text_a.n_rows AS n))"
    match_counts = (
        _find_similar_text_pairs(docs, profiles, similarity)
        .selectExpr(f"inline({endpoints_expr})")
        .groupBy("key")
        .agg(*named_columns(n_partners="sum(n)"))
    )
    texts = _deduplicate_texts(profiles).join(match_counts, "key", "left")
    return lookup(profiles, texts, ["key"]).selectExpr(
        "doc_id",
        "text_id",
        "coalesce(n_rows - 1, 0) + coalesce(n_partners, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_similarity_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by content to keep the result deterministic.
    """
    is_first = "first.doc_id <=> doc_id AND first.text_hash = text_hash"
    grouped = _grouped(docs, similarity).filter("group_size > 1")
    key_counts = grouped.groupBy(*DOCUMENT_KEY, *named_columns(is_first=is_first)).agg(
        *named_columns(n_rows="count(*)")
    )
    duplicate_keys = store(key_counts.filter("NOT is_first OR n_rows > 1"))
    unique_docs = drop_documents(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.count():
        return unique_docs
    tied_docs = keep_documents(docs, tied_keys).selectExpr(
        DOC_ID, TEXT_HASH, "struct(*) AS row"
    )
    return unique_docs.union(
        tied_docs.groupBy(*DOCUMENT_KEY)
        .agg(*named_columns(row="min_by(row, to_json(row))"))
        .select("row.*")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group exact and near-duplicate documents, identifying each group by its smallest id.

    Two documents match if the Jaccard similarity of their word shingle sets is at least the given percentage.
    """
    return find_similarity_groups(
        read_corpus(spark, data_dir), Similarity(shingle_words, percent)
    )


def _grouped(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's document key and ``n_shingles``, with its group's ``first`` document and ``group_size``."""
    profiles = _build_profiles(docs, similarity)
    sets = _get_candidate_sets(docs, profiles, similarity)
    initial_buckets = store(
        sets.selectExpr(
            f"explode(slice(shingles, 1, {_LIKELY_BUCKETS})) AS bucket", "node", "size"
        )
    )
    groups = cluster_similar_sets(
        sets,
        initial_buckets,
        lambda roots: _apply_prefix_filter(with_labels(sets, roots), similarity),
        similarity,
    )
    fallback_key_expr = "binary(to_json(struct(doc_id, text_hash)))"
    members = store(
        with_root_keys(profiles, groups).selectExpr(
            *DOCUMENT_KEY,
            "n_shingles",
            f"if(n_shingles = 0, {fallback_key_expr}, root_key) AS root_key",
        )
    )
    group_stats = members.groupBy("root_key").agg(
        *named_columns(
            first="min(struct(doc_id IS NULL, doc_id, text_hash))",
            group_size="count(*)",
        )
    )
    return lookup(members, group_stats, ["root_key"])


def _find_similar_text_pairs(
    docs: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair similar rows of :func:`_deduplicate_texts` as ``text_a`` and ``text_b``, with ``overlap`` and ``total``."""
    sets = _get_candidate_sets(docs, profiles, similarity)
    pairs = all_links(
        sets,
        store(_apply_prefix_filter(sets.selectExpr("*", "node AS label"), similarity)),
        similarity,
    )
    texts = _deduplicate_texts(profiles).join(sets.select("key", "node"), "key")
    for side in ("a", "b"):
        side_texts = texts.selectExpr(
            f"node AS {side}", f"struct(key, text_id, n_rows) AS text_{side}"
        )
        pairs = skew_aware_join(pairs, side_texts, [side])
    return pairs


def _deduplicate_texts(profiles: DataFrame) -> DataFrame:
    """Return the smallest id and row count for each text ``key``, excluding texts with no words."""
    return (
        profiles.filter("n_shingles > 0")
        .groupBy("key")
        .agg(*named_columns(text_id="min(doc_id)", n_rows="count(*)"))
    )


def _build_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the document key, text ``key``, ``n_shingles`` and ``probes`` for each row."""
    profile_col = apply_text_udf(
        docs.sparkSession,
        partial(_profile_batch, similarity),
        "n_shingles bigint, probes array<bigint>",
    )
    profiles = docs.select(
        *map(expr, (DOC_ID, TEXT_HASH)),
        *named_columns(key=digest(TEXT)),
        profile_col.alias("profile"),
    )
    return store(profiles.select(*DOCUMENT_KEY, "key", "profile.*"))


def _profile_batch(similarity: Similarity, texts: Texts) -> pa.Array:
    """Count each text's shingles and sample those in a fixed hash range as probes.

    The sampling rate is 1.5 times the fraction of shingles that a similar text may be missing.
    """
    sizes, shingles = similarity.sets(texts)
    is_probe = (shingles.view(np.uint64) >> 48) < 1.5 * (
        100 - similarity.percent
    ) / 100 * 2**16
    counts = np.bincount(
        counts_to_parent_indices(sizes)[is_probe], minlength=len(texts)
    )
    return struct_array(n_shingles=sizes, probes=list_array(counts, shingles[is_probe]))


def _get_candidate_sets(
    docs: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate shingle sets, pruning texts with too many unique probes to match any other text."""
    probe_stats = (
        profiles.selectExpr("explode(probes) AS shingle", "text_hash")
        .groupBy("shingle")
        .agg(*named_columns(text_hash="min(text_hash)", last_hash="max(text_hash)"))
    )
    unique_probe_counts = (
        probe_stats.filter("text_hash = last_hash")
        .groupBy("text_hash")
        .agg(*named_columns(n_own="count(*)"))
    )
    texts = (
        profiles.filter("n_shingles > 0")
        .groupBy("text_hash")
        .agg(
            *named_columns(
                size="max(n_shingles)", hashes_collide="min(key) != max(key)"
            )
        )
    )
    candidates = texts.join(unique_probe_counts, "text_hash", "left").filter(
        f"size - coalesce(n_own, 0) >= {similarity.least_overlap('size')} OR hashes_collide"
    )
    candidate_hashes = broadcast_if_small(store(candidates.select("text_hash")))
    candidate_docs = skew_aware_join(
        docs.selectExpr(TEXT_HASH, "text"), candidate_hashes, ["text_hash"], "left_semi"
    )
    return store_shingle_sets(
        candidate_docs.selectExpr(f"{digest(TEXT)} AS key", "text"), similarity
    )


def _apply_prefix_filter(labelled_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shingles that each set shares with other labels, excluding the most frequent ones.

    The excluded shingles are too few to reach the minimum overlap on their own.
    """
    frequency_window = "PARTITION BY node ORDER BY holders DESC, shingle"
    ranked = shared_shingles(labelled_sets).select(
        "node",
        "size",
        "label",
        *named_columns(
            bucket="shingle",
            commonness=f"row_number() OVER ({frequency_window})",
            shared=f"count(*) OVER ({frequency_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        ),
    )
    return ranked.filter(f"commonness >= {similarity.least_overlap('size')}").drop(
        "commonness"
    )
