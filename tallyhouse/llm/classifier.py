"""Score document quality with a k-nearest neighbours (k-NN) classifier in a latent semantic space.

Each text is represented as a bag of three term types: words, word shapes and repetition patterns. The terms are
weighted by TF-IDF and projected onto the leading singular vectors of the labelled examples (Deerwester et al., 1990).
The example vectors are broadcast, and each task multiplies blocks of document vectors by all of them, so the
neighbour search is exact and scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.arrays import compute_histograms, list_array, mix64
from tallyhouse.llm.steps import DOC_ID, read_corpus
from tallyhouse.llm.texts import CLASSES, Spans, Texts, apply_text_udf
from tallyhouse.operators.joins import semi_join

# Bucket count for each term type: words, word shapes and repetition patterns.
_BUCKETS = (1024, 248, 8)
NUM_TERMS = sum(_BUCKETS)

# Maximum number of similarities that a task holds in memory at once.
_MAX_BLOCK_PRODUCTS = 1 << 20
# Floating-point tolerance for treating similarities as equal.
_EPSILON = 1e-9

_IS_HOLDOUT = "coalesce(crc32(binary(string(doc_id))) % 3 = 1, false)"


@dataclass(frozen=True)
class NeighbourModel:
    """k-NN model holding the term-to-latent-space ``projection`` and the examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: Texts) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        term_weights = compute_term_weights(texts)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if len(self.labels):
            vectors = _l2_normalize(term_weights @ self.projection)
            block_size = max(1, _MAX_BLOCK_PRODUCTS // len(self.labels))
            kth_index = max(len(self.labels) - self.neighbours, 0)
            for start in range(0, len(texts), block_size):
                similarities = vectors[start : start + block_size] @ self.vectors.T
                threshold = np.maximum(
                    np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
                    - _EPSILON,
                    _EPSILON,
                )
                weights = np.where(similarities >= threshold, similarities, 0)
                total_weight = weights.sum(axis=1)
                np.divide(
                    weights @ self.labels,
                    total_weight,
                    out=scores[start : start + block_size],
                    where=total_weight > 0,
                )
        return np.where(term_weights.any(axis=1), scores.round(9), 0)


def compute_term_weights(texts: Texts) -> np.ndarray:
    """Return one row per text with the square roots of the relative bucket frequencies for each term type."""
    words = texts.words()
    lowercase_words = Spans(texts.lower_ascii(), words.starts, words.ends)
    bucket_ids_by_type = (
        lowercase_words.hashes % _BUCKETS[0],
        mix64(_encode_word_shapes(words)) % _BUCKETS[1],
        _encode_repetitions(lowercase_words),
    )
    counts = [
        compute_histograms(words.owners, bucket_ids, (len(texts), num_buckets))
        for bucket_ids, num_buckets in zip(bucket_ids_by_type, _BUCKETS)
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None])


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 48,
    neighbours: int = 9,
) -> NeighbourModel:
    """Fit a k-NN model on ``labels`` (``doc_id``, ``label`` from 0 to 1) and the matching document texts.

    At most ``max_examples`` labelled documents are used, sampled by a hash of the id. This bounds the data collected
    to the driver (``NUM_TERMS`` values per example) and the broadcast size (``dimensions`` values per example).

    Labels that are null, out of range or have no matching document are ignored. Multiple labels for an id are
    averaged. If an id has multiple texts, the lexicographically greatest is used.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("examples, dimensions and neighbours must be at least 1")
    valid_labels = labels.selectExpr(DOC_ID, "double(label) AS label").filter(
        "label BETWEEN 0 AND 1"
    )
    matched_labels = semi_join(
        valid_labels.groupBy("doc_id").agg(*named_columns(label="avg(label)")),
        docs.selectExpr(DOC_ID),
        ["doc_id"],
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.selectExpr(DOC_ID, "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(*named_columns(text="max(text)"))
    )
    terms_col = apply_text_udf(
        docs.sparkSession, _compute_term_vectors, "array<float>"
    ).alias("terms")
    training_table = (
        examples.select("doc_id", "label", terms_col).toArrow().sort_by("doc_id")
    )

    term_weights = (
        training_table["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_TERMS)
    )
    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
    )
    projection = idf[:, None] * _compute_top_singular_vectors(
        _l2_normalize(term_weights * idf), dimensions
    )
    return NeighbourModel(
        projection,
        _l2_normalize(term_weights @ projection),
        training_table["label"].to_numpy(),
        neighbours,
    )


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Null, empty or blank texts score 0, and long texts are not truncated. All examples tied with the k-th neighbour
    also vote. A text with no similar examples gets the mean label, or 0.5 if the model has no examples. Rows are
    scored independently, so null ids, duplicate ids and duplicate rows pass through. Other columns are ignored, and
    empty input produces empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_col = apply_text_udf(
        spark, lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    return docs.select(expr(DOC_ID), score_col.alias("score"))


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 4096, neighbours: int = 9
) -> DataFrame:
    """Score document quality with k-NN, holding out a third of the documents to measure accuracy.

    A document is held out if the CRC-32 of its id, cast to a string, is 1 modulo 3. Its label is never used.
    """
    docs = read_corpus(spark, data_dir)
    train_labels = (
        read_corpus(spark, data_dir, "labels")
        .selectExpr(DOC_ID, "quality AS label")
        .filter(f"NOT {_IS_HOLDOUT}")
    )
    scores = score_quality(
        docs, fit_neighbours(docs, train_labels, max_examples, neighbours=neighbours)
    )
    return scores.selectExpr(
        "doc_id",
        f"{_IS_HOLDOUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def _encode_word_shapes(words: Spans) -> np.ndarray:
    """Encode each word's length bucket and the classes of its first, middle and last characters as an integer."""
    shapes = np.minimum((words.ends - words.starts) // 3, 4)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes * len(CLASSES) + words.texts.classes[positions]
    return shapes.astype(np.uint64)


def _encode_repetitions(words: Spans) -> np.ndarray:
    """Return three bit flags per word: equals the next word, starts a repeated bigram, starts a repeated 5-gram."""
    flags = np.zeros(len(words), np.int64)
    flags[:-1] = (words.hashes[:-1] == words.hashes[1:]) & (
        words.owners[:-1] == words.owners[1:]
    )
    flags[words.recurring(2)] |= 2
    flags[words.recurring(5)] |= 4
    return flags


def _compute_term_vectors(texts: Texts) -> pa.Array:
    return list_array(
        np.full(len(texts), NUM_TERMS),
        compute_term_weights(texts).astype(np.float32).ravel(),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


def _compute_top_singular_vectors(
    matrix: np.ndarray, num_components: int
) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized SVD (Halko et al., 2011)."""
    if not len(matrix):
        return np.zeros((matrix.shape[1], 0))
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], num_components + 16)
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:num_components].T
    )
