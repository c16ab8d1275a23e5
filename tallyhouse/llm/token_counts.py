"""Compute exact token counts, encoding only the words that are missing from two lookup tables.

A text's token count is the sum of its pre-tokens' token counts. These are looked up first in a broadcast table of the
corpus's frequent pre-tokens, and then in a per-worker cache that persists across tasks. No shuffle is needed. The
tables are only an optimization: their contents do not affect the results.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.pre_tokens import (
    HashTable,
    deduplicate_pre_tokens,
    split_pre_tokens,
    to_string_array,
)
from tallyhouse.llm.steps import DOC_ID, prepare_workers, read_corpus, store
from tallyhouse.llm.texts import TEXT, Spans, Texts, apply_text_udf, slice_batches
from tallyhouse.llm.vocabulary import Vocabulary

# The broadcast table has 2 ** 18 slots (3 MB) for 2 ** 16 pre-tokens. A worker's cache has 2 ** 21 (24 MB).
FREQUENT_PRE_TOKENS = 1 << 16
_TABLE_BITS = 18
_CACHE_BITS = 21

_COUNTS_SCHEMA = "pre_token string, n bigint"
# Longer pre-tokens are left to the worker caches, which bounds the byte size of a count table.
_MAX_COUNTED_BYTES = 32
# Number of count tables a task merges before truncating the result.
_COUNT_TABLES_PER_MERGE = 24
# Number of materialized count rows merged by one task.
_ROWS_PER_MERGE = 64 * FREQUENT_PRE_TOKENS


def build_token_count_lookup(docs: DataFrame, vocabulary: Vocabulary) -> HashTable:
    """Build a token count lookup for the frequent pre-tokens in ``docs``. It can be reused for similar corpora.

    Each task keeps a bounded count table for its texts and materializes the top entries. These are then tree-reduced,
    without a shuffle, into a single table. The work per task does not grow with the corpus.
    """
    spark = docs.sparkSession
    lookup = HashTable(_TABLE_BITS)
    if not vocabulary.encoder().respects_word_ends:
        return lookup
    prepare_workers(spark)
    top_counts = store(
        docs.selectExpr(f"{TEXT} AS text").mapInArrow(_count_pre_tokens, _COUNTS_SCHEMA)
    )
    while (n_rows := top_counts.count()) > FREQUENT_PRE_TOKENS:
        top_counts = store(
            top_counts.coalesce(math.ceil(n_rows / _ROWS_PER_MERGE)).mapInArrow(
                _merge_top_counts, _COUNTS_SCHEMA
            )
        )
    frequent = Texts(
        top_counts.toArrow()
        .sort_by([("n", "descending")])["pre_token"]
        .combine_chunks()
    )
    hashes = Spans(frequent, frequent.offsets[:-1], frequent.offsets[1:]).hashes
    lookup.put(hashes, vocabulary.encoder().encode_flat(frequent.strings)[0])
    return lookup


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, lookup: HashTable | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` and ``n_tokens``, excluding BOS and EOS tokens.

    Pass an earlier :func:`build_token_count_lookup` result as ``lookup`` to scan the texts only once. For tokenizers
    that merge across words, such as SentencePiece, each text is treated as a single pre-token.

    Null text is treated as empty, and long texts are not truncated. Rows are counted independently, so null ids,
    duplicate ids and duplicate rows pass through. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    broadcast = spark.sparkContext.broadcast(
        (vocabulary, lookup or build_token_count_lookup(docs, vocabulary))
    )
    return docs.select(
        expr(DOC_ID),
        expr("bigint(coalesce(octet_length(string(text)), 0)) AS n_bytes"),
        apply_text_udf(
            spark, lambda texts: _count(*broadcast.value, texts), "bigint"
        ).alias("n_tokens"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length ``limit``."""
    counts = count_tokens(read_corpus(spark, data_dir), Vocabulary.read(tokenizer))
    return counts.selectExpr("*", f"n_tokens > {limit} AS over_limit")


def _count(vocabulary: Vocabulary, lookup: HashTable, texts: Texts) -> pa.Array:
    encoder = vocabulary.encoder()
    cache = _worker_cache(vocabulary)
    pre_tokens = split_pre_tokens(texts, encoder.respects_word_ends)
    token_counts = lookup.get(pre_tokens.hashes)

    lookup_misses = np.flatnonzero(token_counts < 0)
    token_counts[lookup_misses] = cache.get(pre_tokens.hashes[lookup_misses])

    cache_misses = lookup_misses[token_counts[lookup_misses] < 0]
    hashes, strings, inverse = deduplicate_pre_tokens(pre_tokens, cache_misses)
    new_counts, _ = encoder.encode_flat(strings)
    cache.put(hashes, new_counts)
    token_counts[cache_misses] = new_counts[inverse]
    return pa.array(np.diff(counts_to_offsets(token_counts)[pre_tokens.offsets]))


@lru_cache(maxsize=2)
def _worker_cache(vocabulary: Vocabulary) -> HashTable:
    return HashTable(_CACHE_BITS)


def _count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _aggregate_top_counts(
        _count_repeated_pre_tokens(texts) for _, texts in slice_batches(batches)
    )


def _merge_top_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _aggregate_top_counts(map(pa.table, batches))


def _aggregate_top_counts(count_tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    merged = []
    for chunk in batched(count_tables, _COUNT_TABLES_PER_MERGE):
        merged = [_most_frequent([*merged, *chunk], 2 * FREQUENT_PRE_TOKENS)]
    for counts in merged:
        yield from counts.slice(0, FREQUENT_PRE_TOKENS).to_batches()


def _count_repeated_pre_tokens(texts: Texts) -> pa.Table:
    strings, counts = to_string_array(split_pre_tokens(texts)).value_counts().flatten()
    is_candidate = pc.and_(
        pc.greater(counts, 1),
        pc.less_equal(pc.binary_length(strings), _MAX_COUNTED_BYTES),
    )
    return pa.table({"pre_token": strings.cast(pa.string()), "n": counts}).filter(
        is_candidate
    )


def _most_frequent(count_tables: list[pa.Table], count: int) -> pa.Table:
    totals = (
        pa.concat_tables(count_tables)
        .group_by("pre_token", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (
        totals.rename_columns({"n_sum": "n"})
        .sort_by([("n", "descending")])
        .slice(0, count)
    )
