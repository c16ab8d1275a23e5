"""Tests for byte-balanced sharding, compared with a cumulative sum in plain Python."""

import zlib
from collections import Counter
from random import Random

import pytest

from tallyhouse.llm import balanced_shards
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def reference_shard_positions(
    sizes: list[int], num_shards: int
) -> list[tuple[int, int]]:
    positions = []
    row_counts = Counter()
    offset = 0
    total = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        positions.append((shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return positions


def test_balanced_shards_splits_documents_evenly_by_bytes_in_id_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = Random(4)
    texts = [*EDGE_CASE_TEXTS[:-1], *("é" * rng.randrange(300) for _ in range(1500))]
    rows = [
        (None, "no id"),
        (None, None),
        *[(3, "repeated")] * 700,
        *zip(rng.sample(range(-99, 9999), len(texts)), texts),
    ]
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ordered = sort_rows(
        (doc_id, zlib.crc32(data), len(data) + 8) for doc_id, data in encoded
    )
    positions = reference_shard_positions([size for *_, size in ordered], 24)
    result = collect_sorted_rows(balanced_shards(spark, str(tmp_path)))
    assert result == sort_rows(
        (doc_id, size, crc, "bytes", *position, None)
        for (doc_id, crc, size), position in zip(ordered, positions)
    )
    shard_sizes = [
        sum(row[1] for row in result if row[4] == shard) for shard in range(24)
    ]
    assert max(
        abs(shard_size - sum(shard_sizes) / 24) for shard_size in shard_sizes
    ) <= max(size for *_, size in ordered)


@pytest.mark.parametrize(
    ("sizes", "places"),
    [
        ([], []),
        ([1, 100, 1], [(0, 0), (2, 0), (3, 0)]),
        ([None, -5, 0], [(0, 0), (0, 1), (0, 2)]),
        ([2, 2, 0], [(1, 0), (3, 0), (3, 1)]),
        ([10**18] * 4, [(0, 0), (1, 0), (2, 0), (3, 0)]),
    ],
    ids=["empty", "giant", "weightless", "weightless_last", "exabytes"],
)
def test_assign_shards_handles_extreme_sizes(spark, sizes, places):
    df = make_df(spark, "id int, weight bigint", list(enumerate(sizes)))
    assert [
        row[2:] for row in collect_sorted_rows(assign_shards(df, "weight", ["id"], 4))
    ] == places


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs = with_clashing_columns(make_documents(spark, enumerate(EDGE_CASE_TEXTS * 3)))
    write_shards(docs, str(tmp_path / "shards"), 3)
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(shards_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    assert collect_sorted_rows(shards_df.select("doc_id", "shard", "slot")) == [
        (n, *divmod(n, len(EDGE_CASE_TEXTS))) for n in range(docs.count())
    ]
