"""Tests for source mixing with Poisson resampling."""

import math
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import source_mixture, steps
from tallyhouse.llm.mixing import mix_sources, poisson_quantiles, compute_sampling_rates
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_clashing_columns

RATE_SCHEMA = "source string, rate double"


@pytest.mark.parametrize("mean", [1e-3, 0.3, 1, 7.5, 2000])
def test_quantiles_of_uniform_grid_match_poisson_pmf(mean):
    n_samples = 100_000
    for count, frequency in Counter(
        poisson_quantiles((np.arange(n_samples) + 0.5) / n_samples, mean).tolist()
    ).items():
        assert (
            abs(
                frequency
                - n_samples
                * math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            )
            <= 1
        )
    assert poisson_quantiles(np.array([0, 1 - 2**-53]), mean)[1] > mean


@pytest.fixture(scope="module")
def uneven(spark):
    sources = ["web"] * 3600 + ["books"] * 400 + [None] * 100
    return make_documents(
        spark,
        [(doc_id, "123456789", "en", source) for doc_id, source in enumerate(sources)],
    )


def test_sampling_rates_use_weights_or_fall_back_to_temperature(uneven):
    assert_same_rows(
        collect_sorted_rows(
            compute_sampling_rates(uneven, {"books": 3, None: 1, "absent": 9}, epochs=2)
        ),
        [
            (None, 1000, 0.25, 20.5),
            ("books", 4000, 0.75, 15.375),
            ("web", 36_000, 0.0, 0.0),
        ],
    )
    assert_same_rows(
        collect_sorted_rows(compute_sampling_rates(uneven, size="1").drop("rate")),
        [(None, 100, 1 / 9), ("books", 400, 2 / 9), ("web", 3600, 6 / 9)],
    )
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(uneven, {"web": -1})


def test_copy_counts_match_inverse_cdf_of_document_hash(spark, uneven):
    def spark_hash(*fields: int | str | None, state: int = 42) -> int:
        for field in (field for field in fields if field is not None):
            field_bytes = (
                field.encode()
                if isinstance(field, str)
                else field.to_bytes(8, "little")
            )
            state = xxhash.xxh64_intdigest(field_bytes, state)
        return state

    rates = {"web": 0.4, "books": 3.0, None: 12.5}
    expected = Counter()
    for row in uneven.collect():
        remaining_mass = (
            spark_hash(spark_hash(7, row.doc_id, row.source, row.text), 0) >> 11
        ) / 2**53
        rate, count = rates[row.source], 0
        while (
            remaining_mass := remaining_mass
            - math.exp(-rate) * rate**count / math.factorial(count)
        ) >= 0:
            count += 1
        expected[row.doc_id,] = count
    mixed = mix_sources(
        uneven, make_df(spark, RATE_SCHEMA, list(rates.items())), seed=7
    )
    assert Counter(collect_sorted_rows(mixed.select("doc_id"))) == expected


def test_mixture_matches_target_proportions_and_order_depends_only_on_seed(
    uneven, configure, monkeypatch
):
    rates = compute_sampling_rates(uneven, {"web": 1, "books": 1, None: 2}, epochs=2)
    mixed = mix_sources(uneven, rates).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    for rows in (mixed, mixed[:1000], mixed[-1000:]):
        proportions = {
            source: count / len(rows)
            for source, count in Counter(row.source for row in rows).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.25, "books": 0.25, None: 0.5}, abs=0.05
        )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert len(mixed) == pytest.approx(8200, rel=0.04)
    assert {(row.doc_id, row.copy) for row in mixed} == {
        (doc_id, copy_index)
        for doc_id in copy_counts
        for copy_index in range(copy_counts[doc_id])
    }

    assert mix_sources(uneven, rates, seed=1).collect() != mixed
    configure({"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(steps, "BROADCAST_ROWS", -1)
    assert mix_sources(uneven.repartition(7), rates).collect() == mixed


def test_samples_duplicate_rows_independently_and_supports_high_rates(spark):
    docs = make_documents(
        spark,
        [(1, "same", "en", "crowd")] * 4000
        + [(2, "rare", "en", "tiny"), (3, "x", "en", "unrated")],
    )
    mixed = mix_sources(
        docs, make_df(spark, RATE_SCHEMA, [("crowd", 0.5), ("tiny", 5000.0)])
    ).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"crowd": 2000, "tiny": 5000}, rel=0.07
    )
    assert len({row.shuffle_key for row in mixed}) == len(mixed)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(None, text, None, None) for text in EDGE_CASE_TEXTS])
    )
    rates = compute_sampling_rates(docs, epochs=30)
    assert collect_sorted_rows(
        mix_sources(docs, rates, annotate=False).distinct()
    ) == collect_sorted_rows(docs)
    assert mix_sources(docs, rates).dtypes == [
        *docs.drop("copy", "shuffle_key").dtypes,
        ("copy", "bigint"),
        ("shuffle_key", "bigint"),
    ]
    assert (
        collect_sorted_rows(
            mix_sources(docs, compute_sampling_rates(docs, {"other": 1}))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            mix_sources(docs.limit(0), compute_sampling_rates(docs.limit(0)))
        )
        == []
    )


def test_job_applies_source_weights(spark, sample_dir):
    mixed = source_mixture(spark, sample_dir, weights={"src1": 3, "src2": 1}, epochs=4)
    (_, src1_bytes), (_, src2_bytes) = collect_sorted_rows(
        mixed.selectExpr("source", "octet_length(text) AS n").groupBy("source").sum("n")
    )
    assert src1_bytes / src2_bytes == pytest.approx(3, rel=0.2)
