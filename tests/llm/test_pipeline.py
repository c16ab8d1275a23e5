"""End-to-end tests for the pipeline from raw documents to training shards."""

import runpy
import sys
from functools import partial

import pytest

import corpus_pipeline
from tallyhouse.llm.steps import read_corpus, store
from tallyhouse.llm.training_order import TrainingSet
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_words,
    generate_text,
    with_clashing_columns,
)

CLEAN_DOCS = [
    (n, generate_text(n, 150), "en", "web" if n % 10 else None) for n in range(200)
] + [(None, generate_text(500, 20_000), None, "web")]
LOW_QUALITY_DOCS = [
    (300, "!! ".join(generate_words(300, 150)).upper()),
    (301, "buy now " * 80),
    *enumerate(EDGE_CASE_TEXTS, start=310),
]
COPIES = [
    CLEAN_DOCS[1],
    (400, CLEAN_DOCS[2][1]),
    (401, replace_words(generate_words(3, 150), [70])),
    (None, CLEAN_DOCS[4][1]),
]
CONTAMINATED_DOCS = [
    (
        600,
        f"{generate_text(600, 120)} {replace_words(generate_words(700, 30), [4, 20])}",
    )
]


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    add_benchmark_item(spark, data_dir, generate_text(700, 30))
    return str(data_dir)


def add_benchmark_item(spark, data_dir, text: str) -> None:
    make_df(spark, "item_id bigint, text string", [(1, text)]).write.parquet(
        str(data_dir / "benchmark.parquet"), "append"
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + LOW_QUALITY_DOCS + COPIES + CONTAMINATED_DOCS,
    )


def test_chained_stages_produce_expected_outputs_and_match_full_run(
    spark, corpus_dir, tmp_path
):
    results = [read_corpus(spark, corpus_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], corpus_dir)))
    raw, *filtered, mixed, sequences = results

    for actual, expected in zip(
        filtered,
        (
            CLEAN_DOCS + COPIES + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ),
        strict=True,
    ):
        assert collect_sorted_rows(actual) == collect_sorted_rows(
            with_clashing_columns(make_documents(spark, expected))
        )
    assert mixed.dtypes == raw.dtypes and set(collect_sorted_rows(mixed)) < set(
        collect_sorted_rows(filtered[-1])
    )
    assert (
        mixed.filter("source IS NULL").count()
        > 1.5 * filtered[-1].filter("source IS NULL").count()
    )
    assert collect_sorted_rows(
        sequences.selectExpr("explode(doc_ids)").distinct()
    ) == collect_sorted_rows(mixed.select("doc_id").distinct())

    pipeline_output = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert collect_sorted_rows(pipeline_output.drop("path")) == collect_sorted_rows(
        sequences.drop("path")
    )
    assert TrainingSet(spark, str(tmp_path)).layout.n_sequences == sequences.count()


def test_rerun_resumes_from_first_incomplete_or_stale_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCS[:3])
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def run_and_record_stages(failing_stage: str | None = None) -> list[str]:
        started_stages = []

        def stub_stage(name, _spark, docs, *_dirs):
            started_stages.append(name)
            if name == failing_stage:
                raise InterruptedError
            return docs

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(stub_stage, name)) for name in stage_names],
        )
        assert (
            corpus_pipeline.run(
                spark, data_dir, work_dir=str(tmp_path / "work")
            ).count()
            == 3
        )
        return started_stages

    with pytest.raises(InterruptedError):
        run_and_record_stages(failing_stage="near_duplicates")
    assert run_and_record_stages() == stage_names[1:]
    assert run_and_record_stages() == ["token_shards"]
    add_benchmark_item(spark, tmp_path, generate_text(701, 30))
    assert run_and_record_stages() == [
        "decontamination",
        "source_mixing",
        "token_shards",
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
        )
        == []
    )


def test_job_runs_from_cli(spark, corpus_dir, tmp_path, monkeypatch):
    cli_args = [
        "balanced_shards",
        "--data-dir",
        corpus_dir,
        "--shards",
        "2",
        "--save-parquet",
        str(tmp_path / "out"),
    ]
    monkeypatch.setattr(sys, "argv", ["tallyhouse.llm", *cli_args])
    monkeypatch.setattr("tallyhouse.cli.create_session", lambda cores: spark)
    runpy.run_module("tallyhouse.llm", run_name="__main__")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")).select("shard").distinct()
    ) == [(0,), (1,)]
