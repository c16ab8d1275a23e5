"""Five-stage pipeline that converts raw documents into binary training shards.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
return rows from their input and preserve every input column, regardless of its name. Every stage supports empty
input and processes texts of any length without truncation.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources, compute_sampling_rates
from tallyhouse.llm.quality_rules import drop_poor_quality, fit_references
from tallyhouse.llm.steps import STEP_SETTINGS, CorpusTables, read_corpus, store
from tallyhouse.llm.training_order import (
    check_target,
    describe_slots,
    write_training_set,
)
from tallyhouse.plans.stages import Stage, refresh
from tallyhouse.plans.store import Store
from tallyhouse.session import changed_settings
from tallyhouse.sources.folders import new_scratch_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike the corpus's languages.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_poor_quality(docs, fit_references(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group (nulls last).

    Handles exact duplicates, near-duplicates and fully identical rows.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share is proportional to the square root of its size.

    Upsampled rows keep their original id, and null is treated as a separate source.
    """
    return mix_sources(docs, compute_sampling_rates(docs), annotate=False)


def write_token_shards(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    output_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write each row's tokens in training order and return one row per slot.

    A null text is encoded as a single end token.
    """
    return describe_slots(
        write_training_set(
            docs, output_dir or new_scratch_dir(spark), work_dir=work_dir
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", write_token_shards),
]

# Tables each stage reads from the data directory in addition to its input documents.
EXTRA_TABLES_BY_STAGE = {"decontamination": ("benchmark",)}


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return one row per slot of the training set.

    Intermediate results are checkpointed as Parquet in ``work_dir`` and read back by the next stage. Shards are
    written to ``output_dir``, which must be new or hold an incomplete write. Each path defaults to a new shared
    scratch directory.

    Rerunning with the same ``work_dir`` resumes from the first stage that is incomplete or whose input tables have
    changed, so updating the benchmark does not rerun deduplication. Use a new ``work_dir`` after changing a
    stage's code.
    """
    if output_dir:
        check_target(spark, output_dir)
    *transform_stages, (_, write_shards) = STAGES
    stages, upstream_name = [], "documents"
    for name, stage in transform_stages:
        stages.append(
            Stage(
                name,
                partial(_apply_stage, stage, sf_dir),
                (upstream_name, *EXTRA_TABLES_BY_STAGE.get(name, ())),
            )
        )
        upstream_name = name
    with changed_settings(spark, STEP_SETTINGS):
        docs = refresh(stages, CorpusTables(spark, sf_dir), Store(spark, work_dir))[
            upstream_name
        ].rows
    return store(write_shards(spark, docs, sf_dir, output_dir, work_dir))


def _apply_stage(
    stage: Callable[..., DataFrame],
    sf_dir: str,
    docs: DataFrame,
    *further_tables: DataFrame
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)
