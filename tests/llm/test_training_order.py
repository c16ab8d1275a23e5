"""Round-trip tests for binary training shard files."""

import base64
import os
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import training_order
from tallyhouse.llm.training_order import (
    TrainingSet,
    describe_slots,
    feistel_slots,
    write_training_set,
)
from tallyhouse.llm.vocabulary import Vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)

EOS_TOKEN_ID = 50256
OPTIONS = {"sequence_length": 256, "shard_sequences": 50}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + n, generate_text(n, 20 + n)) for n in range(150)),
    (None, "no id"),
    (None, None),
    *[(7, "again and again")] * 9,
    (999, generate_text(1, 30_000)),
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    bpe_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> TrainingSet:
    return write_training_set(
        with_clashing_columns(make_documents(spark, ROWS)),
        str(tmp_path_factory.mktemp("set")),
        **OPTIONS,
    )


def read_records(training_set: TrainingSet) -> np.ndarray:
    """Read all records in slot order without Spark, as a trainer would."""
    shard_files = [
        list(Path(training_set.folder.path, "shards", f"shard={n}").glob("part-*"))
        for n in range(training_set.layout.n_shards)
    ]
    return np.concatenate(
        [np.fromfile(file, "<u2") for (file,) in shard_files]
    ).reshape(-1, OPTIONS["sequence_length"] + 1)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_slots_form_a_permutation_and_are_consistent_for_subsets(count):
    slots = feistel_slots(np.arange(count), count, seed=1)
    assert sorted(slots) == list(range(count))
    assert (
        feistel_slots(np.arange(count)[::3], count, seed=1).tolist()
        == slots[::3].tolist()
    )


def test_permutation_depends_on_seed_and_decorrelates_adjacent_indices():
    indices = np.arange(20_000)
    slots_a, slots_b = (feistel_slots(indices, len(indices), seed) for seed in (1, 2))
    assert (
        max(
            abs(np.corrcoef(*pair)[0, 1])
            for pair in (
                (indices, slots_a),
                (slots_a, slots_b),
                (slots_a[1:], slots_a[:-1]),
            )
        )
        < 0.03
    )
    assert 0 <= feistel_slots(np.array([10**13]), 10**13 + 1, seed=1)[0] <= 10**13
    with pytest.raises(ValueError, match="have a slot"):
        feistel_slots(np.array([5]), 5, seed=1)


def test_shards_decode_to_each_row_exactly_once_and_match_index(written, tokenizer):
    layout = written.layout
    records = read_records(written)
    slots = describe_slots(written).orderBy("slot").collect()
    assert [row.slot for row in slots] == list(
        range(layout.n_sequences)
    ) and layout.n_shards > 4
    assert not records[:, -1].any()
    order = feistel_slots(
        np.arange(layout.n_sequences), layout.n_sequences, layout.seed
    )
    stream, padding = np.split(records[order, :-1].ravel(), [layout.n_tokens])
    assert (padding == EOS_TOKEN_ID).all() and sum(
        row.n_tokens for row in slots
    ) == layout.n_tokens

    doc_ids, doc_continues = [], False
    for sequence, slot in enumerate(order):
        row = slots[slot]
        assert (row.sequence, row.shard, row.byte_offset) == (
            sequence,
            slot // 50,
            slot % 50 * 514,
        )
        assert (
            row.tokens_crc32 == zlib.crc32(records[slot, :-1])
            and f"shard={row.shard}/" in row.path
        )
        doc_ids += row.doc_ids[int(doc_continues) :]
        doc_continues = records[slot, -2] != EOS_TOKEN_ID
    doc_tokens = [
        part[:-1].tolist()
        for part in np.split(stream, np.flatnonzero(stream == EOS_TOKEN_ID)[:-1] + 1)
    ]
    texts = tokenizer.decode_batch(doc_tokens)
    assert doc_tokens == [tokenizer.encode(text).ids for text in texts]
    assert Counter(zip(doc_ids, texts, strict=True)) == Counter(
        (doc_id, text or "") for doc_id, text in ROWS
    )
    duplicate_positions = [
        position for position, text in enumerate(texts) if text == "again and again"
    ]
    assert duplicate_positions[-1] - duplicate_positions[0] > 5 * len(
        duplicate_positions
    )


def test_reading_resumes_at_any_slot(spark, written):
    reopened = TrainingSet(spark, written.folder.path)
    sequences = read_records(written)[:, :-1]
    for start_slot in (0, 49, 50, len(sequences) - 1):
        assert np.array_equal(
            np.concatenate(list(reopened.batches(start_slot, size=40))),
            sequences[start_slot:],
        )
    assert list(reopened.batches(len(sequences))) == []


def test_output_is_independent_of_row_order_and_partitioning(
    spark, written, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rewritten = write_training_set(
        make_documents(spark, reversed(ROWS)).repartition(5), str(tmp_path), **OPTIONS
    )
    assert np.array_equal(read_records(rewritten), read_records(written))


def test_interrupted_write_resumes_to_identical_output_without_retokenizing(
    spark, written, tmp_path, monkeypatch
):
    def write(rows: list[tuple], **overrides) -> TrainingSet:
        options = OPTIONS | overrides
        return write_training_set(
            make_documents(spark, rows),
            str(tmp_path / "set"),
            work_dir=str(tmp_path),
            **options,
        )

    def interrupt_third_write(
        pieces, layout, shards, folder, write_shards=training_order._write_shards
    ):
        shard_batches.append(shards)
        if len(shard_batches) == 3:
            write_shards(pieces, layout, shards[:1], folder)
            raise InterruptedError
        write_shards(pieces, layout, shards, folder)

    shard_batches = []
    monkeypatch.setattr(training_order, "_write_shards", interrupt_third_write)
    with pytest.raises(InterruptedError):
        write(ROWS)
    monkeypatch.delattr(training_order, "_token_stream")
    with pytest.raises(FileExistsError, match="other rows or options"):
        write(ROWS, sequence_length=128)
    resumed = write(ROWS[::-1])
    assert shard_batches[3] == shard_batches[2] and np.array_equal(
        read_records(resumed), read_records(written)
    )
    assert collect_sorted_rows(resumed.index()) == collect_sorted_rows(written.index())


def test_empty_input_writes_no_shards_and_existing_output_raises(spark, tmp_path):
    empty = write_training_set(make_documents(spark, []), str(tmp_path))
    assert (
        empty.layout.n_shards,
        collect_sorted_rows(describe_slots(empty)),
        list(empty.batches()),
    ) == (0, [], [])
    with pytest.raises(FileExistsError):
        write_training_set(make_documents(spark, []), str(tmp_path))


def test_token_ids_match_reference_for_long_texts_and_character_runs(tokenizer):
    texts = [
        generate_text(1, 30_000).replace(" the ", " \n\n  the\u00a0 \x1c"),
        " " * 1_100_000 + "é" * 200_000,
        "information," * 6000,
        base64.b64encode(Random(1).randbytes(90_000)).decode(),
    ]
    assert Vocabulary.read("byte_bpe_50k.tiktoken").encoder().encode(texts) == [
        tokenizer.encode(t).ids for t in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"]
)
def test_input_text_cannot_inject_eos_token(name):
    encoder = Vocabulary.read(name, quote_special=True).encoder()
    assert (
        encoder.end_id is not None
        and encoder.end_id not in encoder.encode(["a <|endoftext|> b </s>"])[0]
    )
