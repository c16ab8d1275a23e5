"""Write a corpus as token ids, in the order in which a trainer will read them.

Documents are shuffled, encoded and concatenated, each followed by the EOS token. The resulting stream is split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, and a range of slots forms a shard. A shard
is one file of fixed-size records, so a trainer can read it sequentially and resume at any slot with a single seek::

    manifest.json        the layout; written last, so a folder with a manifest is complete
    shards/shard=N/      one file; each record is a sequence's little-endian ids, terminated by one zero id
    index/               Parquet: each slot's sequence number, token count excluding padding, and doc_ids
"""

import hashlib
import secrets
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.functions.expressions import named_columns, one_of
from tallyhouse.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.pre_tokens import encode_texts
from tallyhouse.llm.prefix_sums import add_partition_offsets, partition_sums
from tallyhouse.llm.steps import (
    DOC_ID,
    STEP_SETTINGS,
    number_duplicates,
    read_corpus,
    sort_by_hash,
    store,
)
from tallyhouse.llm.texts import TEXT, slice_batches
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.plans.store import Store
from tallyhouse.session import changed_settings, get_shuffle_task_count
from tallyhouse.sources.folders import Location, new_scratch_dir

_FEISTEL_STEPS = 8

# A long document's token ids are split across rows of at most this many ids.
_MAX_TOKENS_PER_ROW = 1 << 15

# Shards are written in this many jobs, so only a fraction of the tokens is shuffled at a time.
_WAVES = 4

_MANIFEST = "manifest.json"
_STARTED = "_started.json"
_STREAM = "token_stream"
_INDEX_SCHEMA = "slot bigint, sequence bigint, n_tokens int, doc_ids array<bigint>"
_RECORDS_SCHEMA = "slot bigint, path string, tokens binary"


@dataclass(frozen=True)
class Layout:
    """The metadata needed to read a training set."""

    tokenizer: str
    token_bytes: int
    end_id: int
    sequence_length: int
    shard_sequences: int
    seed: int
    n_tokens: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences. The last one in the stream is padded with EOS tokens."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shards. The last one may be partial."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The record size in bytes, including the terminator."""
        return (self.sequence_length + 1) * self.token_bytes

    def sequences_in(self, records: bytes) -> np.ndarray:
        """Parse records into a matrix of token ids, with one row per sequence."""
        return np.frombuffer(records, f"<u{self.token_bytes}").reshape(
            -1, self.sequence_length + 1
        )[:, :-1]


class TrainingSet:
    """Reader for a complete training set written by :func:`write_training_set`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)
        self.layout = Layout(**(self.folder / _MANIFEST).read_json())

    def index(self) -> DataFrame:
        """Return one row per ``slot``, with its ``sequence`` number in the stream, ``n_tokens`` and ``doc_ids``."""
        return self.folder.spark.read.schema(_INDEX_SCHEMA).parquet(
            (self.folder / "index").path
        )

    def records(self) -> DataFrame:
        """Return one row per ``slot``, with its shard's ``path`` and its ``tokens`` as raw bytes."""
        spark, layout = self.folder.spark, self.layout
        if not layout.n_shards:
            return spark.createDataFrame([], _RECORDS_SCHEMA)
        files = spark.read.format("binaryFile").load((self.folder / "shards").path)
        # Bind the content to a lambda variable, because Spark would otherwise copy the binary column for every record.
        records = f"""flatten(transform(array(content), file -> transform(
            sequence(1, length(file), {layout.stride}),
            first_byte -> substring(file, first_byte, {layout.sequence_length * layout.token_bytes}))))"""
        return files.selectExpr(
            "shard", "path", f"posexplode({records}) AS (place, tokens)"
        ).selectExpr(
            f"bigint(shard) * {layout.shard_sequences} + place AS slot",
            "path",
            "tokens",
        )

    def batches(self, first_slot: int = 0, size: int = 256) -> Iterator[np.ndarray]:
        """Yield training matrices of up to ``size`` sequences, starting at ``first_slot``. Earlier slots are not read."""
        layout, slot = self.layout, first_slot
        while slot < layout.n_sequences:
            shard, record_index = divmod(slot, layout.shard_sequences)
            count = min(
                size, layout.shard_sequences - record_index, layout.n_sequences - slot
            )
            folder = self.folder / "shards" / f"shard={shard}"
            records = (folder / folder.names()[0]).read_bytes(
                record_index * layout.stride, count * layout.stride
            )
            if len(records) != count * layout.stride:
                raise EOFError(f"{folder.path} is shorter than the manifest says")
            yield layout.sequences_in(records)
            slot += count


def feistel_slots(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Map ``numbers`` to slots using a permutation of ``range(count)`` determined by ``seed``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are permuted again until
    they are in range (cycle walking; Black and Rogaway, 2002). Any task can therefore compute any sequence's slot
    without a lookup table or a sort.
    """
    if ((numbers < 0) | (numbers >= count)).any():
        raise ValueError(f"only numbers from 0 to {count - 1} have a slot")
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(str(seed).encode()).digest(8 * _FEISTEL_STEPS), "<u8"
    )
    slots = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= count]
    return slots.view(np.int64)


def write_training_set(
    docs: DataFrame,
    folder: str,
    tokenizer: str = "byte_bpe_50k.tiktoken",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    seed: int = 0,
    work_dir: str | None = None,
) -> TrainingSet:
    """Write the documents to a new folder. The output bytes depend on the rows and options, not on the cluster.

    If ``work_dir`` is set, the encoded documents are checkpointed there. A later call with the same rows and options
    skips encoding and resumes an incomplete write.

    Null or empty text becomes a single EOS token. Long texts span as many sequences as needed, and a literal EOS
    string in the text does not end the document. Null ids are kept. Duplicate rows, such as those from dataset mixing,
    are all written and shuffled independently. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(tokenizer, quote_special=True)
    target = Location(spark, folder)
    encoder = vocabulary.encoder()
    if sequence_length < 1 or shard_sequences < 1 or encoder.end_id is None:
        raise ValueError(
            "sequences and shards must not be empty, and the tokenizer needs an end token"
        )
    check_target(spark, folder)
    token_bytes = 2 if encoder.size <= 2**16 else 4

    encoded, fingerprint = _materialize_token_stream(
        docs, vocabulary, token_bytes, seed, work_dir
    )
    stream, n_tokens = add_partition_offsets(encoded)
    layout = Layout(
        vocabulary.name,
        token_bytes,
        encoder.end_id,
        sequence_length,
        shard_sequences,
        seed,
        n_tokens,
    )
    run_metadata = {"source": fingerprint, **asdict(layout)}
    if not (target / _STARTED).exists():
        (target / _STARTED).publish_json(run_metadata)
    elif (target / _STARTED).read_json() != run_metadata:
        raise FileExistsError(
            f"{folder} was begun with other rows or options, or without this work folder"
        )
    with changed_settings(spark, STEP_SETTINGS):
        _write_missing(_split_at_sequence_boundaries(stream, layout), layout, target)
    (target / _MANIFEST).publish_json(asdict(layout))
    return TrainingSet(spark, folder)


def check_target(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` unless the folder is empty or contains an incomplete training set."""
    target = Location(spark, folder)
    if (
        (target / _MANIFEST).exists()
        or target.names()
        and not (target / _STARTED).exists()
    ):
        raise FileExistsError(f"{folder} is not empty")


def describe_slots(training_set: TrainingSet) -> DataFrame:
    """Return one row per slot, with its record's location, its index entry and a checksum of the ids as read back."""
    layout = training_set.layout
    checksums = training_set.records().selectExpr(
        "slot", "path", "crc32(tokens) AS tokens_crc32"
    )
    return (
        training_set.index()
        .join(checksums, "slot")
        .selectExpr(
            "slot",
            f"int(slot div {layout.shard_sequences}) AS shard",
            f"slot % {layout.shard_sequences} * {layout.stride} AS byte_offset",
            "sequence",
            "n_tokens",
            "doc_ids",
            "tokens_crc32",
            "path",
        )
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "byte_bpe_50k.tiktoken",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Write the corpus as binary shards of token ids in training order, and return a summary of each slot."""
    docs = read_corpus(spark, data_dir)
    folder = output_dir or new_scratch_dir(spark)
    return describe_slots(
        write_training_set(
            docs, folder, tokenizer, sequence_length, shard_sequences, seed
        )
    )


def _materialize_token_stream(
    docs: DataFrame,
    vocabulary: Vocabulary,
    token_bytes: int,
    seed: int,
    work_dir: str | None,
) -> tuple[DataFrame, str]:
    """Return the materialized :func:`_token_stream` and a fingerprint that only a byte-identical stream can share."""
    if work_dir is None:
        return (
            store(_token_stream(docs, vocabulary, token_bytes, seed)),
            secrets.token_hex(),
        )
    work_store = Store(docs.sparkSession, work_dir)
    (input_checksum,) = docs.selectExpr(
        "sum(cast(xxhash64(bigint(doc_id), string(text)) AS decimal(20)))"
    ).first()
    metadata = {
        "source": f"{input_checksum}:{seed}:{hashlib.sha256(vocabulary.content).hexdigest()}"
    }
    if not (checkpoint := work_store.latest(_STREAM)) or checkpoint.notes != metadata:
        with changed_settings(work_store.spark, STEP_SETTINGS):
            work_store.write(
                _STREAM,
                _token_stream(docs, vocabulary, token_bytes, seed),
                notes=metadata,
            )
    return work_store.read(_STREAM), metadata["source"]


def _token_stream(
    docs: DataFrame, vocabulary: Vocabulary, token_bytes: int, seed: int
) -> DataFrame:
    """Return rows of ``tokens`` in stream order, with the :func:`partition_sums` of their ``size``."""
    spark = docs.sparkSession
    rows = number_duplicates(docs.selectExpr(DOC_ID, "string(text) AS text"))
    keyed = rows.selectExpr(
        "doc_id", "text", f"xxhash64({seed}L, doc_id, text, repeat) AS place"
    )
    broadcast = spark.sparkContext.broadcast(vocabulary)
    ordered = sort_by_hash(keyed, "place", "doc_id", "text").selectExpr(
        "doc_id", f"{TEXT} AS text"
    )
    schema = "doc_id bigint, opens_document boolean, tokens binary, size bigint"
    return partition_sums(
        ordered, lambda batches: _encode(broadcast.value, token_bytes, batches), schema
    )


def _encode(
    vocabulary: Vocabulary, token_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document, append the EOS token and split the ids into rows of at most ``_MAX_TOKENS_PER_ROW``."""
    for batch, texts in slice_batches(batches):
        counts, ids = encode_texts(vocabulary, texts)
        ids_with_eos = np.insert(
            ids, np.cumsum(counts), vocabulary.encoder().end_id
        ).astype(f"<u{token_bytes}")
        n_chunks = counts // _MAX_TOKENS_PER_ROW + 1
        doc_indices = counts_to_parent_indices(n_chunks)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        offsets = np.append(
            counts_to_offsets(counts + 1)[doc_indices]
            + chunk_indices * _MAX_TOKENS_PER_ROW,
            len(ids_with_eos),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "opens_document": chunk_indices == 0,
                "tokens": pa.array(
                    [
                        ids_with_eos[start:end].tobytes()
                        for start, end in pairwise(offsets)
                    ],
                    pa.binary(),
                ),
                "size": np.diff(offsets),
            }
        )


def _split_at_sequence_boundaries(stream: DataFrame, layout: Layout) -> DataFrame:
    """Split the stream's rows at sequence boundaries and assign each piece its sequence's ``slot``."""
    length = layout.sequence_length
    token_bytes = layout.token_bytes

    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(
            feistel_slots(sequences.to_numpy(), layout.n_sequences, layout.seed)
        )

    sequence_expr = f"explode(sequence(offset div {length}, (offset + size - 1) div {length})) AS sequence"
    pieces = stream.selectExpr("*", sequence_expr).selectExpr(
        "doc_id",
        "sequence",
        f"greatest(offset, sequence * {length}) AS start",
        f"int(least(offset + size, (sequence + 1) * {length}) - start) AS n_tokens",
        f"opens_document OR start % {length} = 0 AS is_new_document",
        f"substring(tokens, int(start - offset) * {token_bytes} + 1, n_tokens * {token_bytes}) AS piece",
    )
    return pieces.withColumn(
        "slot", arrow_udf(assign_slots, "bigint").asNondeterministic()("sequence")
    )


def _build_index(pieces: DataFrame) -> DataFrame:
    doc_ids_expr = "sort_array(collect_list(if(is_new_document, struct(start, doc_id), NULL))).doc_id"
    return pieces.groupBy("slot", "sequence").agg(
        *named_columns(n_tokens="int(sum(n_tokens))", doc_ids=doc_ids_expr)
    )


def _write_missing(pieces: DataFrame, layout: Layout, target: Location) -> None:
    """Write the index rows and shards missing from the target folder. Each shard file is committed atomically."""
    index = _build_index(pieces)
    index_folder = target / "index"
    if index_folder.names():
        index = index.join(
            target.spark.read.parquet(index_folder.path), "slot", "left_anti"
        )
    _append_writer(index).parquet(index_folder.path)
    existing_dirs = set((target / "shards").names())
    for shard_batch in batched(
        range(layout.n_shards), max(1, -(-layout.n_shards // _WAVES))
    ):
        if len(
            completed := [
                shard for shard in shard_batch if f"shard={shard}" in existing_dirs
            ]
        ) < len(shard_batch):
            missing = pieces.filter(
                f"NOT {one_of(f'slot div {layout.shard_sequences}', completed)}"
            )
            _write_shards(missing, layout, shard_batch, target / "shards")


def _append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append writer with its own attempt id, so it does not commit task output left by a killed job."""
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30)
    )


def _write_shards(
    pieces: DataFrame, layout: Layout, shards: Sequence[int], folder: Location
) -> None:
    """Range-partition consecutive shards across tasks, concatenate the pieces and write the records in slot order.

    Spark's text sink copies each value's bytes and appends a separator, so it can write records as a plain binary
    file on any file system. It uses Spark's commit protocol, so failed or retried tasks leave no extra output.
    """
    n_tasks = min(len(shards), get_shuffle_task_count(pieces.sparkSession))
    token_bytes = layout.token_bytes
    selected = pieces.selectExpr(
        f"slot div {layout.shard_sequences} AS shard", "slot", "start", "piece"
    ).filter(f"shard BETWEEN {shards[0]} AND {shards[-1]}")
    with_task_id = selected.selectExpr(
        "*", f"int((shard - {shards[0]}) * {n_tasks} div {len(shards)}) AS task"
    )
    concat_expr = "binary(array_join(sort_array(collect_list(struct(start, string(piece) AS piece))).piece, ''))"
    padding = layout.end_id.to_bytes(token_bytes, "little").hex()
    records = (
        with_task_id.repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "slot")
        .agg(
            *named_columns(
                record=f"string(rpad({concat_expr}, {layout.sequence_length * token_bytes}, X'{padding}'))"
            )
        )
    )
    writer = _append_writer(
        records.sortWithinPartitions("shard", "slot").select("shard", "record")
    ).partitionBy("shard")
    writer.option("maxRecordsPerFile", 0).text(
        folder.path, compression="none", lineSep="\0" * token_bytes
    )
