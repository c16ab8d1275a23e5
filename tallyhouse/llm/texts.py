"""Vectorized tokenization and hashing for a batch of texts stored in a single byte array."""

import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    count_occurrences,
    counts_to_offsets,
    counts_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    salt_hashes,
)
from tallyhouse.llm.steps import prepare_workers

# Normalization used by every operator: null becomes empty, and invalid UTF-8 becomes replacement characters.
TEXT = "make_valid_utf8(coalesce(string(text), ''))"

# Character classes. DIGIT and above are word characters.
SPACE, PUNCTUATION, SYMBOL, CONTROL, DIGIT, LOWER, UPPER, CASELESS, IDEOGRAPH = (
    CLASSES
) = range(9)

# Texts are processed in slices of this size. Each text counts as at least _ROW_BYTES to cap the rows per slice.
_SLICE_BYTES = 1 << 20
_ROW_BYTES = 1 << 10

_CLASS_OF_CATEGORY = {
    "L": CASELESS,
    "M": CASELESS,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
}
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[["Texts"], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. No other column leaves the JVM."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, texts in slice_batches(
            (pa.record_batch({"text": strings}) for strings in batches), slice_bytes
        ):
            yield func(texts)

    # Mark as nondeterministic so Spark does not inline the UDF into filters and generators and run it repeatedly.
    return arrow_udf(process_batches, return_type).asNondeterministic()(expr(TEXT))


def text_slices(strings: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of roughly ``slice_bytes`` each. Individual texts are never split."""
    return chunk_by_size(
        np.maximum(pc.binary_length(strings).to_numpy(), _ROW_BYTES), slice_bytes
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, "Texts"]]:
    """Split batches using :func:`text_slices`, yielding each slice with its ``text`` column as :class:`Texts`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice], Texts(batch["text"][row_slice])
    # Workers are reused across tasks, and their allocators would otherwise retain this task's peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def character_class(character: str) -> int:
    """Classify a character as one of ``CLASSES``."""
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if character in "#%&*/@\\_":
        return SYMBOL
    if category in ("Ll", "Lu", "Lt"):
        return LOWER if category == "Ll" else UPPER
    if category == "Lo" and unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA")
    ):
        return IDEOGRAPH
    return _CLASS_OF_CATEGORY.get(category[0], CONTROL)


_ASCII_CLASSES = bytes(character_class(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


class Texts:
    """A batch of non-null texts, stored as concatenated UTF-8 bytes (``data``) and start positions (``offsets``)."""

    def __init__(self, strings: pa.Array):
        self.strings = pa.concat_arrays([strings]).cast(pa.large_string())
        _, offsets, data = self.strings.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
        self.data = np.frombuffer(data or b"", np.uint8)[: self.offsets[-1]]

    def __len__(self) -> int:
        return len(self.strings)

    def lower_ascii(self) -> "Texts":
        """Return the texts with ASCII letters lowercased. Byte offsets are unchanged."""
        return Texts(pc.ascii_lower(self.strings))

    @cached_property
    def blanks(self) -> np.ndarray:
        """Mask of the whitespace bytes that delimit words: space, and tab through carriage return."""
        return (self.data == 32) | ((self.data >= 9) & (self.data <= 13))

    @cached_property
    def first_bytes(self) -> np.ndarray:
        """Mask of the leading byte of each UTF-8 character."""
        return (self.data & 0xC0) != 0x80

    @cached_property
    def classes(self) -> np.ndarray:
        """Character class per byte. All bytes of a multibyte character share its class."""
        classes = np.frombuffer(
            bytearray(self.data.data).translate(_ASCII_CLASSES), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        encoded = pa.array(code_points).dictionary_encode()
        class_lookup = np.array(
            [character_class(chr(code)) for code in encoded.dictionary.to_pylist()],
            np.uint8,
        )
        classes[non_ascii] = np.repeat(
            class_lookup[encoded.indices.to_numpy()],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.array(
            [
                np.count_nonzero(mask[start:end])
                for start, end in pairwise(self.offsets)
            ],
            np.int64,
        )

    def words(self) -> "Spans":
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.blanks)

    def lines(self) -> "Spans":
        """Return the spans of non-empty lines."""
        return self.runs(self.data != ord("\n"))

    def runs(self, mask: np.ndarray, split_mask: np.ndarray | None = None) -> "Spans":
        """Return contiguous runs of bytes in ``mask``, split at text boundaries and before bytes in ``split_mask``."""
        padded = np.concatenate([[False], mask, [False]])
        before, after = padded[:-1], padded[1:]
        boundaries = before != after
        boundaries[self.offsets] = True
        if split_mask is not None:
            boundaries[:-1] |= split_mask
        return Spans(
            self,
            np.flatnonzero(boundaries & after),
            np.flatnonzero(boundaries & before),
        )


class Spans:
    """Ordered byte ranges in a batch, such as its words. ``counts`` holds the number of spans per text."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.offsets = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text containing each span."""
        return counts_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit hash of each span, computed over eight-byte blocks."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = salt_hashes(
            mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
            lengths,
        )

        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_blocks)
        block_idx = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        blocks = (
            uint64_view[self.starts[span_idx] + 8 * block_idx]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * block_idx, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(salt_hashes(mix64(blocks), block_idx)),
            counts_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each range of spans from ``starts`` to ``ends`` (exclusive), ignoring the bytes between spans."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every sliding window of ``width`` spans within a text."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return starts, self.hash_ranges(starts, starts + width)

    def recurring(self, width: int) -> np.ndarray:
        """Return the start indices of windows that occur more than once in the same text."""
        starts, hashes = self.windows(width)
        return starts[count_occurrences(salt_hashes(hashes, self.owners[starts])) > 1]

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle count per range and the shingle hashes. A short, non-empty range yields one shingle."""
        counts = np.where(ends > starts, np.maximum(ends - starts - width + 1, 1), 0)
        shingle_starts = concat_ranges(starts, counts)
        return counts, self.hash_ranges(
            shingle_starts, np.minimum(shingle_starts + width, np.repeat(ends, counts))
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of ``hash * power``, and inverse powers, for a polynomial rolling hash.

        A range's hash is the difference of two prefix sums divided by the power at its start.
        """
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(len(self), _GOLDEN_INVERSE))
