"""Utilities for ragged arrays (flat values plus offsets) and vectorized 64-bit hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt hashes with small integers so that, barring collisions, results match only if both hash and salt do."""
    return hashes + salts.astype(np.uint64) * GOLDEN_GAMMA


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the first index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def compute_histograms(
    parent_indices: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix of element counts with one row per parent list and one column per bin."""
    return np.bincount(
        parent_indices * shape[1] + bins.astype(np.int64), minlength=shape[0] * shape[1]
    ).reshape(shape)


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def string_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """Build an Arrow string array from offsets into a UTF-8 byte buffer."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def concat_by_offsets(
    parts: pa.LargeBinaryArray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the parts between each pair of consecutive offsets, without copying the data."""
    _, offsets_buffer, data_buffer = parts.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[parts.offset + offsets]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), data_buffer],
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
