"""Pre-tokenization and caching of pre-token encodings.

Word-level and byte-level BPE tokenizers never merge across the end of a word, so a text can be encoded one pre-token
(a word with its leading whitespace) at a time. Most pre-tokens repeat and only need to be encoded once.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import counts_to_offsets, concat_ranges
from tallyhouse.llm.texts import SPACE, Spans, Texts
from tallyhouse.llm.vocabulary import Vocabulary

# Each worker caches up to 2 ** 20 pre-tokens, each stored as a count and at most seven ids: 24 MB for 16-bit ids.
_CACHE_BITS = 20
_CACHE_WIDTH = 8


class HashTable:
    """A direct-mapped cache keyed by 64-bit pre-token hash. A new entry evicts the existing one in its slot."""

    def __init__(self, bits: int, absent: np.ndarray | np.generic = np.int32(-1)):
        self._shift = 64 - bits
        self._hashes = np.zeros(1 << bits, np.uint64)
        self._values = np.full(((1 << bits) + 1, *absent.shape), absent)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash. Cache misses return ``absent``, which is stored in the last slot."""
        slots = (hashes >> self._shift).view(np.int64)
        return self._values.take(
            np.where(self._hashes[slots] == hashes, slots, -1), axis=0
        )

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert values. If several hashes in the batch map to the same slot, only the first is stored."""
        slots, first_indices = np.unique(hashes >> self._shift, return_index=True)
        self._hashes[slots], self._values[slots] = (
            hashes[first_indices],
            values[first_indices],
        )


def split_pre_tokens(texts: Texts, at_word_ends: bool = True) -> Spans:
    """Split texts into pre-token spans covering all bytes. If ``at_word_ends`` is false, each text is a single span."""
    is_boundary = np.zeros(len(texts.data), bool)
    if at_word_ends:
        is_boundary[1:] = texts.blanks[1:] & (texts.classes[:-1] != SPACE)
    return texts.runs(np.ones(len(texts.data), bool), is_boundary)


def to_string_array(pre_tokens: Spans) -> pa.Array:
    """Return the pre-tokens as a zero-copy Arrow string array."""
    data = pre_tokens.texts.data
    offsets = np.append(pre_tokens.starts, len(data))
    return pa.LargeStringArray.from_buffers(
        len(pre_tokens), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def deduplicate_pre_tokens(
    pre_tokens: Spans, indices: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the unique hashes, their strings, and the inverse indices for the pre-tokens at ``indices``."""
    hashes, first_indices, inverse = np.unique(
        pre_tokens.hashes[indices], return_index=True, return_inverse=True
    )
    return hashes, to_string_array(pre_tokens).take(indices[first_indices]), inverse


def encode_texts(vocabulary: Vocabulary, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts, returning per-text token counts and the flattened token ids."""
    return encode_pre_tokens(
        vocabulary, split_pre_tokens(texts, vocabulary.encoder().respects_word_ends)
    )


def encode_pre_tokens(
    vocabulary: Vocabulary, pre_tokens: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`encode_texts`, but for pre-tokenized input. Only misses in the worker's cache are encoded."""
    encoder = vocabulary.encoder()
    cache = _id_cache(vocabulary)
    cached = cache.get(pre_tokens.hashes)
    misses = np.flatnonzero(cached[:, 0] == 0)
    hashes, strings, inverse = deduplicate_pre_tokens(pre_tokens, misses)
    new_counts, new_ids = encoder.encode_flat(strings)

    buffer = np.concatenate(
        [
            cached.ravel(),
            new_ids.astype(cached.dtype),
            np.zeros(_CACHE_WIDTH, cached.dtype),
        ]
    )
    new_starts = cached.size + counts_to_offsets(new_counts)[:-1]
    is_cacheable = new_counts < _CACHE_WIDTH
    padded_ids = buffer[new_starts[is_cacheable, None] + np.arange(_CACHE_WIDTH - 1)]
    cache.put(
        hashes[is_cacheable], np.column_stack([new_counts[is_cacheable], padded_ids])
    )

    starts = np.arange(1, cached.size, _CACHE_WIDTH)
    counts = cached[:, 0].astype(np.int64)
    starts[misses], counts[misses] = new_starts[inverse], new_counts[inverse]
    return (
        np.diff(counts_to_offsets(counts)[pre_tokens.offsets]),
        buffer[concat_ranges(starts, counts)],
    )


@lru_cache(maxsize=2)
def _id_cache(vocabulary: Vocabulary) -> HashTable:
    return HashTable(
        _CACHE_BITS,
        np.zeros(_CACHE_WIDTH, np.min_scalar_type(vocabulary.encoder().size - 1)),
    )
