"""SentencePiece normalization that tracks the source offset of every output byte.

A model file stores its rules (NFKC, case folding, or none) as a precompiled character map: a double-array trie over the
byte sequences to replace, followed by the replacements. Text is scanned left to right, applying the longest matching
rule or advancing one character if none matches. Trie traversal is vectorized across all characters in a batch.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from tallyhouse.llm.arrays import counts_to_offsets, concat_ranges, string_array
from tallyhouse.llm.texts import Texts

# The marker SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"

_SPACE = ord(" ")


class CharacterMap:
    """A precompiled character map: the trie size in bytes, its 32-bit units, then null-terminated replacements.

    Each unit packs its incoming byte label, an end-of-rule flag, and the offset of its children.
    """

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(charsmap[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_prefixes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (0 if none) and replacement offset of the longest rule matching at each byte."""
        lengths, replacements = np.zeros((2, len(texts.data)), np.int32)
        if not len(self._labels):
            return lengths, replacements
        starts = np.flatnonzero(texts.first_bytes)
        remaining = (
            texts.offsets[np.searchsorted(texts.offsets, starts, side="right")] - starts
        )
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(starts):
            next_bytes = texts.data[starts + depth]
            children, depth = nodes ^ next_bytes, depth + 1
            matches = self._labels[children] == next_bytes
            nodes = children ^ self._offsets[children]
            is_terminal = matches & self._ends_rule[children]
            lengths[starts[is_terminal]], replacements[starts[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
            is_active = matches & (depth < remaining)
            starts = starts[is_active]
            remaining = remaining[is_active]
            nodes = nodes[is_active]
        return lengths, replacements

    def sizes_of(self, offsets: np.ndarray) -> np.ndarray:
        """Return the byte length of the replacement at each offset."""
        return self._terminators[np.searchsorted(self._terminators, offsets)] - offsets


@dataclass(frozen=True)
class Aligned:
    """Normalized texts with byte offsets into the source batch.

    ``origins`` maps each normalized byte to the start of the source character or rule match that produced it.
    ``ends`` holds the end offset of the last retained character or match in each text.
    """

    texts: Texts
    origins: np.ndarray
    ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Remove the bytes at ``positions``, which must be in ascending order."""
        offsets = self.texts.offsets - np.searchsorted(positions, self.texts.offsets)
        texts = Texts(string_array(offsets, np.delete(self.texts.data, positions)))
        return Aligned(texts, np.delete(self.origins, positions), self.ends)

    def with_space(
        self, mask: np.ndarray, positions: np.ndarray, origins: np.ndarray
    ) -> "Aligned":
        """Insert a space into each text selected by ``mask``, using per-text positions and source offsets."""
        data = np.insert(self.texts.data, positions[mask], _SPACE)
        texts = Texts(string_array(self.texts.offsets + counts_to_offsets(mask), data))
        return Aligned(
            texts, np.insert(self.origins, positions[mask], origins[mask]), self.ends
        )


@dataclass(frozen=True)
class Normalizer:
    """A model's normalization rules and whitespace options. ``protected`` pieces are exempt from the rules."""

    rules: CharacterMap
    adds_space: bool = True
    squeezes_spaces: bool = True
    marks_spaces: bool = True
    space_comes_last: bool = False
    protected: Sequence[str] = ()

    def normalize(self, texts: Texts) -> Aligned:
        """Normalize texts for tokenization and align the result with the source bytes."""
        aligned, content_starts = self._rewritten(texts)
        needs_space = (content_starts < texts.offsets[1:]) & self.adds_space
        if self.squeezes_spaces:
            aligned = aligned.without(_find_extra_spaces(aligned))
        if not self.space_comes_last:
            aligned = aligned.with_space(
                needs_space, aligned.texts.offsets[:-1], content_starts
            )
        if self.marks_spaces:
            aligned = _escape_spaces(aligned)
        if self.squeezes_spaces:
            aligned = _strip_trailing_spaces(
                aligned, SPACE_MARK if self.marks_spaces else " "
            )
        if self.space_comes_last:
            aligned = aligned.with_space(
                needs_space, aligned.texts.offsets[1:], aligned.ends
            )
            return _escape_spaces(aligned) if self.marks_spaces else aligned
        return aligned

    def _rewritten(self, texts: Texts) -> tuple[Aligned, np.ndarray]:
        """Apply the rules. Also return each text's source start offset, skipping any leading spaces to be stripped."""
        n_bytes = len(texts.data)
        lengths, replacements = self.rules.longest_prefixes(texts)
        self._protect(texts, lengths, replacements)
        starts = np.flatnonzero(lengths)
        starts = starts[_select_leftmost_matches(starts, starts + lengths[starts])]
        is_start = texts.first_bytes.copy()
        is_start[concat_ranges(starts + 1, lengths[starts] - 1)] = False
        origins = np.maximum.accumulate(np.arange(n_bytes, dtype=np.int32) * is_start)
        aligned = Aligned(texts, origins, texts.offsets[1:])
        is_space = (texts.data == _SPACE) & (lengths <= 1)

        if len(starts := starts[replacements[starts] >= 0]):
            buffer = np.concatenate([texts.data, self.rules.replacements])
            offsets = np.arange(n_bytes)
            widths = np.ones(n_bytes, np.int64)
            widths[concat_ranges(starts, lengths[starts])] = 0
            offsets[starts], widths[starts] = n_bytes + replacements[
                starts
            ], self.rules.sizes_of(replacements[starts])
            strings = string_array(
                counts_to_offsets(widths)[texts.offsets],
                buffer[concat_ranges(offsets, widths)],
            )
            aligned = Aligned(Texts(strings), np.repeat(origins, widths), aligned.ends)
            is_space = (widths == 1) & (buffer[offsets] == _SPACE)

        if not self.squeezes_spaces:
            return aligned, texts.offsets[:-1]
        non_space_starts = np.append(np.flatnonzero(is_start & ~is_space), n_bytes)
        return (
            aligned,
            non_space_starts[np.searchsorted(non_space_starts, texts.offsets[:-1])],
        )

    def _protect(
        self, texts: Texts, lengths: np.ndarray, replacements: np.ndarray
    ) -> None:
        """Override rule matches in place wherever a protected string starts, using -1 as the replacement offset."""
        if self.protected:
            longest_first = sorted(
                (string.encode() for string in self.protected), key=len, reverse=True
            )
            pattern = re.compile(b"(?=(%b))" % b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(texts.offsets):
                for match in pattern.finditer(texts.data.data, start, end):
                    lengths[match.start()], replacements[match.start()] = (
                        match.end(1) - match.start(),
                        -1,
                    )


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the leftmost non-overlapping matches. Only overlapping matches are resolved sequentially."""
    is_covered = starts < np.maximum.accumulate(np.append(0, ends))[:-1]
    selected, last_end = ~is_covered, 0
    for match in np.flatnonzero(is_covered | np.roll(is_covered, -1)):
        if starts[match] >= last_end:
            selected[match], last_end = True, ends[match]
    return selected


def _find_extra_spaces(aligned: Aligned) -> np.ndarray:
    """Return the positions of leading spaces and of spaces whose source offset differs from the first in their run."""
    runs = aligned.texts.runs(aligned.texts.data == _SPACE)
    retained_origins = np.where(
        runs.starts == aligned.texts.offsets[runs.owners],
        -1,
        aligned.origins[runs.starts],
    )
    spaces = concat_ranges(runs.starts, runs.ends - runs.starts)
    return spaces[
        aligned.origins[spaces] != np.repeat(retained_origins, runs.ends - runs.starts)
    ]


def _escape_spaces(aligned: Aligned) -> Aligned:
    texts, marker = aligned.texts, SPACE_MARK.encode()
    spaces = np.flatnonzero(texts.data == _SPACE)
    offsets = texts.offsets + (len(marker) - 1) * np.searchsorted(spaces, texts.offsets)
    widths = np.ones(len(texts.data), np.intp)
    widths[spaces] = len(marker)
    strings = string_array(offsets, texts.data.tobytes().replace(b" ", marker))
    return Aligned(Texts(strings), np.repeat(aligned.origins, widths), aligned.ends)


def _strip_trailing_spaces(aligned: Aligned, space: str) -> Aligned:
    offsets = aligned.texts.offsets
    trimmed_ends = (
        offsets[:-1]
        + pc.binary_length(pc.utf8_rtrim(aligned.texts.strings, space)).to_numpy()
    )
    ends = aligned.ends.copy()
    is_trimmed = trimmed_ends < offsets[1:]
    ends[is_trimmed] = aligned.origins[trimmed_ends[is_trimmed]]
    return replace(aligned, ends=ends).without(
        concat_ranges(trimmed_ends, offsets[1:] - trimmed_ends)
    )
