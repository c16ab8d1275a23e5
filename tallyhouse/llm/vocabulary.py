"""Ready-made tokenizers behind one interface: ``tokenizers`` JSON, ``tiktoken`` ranks and SentencePiece models."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyhouse.llm.texts import text_slices
from tallyhouse.parameters import resolve_choice

# The split pattern that goes with byte-level rank files of about 50,000 tokens.
_RANK_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The library's pattern engine runs out of stack on huge runs. Longer texts are split alike by another engine.
_RANK_CHARACTERS = 1 << 16

_END_TOKENS = ("<|endoftext|>", "</s>")
_WORD_END = re.compile(r"(?<=\S)(?=[ \t-\r])")
_PROBE_TEXT = (
    "It's  12 345,6 of the\tÉTÉ.\n\n  (x) = -1;\r\n日本 語 <|endoftext|> </s> end ? "
)


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer. ``encode`` adds no begin or end tokens, and neither truncates nor pads."""

    encode: Callable[[list[str]], list[list[int]]]
    size: int
    end_id: int | None

    def encode_flat(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each string's ids, and all ids end to end."""
        lists = [
            ids
            for some in text_slices(strings)
            for ids in self.encode(strings[some].to_numpy(False).tolist())
        ]
        return np.fromiter(map(len, lists), np.int64), np.fromiter(
            chain.from_iterable(lists), np.uint32
        )

    @cached_property
    def respects_word_ends(self) -> bool:
        """Whether, on a varied probe, a text's tokens are those of its words, each with the blanks before it."""
        whole, *words = self.encode([_PROBE_TEXT, *_WORD_END.split(_PROBE_TEXT)])
        return list(whole) == list(chain.from_iterable(words))


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file, a few megabytes. It is broadcast, so executors need no copy of the file."""

    name: str
    content: bytes = field(repr=False)
    quote_special: bool

    @classmethod
    def read(cls, path: str, quote_special: bool = False) -> "Vocabulary":
        """Read a file on the machine that submits the job. A relative path starts at ``TOKENIZER_DIR``.

        With ``quote_special``, the strings of special tokens are ordinary text; else the library's default holds.
        """
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        resolve_choice("kind of tokenizer file", file.suffix, _LOADERS)
        return cls(file.name, file.read_bytes(), quote_special)

    def encoder(self) -> Encoder:
        """The tokenizer, which a process loads only once."""
        return _load_encoder(self)


@lru_cache(maxsize=2)
def _load_encoder(vocabulary: Vocabulary) -> Encoder:
    return _LOADERS[Path(vocabulary.name).suffix](vocabulary)


# Each loader imports its own library, so that only the one in use has to be installed.
def _load_json_tokenizer(vocabulary: Vocabulary) -> Encoder:
    from tokenizers import Tokenizer

    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = vocabulary.quote_special

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    end_ids = (
        token for token in map(tokenizer.token_to_id, _END_TOKENS) if token is not None
    )
    return Encoder(encode, tokenizer.get_vocab_size(), next(end_ids, None))


def _load_tiktoken(vocabulary: Vocabulary) -> Encoder:
    import regex
    import tiktoken

    lines = map(bytes.split, vocabulary.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cache
    def splitting_at(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            vocabulary.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode_one(text: str) -> list[int]:
        if len(text) <= _RANK_CHARACTERS:
            return splitting_at(_RANK_PATTERN).encode_ordinary(text)
        whole = splitting_at("(?s).+")
        return [
            token
            for part in regex.findall(_RANK_PATTERN, text)
            for token in whole.encode_ordinary(part)
        ]

    end_id = max(ranks.values()) + 1
    return Encoder(lambda texts: list(map(encode_one, texts)), end_id + 1, end_id)


def _load_sentencepiece(vocabulary: Vocabulary) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary.content, num_threads=1)
    return Encoder(
        model.encode,
        model.vocab_size(),
        model.eos_id() if model.eos_id() >= 0 else None,
    )


_LOADERS = {
    ".json": _load_json_tokenizer,
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
}
