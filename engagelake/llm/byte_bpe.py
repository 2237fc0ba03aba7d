"""Byte-level encoding of whole texts with the merges of a tokenizer file."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np
import tiktoken

from engagelake.llm.word_bpe import byte_characters

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind cut a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space after white space and before more white space or the end. Without one, a text may be cut before each space.
WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")
CACHED_WORDS = 1 << 18
CACHED_LENGTH = 64


class PackedWords(dict):
    """The ids of each word, made on first use; at most CACHED_WORDS short words are kept."""

    def __init__(self, pack: Callable[[str], bytes]):
        super().__init__()
        self.pack = pack

    def __missing__(self, word: str) -> bytes:
        packed = self.pack(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_LENGTH:
            self[word] = packed
        return packed


class ByteEncoder:
    """Encodes texts word by word, keeping the ids of frequent words."""

    def __init__(self, definition: bytes):
        parts = json.loads(definition)
        to_byte = {character: byte for byte, character in byte_characters().items()}
        ranks = {bytes(map(to_byte.__getitem__, name)): number for name, number in parts["model"]["vocab"].items()}
        self.plain = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words = PackedWords(lambda word: self._pack(" " + word))

    def _pack(self, text: str) -> bytes:
        return np.array(self.plain.encode_ordinary(text), dtype="<u4").tobytes()

    def _encode_plain(self, text: str) -> bytes:
        if WIDE_SPACE.search(text):
            return self._pack(text)
        first, *words = text.split(" ")
        return self._pack(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a special token's name gives its id."""
        parts = self.pattern.split(text or "")
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._encode_plain(part)
                        for part in parts if part)


@functools.lru_cache(maxsize=2)
def encoder(definition: bytes) -> ByteEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    return ByteEncoder(definition)
