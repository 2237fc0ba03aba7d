"""Byte-pair encoding with word ends, by speculation and check.

For each new word, greedy longest match proposes tokens. The proposal is what merging by
rank would give exactly if merging never joins symbols across two neighbouring tokens,
which is tested for all neighbours of many words at once. Only the words that fail are
merged step by step. Encoded words are kept, so that a frequent word is encoded once.

Why the test is sufficient: each token grows from its characters by a fixed series of
merges, so its last part (seen from the right neighbour) takes a known series of values,
each until a known rank; so does the first part of the neighbour. A merge across the
border happens only if it has a lower rank than the merges that end both parts.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
from array import array

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm.texts import text_udf
from engagelake.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
NEVER_RANK = 1 << 40
NEVER = np.int64(NEVER_RANK)
LONG_WORD = 64
CACHED_WORDS = 1 << 18
# Pieces are asked for only where a word is new.
CACHED_PIECES = 1 << 16
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
INFORMATION_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in set(own)]
    return {byte: chr(byte) for byte in own} | {byte: chr(0x100 + k) for k, byte in enumerate(rest)}


class RecentEncodings(dict):
    """Encodings of the latest keys: when full, those not asked for since it last was are dropped."""

    def __init__(self, most: int):
        super().__init__()
        self.most = most
        self.older: dict[str, bytes] = {}

    def unknown(self, keys: set[str]) -> list[str]:
        """The keys that must be encoded anew; all others are then in the mapping."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        unseen = keys.difference(self)
        known = unseen.intersection(self.older)
        self.update(zip(known, map(self.older.__getitem__, known), strict=True))
        return list(unseen.difference(known))


class WordEncoder:
    """Encodes and decodes as the tokenizer file says: lower case, white space dropped."""

    def __init__(self, definition: bytes):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("the tokenizer file does not hold byte-pair merges with word ends")
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split_pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.vocabulary = model["vocab"]
        self.inner = {name: number for name, number in self.vocabulary.items() if not name.endswith(WORD_END)}
        self.final = {name.removesuffix(WORD_END): number for name, number in self.vocabulary.items() if name.endswith(WORD_END)}
        self.longest = max(map(len, self.inner))
        self.names = {number: name for name, number in (self.vocabulary | self.special).items()}
        self.bytes_to_characters = byte_characters()
        self._learn_merges(model["merges"])
        self.words, self.pieces = RecentEncodings(CACHED_WORDS), RecentEncodings(CACHED_PIECES)

    def _learn_merges(self, merges: list) -> None:
        """Tables of merges by pair and by the token that they make."""
        count = max(self.vocabulary.values()) + 1
        sides = np.array([[self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]] for a, b in merges])
        self.count = count
        keys = sides[:, 0] * count + sides[:, 1]
        self.ranks, self.made = {key: rank for rank, key in enumerate(keys.tolist())}, sides[:, 2].tolist()
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.left, self.right, self.made_at = np.full(count, -1), np.full(count, -1), np.full(count, -1)
        self.left[sides[:, 2]], self.right[sides[:, 2]] = sides[:, 0], sides[:, 1]
        self.made_at[sides[:, 2]] = np.arange(len(sides))
        made = sides[:, 2]
        whole = self._stay_apart(sides[:, 0], sides[:, 1], np.arange(len(sides)))
        self.sound = np.ones(count, dtype=bool)
        for token, fits, a, b in zip(made.tolist(), whole.tolist(), *sides[:, :2].T.tolist(), strict=True):
            self.sound[token] = fits and self.sound[a] and self.sound[b]

    def _stay_apart(self, first: np.ndarray, second: np.ndarray, until=NEVER) -> np.ndarray:
        """Whether merging leaves the border between each pair of neighbouring tokens alone.

        ``until`` is the rank at which the two tokens themselves are merged, if they are.
        """
        apart = np.ones(len(first), dtype=bool)
        last, last_end = first.copy(), np.broadcast_to(until, first.shape).astype(np.int64)
        while (last >= 0).any():
            start, start_end = second.copy(), np.broadcast_to(until, first.shape).astype(np.int64)
            while (start >= 0).any():
                key = np.where((last >= 0) & (start >= 0), last * self.count + start, -1)
                at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
                apart &= ~((rank < last_end) & (rank <= start_end) & (rank < until))
                start_end = np.where(start >= 0, self.made_at[start], -1)
                start = np.where(start >= 0, self.left[start], -1)
            last_end = np.where(last >= 0, self.made_at[last], -1)
            last = np.where(last >= 0, self.right[last], -1)
        return apart

    def _propose(self, symbols: str) -> list[int]:
        """Tokens by greedy longest match; the last one must carry the word end."""
        found, start, end = [], 0, len(symbols)
        while (last := self.final.get(symbols[start:])) is None:
            for stop in range(min(end - 1, start + self.longest), start, -1):
                token = self.inner.get(symbols[start:stop])
                if token is not None:
                    found.append(token)
                    start = stop
                    break
        return [*found, last]

    def _merge(self, symbols: str) -> list[int]:
        """Tokens by merging the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.inner[symbol] for symbol in symbols[:-1]] + [self.final[symbols[-1]]]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        ranks, count = self.ranks, self.count
        offered = [ranks.get(a * count + b, NEVER_RANK) for a, b in zip(ids, ids[1:])]
        while (rank := min(offered, default=NEVER_RANK)) < NEVER_RANK:
            at = offered.index(rank)
            ids[at] = self.made[rank]
            del ids[at + 1], offered[at]
            if at:
                offered[at - 1] = ranks.get(ids[at - 1] * count + ids[at], NEVER_RANK)
            if at < len(offered):
                offered[at] = ranks.get(ids[at] * count + ids[at + 1], NEVER_RANK)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for many symbols, with a queue of merges so that time grows little faster than the word."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                key = ids[at] * self.count + ids[after[at]]
                if key in self.ranks:
                    heapq.heappush(queue, (self.ranks[key], at, key))

        for at in range(len(ids)):
            offer(at)
        while queue:
            rank, at, key = heapq.heappop(queue)
            follower = after[at]
            if ids[at] < 0 or follower < 0 or ids[at] * self.count + ids[follower] != key:
                continue
            ids[at], ids[follower] = self.made[rank], -1
            after[at] = after[follower]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [token for token in ids if token >= 0]

    def _pieces(self, word: str) -> list[str | int]:
        """A run of non-space characters as the split pattern's parts; special tokens as their ids."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        parts = []
        for part in self.special_pattern.split(word) if "<|" in word else [word]:
            if part in self.special:
                parts.append(self.special[part])
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                parts += ["".join(map(self.bytes_to_characters.__getitem__, found.encode()))
                          for found in self.split_pattern.findall(plain)]
        return parts

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        pieces = [self._pieces(word) for word in words]
        new = self.pieces.unknown({piece for parts in pieces for piece in parts if isinstance(piece, str)})
        self.pieces.update(zip(new, self._encode_pieces(new), strict=True))
        return [b"".join([part.to_bytes(4, "little") if isinstance(part, int) else self.pieces[part] for part in parts])
                for parts in pieces]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Proposals for all pieces, one check of all borders, merging where it fails."""
        proposed = [self._propose(piece) for piece in pieces]
        lengths = np.array([len(tokens) for tokens in proposed], dtype=np.int64)
        tokens = np.array([token for found in proposed for token in found], dtype=np.int64)
        owner = np.repeat(np.arange(len(pieces)), lengths)
        right = np.ones(len(pieces), dtype=bool)
        right[owner[~self.sound[tokens]]] = False
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        if len(inner):
            pairs, which = np.unique(tokens[inner] * self.count + tokens[inner + 1], return_inverse=True)
            apart = self._stay_apart(pairs // self.count, pairs % self.count)
            right[owner[inner[~apart[which]]]] = False
        return [array("I", found if fits else self._merge(piece)).tobytes()
                for piece, found, fits in zip(pieces, proposed, right.tolist(), strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [WHITE_SPACE.split(text) if INFORMATION_SEPARATORS.search(text) else text.split()
                 for text in (text or "" for text in texts)]
        new = self.words.unknown(set().union(*split))
        self.words.update(zip(new, self._encode_words(new), strict=True))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        """The names of the tokens, separated by spaces; the tokenizer defines no other decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def encoder(definition: bytes) -> WordEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    return WordEncoder(definition)


def read_tokenizer(tokenizer_dir: str | None, name: str) -> bytes:
    """The tokenizer file's content; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_column(spark: SparkSession, text: Column, tokenizer_dir: str | None = None) -> Column:
    """Packed token ids (little-endian unsigned 32-bit) of each whole text; a missing text has none."""
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_dir, TOKENIZER_FILE))

    def prepare():
        return lambda texts: ((ids,) for ids in encoder(definition.value).encode(texts))

    return text_udf({"ids": "binary"}, prepare)(text)["ids"]


def decode_column(spark: SparkSession, ids: Column, tokenizer_dir: str | None = None) -> Column:
    """The text that packed token ids stand for, special tokens included."""
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_dir, TOKENIZER_FILE))

    def prepare():
        return lambda packed: ((encoder(definition.value).decode(ids or b""),) for ids in packed)

    return text_udf({"decoded": "string"}, prepare)(ids)["decoded"]


def encode_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, packed ``ids`` and ``decoded`` text of each row.

    Repeated rows stay, a missing text is empty, other columns are ignored.
    """
    spark = documents.sparkSession
    encoded = documents.select("doc_id", encode_column(spark, F.col("text"), tokenizer_dir).alias("ids"))
    return encoded.select("doc_id", "ids", decode_column(spark, F.col("ids"), tokenizer_dir).alias("decoded"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return encode_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
