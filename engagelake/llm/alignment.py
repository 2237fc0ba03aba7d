"""How two tokenizers cut the same texts: tokens that end together, and ids that lie over each other.

All tokens of both sides are sorted by their first byte; a new group starts where that byte
has been reached by every end so far. Within a group, each stretch of bytes between two
starts belongs to one token of either side, which are linked there. Links are stored per
document once, counted over the corpus, and then looked up in the counts.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm.byte_bpe import TOKENIZER_FILE, WIDE_SPACE, PackedWords, encoder
from engagelake.llm.texts import chunks
from engagelake.llm.word_bpe import read_tokenizer
from engagelake.sources.tables import read_table
from engagelake.sources.workspace import materialize, new_run_dir

PIECE_FILE = "piece_bpe_32k.model"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>\Z")
# Spaces that a piece may hold together with others.
JOINED_SPACES = re.compile(r"\A | \Z|  ")
# Links looked up in one go, and pairs of ids whose counts every task holds; counts of rarer pairs are joined.
LINKS_AT_ONCE = 2_000_000
MOST_HELD_PAIRS = 2_000_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Side:
    """One tokenizer: the ids of a text, and the bytes of each id."""

    def __init__(self, token_bytes: list[bytes], encode: Callable[[str], list[int]], prefix: str, joined: re.Pattern):
        self.token_bytes = token_bytes
        self.lengths = np.array([len(token) for token in token_bytes], dtype=np.int64)
        self.joined = joined
        self.prefix = prefix
        self.pack = lambda text: np.array(encode(prefix + text), dtype="<u4").tobytes()
        self.words = PackedWords(self.pack)

    def encode(self, text: str) -> bytes:
        """Packed ids of a space and the text. No token spans the start of a word, so frequent words are encoded once."""
        if self.joined.search(self.prefix + text):
            return self.pack(text)
        return b"".join(map(self.words.__getitem__, text.split(" ")))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def byte_side(definition: bytes) -> Side:
    """A byte-level tokenizer, which is given the space before the text; names of special tokens are plain text."""
    plain = encoder(definition).plain
    tokens = [b""] * (plain.max_token_value + 1)
    for token in plain.token_byte_values():
        tokens[plain.encode_single_token(token)] = token
    return Side(tokens, plain.encode_ordinary, " ", WIDE_SPACE)


@functools.lru_cache(maxsize=2)
def piece_side(definition: bytes) -> Side:
    """A tokenizer of pieces, which puts a space before the text by itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    tokens = []
    for piece in map(model.id_to_piece, range(model.get_piece_size())):
        byte = BYTE_PIECE.match(piece)
        tokens.append(bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode())
    return Side(tokens, model.encode, "", JOINED_SPACES)


def coalesce(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The group of each first and each second token, and the first and second token of each overlap.

    Both sides cover the same bytes without gaps; tokens are given by their ends.
    """
    if not len(first_ends):
        return (np.zeros(0, dtype=np.int64),) * 4
    ends = np.concatenate([first_ends, second_ends])
    starts = np.concatenate([[0], first_ends[:-1], [0], second_ends[:-1]])
    order = np.lexsort((starts,))
    starts, first = starts[order], order < len(first_ends)
    reached = np.maximum.accumulate(ends[order])
    group = np.cumsum(np.append(False, starts[1:] >= reached[:-1]))
    last = np.append(starts[1:] > starts[:-1], True)
    return group[first], group[~first], np.cumsum(first)[last] - 1, np.cumsum(~first)[last] - 1


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, first: Side, second: Side):
        self.first, self.second = first, second
        self.base = len(second.token_bytes)
        self.pairs = len(first.token_bytes) * self.base
        # Each id followed by each of the two signs that can come after it.
        self.signed = [f"{token}{sign}" for side, signs in ((first, ",|"), (second, ",;"))
                       for token in range(len(side.token_bytes)) for sign in signs]

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of both sides; none if the text is empty or a side's bytes differ from a space and the text."""
        if text:
            ids = self.first.encode(text), self.second.encode(text)
            if self.first.decode(ids[0]) == self.second.decode(ids[1]) == f" {text}".encode():
                return ids
        return b"", b""

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Counts and groups of each text, and the pairs of ids linked in it, in order of text and pair."""
        ids = list(map(self.encode, texts))
        sizes = np.array([[len(own) // 4 for own in both] for both in ids], dtype=np.int64)
        first, second = (np.frombuffer(b"".join(own), dtype="<u4").astype(np.int64) for own in zip(*ids))
        # Texts lie one after the other and both sides end with each, so no group spans two of them.
        groups_a, groups_b, over_a, over_b = coalesce(np.cumsum(self.first.lengths[first]), np.cumsum(self.second.lengths[second]))
        text_of = np.repeat(np.arange(len(texts)), sizes[:, 0])
        closes_a, closes_b = (np.append(groups[1:] > groups[:-1], True)[:len(groups)] for groups in (groups_a, groups_b))
        counts = np.column_stack([sizes, np.bincount(text_of[closes_a], minlength=len(texts)),
                                  np.bincount(text_of[over_a], minlength=len(texts))])
        # A group's first tokens follow all tokens of earlier groups; its second tokens follow its first ones.
        signed = np.empty(len(first) + len(second), dtype=np.int64)
        signed[np.arange(len(first)) + np.searchsorted(groups_b, groups_a)] = 2 * first + closes_a
        signed[np.arange(len(second)) + np.searchsorted(groups_a, groups_b, "right")] = 2 * (len(self.first.token_bytes) + second) + closes_b
        bounds = np.append(0, np.cumsum(sizes.sum(axis=1)))
        groups = ["".join(map(self.signed.__getitem__, signed[start:end].tolist()))[:-1] for start, end in zip(bounds, bounds[1:])]
        links = np.sort(text_of[over_a] * self.pairs + first[over_a] * self.base + second[over_b])
        return counts, groups, links


def _aligner(spark: SparkSession, tokenizer_dir: str | None) -> tuple[Callable[[], Aligner], int, int]:
    """A function that gives a task its aligner, the number of second ids, and that of pairs."""
    definitions = spark.sparkContext.broadcast(tuple(read_tokenizer(tokenizer_dir, name) for name in (TOKENIZER_FILE, PIECE_FILE)))

    def make() -> Aligner:
        return Aligner(byte_side(definitions.value[0]), piece_side(definitions.value[1]))

    here = make()
    return make, here.base, here.pairs


def aligned_groups(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``groups`` of each row: the ids of both sides that cover the same bytes.

    Groups read ``a1,a2|b1;a3|b2,b3``: first ids before the bar, second ones after it. A text
    that is missing, empty or not kept byte by byte by both tokenizers has none. Repeated rows
    stay; other columns are ignored.
    """
    make, _, _ = _aligner(documents.sparkSession, tokenizer_dir)

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                groups = aligner.align(texts)[1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(groups)], names=["doc_id", "groups"])
                at += len(texts)

    id_kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(aligned, f"doc_id {id_kind}, groups string")


def _packed(links: np.ndarray, bounds: np.ndarray, kind: np.dtype) -> pa.Array:
    """Sorted links of each text as steps from one to the next, which are small numbers."""
    steps = np.diff(links, prepend=0)
    starts = bounds[:-1][bounds[1:] > bounds[:-1]]
    steps[starts] = links[starts]
    offsets = pa.py_buffer((bounds * kind.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(steps.astype(kind))])


def _unpacked(column: pa.Array, kind: np.dtype) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The links of some rows at a time: the number of rows, the row of each link, and the links in order."""
    lengths = np.array([len(value.as_buffer()) for value in column], dtype=np.int64) // kind.itemsize
    at = 0
    while at < len(lengths):
        rows = max(1, int(np.searchsorted(np.cumsum(lengths[at:]), LINKS_AT_ONCE)))
        own = lengths[at:at + rows]
        steps = np.frombuffer(b"".join(value.as_buffer() for value in column.slice(at, rows)), dtype=kind).astype(np.int64)
        sums = np.append(0, np.cumsum(steps))
        yield len(own), np.repeat(np.arange(len(own)), own), sums[1:] - np.repeat(sums[np.cumsum(own) - own], own)
        at += rows


def _aligned_documents(documents: DataFrame, make: Callable[[], Aligner], kind: np.dtype) -> DataFrame:
    """Counts, the digest of the groups and the packed links of each row, with a key of its own."""
    names = ["row", "doc_id", *COUNTS, "groups_sha256", "links"]

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(2)):
                counts, groups, links = aligner.align(texts)
                digests = [hashlib.sha256(group.encode()).hexdigest() if group else "" for group in groups]
                packed = _packed(links % aligner.pairs, np.append(0, np.cumsum(counts[:, 3])), kind)
                own = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), *map(pa.array, counts.T), pa.array(digests, pa.string()), packed], names=names)
                at += len(texts)

    id_kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        aligned, f"row long, doc_id {id_kind}, " + "".join(f"{name} long, " for name in COUNTS) + "groups_sha256 string, links binary")


def pair_counts(aligned: DataFrame, base: int, kind: np.dtype) -> DataFrame:
    """``pair``, the documents that hold it linked, and whether no other pair of its first id is in more."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, links in _unpacked(batch.column(0), kind):
                once = np.append(True, (links[1:] != links[:-1]) | (rows[1:] != rows[:-1]))[:len(links)]
                pairs, documents = np.unique(links[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

    counts = materialize(aligned.select("links").mapInArrow(counted, "pair long, documents long")
                         .groupBy("pair").agg(F.sum("documents").alias("documents")), "pair-counts")
    counts = counts.withColumn("first", F.expr(f"pair div {base}"))
    most = counts.groupBy("first").agg(F.max("documents").alias("most"))
    return materialize(counts.join(most, "first")
                       .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pairs")


def least_held(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs are in that many documents."""
    held = 0
    for size in counts.groupBy(F.length(F.bin("documents")).alias("digits")).count().orderBy(F.desc("digits")).collect():
        held += size["count"]
        if held > most:
            return 1 << size["digits"]
    return 1


def document_links(documents: DataFrame, tokenizer_dir: str | None = None, most_held: int = MOST_HELD_PAIRS) -> DataFrame:
    """Alignment counts of each row and how common its links are in the corpus.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is in as many documents as any pair of its first id), ``count_sum`` (documents
    of the pair, summed over links) and ``groups_sha256``, the digest of the text that
    :func:`aligned_groups` gives. Rows without tokens have zeros and an empty digest. Each row
    counts as a document; other columns are ignored. Tasks hold the counts of at most
    ``most_held`` pairs, those in the most documents; links of other pairs are joined to theirs.
    """
    spark = documents.sparkSession
    make, base, pairs = _aligner(spark, tokenizer_dir)
    kind = np.min_scalar_type(pairs)
    path = new_run_dir(spark, "aligned")
    _aligned_documents(documents, make, kind).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    counts = pair_counts(aligned, base, kind)
    least = least_held(counts, most_held)
    frequent = counts.filter(F.col("documents") >= least).toArrow().sort_by("pair")
    held = spark.sparkContext.broadcast([frequent[name].to_numpy() for name in ("pair", "documents", "best")])

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, documents, best = held.value
        for batch in batches:
            at = 0
            for size, rows, links in _unpacked(batch.column(len(names) - 1), kind):
                place = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
                known = pair[place] == links if len(pair) else np.zeros(len(links), dtype=bool)
                row, place = rows[known], place[known]
                sums = np.bincount(row, documents[place], size).astype(np.int64), np.bincount(row, best[place], size).astype(np.int64)
                rare = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(rows[~known], minlength=size))).astype(np.int32), links[~known])
                yield pa.RecordBatch.from_arrays([*batch.slice(at, size).columns[:-1], *map(pa.array, sums), rare], names=[*names[:-1], *found])
                at += size

    names, found = aligned.columns, ["count_sum", "n_best", "rare"]
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in aligned.schema.fields[:-1])
    result = aligned.mapInArrow(looked_up, f"{kinds}, count_sum long, n_best long, rare array<long>")
    if least > 1:
        result = materialize(result, "looked-up-links")
        rest = (result.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
                .join(counts.filter(F.col("documents") < least), "pair")
                .groupBy("row").agg(F.sum(F.col("times") * F.col("documents")).alias("rest_sum"),
                                    F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rest_best")))
        result = result.join(rest, "row", "left").withColumns({
            "count_sum": F.col("count_sum") + F.coalesce("rest_sum", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("rest_best", F.lit(0))})
    return result.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every document, and how common its links are."""
    return document_links(read_table(spark, data_dir, "documents"))
