"""Training sequences without padding: documents cut into pieces of binary length.

A document of n tokens becomes full sequences of the greatest length and one piece for
each binary digit of what is left, so that every sequence is a power of two long, holds
tokens of one document only and needs no padding. Sequences of equal length are put into
the same batches, so that each batch stacks into one array without padding either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm.byte_bpe import TOKENIZER_FILE, encoder
from engagelake.llm.texts import chunks
from engagelake.llm.word_bpe import read_tokenizer
from engagelake.sources.tables import read_table

SEQUENCE_LENGTH = 2048
BATCH_TOKENS = 1 << 15
END_OF_DOCUMENT = 1
PIECE = {"start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(), "batch_id": pa.int64()}


def binary_lengths(tokens: int, longest: int = SEQUENCE_LENGTH) -> list[int]:
    """Piece lengths, longest first: full sequences, then the binary digits of the rest."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


class Buckets:
    """The batch that each new sequence joins: one open batch per length, closed when it holds enough tokens."""

    def __init__(self, first_id: int, batch_tokens: int):
        self.next_id, self.batch_tokens = first_id, batch_tokens
        self.open: dict[int, tuple[int, int]] = {}

    def place(self, length: int) -> int:
        batch, room = self.open.get(length, (0, 0))
        if not room:
            batch, room = self.next_id, max(1, self.batch_tokens // length)
            self.next_id += 1
        self.open[length] = batch, room - 1
        return batch


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, longest: int = SEQUENCE_LENGTH,
                   end: int = END_OF_DOCUMENT, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece, each a sequence of its own.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (packed as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``batch_id``, ``sequence_id`` and ``offset`` (always 0). The sequences of a batch are
    equally long and hold ``batch_tokens`` tokens together, or fewer in the last batch of
    each length in a task. Each document ends with the token ``end``, so that a missing or
    empty text still has one piece. Repeated rows are packed each on
    their own; other columns are ignored. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_dir, TOKENIZER_FILE))
    id_type = documents.schema["doc_id"].dataType

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        # Numbers of different tasks don't meet, and a repeated task gives the same ones.
        buckets = Buckets(TaskContext.get().partitionId() << 33, batch_tokens)
        for batch in batches:
            keys, at = batch.column(0), 0
            for texts in chunks(batch.column(1)):
                owners, rows = [], []
                for text in texts:
                    ids = encode(text) + end.to_bytes(4, "little")
                    start, tokens = 0, len(ids) // 4
                    for length in binary_lengths(tokens, longest):
                        owners.append(at)
                        rows.append((start, length, ids[4 * start:4 * (start + length)], tokens, buckets.place(length)))
                        start += length
                    at += 1
                columns = [pa.array(values, type=kind)
                           for values, kind in zip(zip(*rows, strict=True), PIECE.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(owners)), *columns], names=["doc_id", *PIECE])
        # The next task of this process may belong to another stage, which needs the memory.
        encoder(definition.value).words.clear()

    pieces = documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, batch_id long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences in one folder per length, each batch in one run of rows."""
    sequences.sortWithinPartitions("length", "batch_id").write.partitionBy("length").parquet(path)


def sequence_digests(sequences: DataFrame) -> DataFrame:
    """The placement of every piece with a checksum in place of its ids."""
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                            "sequence_id", "offset", "batch_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed for training with the default lengths, ids as checksums."""
    return sequence_digests(pack_documents(read_table(spark, data_dir, "documents")))
