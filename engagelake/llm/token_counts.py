"""Document lengths in flat token files that have no index.

A flat file holds nothing but token ids, each document followed by one end-of-document id.
Files are searched in blocks with array operations. A block reports where its documents end;
tokens before its first end belong to a document that began earlier, so a running sum over
the blocks of a file stitches the lengths together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.llm.byte_bpe import TOKENIZER_FILE, encoder
from engagelake.llm.texts import text_udf
from engagelake.llm.word_bpe import read_tokenizer
from engagelake.sources.tables import read_table
from engagelake.sources.workspace import new_run_dir

END_OF_DOCUMENT = 50256
BLOCK_TOKENS = 1 << 20
TOKEN = np.dtype("<u2")


def write_token_files(documents: DataFrame, path: str, tokenizer_dir: str | None = None, end: int = END_OF_DOCUMENT) -> None:
    """Write all texts as flat files of unsigned 16-bit ids below ``path``, each text followed by ``end``.

    A text that spells the end token's name gets that id only as an end: inside texts, the id is left out.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_dir, TOKENIZER_FILE))

    def prepare():
        def packed(texts: list[str | None]) -> Iterator[tuple[bytes]]:
            for text in texts:
                ids = np.frombuffer(encoder(definition.value).encode(text), dtype="<u4")
                yield (ids[ids != end].astype(TOKEN).tobytes(),)
        return packed

    ids = text_udf({"ids": "binary"}, prepare)(F.col("text"))["ids"]
    (documents.select(ids.cast("string").alias("value")).write
     .option("encoding", "ISO-8859-1").option("lineSep", end.to_bytes(2, "little").decode("latin-1")).text(path))


def document_ends(files: DataFrame, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Per file and block: its number of tokens and the places of the ends within it."""
    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                tokens = np.frombuffer(content.as_buffer(), dtype=TOKEN)
                for block, start in enumerate(range(0, len(tokens), BLOCK_TOKENS)):
                    part = tokens[start:start + BLOCK_TOKENS]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path.as_py()]), pa.array([block]), pa.array([len(part)]),
                         pa.array([np.flatnonzero(part == end)], pa.list_(pa.int64()))],
                        names=["file", "block", "n_tokens", "ends"])

    return files.select("path", "content").mapInArrow(searched, "file string, block long, n_tokens long, ends array<long>")


def count_document_tokens(spark: SparkSession, path: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """``file``, ``document`` (its place in the file from 0), ``start`` and ``n_tokens`` without the end.

    Tokens after a file's last end are a last document that was cut off. An empty file has none.
    """
    blocks = document_ends(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path), end)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("block") * BLOCK_TOKENS
    last_end = F.when(F.size("ends") > 0, offset + F.element_at("ends", -1))
    stitched = blocks.select(
        "file", "ends", offset.alias("offset"), (offset + F.col("n_tokens")).alias("stop"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(last_end).over(before) + 1, F.lit(0)).alias("first_start"),
        F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull().alias("is_last"))
    whole = stitched.select("file", "documents", "offset", "ends", "first_start", F.posexplode("ends").alias("place", "at")).select(
        "file", (F.col("documents") + F.col("place")).alias("document"),
        F.when(F.col("place") == 0, F.col("first_start"))
        .otherwise(F.col("offset") + F.get("ends", F.col("place") - 1) + 1).alias("start"),
        (F.col("offset") + F.col("at")).alias("stop"))
    cut_start = F.when(F.size("ends") > 0, F.col("offset") + F.element_at("ends", -1) + 1).otherwise(F.col("first_start"))
    cut = stitched.filter("is_last").select(
        "file", (F.col("documents") + F.size("ends")).alias("document"), cut_start.alias("start"), "stop").filter("start < stop")
    return whole.unionByName(cut).select("file", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and find the length of every document in them."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return count_document_tokens(spark, path)
