"""Texts as Spark hands them to Python: Arrow batches, words and word hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Words are told apart by 64-bit hashes, so that counting and
comparing them is array work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}
CHUNK_CHARACTERS = 2_000_000


def lower_ascii(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z in lower case; a missing text is empty."""
    return (text or "").encode().lower()


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, text.split())), dtype=np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run, an empty one has none."""
    width = min(size, len(words))
    if not width:
        return words
    runs = len(words) - width + 1
    mixed = np.full(runs, width, dtype=np.uint64)
    for k in range(width):
        mixed ^= words[k:k + runs]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def chunks(column: pa.Array) -> Iterator[list]:
    """The values of an Arrow text column as lists of bounded total length."""
    values, size = [], 0
    for value in column:
        values.append(value.as_py())
        size += len(values[-1] or "") + 100
        if size >= CHUNK_CHARACTERS:
            yield values
            values, size = [], 0
    if values:
        yield values


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name


def struct_array(fields: dict[str, str], rows: list[tuple]) -> pa.StructArray:
    """Rows as an Arrow struct array with the named fields."""
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.StructArray.from_arrays(
        [pa.array(values, type=ARROW_TYPES[kind]) for values, kind in zip(columns, fields.values(), strict=True)],
        names=list(fields))


def text_udf(fields: dict[str, str], prepare: Callable[[], Callable[[list], Iterable[tuple]]]):
    """A column function that turns texts into structs, a bounded list of texts at a time.

    ``prepare`` runs once per task and returns the function that is given each list. The
    result is marked as non-deterministic so that a filter on it doesn't evaluate it twice.
    """
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = prepare()
        for batch in batches:
            if not len(batch):
                yield struct_array(fields, [])
            for texts in chunks(batch):
                yield struct_array(fields, list(measure(texts)))

    kinds = ",".join(f"{name}:{kind}" for name, kind in fields.items())
    return F.arrow_udf(column, f"struct<{kinds}>").asNondeterministic()
