"""Short fingerprints of whole texts whose agreement estimates the texts' likeness.

One-permutation MinHash: the hashes of all runs of five words are dealt once into bins, and
the least hash of each bin is kept. An empty bin takes the value of a bin that isn't, found
by the same fixed series of places in every text, so that equal sets stay equal and the
estimate stays unbiased. Each value is hashed once more with its bin, so that copies of one
value differ, and its lowest four bits are stored. Bins of different texts agree by chance in
one of sixteen cases, for which the likeness is corrected.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.sources.tables import read_table

SHINGLE = 5
BINS = 256
BIN_SHIFT = 63 - BINS.bit_length() + 1
BITS = 4
BINS_PER_WORD = 64 // BITS
PLACES_TRIED = 16
BUCKETS_PER_PARTITION = 2


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def counted(stop: int) -> Column:
    return F.sequence(F.lit(0), F.lit(stop - 1))


def shingle_hashes(text: Column) -> Column:
    """A non-negative hash for each run of five words; a shorter text is one run."""
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda word: word != "")
    return bound(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE, F.lit(0))),
        lambda at: F.shiftrightunsigned(F.xxhash64(*(F.get(hashes, at + k) for k in range(SHINGLE))), 1)))


def least_by_bin(hashes: Column) -> Column:
    """The least hash of each bin, null where a bin is empty.

    A greatest possible hash per bin is added, so that each bin begins somewhere in the sorted array.
    """
    ends = F.array(*(F.lit(((place + 1) << BIN_SHIFT) - 1) for place in range(BINS)))
    firsts = bound(F.array_sort(F.concat(hashes, ends)), lambda ordered: F.filter(
        ordered, lambda value, at: (at == 0) | (F.shiftright(value, BIN_SHIFT)
                                                != F.shiftright(F.get(ordered, at - 1), BIN_SHIFT))))
    last = (1 << BIN_SHIFT) - 1
    return F.transform(firsts, lambda value: F.when(value.bitwiseAND(F.lit(last)) != last, value))


def fill_empty(bins: Column) -> Column:
    """Empty bins take the value of the first filled bin in their own order of places.

    Sixteen places are looked up directly; with hardly any bin filled, all filled ones are ranked.
    """
    steps = random.Random(7)
    series = [(2 * steps.randrange(BINS // 2) + 1, steps.randrange(BINS)) for _ in range(PLACES_TRIED)]

    def ranked(filled: Column, at: Column) -> Column:
        return F.array_min(F.transform(filled, lambda other: F.struct(
            F.xxhash64(at, other["place"]), other["value"].alias("value"))))["value"]

    def fill(values: Column, filled: Column) -> Column:
        return F.transform(values, lambda value, at: F.coalesce(
            value, *(F.get(values, (at * factor + shift).bitwiseAND(F.lit(BINS - 1))) for factor, shift in series),
            ranked(filled, at)))

    return bound(bins, lambda values: bound(
        F.filter(F.transform(values, lambda value, at: F.struct(at.alias("place"), value.alias("value"))),
                 lambda entry: entry["value"].isNotNull()),
        lambda filled: fill(values, filled)))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a whole text as 16 integers; a missing text is empty.

    Texts with the same words in the same order have the same fingerprint.
    """
    filled = fill_empty(least_by_bin(shingle_hashes(F.coalesce(text, F.lit("")))))
    values = F.transform(filled, lambda value, at: F.xxhash64(value, at).bitwiseAND(F.lit((1 << BITS) - 1)))
    return bound(values, lambda kept: F.transform(counted(BINS // BINS_PER_WORD), lambda word: F.aggregate(
        F.slice(kept, word * BINS_PER_WORD + 1, BINS_PER_WORD), F.lit(0).cast("long"),
        lambda packed, value: F.shiftleft(packed, BITS).bitwiseOR(value))))


def as_text(packed: Column) -> Column:
    """A packed fingerprint in hexadecimal, one digit per bin."""
    return F.array_join(F.transform(packed, lambda word: F.lower(F.lpad(F.hex(word), 16, "0"))), "")


def likeness(first: Column, second: Column) -> Column:
    """Estimated share of common shingles of two packed fingerprints, 0 to 1."""
    ones = int("1" * BINS_PER_WORD, 16)

    def differing(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        folded = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 2))
        return F.bit_count(folded.bitwiseAND(F.lit(ones)))

    unequal = F.aggregate(F.zip_with(first, second, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / (1 << BITS)
    return F.greatest((1 - unequal / BINS - chance) / (1 - chance), F.lit(0.0))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``, taken from the row with the next smaller ``doc_id``; the last is followed by the first.

    Rows are dealt into ranges of ids, each ordered on its own. The first rows of a range are
    also sent to the range before it, so that no range needs another one's rows. Rows without
    an id come last; rows with the same id are ordered by ``text``.
    """
    spark = rows.sparkSession
    ranges = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    found = rows.agg(F.max("doc_id").alias("top"), F.percentile_approx("doc_id", shares, 100 * ranges).alias("inner")).first()
    firsts = sorted({found["top"], *(found["inner"] or [])} - {None}, reverse=True)
    bounds = F.array(*map(F.lit, firsts)).cast("array<long>")
    own = F.greatest(F.size(F.filter(bounds, lambda first: first >= F.coalesce("doc_id", F.lit(-(1 << 63))))) - 1, F.lit(0))
    before = F.when(F.col("doc_id").isin(firsts), F.pmod(own - 1, F.lit(max(len(firsts), 1))))
    places = F.array_compact(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                                     F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("guest")))))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc_nulls_last("doc_id"), "text")
    return (rows.withColumn("place", F.explode(places))
            .withColumns({f"next_{name}": F.lead(name).over(order) for name in columns})
            .filter(~F.col("place.guest")).drop("place"))


def edited_texts(documents: DataFrame) -> DataFrame:
    """Each document with its fingerprint, its successor's, and an edited text.

    The edit replaces the last third of the characters by as many from the beginning of the
    next document in descending order of ids. A missing text is empty; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_next(documents.select("doc_id", text.alias("text"), fingerprint(text).alias("packed")), ["text", "packed"])
    replaced = F.floor(F.col("n_chars") / 3).cast("int")
    return rows.withColumn("n_chars", F.char_length("text").cast("long")).select(
        "doc_id", "n_chars", "packed", F.coalesce("next_packed", "packed").alias("next_packed"),
        F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - replaced),
                 F.substring(F.coalesce("next_text", "text"), F.lit(1), replaced)).alias("edited"))


def compared_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and its edited text, and their likeness to it and to the next document."""
    rows = edited_texts(documents).withColumn("edited_packed", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("packed")).alias("fingerprint"),
        as_text(F.col("edited_packed")).alias("edited_fingerprint"),
        likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"),
        likeness(F.col("packed"), F.col("next_packed")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, tested on an edited copy and on its neighbour."""
    return compared_fingerprints(read_table(spark, data_dir, "documents"))
