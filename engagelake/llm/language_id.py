"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of zero to three symbols with frozen counts. A
symbol costs its estimated probability in the longest known context; if the context hasn't
seen it, an escape probability is paid and the next shorter context is asked, down to equal
shares. The language with the shortest code for the whole text wins.

Bytes are first mapped to a few symbols: lower-case letters and the most frequent bytes
beyond ASCII in the sample have one each, the other ASCII bytes share one and so do the other
bytes beyond ASCII. With frozen counts the cost of a symbol after three others is a constant,
so that scoring is one table lookup per byte for all languages.

The most likely language says nothing about whether a text is in any known language at all.
That shows in its code length per byte, which is held against that of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm.texts import chunks, text_udf, unused_name
from engagelake.sources.tables import read_table
from engagelake.sources.workspace import materialize

CONTEXT = 3
SYMBOLS = 41
SAMPLE_PER_LANGUAGE = 2000
# Characters whose costs in all languages are held at once.
MEASURED_AT_ONCE = 250_000
UNKNOWN = "und"
LEAST_SCORE = 0.5
# A text may take so many times the bits per byte that all but the last hundredth of the labelled texts stay within.
USUAL_SHARE = 0.99
LENIENCE = 2.0
LETTERS = b"abcdefghijklmnopqrstuvwxyz"


def symbol_table(frequent: Iterable[int]) -> bytes:
    """The symbol of each byte; without one of its own, 0 in ASCII and the last one beyond it."""
    table = bytearray(128) + bytes([SYMBOLS - 1]) * 128
    for symbol, byte in enumerate([*LETTERS, *frequent][:SYMBOLS - 2], start=1):
        table[byte] = symbol
    return bytes(table)


def shared_byte_bits(table: bytes, counts: dict[int, int]) -> np.ndarray:
    """Bits that tell each byte beyond ASCII from those it shares the last symbol with; an unseen one costs most."""
    shared = [byte for byte in range(128, 256) if table[byte] == SYMBOLS - 1]
    seen = np.array([counts.get(byte, 0) + 1 for byte in shared])
    bits = np.zeros(256)
    bits[shared] = np.log2(seen.sum() / seen)
    return bits


def context_codes(texts: list[str], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A number for each symbol with the three before it, and where each text starts.

    A text begins after three symbols that stand for no letter.
    """
    raw = [bytes(CONTEXT) + text.encode().lower().translate(table) for text in texts]
    lengths = np.array([len(part) for part in raw], dtype=np.int64)
    symbols = np.frombuffer(b"".join([*raw, bytes(CONTEXT)]), dtype=np.uint8).astype(np.int32)
    codes = symbols[:-CONTEXT]
    for k in range(1, CONTEXT + 1):
        codes = codes * SYMBOLS + symbols[k:len(symbols) - CONTEXT + k]
    return codes, np.cumsum(lengths) - lengths


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each context of three, from the counts of four symbols in a row.

    An escape has as many shares of a context as that context has distinct followers.
    """
    orders = [counts.reshape(-1, SYMBOLS)]
    for _ in range(CONTEXT):
        orders.append(orders[-1].reshape(SYMBOLS, -1, SYMBOLS).sum(axis=0))
    probability = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for seen in reversed(orders):
        shorter, probability = probability, np.empty(seen.shape)
        # Contexts that differ in their first symbol only escape to the same shorter one, so one such symbol is done at a time.
        for at in range(0, len(seen), len(shorter)):
            part = seen[at:at + len(shorter)]
            total, distinct = part.sum(axis=1, keepdims=True), (part > 0).sum(axis=1, keepdims=True)
            shares = np.maximum(total + distinct, 1)
            escape = np.where(total > 0, distinct / shares, 1.0)
            probability[at:at + len(shorter)] = np.where(part > 0, part / shares, escape * shorter)
    np.log2(probability, out=probability)
    return -probability.astype(np.float32).ravel()


class LanguageModel:
    """The learned languages, the byte-to-symbol table and the bits per code and language.

    ``byte_bits`` are the further bits of bytes that share a symbol, equal for all languages.
    ``limits`` has the most bits per byte that a text in each language may take.
    """

    def __init__(self, languages: list[str], table: bytes, bits: np.ndarray, byte_bits: np.ndarray,
                 limits: dict[str, float] | None = None):
        self.languages, self.table, self.bits, self.byte_bits, self.limits = languages, table, bits, byte_bits, limits or {}

    def measure(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """Language, its share of the total probability (languages being equally likely before) and its bits per byte."""
        if len(texts) > 1 and sum(len(text or "") for text in texts) > MEASURED_AT_ONCE:
            half = len(texts) // 2
            return self.measure(texts[:half]) + self.measure(texts[half:])
        has_letters = [bool(text and self.languages and any(map(str.isalpha, text))) for text in texts]
        known = [text for text, has in zip(texts, has_letters, strict=True) if has]
        found = iter(())
        if known:
            codes, starts = context_codes(known, self.table)
            # The last codes of each text stand for the symbols before the next one.
            cost = np.take(self.bits, codes, axis=0)
            lengths = np.diff(np.append(starts, len(codes)))
            for k in range(1, CONTEXT + 1):
                cost[starts + lengths - k] = 0
            totals = np.add.reduceat(cost, starts, axis=0, dtype=np.float64)
            least = totals.min(axis=1)
            share = 1 / np.exp2(least[:, None] - totals).sum(axis=1)
            further = [0.0 if text.isascii() else self.byte_bits[np.frombuffer(text.encode(), dtype=np.uint8)].sum() for text in known]
            names = [self.languages[k] for k in totals.argmin(axis=1)]
            found = zip(names, share.tolist(), ((least + further) / (lengths - CONTEXT)).tolist(), strict=True)
        return [next(found) if has else (UNKNOWN, 0.0, 0.0) for has in has_letters]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the total probability, languages being equally likely before."""
        return [(language, share) for language, share, _ in self.measure(texts)]

    def recognise(self, texts: list[str | None], least_score: float) -> list[bool]:
        """Whether each text is in a known language: no other is as likely, and its code is about as short as usual there."""
        return [language != UNKNOWN and share >= least_score and bits <= self.limits.get(language, np.inf)
                for language, share, bits in self.measure(texts)]


def training_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` whole texts of each language, all if it has fewer.

    A hash of the id decides, against a share that follows from the language's number of
    rows, so that a language with most of the rows needs no ranking in one task. The sizes are
    broadcast: they are one row per language, as many as the model keeps tables for.
    """
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) / 1_000_000_000
    return labelled.join(F.broadcast(sizes), "lang").filter(place * F.col("rows") < per_language).drop("rows")


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of a bounded sample of the rows that have both.

    The driver receives counts whose number is bounded by the symbols, not the texts. With
    no labelled text, the model knows no language. The limits on the bits per byte come from
    half of the sample under a model of the other half; a language with no text in one of
    them has the highest limit of the others.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sample = materialize(training_sample(rows, per_language).withColumn("half", is_held_out(2)), "language-sample")

    def count(table: bytes | None, sample: DataFrame = sample) -> DataFrame:
        def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = np.array(batch.column(1).to_pylist(), dtype=object)
                at = 0
                for texts in chunks(batch.column(0)):
                    here = names[at:at + len(texts)]
                    at += len(texts)
                    for name in set(here):
                        own = [text for text, other in zip(texts, here, strict=True) if other == name]
                        if table is None:
                            codes = np.frombuffer("".join(own).encode().lower(), dtype=np.uint8)
                            codes = codes[codes >= 0x80]
                        else:
                            codes, starts = context_codes(own, table)
                            ends = np.append(starts[1:], len(codes))
                            codes = np.delete(codes, (ends[:, None] - np.arange(1, CONTEXT + 1)).ravel())
                        values, n = np.unique(codes, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(values), pa.string()), pa.array(values, pa.int64()), pa.array(n, pa.int64())],
                            names=["lang", "code", "n"])

        found = sample.select("text", "lang").mapInArrow(counted, "lang string, code long, n long")
        return found.groupBy("lang", "code").agg(F.sum("n").alias("n"))

    beyond_ascii = count(None).groupBy("code").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "code").toPandas()
    table = symbol_table(beyond_ascii["code"].tolist())
    byte_bits = shared_byte_bits(table, dict(zip(beyond_ascii["code"], beyond_ascii["n"], strict=True)))

    def learn(counts: pd.DataFrame) -> LanguageModel:
        languages = sorted(counts["lang"].unique())
        bits = np.zeros((SYMBOLS ** (CONTEXT + 1), len(languages)), dtype=np.float32)
        for k, name in enumerate(languages):
            own = counts[counts["lang"] == name]
            dense = np.bincount(own["code"], weights=own["n"], minlength=len(bits))
            bits[:, k] = code_lengths(dense)
        return LanguageModel(languages, table, bits, byte_bits)

    limits = usual_limits(sample.filter("half"), learn(count(table, sample.filter("not half")).toPandas()))
    model = learn(count(table).toPandas())
    model.limits = {name: limits.get(name, max(limits.values(), default=np.inf)) for name in model.languages}
    return model


def usual_limits(texts: DataFrame, model: LanguageModel) -> dict[str, float]:
    """The most bits per byte to accept in each language, from texts that the model has not learned from."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    measured = text_udf({"lang": "string", "share": "double", "bits": "double"}, lambda: lambda texts: shared.value.measure(texts))
    found = (texts.select(measured("text").alias("found")).select("found.*").filter(F.col("lang") != UNKNOWN)
             .groupBy("lang").agg(F.percentile("bits", F.lit(USUAL_SHARE)).alias("bits")).collect())
    shared.unpersist()
    return {row["lang"]: LENIENCE * row["bits"] for row in found}


def predict_column(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of each whole text as a struct; only the text is looked at."""
    shared = spark.sparkContext.broadcast(model)
    return text_udf({"lang_pred": "string", "score": "double"}, lambda: lambda texts: shared.value.predict(texts))(text)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each row.

    A missing text or one without letters is ``und`` with score 0. Repeated rows stay;
    other columns are ignored.
    """
    found = predict_column(documents.sparkSession, F.col("text"), model).alias("found")
    return documents.select("doc_id", found).select("doc_id", "found.*")


def keep_known_languages(documents: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents, with all their columns, that are in a language the model knows; all if it knows none."""
    if not model.languages:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)
    recognised = text_udf({"known": "boolean"}, lambda: lambda texts: [(known,) for known in shared.value.recognise(texts, least_score)])
    found = unused_name(documents, "found")
    return documents.withColumn(found, recognised(F.col("text"))).filter(F.col(found)["known"]).drop(found)


def is_held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(1)) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents.filter(~is_held_out(5)))
    found = predict_column(spark, F.col("text"), model).alias("found")
    return documents.select("doc_id", is_held_out(5).alias("held_out"), found).select("doc_id", "held_out", "found.*")
