"""Log-probabilities of whole texts under a log-bilinear language model.

The model predicts each token from the two before it. The score of token w after a and b is
``far[a] . out[w] + near[b] . out[w] + bias[w]``. A word has its own ``out`` vector if it
occurs at least a ``VECTOR_SHARE``-th of the square root of all tokens, so the number of
vectors grows with the corpus, but slower. All other words fall into classes by their last
two bytes and take their class's probability times their own share of the class. As context,
the most frequent words are told apart and the others are known by their ending.

Training is noise-contrastive, in rounds that share out the texts: every task goes once over
its texts of the round, telling the true next token from tokens drawn by frequency. Each
round starts from the average of the last one's parameters, where a task counts for a word
by how often it met it.
For scoring, matrix products over all outputs give the exact normaliser of every pair of
contexts once.

Word counts cover all training texts. Words that make up at least a 2^-20 share of all
tokens, a million at most, are sent to the tasks; the counts of rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm.language_id import is_held_out
from engagelake.llm.texts import chunks, lower_ascii
from engagelake.sources.tables import read_table
from engagelake.sources.workspace import materialize

VECTOR_SHARE = 20
FAR_WORDS = 192
NEAR_WORDS = 4032
ENDINGS = 64
FAR, NEAR = FAR_WORDS + ENDINGS, NEAR_WORDS + ENDINGS
DIMENSIONS = 16
NOISE = 64
BATCH = 512
FIRST_SQUARES = 100
BLOCK = 4096
SLICE = 1 << 16
RATE = 0.1
ROUNDS = 3
SMOOTHING = 0.1
SHARED_WORDS = 1 << 20
COUNTED_TOKENS = 4_000_000
END = np.int64(0)


def token_keys(text: str | None) -> np.ndarray:
    """A key for each word of the lower-cased text, then the end token's.

    A key has 58 hash bits of the word and 6 bits that depend on its last two bytes only.
    """
    words = lower_ascii(text).split()
    whole = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype=np.int64)
    letters = np.frombuffer(b" " + b" ".join([*words, b""]), dtype=np.uint8)
    stops = np.flatnonzero(letters == 0x20)[1:][:len(words)]
    ending = letters[stops - 1] * np.int64(31) + letters[stops - 2] * np.int64(7)
    return np.append(whole & ~np.int64(ENDINGS - 1) | ending & (ENDINGS - 1), END)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``key`` and ``n``, the number of times that each token occurs in the ``text`` column."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sums() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], names=["key", "n"])

        for part in (part for batch in batches for part in chunks(batch.column(0))):
            held += map(token_keys, part)
            size += sum(map(len, held[-len(part):]))
            if size >= COUNTED_TOKENS:
                yield sums()
                held, size = [], 0
        if held:
            yield sums()

    return texts.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Token statistics: totals, the words with vectors, and the share, weight and context class of each output."""

    tokens: int
    distinct: int
    words: np.ndarray
    share: np.ndarray
    ending_weight: np.ndarray
    far: np.ndarray
    near: np.ndarray

    def outputs(self, keys: np.ndarray) -> np.ndarray:
        """The output of each token: its place among the words with vectors or, after those, that of its ending."""
        endings = len(self.words) + (keys & (ENDINGS - 1))
        if not len(self.words):
            return endings
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at, endings)


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and outputs from the token counts; the rows that reach the driver grow with the root of the tokens."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    has_vector = F.col("n") >= max(2.0, totals["tokens"] ** 0.5 / VECTOR_SHARE)
    words = counts.filter(has_vector).toPandas().sort_values("key")
    keys, n_words = words["key"].to_numpy(np.int64), words["n"].to_numpy(np.float64)
    endings = (counts.filter(~has_vector).groupBy(F.col("key").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending"))
               .agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas())
    n, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    n[endings["ending"]], distinct[endings["ending"]] = endings["n"], endings["distinct"]
    weight = n + SMOOTHING * (distinct + 1)
    mass = np.concatenate([n_words, weight])
    rank = np.empty(len(keys), dtype=np.int64)
    rank[np.lexsort((keys, -n_words))] = np.arange(len(keys))

    def context(told_apart: int) -> np.ndarray:
        by_ending = told_apart + np.concatenate([keys & (ENDINGS - 1), np.arange(ENDINGS)])
        return np.where(np.append(rank, np.full(ENDINGS, told_apart)) < told_apart, np.append(rank, by_ending[-ENDINGS:]), by_ending)

    return Vocabulary(totals["tokens"], totals["distinct"], keys, mass / mass.sum(), weight, context(FAR_WORDS), context(NEAR_WORDS))


class BilinearModel:
    """All parameters as one table: a row per far context, near context and output, whose last column is the bias.

    At first no context matters and each output has its share as probability.
    """

    def __init__(self, share: np.ndarray, rows: np.ndarray | None = None):
        self.log_share = np.log(np.maximum(share, 1e-12)).astype(np.float32)
        if rows is None:
            rows = np.zeros((FAR + NEAR + len(share), DIMENSIONS + 1), dtype=np.float32)
            rows[FAR + NEAR:, :-1] = np.random.default_rng(1).normal(0, 0.3, (len(share), DIMENSIONS))
            rows[FAR + NEAR:, -1] = self.log_share
        self.rows = rows
        self.squares = np.full(len(rows), FIRST_SQUARES, dtype=np.float32)
        self.met = np.zeros(len(rows), dtype=np.int64)
        self.random = np.random.default_rng(2)
        self.up_to = np.cumsum(share) / np.sum(share)

    def context(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The sum of both contexts' vectors, with a one for the bias."""
        vectors = self.rows[far] + self.rows[FAR + near]
        vectors[:, -1] = 1
        return vectors

    def train(self, far: np.ndarray, near: np.ndarray, true: np.ndarray) -> None:
        """One step on a batch of outputs, each with its contexts, against shared noise outputs."""
        noise = np.minimum(np.searchsorted(self.up_to, self.random.random(NOISE)), len(self.up_to) - 1)
        context = self.context(far, near)
        of_true, of_noise = self.rows[FAR + NEAR + true], self.rows[FAR + NEAR + noise]
        expected = np.float32(np.log(NOISE)) + self.log_share
        miss_true = 0.5 - 0.5 * np.tanh((np.einsum("ij,ij->i", context, of_true) - expected[true]) / 2)
        miss_noise = -0.5 - 0.5 * np.tanh((context @ of_noise.T - expected[noise]) / 2)
        to_context = miss_true[:, None] * of_true + miss_noise @ of_noise
        to_context[:, -1] = 0
        self._step(far, to_context)
        self._step(FAR + near, to_context)
        self._step(FAR + NEAR + np.append(true, noise), np.concatenate([miss_true[:, None] * context, miss_noise.T @ context]))

    def _step(self, places: np.ndarray, gradients: np.ndarray) -> None:
        """Move each row along the sum of its gradients, by less the more it has moved already."""
        order = np.argsort(places)
        ordered = places[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        rows = ordered[starts]
        sums = np.add.reduceat(gradients[order], starts)
        self.squares[rows] += np.einsum("ij,ij->i", sums, sums) / DIMENSIONS
        self.rows[rows] += RATE * sums / np.sqrt(self.squares[rows])[:, None]
        self.met[rows] += np.diff(starts, append=len(places))

    def normalisers(self) -> np.ndarray:
        """The log of the sum over all outputs for each pair of a far and a near context."""
        far, near = self.rows[:FAR].copy(), self.rows[FAR:FAR + NEAR].copy()
        far[:, -1], near[:, -1] = 0, 1
        blocks = [self.rows[at:at + BLOCK].T for at in range(FAR + NEAR, len(self.rows), BLOCK)]
        top_far, top_near = (np.max([(side @ block).max(axis=1) for block in blocks], axis=0)[:, None] for side in (far, near))
        total = sum(np.exp(far @ block - top_far) @ np.exp(near @ block - top_near).T for block in blocks)
        return np.log(total + np.float32(1e-30)) + top_far + top_near.T

    def log_scores(self, far: np.ndarray, near: np.ndarray, true: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """The natural log of each output's probability after its contexts."""
        parts = [slice(at, at + SLICE) for at in range(0, len(true), SLICE)]
        return np.concatenate([
            np.einsum("ij,ij->i", self.context(far[part], near[part]), self.rows[FAR + NEAR + true[part]])
            - normalisers[far[part], near[part]] for part in parts])


def contexts(words: Vocabulary, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The far and near context and the output of each token; before a text stand two end tokens."""
    joined = words.outputs(np.concatenate([part for keys in texts for part in ([END, END], keys)]))
    begins = np.cumsum([0] + [len(keys) + 2 for keys in texts[:-1]])
    inside = np.ones(len(joined), dtype=bool)
    inside[begins], inside[begins + 1] = False, False
    places = np.flatnonzero(inside)
    return words.far[joined[places - 2]], words.near[joined[places - 1]], joined[places]


def train(texts: DataFrame, vocabulary: Vocabulary) -> BilinearModel:
    """Fit the model on every text once, in rounds that each start from the average of the last."""
    context = texts.sparkSession.sparkContext
    words_sent = context.broadcast(vocabulary)
    values = [f"v{k}" for k in range(DIMENSIONS + 1)]
    model = BilinearModel(vocabulary.share)

    for turn in range(ROUNDS):
        rows_sent = context.broadcast(model.rows)

        def fitted(batches: Iterable[pa.RecordBatch], rows_sent=rows_sent) -> Iterator[pa.RecordBatch]:
            words = words_sent.value
            own = BilinearModel(words.share, rows_sent.value.copy())
            order = np.random.default_rng(3)
            for part in (part for batch in batches for part in chunks(batch.column(0))):
                far, near, true = contexts(words, [token_keys(text) for text in part])
                mixed = order.permutation(len(true))
                for at in range(0, len(true), BATCH):
                    rows = mixed[at:at + BATCH]
                    own.train(far[rows], near[rows], true[rows])
            met = np.flatnonzero(own.met)
            weighted = own.rows[met] * own.met[met, None].astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(met), pa.array(own.met[met]), *map(pa.array, weighted.T.copy())], names=["place", "met", *values])

        schema = ", ".join(["place long", "met long", *(f"{name} double" for name in values)])
        turns = F.monotonically_increasing_id() % ROUNDS
        averaged = (texts.filter(turns == turn).select("text").mapInArrow(fitted, schema).groupBy("place")
                    .agg(*((F.sum(name) / F.sum("met")).cast("float").alias(name) for name in values)).toPandas())
        model.rows[averaged["place"]] = averaged[values].to_numpy(np.float32)
        rows_sent.unpersist()
    return model


def score_texts(documents: DataFrame, learned_from: DataFrame) -> DataFrame:
    """Score every row of ``documents`` with a model of the texts in ``learned_from``.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the learned
    texts hold), ``train_tokens``, ``base_score`` and ``score``: log10 probabilities of the text
    by token frequency alone and by the model. A missing text is empty and has the end only.
    Repeated rows stay; other columns are ignored. With nothing to learn from, all tokens are
    unknown and all endings equally likely.
    """
    spark = documents.sparkSession
    counts = materialize(count_tokens(learned_from), "token-counts")
    words = learn_vocabulary(counts)
    least = min(max(1, -(-words.tokens // SHARED_WORDS)), max(2.0, words.tokens ** 0.5 / VECTOR_SHARE))
    common = counts.filter(F.col("n") >= least).toPandas().sort_values("key")
    model = train(learned_from, words)
    shared = spark.sparkContext.broadcast((
        words, common["key"].to_numpy(np.int64), np.log10(common["n"].to_numpy() + SMOOTHING), model.rows, model.normalisers()))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, common, log_counts, rows, normalisers = shared.value
        model = BilinearModel(words.share, rows)
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                keys = [token_keys(text) for text in texts]
                lengths = np.array([len(part) for part in keys])
                starts = np.cumsum(lengths) - lengths
                joined = np.concatenate(keys)
                far, near, true = contexts(words, keys)
                by_ending = true >= len(words.words)
                own_class = np.where(by_ending, true - len(words.words), 0)
                by_model = (model.log_scores(far, near, true, normalisers) / np.log(10)
                            - np.where(by_ending, np.log10(words.ending_weight)[own_class], 0))
                place = np.minimum(np.searchsorted(common, joined), max(len(common) - 1, 0))
                found = common[place] == joined if len(common) else np.zeros(len(joined), dtype=bool)
                log_count = np.where(found, log_counts[place], 0) if len(common) else np.zeros(len(joined))
                rare = pd.Series(np.split(joined[~found], np.cumsum(np.add.reduceat(~found, starts, dtype=np.int64))[:-1]))
                sums = [np.add.reduceat(values, starts) for values in (
                    found.astype(np.int64), log_count, by_model + np.where(by_ending, log_count, 0))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(lengths), *map(pa.array, sums),
                     pa.array(rare, pa.list_(pa.int64()))],
                    names=["doc_id", "n_tokens", "n_common", "common_counts", "model", "rare"])
                at += len(texts)

    rows = materialize(documents.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_common long, common_counts double, model double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (rows.select("row", F.explode("rare").alias("key")).join(counts, "key", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("rare_counts")))
    log_total = float(np.log10(words.tokens + SMOOTHING * (words.distinct + 1)))
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("common_counts") + rare_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("model") + rare_counts).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them."""
    documents = read_table(spark, data_dir, "documents")
    return score_texts(documents, documents.filter(~is_held_out(10))).withColumn("held_out", is_held_out(10))
