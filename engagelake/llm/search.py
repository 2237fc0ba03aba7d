"""Ranked lexical search by best positions.

Documents are indexed in blocks. For each term, a block lists its documents by falling impact
on the score. A search reads the lists of its terms side by side and scores each document it
meets from all of them by direct access, which marks the document's place in every list. The
best position of a list is the first unmarked place: no document that is still unseen can have
a greater impact there. So the search ends once the impacts at the best positions together
are less than the lowest score that still counts. At an equal sum it goes on, since a
document with that score could come first by its id.

The statistics are those of all documents. A few blocks are searched first: the scores found
there hold for the whole corpus as a floor, below which the other blocks need not look.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.llm.texts import chunks
from engagelake.sources.tables import read_table
from engagelake.sources.workspace import materialize

RESULTS = 50
# Items searched in one pass over the documents.
ITEMS_AT_ONCE = 5_000
BLOCK_POSTINGS = 1_000_000
# One block in so many is searched first.
FIRST_BLOCKS = 16
# ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def index_blocks(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """How often each document holds each term of the vocabulary, in blocks of documents.

    A block has ``ids``, the ``sizes`` of its documents in terms, and for each posting, in order
    of document and term, the ``owner``, ``term`` and ``times``; ``holding`` counts each
    term's documents. Documents without any term are left out.
    """
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = documents.schema["doc_id"].dataType
    width = len(vocabulary)

    def packed(ids: list[pa.Array], sizes: list[int], postings: list[np.ndarray]) -> pa.RecordBatch:
        owner, term, times = np.concatenate(postings, axis=1)
        columns = [np.array(sizes), owner, term, times]
        lists = [pa.ListArray.from_arrays([0, len(sizes)], pa.concat_arrays(ids)),
                 *(pa.array([column.astype("<u4").tobytes()]) for column in columns),
                 pa.array([np.bincount(term, minlength=width)], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*lists, pa.array([len(sizes)]), pa.array([sum(sizes)])],
                                          names=["ids", "sizes", "owner", "term", "times", "holding", "documents", "terms"])

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        ids, sizes, postings, held = [], [], [], 0
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                found = list(map(terms_of, texts))
                lengths = np.array(list(map(len, found)))
                numbers = np.fromiter((term for own in found for term in map(number, own, repeat(-1))), np.int64, lengths.sum())
                owner = np.repeat(np.cumsum(lengths > 0) - 1 + len(sizes), lengths)
                keys, times = np.unique((owner * width + numbers)[numbers >= 0], return_counts=True)
                ids.append(batch.column(0).slice(at, len(texts)).filter(pa.array(lengths > 0)))
                sizes += lengths[lengths > 0].tolist()
                postings.append(np.stack([keys // width, keys % width, times]))
                held += len(keys)
                at += len(texts)
                if held >= BLOCK_POSTINGS:
                    yield packed(ids, sizes, postings)
                    ids, sizes, postings, held = [], [], [], 0
        if sizes:
            yield packed(ids, sizes, postings)

    return documents.select("doc_id", "text").mapInArrow(
        indexed, f"ids array<{id_type.simpleString()}>, sizes binary, owner binary, term binary, times binary, holding array<long>, "
                 "documents long, terms long")


class ImpactLists:
    """The postings of a block by document, for direct access, and by term and falling impact."""

    def __init__(self, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int, width: int):
        self.owner, self.term, self.impact, self.documents, self.width = owner, term, impact, documents, width
        self.starts = np.searchsorted(owner, np.arange(documents + 1))
        self.order = np.lexsort((-impact, term))
        self.place = np.empty_like(self.order)
        self.place[self.order] = np.arange(len(self.order))
        self.lists = np.searchsorted(term[self.order], np.arange(width + 1))

    def postings(self, documents: np.ndarray) -> np.ndarray:
        """All postings of the given documents."""
        starts, lengths = self.starts[documents], self.starts[documents + 1] - self.starts[documents]
        return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)

    def scores(self, terms: np.ndarray, results: int, floor: int) -> np.ndarray:
        """The score of each document; those that are certainly not among the best ``results`` or below the floor may be 0."""
        asked = np.zeros(self.width, dtype=bool)
        asked[terms] = True
        best, ends = self.lists[terms], self.lists[terms + 1]
        starts = best.copy()
        marked = np.zeros(len(self.order), dtype=bool)
        scores, met = np.zeros(self.documents, dtype=np.int64), np.zeros(self.documents, dtype=bool)
        depth, step = 0, results
        while len(terms):
            read = [self.order[start + depth:min(start + depth + step, end)] for start, end in zip(starts, ends)]
            new = np.zeros(self.documents, dtype=bool)
            new[self.owner[np.concatenate(read)]] = True
            postings = self.postings(np.flatnonzero(new & ~met))
            postings = postings[asked[self.term[postings]]]
            met |= new
            marked[self.place[postings]] = True
            scores += np.bincount(self.owner[postings], self.impact[postings], self.documents).astype(np.int64)
            for k, (place, end) in enumerate(zip(best, ends)):
                unmarked = int(marked[place:end].argmin()) if place < end else 0
                best[k] = end if place < end and marked[place + unmarked] else place + unmarked
            unseen = self.impact[self.order[best[best < ends]]].sum()
            lowest = np.partition(scores, -results)[-results] if len(scores) >= results else 0
            if unseen == 0 or unseen < max(lowest, floor):
                break
            depth, step = depth + step, 2 * step
        return scores


def search_blocks(blocks: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, results: int,
                  floors: list[int]) -> DataFrame:
    """Each block's best documents for each item, as far as they reach the item's floor: ``item``, ``doc_id``, ``score``."""
    asked = blocks.sparkSession.sparkContext.broadcast((items, weights, floors))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, floors = asked.value
        for batch in batches:
            for row in range(len(batch)):
                ids = batch.column(0)[row].values
                sizes, owner, term, times = (np.frombuffer(batch.column(k)[row].as_buffer(), "<u4").astype(np.int64) for k in range(1, 5))
                length = 50 + 50 * sizes * documents // terms
                lists = ImpactLists(owner, term, weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[owner])), len(sizes), len(weights))
                by_id = np.empty(len(ids), dtype=np.int64)
                by_id[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
                for item, (own, floor) in enumerate(zip(items, floors)):
                    scores = lists.scores(own, results, floor)
                    found = np.flatnonzero(scores >= max(floor, 1))
                    found = found[np.lexsort((by_id[found], -scores[found]))[:results]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item)), ids.take(pa.array(found)), pa.array(scores[found])],
                                                     names=["item", "doc_id", "score"])

    id_kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.select("ids", "sizes", "owner", "term", "times").mapInArrow(searched, f"item long, doc_id {id_kind}, score long")


def best_of(found: DataFrame, results: int) -> DataFrame:
    """The best results of each item with their rank; each task first drops what can't be among them."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results)


def search(documents: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The documents with the highest scores for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    An item's score for a document sums over the item's distinct terms the term's weight, which
    falls with the number of documents that hold it, times a share that grows with the term's
    occurrences and falls with the document's length. Equal scores come in order of ``doc_id``,
    a missing one last; documents without any of the terms are no results. Repeated items with
    equal text count once, repeated documents each; other columns are ignored.
    """
    rows = materialize(items.select("item_id", "text").distinct().withColumn("item_row", F.monotonically_increasing_id()), "items")
    passes = -(-rows.count() // ITEMS_AT_ONCE)
    found = [_search_once(documents, rows.filter(F.pmod(F.xxhash64("item_row"), F.lit(passes)) == k), results) for k in range(passes)]
    id_kind, item_kind = (table.schema[name].dataType.simpleString() for table, name in ((documents, "doc_id"), (items, "item_id")))
    none = documents.sparkSession.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {id_kind}, score long")
    return reduce(DataFrame.unionByName, found) if found else none


def _search_once(documents: DataFrame, items: DataFrame, results: int) -> DataFrame:
    spark = documents.sparkSession
    asked = items.collect()
    vocabulary: dict[bytes, int] = {}
    terms = [np.array(sorted({vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(row["text"])}), dtype=np.int64) for row in asked]
    blocks = materialize(index_blocks(documents, vocabulary or {b"": 0}), "search-index")
    whole = blocks.agg(F.sum("documents"), F.sum("terms")).first()
    n, length = whole[0] or 0, whole[1] or 1
    holding = np.zeros(max(len(vocabulary), 1))
    for row in blocks.select(F.posexplode("holding")).groupBy("pos").agg(F.sum("col").alias("documents")).collect():
        holding[row["pos"]] = row["documents"]
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * holding + 1))).astype(np.int64)
    numbered = [(number, row["item_id"]) for number, row in enumerate(asked)]
    first = blocks.filter(F.pmod(F.xxhash64("owner"), F.lit(FIRST_BLOCKS)) == 0)
    floors = [0] * len(asked)
    for row in best_of(search_blocks(first, terms, weights, n, length, results, floors), results).filter(F.col("rank") == results).collect():
        floors[row["item"]] = row["score"]
    best = best_of(search_blocks(blocks, terms, weights, n, length, results, floors), results)
    names = spark.createDataFrame(numbered, f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
