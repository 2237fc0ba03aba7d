"""Near-duplicate groups by a forest of sorted signatures.

A document's set holds its distinct runs of five words. MinHash gives each set some twenty
signatures of several values; each signature is the path of the document in one tree. Sorting a
tree by path puts documents with long common prefixes side by side. Documents that share the
first few values lie in one region; how many values and trees that takes follows from the
likeness to find. Each looks there at its nearest neighbours, which in a
crowded region are those with longer common prefixes, and 128-bit sketches of the sets pick
the most similar. Such candidates are confirmed on their full sets, and links are followed to
connected groups. In a region with more documents than candidates, a second search then
compares those outside the region's largest group with all documents of other groups there,
so that the first search's bounds lose no link between groups.

Documents with equal sets are one class from the start, so that copies, however many, are
neither compared nor expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm.components import connected_components
from engagelake.llm.texts import chunks, lower_ascii, struct_array, unused_name, window_hashes, word_hashes
from engagelake.sources.tables import read_table
from engagelake.sources.workspace import materialize

SHINGLE = 5
LEAST_PERCENT = 85
# Values of a signature after those of its region.
PATH_DEPTH = 4
MOST_REGION_DEPTH = 8
# Chances that two sets just alike enough share no region, and that their sketches differ in more places than allowed.
NO_COMMON_REGION = 4e-7
UNLIKE_SKETCHES = 2.7e-5
# Neighbours looked at in each tree, and how many of them, those with the most similar sketches, become candidates.
WINDOW = 96
PARTNERS = 4
# Sketches hold four bits of each of 128 values.
SKETCH_BITS = 4
SKETCH_VALUES = 128
# Members in each of the parts in which the second search takes a region, so that a crowded one is shared among tasks.
PART_MEMBERS = 1024
SET_BLOCK = 4096
# Bits of a set's parity, 64 to a long.
PARITY_BITS = 2048
# Shingles that a task keeps while it confirms pairs, eight bytes each.
HELD_SHINGLES = 2_000_000
BROADCAST_ROWS = 1_000_000
FEATURES = ["n_shingles", "set_key", "regions", "paths", "sketch", "parity"]


def most_differing(share: float) -> int:
    """How many of a sketch's values differ at most, bar a small chance, if each does with probability ``share``."""
    chances = [math.comb(SKETCH_VALUES, k) * share ** k * (1 - share) ** (SKETCH_VALUES - k) for k in range(SKETCH_VALUES + 1)]
    return next(k for k in range(SKETCH_VALUES + 1) if sum(chances[k + 1:]) <= UNLIKE_SKETCHES)


class Search:
    """Sizes of the forest and limits on the sketches with which sets sharing ``least_percent`` of their union are found.

    A region is as deep as such sets still share it in half of the trees. For 85% that makes
    20 trees with regions of four values, for 80% 21 trees with regions of three.
    """

    def __init__(self, least_percent: int):
        likeness = least_percent / 100
        self.region_depth = max(depth for depth in range(1, MOST_REGION_DEPTH + 1) if depth == 1 or likeness ** depth >= 0.5)
        together = min(likeness ** self.region_depth, 1 - 1e-9)
        self.trees = math.ceil(math.log(NO_COMMON_REGION) / math.log1p(-together))
        self.depth = self.region_depth + PATH_DEPTH
        # Unequal values still agree in half of their first bits, and in one of sixteen cases in all four.
        self.most_differing = most_differing((1 - likeness) / 2)
        self.most_differing_values = most_differing((1 - likeness) * (1 - 0.5 ** SKETCH_BITS))
        # One odd factor per hash function; the shingles are hashes already.
        functions = max(self.trees * self.depth, SKETCH_VALUES)
        self.factors = np.random.default_rng(11).integers(1, 1 << 63, functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; fewer words are one run, none give an empty set."""
    return np.unique(window_hashes(word_hashes(lower_ascii(text)), SHINGLE))


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each of the signatures' hash functions, its least value over the set."""
    least = [np.multiply.outer(shingles[at:at + SET_BLOCK], factors).min(axis=0) for at in range(0, len(shingles), SET_BLOCK)]
    return np.min(least, axis=0)


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of some thousand places, whether an odd number of the set's elements falls there.

    An element that only one of two sets has changes one place, so the sets differ in at least
    as many elements as their parities in places.
    """
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _features(texts: list[str | None], search: Search) -> Iterator[tuple]:
    trees = np.arange(search.trees, dtype=np.uint64)
    for text in texts:
        shingles = shingle_set(text)
        if not len(shingles):
            yield 0, None, None, None, None, None
            continue
        values = signature(shingles, search.factors)
        bits = values[:SKETCH_VALUES] >> np.arange(20, 20 + SKETCH_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
        sketch = np.packbits(bits.astype(bool)).view(np.int64)
        values = values[:search.trees * search.depth].reshape(search.trees, search.depth)
        region = trees.copy()
        for value in values[:, :search.region_depth].T:
            region = (region ^ value) * np.uint64(0x9E3779B97F4A7C15)
            region ^= region >> np.uint64(29)
        path = np.zeros(search.trees, dtype=np.uint64)
        for value in values[:, search.region_depth:].T:
            path = path << np.uint64(16) | (value & np.uint64(0xFFFF))
        key = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64)], dtype=np.uint64)
        yield len(shingles), key.tobytes(), region.view(np.int64), path.view(np.int64), sketch, parity(shingles)


def set_features(documents: DataFrame, search: Search) -> DataFrame:
    """``doc_id``, the size and a 128-bit key of each row's set, and its region and path in each tree."""
    kinds = [pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 4]
    id_kind = documents.schema["doc_id"].dataType.simpleString()

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                columns = zip(*_features(texts, search), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)),
                     *(pa.array(values, type=kind) for values, kind in zip(columns, kinds, strict=True))],
                    names=["doc_id", *FEATURES])
                at += len(texts)

    return documents.select("doc_id", "text").mapInArrow(
        found, f"doc_id {id_kind}, n_shingles long, set_key binary, regions array<long>, paths array<long>, "
               "sketch array<long>, parity array<long>")


def neighbour_pairs(classes: DataFrame, search: Search) -> DataFrame:
    """Distinct pairs ``a < b`` of class members that are near each other in some tree and have similar sketches."""
    ordered = (classes.select("member", "sketch", F.explode(F.arrays_zip("regions", "paths")).alias("tree"))
               .select(F.col("tree.regions").alias("region"), F.col("tree.paths").alias("path"), "member",
                       F.col("sketch")[0].alias("left"), F.col("sketch")[1].alias("right"))
               .repartitionByRange("region", "path", "member").sortWithinPartitions("region", "path", "member"))

    most = search.most_differing

    def paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), dtype=np.int64)
        for batch in batches:
            carried = held.shape[1]
            held = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            region, member, left, right = held
            here = np.arange(max(carried, 1), len(region))
            here = here[region[here] == region[here - 1]]
            before = here[:, None] - np.arange(1, WINDOW + 1)
            outside = before < 0
            before = np.maximum(before, 0)
            differing = sum(np.bitwise_count((half[here, None] ^ half[before]).view(np.uint64)).astype(np.int64)
                            for half in (left, right))
            differing[outside | (region[before] != region[here, None])] = 128
            best = np.argpartition(differing, PARTNERS, axis=1)[:, :PARTNERS]
            row, column = np.nonzero(np.take_along_axis(differing, best, axis=1) <= most)
            pair = np.sort(np.stack([member[here[row]], member[before[row, best[row, column]]]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], names=["a", "b"])
            held = held[:, -WINDOW:]

    return ordered.select("region", "member", "left", "right").mapInArrow(paired, "a long, b long").distinct()


def remaining_pairs(classes: DataFrame, roots: DataFrame, least_percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` from different groups that share a crowded region and may be alike by sketch, size and parity.

    ``roots`` holds the groups found so far. Members of one group need no further links, so
    only those outside a region's largest group search it.
    """
    members = (classes.join(roots, F.col("member") == F.col("node"), "left")
               .select("member", F.coalesce("root", "member").alias("group"), "n_shingles", "sketch", F.explode("regions").alias("region")))
    crowded = (members.groupBy("region", "group").agg(F.count("*").alias("n"))
               .groupBy("region").agg(F.sum("n").alias("n"), F.count("*").alias("groups"), F.max_by("group", F.struct("n", "group")).alias("largest"))
               .filter((F.col("n") > PARTNERS + 1) & (F.col("groups") > 1))
               .select("region", "largest", F.ceil(F.col("n") / PART_MEMBERS).cast("int").alias("parts")))
    inside = materialize(members.join(crowded, "region").join(classes.select("member", "parity"), "member"), "crowded-regions")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    one = inside.filter(F.col("group") != F.col("largest")).withColumn("part", every).alias("one")
    other = inside.withColumn("part", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int")).alias("other")
    unequal = [F.col("one.sketch")[k].bitwiseXOR(F.col("other.sketch")[k]) for k in range(2 * SKETCH_BITS)]
    most = Search(least_percent).most_differing_values
    differing = sum(F.bit_count(reduce(Column.bitwiseOR, unequal[half::2])) for half in (0, 1))
    sizes = F.col("one.n_shingles"), F.col("other.n_shingles")
    # Sets of sizes m and n that differ in d elements share (m + n - d) / (m + n + d) of their union.
    different = sum(F.bit_count(F.col("one.parity")[k].bitwiseXOR(F.col("other.parity")[k])) for k in range(PARITY_BITS // 64))
    near = ((F.col("one.region") == F.col("other.region")) & (F.col("one.part") == F.col("other.part"))
            & (F.col("one.group") != F.col("other.group"))
            & (100 * F.least(*sizes) >= least_percent * F.greatest(*sizes)) & (differing <= most)
            & ((100 + least_percent) * different <= (100 - least_percent) * sum(sizes)))
    ends = F.col("one.member"), F.col("other.member")
    return one.join(other, near).select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()


def common_size(own: np.ndarray, other: np.ndarray) -> int:
    """How many elements two sorted sets share, neither of them empty."""
    few, many = sorted((own, other), key=len)
    return int(np.count_nonzero(many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few))


class RecentSets(dict):
    """The sets of the texts asked for last, up to HELD_SHINGLES elements in all."""

    def __init__(self):
        super().__init__()
        self.held = 0

    def __missing__(self, text: str) -> np.ndarray:
        found = shingle_set(text)
        if self.held + len(found) > HELD_SHINGLES:
            self.clear()
            self.held = 0
        self.held += len(found)
        self[text] = found
        return found


def common_shingles(first: Column, second: Column) -> Column:
    """Sizes of the intersection and the union of two texts' sets, for texts with words."""
    def column(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sets = RecentSets()
        for batch in batches:
            rows = []
            for texts in zip(*batch):
                own, other = (sets[text.as_py()] for text in texts)
                common = common_size(own, other)
                rows.append((common, len(own) + len(other) - common))
            yield struct_array({"common": "long", "joint": "long"}, rows)

    return F.arrow_udf(column, "struct<common:long,joint:long>").asNondeterministic()(first, second)


def confirmed_links(pairs: DataFrame, documents: DataFrame, least_percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``least_percent`` of their union."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = materialize(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "candidate-texts")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    compared = pairs.join(first, "a").join(second, "b").select(
        "a", "b", common_shingles(F.col("text_a"), F.col("text_b")).alias("size"))
    return compared.filter(100 * F.col("size.common") >= least_percent * F.col("size.joint")).select("a", "b")


def duplicate_groups(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Rows are linked if their sets share at least ``least_percent`` of their union;
    ``component_id`` is the smallest id that links reach. A row without words is linked with
    nothing. Rows that repeat an id are in one group if their texts are. Other columns are ignored.
    """
    search = Search(least_percent)
    features = materialize(set_features(documents, search), "set-features")
    classes = materialize(
        features.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").cast("long").alias("member"), F.count("*").alias("n"), F.first("n_shingles").alias("n_shingles"),
             F.first("regions").alias("regions"), F.first("paths").alias("paths"), F.first("sketch").alias("sketch"), F.first("parity").alias("parity")), "set-classes")
    pairs = materialize(neighbour_pairs(classes, search), "neighbours")
    links = materialize(confirmed_links(pairs, documents, least_percent), "links")
    roots = connected_components(links)
    missed = materialize(remaining_pairs(classes, roots, least_percent).join(pairs, ["a", "b"], "left_anti"), "remaining")
    more = materialize(confirmed_links(missed, documents, least_percent), "more-links")
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).unionByName(more))
    grouped = (classes.select("set_key", "member", "n").join(roots, F.col("member") == F.col("node"), "left")
               .filter("n > 1 or root is not null")
               .select("set_key", F.coalesce("root", "member").alias("component")))
    return (features.select("doc_id", "n_shingles", "set_key")
            .join(materialize(grouped, "set-groups"), "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest id, rows without an id coming last.

    Rows are grouped by a stored key of their own, since ids can be missing or repeat, with
    equal texts or different ones.
    """
    row = unused_name(documents, "row")
    rows = materialize(documents.withColumn(row, F.monotonically_increasing_id()), "keyed-rows")
    groups = duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), least_percent)
    members = materialize(groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = members.groupBy("component_id").agg(first.alias(row)).select(row)
    dropped = materialize(members.select(row).join(kept, row, "left_anti"), "dropped")
    return rows.join(dropped, row, "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    groups = duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("component_id") == F.col("doc_id"))
