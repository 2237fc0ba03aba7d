"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue up in shuffled order, again and again if the source may
repeat. A document's virtual finish time is the number of words its source has sent by then,
divided by the source's target. Sorted by that time, sources advance in step, each in
proportion to its target, and at time 1 all targets and with them the total budget are
reached. A document that is being sent at that moment is cut.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.llm.texts import text_udf, unused_name
from engagelake.sources.tables import read_table
from engagelake.sources.workspace import materialize

# Words of the mix for each word of the documents, and how often a document is sent at most.
SHARE = 1.5
MOST_TIMES = 2
REPEATING_WEIGHTS = (3, 1, 2)


def count_words(texts: list[str | None]) -> Iterable[tuple]:
    """Words of each text; only ASCII white space separates them."""
    return [(len((text or "").encode().split()),) for text in texts]


def running_totals(table: DataFrame, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """The table with, for each new column in ``sums``, the sum of another one over all rows before.

    Rows are dealt to tasks by ranges of ``order``, which should tell all rows apart, and only
    one total a range goes to every task. No task holds more than its range.
    """
    placed = materialize(table.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    totals = placed.groupBy("range").agg(*(F.sum(column).alias(name) for name, column in sums.items()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("range", *(F.sum(name).over(earlier).alias(f"{name}_range") for name in sums))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(F.broadcast(before), "range").select(
        *table.columns, *((F.coalesce(F.sum(column).over(within), F.lit(0)) + F.coalesce(f"{name}_range", F.lit(0))).alias(name)
                          for name, column in sums.items()))


def source_targets(sources: DataFrame, share: float = SHARE, most_times: int = MOST_TIMES) -> DataFrame:
    """``sources`` with ``target``: its words in a mix of ``share`` words for each word there is.

    ``sources`` holds ``source``, ``source_size`` and a positive ``weight``. Targets are in
    proportion to the weights, but stop at ``most_times`` the source's size; what is over goes
    to the other sources, again by weight.
    """
    limited = sources.withColumn("limit", most_times * F.col("source_size").cast("double"))
    limited = limited.withColumn("level", F.col("limit") / F.col("weight"))
    # Filled like vessels that are as wide as their weight: the lowest ones are full first.
    levels = materialize(running_totals(limited, [F.col("level").asc(), F.col("source").asc_nulls_last()],
                                        {"full": "limit", "narrower": "weight"}), "levels")
    whole = levels.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight"), F.count("*").alias("n")).first()
    budget = share * (whole["size"] or 0)
    needed = F.col("full") + (F.lit(whole["weight"]) - F.col("narrower")) * F.col("level")
    full = levels.filter(needed <= budget).agg(F.sum("limit").alias("limit"), F.sum("weight").alias("weight"), F.count("*").alias("n")).first()
    if full["n"] == whole["n"]:
        return levels.withColumn("target", F.col("limit")).select(*sources.columns, "target")
    level = (budget - (full["limit"] or 0)) / (whole["weight"] - (full["weight"] or 0))
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).select(*sources.columns, "target")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = REPEATING_WEIGHTS) -> DataFrame:
    """Sources in order of name, a missing one last, with the given weights in turn."""
    numbered = running_totals(sources.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], {"number": "one"})
    turn = F.pmod(F.col("number"), F.lit(len(weights))).cast("int")
    return numbered.select(*sources.columns, F.array(*map(F.lit, weights))[turn].cast("double").alias("weight"))


def source_sizes(documents: DataFrame) -> DataFrame:
    """Words of each source."""
    return documents.groupBy("source").agg(F.sum("size").alias("source_size"))


def fair_queue(documents: DataFrame, targets: DataFrame, most_times: int = MOST_TIMES) -> DataFrame:
    """Each sending of each document in the order of the mix.

    ``documents`` holds ``row`` (unique), ``source``, ``size`` and ``shuffled``, a random but
    fixed number; those of sources without a target stay out. The result has ``row``, ``time`` (0 for the first sending), ``finish`` (the
    virtual finish time), ``position`` (words of the mix before it) and ``taken`` words.
    """
    in_order = [F.col("source").asc_nulls_last(), F.col("shuffled").asc(), F.col("row").asc()]
    starts = running_totals(targets, in_order[:1], {"source_start": "source_size"}).withColumnRenamed("source", "of")
    queued = running_totals(documents.join(starts, F.col("source").eqNullSafe(F.col("of"))), in_order, {"before": "size"})
    sent = F.col("before") - F.col("source_start") + F.col("time") * F.col("source_size")
    left = F.round("target").cast("long") - F.col("sent")
    sendings = (queued.withColumn("time", F.explode(F.sequence(F.lit(0), F.lit(most_times - 1)))).withColumn("sent", sent)
                .withColumn("taken", F.least("size", left)).filter("taken > 0")
                .withColumn("finish", (F.col("sent") + F.col("taken")) / F.col("target"))
                .select("row", "time", "finish", "taken"))
    budget = targets.agg(F.round(F.sum("target")).cast("long")).first()[0] or 0
    mixed = running_totals(sendings, [F.col(name).asc() for name in ("finish", "row", "time")], {"position": "taken"})
    return (mixed.withColumn("taken", F.least("taken", F.lit(budget) - F.col("position"))).filter("taken > 0")
            .select("row", "time", "finish", "position", "taken"))


def measured_documents(documents: DataFrame, row: Column) -> DataFrame:
    """Id, source, size and a fixed random number of each row, with the given key."""
    words = text_udf({"n": "long"}, lambda: count_words)
    return materialize(documents.select(row.alias("row"), "doc_id", "source", words("text")["n"].alias("size"),
                                        F.xxhash64("doc_id", "text").alias("shuffled")), "measured")


def first_words(texts: list[tuple[str, int]]) -> Iterable[str]:
    """Each text up to the end of its n-th word."""
    for text, n in texts:
        rest = text.encode().split(None, n)
        yield text if len(rest) <= n else text.encode()[:-len(rest[n])].decode().rstrip(" \t\n\v\f\r")


def mixed_documents(documents: DataFrame, weights: DataFrame | None = None, share: float = SHARE,
                    most_times: int = MOST_TIMES) -> DataFrame:
    """The mix itself: documents with all their columns, sorted by virtual finish time.

    ``weights`` holds ``source`` and a positive ``weight``; sources without one stay out, and
    without the table the weights repeat by name. A document that the end of the mix cuts
    keeps its first words. New columns are ``mix_position`` and ``mix_words``, lengthened if
    the documents have such columns.
    """
    key, position, taken = (unused_name(documents, name) for name in ("mix_row", "mix_position", "mix_words"))
    rows = materialize(documents.withColumn(key, F.monotonically_increasing_id()), "mix-input")
    sized = measured_documents(rows, F.col(key))
    sources = source_sizes(sized)
    if weights:
        weighted = sources.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    else:
        weighted = repeating_weights(sources)
    queue = fair_queue(sized, materialize(source_targets(weighted, share, most_times), "targets"), most_times)
    queue = queue.select(F.col("row").alias(key), F.col("position").alias(position), F.col("taken").alias(taken))

    @F.pandas_udf("string")
    def cut(text, n):
        return type(text)(list(first_words(list(zip(text, n)))))

    return (rows.join(queue, key).withColumn("text", cut("text", taken)).repartitionByRange(position).sortWithinPartitions(position).drop(key))


def document_shares(documents: DataFrame, share: float = SHARE, most_times: int = MOST_TIMES) -> DataFrame:
    """How many words of each document a mix with repeating weights takes.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken``,
    repeats counted. A missing text has no words, and a missing source is a source of its own.
    Repeated rows count each; other columns are ignored.
    """
    sized = measured_documents(documents, F.monotonically_increasing_id())
    targets = materialize(source_targets(repeating_weights(source_sizes(sized)), share, most_times), "targets")
    taken = fair_queue(sized, targets, most_times).groupBy("row").agg(F.sum("taken").alias("taken"))
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    return (sized.join(of, F.col("source").eqNullSafe(F.col("of"))).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return document_shares(read_table(spark, data_dir, "documents"))
