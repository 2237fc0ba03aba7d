"""Connected components of a table of links, by alternating star contractions.

Each round points neighbours at the smallest node they can see, first the larger ones, then
the smaller ones, until every component is one star around its smallest node. The number of
rounds grows with the logarithm of the components' size, not with their diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelake.sources.workspace import materialize


def _point_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("end")).select("end.*")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("least").alias("a"), F.col("other").alias("b")).distinct())


def _point_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").filter("a != least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach, for every node in the links ``a < b``.

    Each round is written to the shared folder, so that a lost executor repeats one round at most.
    """
    links = links.select("a", "b").filter("a < b").distinct()
    before = None
    while True:
        links = materialize(_point_smaller(_point_larger(links)), "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
