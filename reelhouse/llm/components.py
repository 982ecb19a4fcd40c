"""Connected components of a graph given as pairs of linked numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored


def _towards_least(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs joined with `low`, the least of u and all its v."""
    return pairs.join(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node it can reach, for the nodes of `links` (a, b).

    Each pass links every node's larger neighbours, then its smaller ones, to the least node
    around it, until only stars are left. No pass has more rows than the first, and the number of
    passes grows with the logarithm of the longest chain. Nodes linked only to themselves and null
    ends are left out.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.select("u", "v").union(edges.select("v", "u"))
        larger = _towards_least(both).where("v > u") \
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        down = _towards_least(larger)
        edges = stored(down.select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .union(down.select("u", "low")).where("u != v").distinct())
