"""Groups of keys that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """`node` and `root`, the least key of its group, for every key in the columns `a` and `b`.

    Every key points to a root, at first itself. In each pass, both ends of a link offer each other the
    root they point to; a key takes the least root offered to it or to keys that point to it, and then
    the root of that root. So paths halve, and the passes grow with the logarithm of the longest chain.
    Keys may be of any type with an order. Null keys and repeated links change nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one_way = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    edges = one_way.union(one_way.select("v", "u")).distinct().checkpoint()
    roots = edges.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct().checkpoint()
    while True:
        own, other = roots.toDF("u", "u_root"), roots.toDF("v", "v_root")
        offers = edges.join(own, "u").join(other, "v").where("v_root < u_root").select("u", "u_root", "v_root")
        taken = (offers.select(F.explode(F.array("u", "u_root")).alias("node"), F.col("v_root").alias("root"))
                 .union(roots).groupBy("node").agg(F.min("root").alias("root")))
        next_roots = taken.join(taken.toDF("root", "farther"), "root").select("node", F.col("farther").alias("root")) \
            .checkpoint()
        changed = next_roots.join(roots.toDF("node", "before"), "node").where("root != before")
        if changed.isEmpty():
            return next_roots
        roots = next_roots
