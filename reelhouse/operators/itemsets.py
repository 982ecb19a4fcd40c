"""Frequent item sets and association rules over baskets of items."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir


def frequent_sets(baskets: DataFrame, items: str, min_support: float) -> DataFrame:
    """`items`, a sorted array, and `n`, the baskets that hold all of it, for every set of items that at
    least the share `min_support` of all baskets holds.

    Equal baskets are merged before anything else, and again once rare items are gone, so the work follows
    the number of different baskets. Sets grow by one item a pass: each basket extends the frequent sets
    that it holds by its later items, and counts over all baskets tell which of them stay.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    merged = (baskets.groupBy(F.array_sort(F.array_distinct(F.array_compact(items))).alias("basket"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = merged.agg(F.sum("n")).first()[0] or 0
    enough = F.col("n") >= F.lit(Decimal(str(min_support)) * total)

    single = merged.select(F.explode("basket").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n")) \
        .where(enough).checkpoint()
    levels = [single.select(F.array("item").alias("items"), "n")]
    # at most the mean number of items in a basket, divided by the support
    known = single.agg(F.collect_list("item")).scalar()
    common = merged.groupBy(F.array_intersect("basket", known).alias("basket")).agg(F.sum("n").alias("n"))
    held = common.select("basket", "n", F.explode(F.transform("basket", lambda item: F.array(item))).alias("items"))
    while True:
        later = F.filter("basket", lambda item: item > F.element_at("items", -1))
        grown = held.select("basket", "n", "items", F.explode(later).alias("item")) \
            .select("basket", "n", F.array_append("items", F.col("item")).alias("items")).checkpoint()
        level = grown.groupBy("items").agg(F.sum("n").alias("n")).where(enough).checkpoint()
        if level.isEmpty():
            return reduce(DataFrame.unionAll, levels)
        levels.append(level)
        held = grown.join(level.select("items"), "items").select("basket", "n", "items")


def association_rules(baskets: DataFrame, items: str, min_support: float, min_confidence: float) -> DataFrame:
    """Rules that baskets with all items of `antecedent` hold `consequent` too.

    One row for each set of items in at least the share `min_support` of all baskets and each of its items
    as the consequent, if at least the share `min_confidence` of the baskets with the others have it.
    `n_rows`: baskets with the whole set. `lift`: the confidence by the consequent's share of all baskets.
    Sets may have any size; both bounds are inclusive. Null items don't count, repeated ones count once.
    """
    total = baskets.select(F.count(F.lit(1))).scalar()
    sets = frequent_sets(baskets, items, min_support).checkpoint()
    rules = (sets.where(F.size("items") > 1)
             .select("items", F.col("n").alias("n_rows"), F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    # every part of a frequent set is frequent, so both joins find their row
    given = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("n_given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_alone"))
    return (rules.join(given, "antecedent").join(alone, "consequent")
            .where(F.col("n_rows") >= F.lit(Decimal(str(min_confidence))) * F.col("n_given"))
            .select("antecedent", "consequent", "n_rows", (F.col("n_rows") / F.col("n_given")).alias("confidence"),
                    (F.col("n_rows") / F.col("n_given") / (F.col("n_alone") / total)).alias("lift")))
