"""Mixing sources to target weights.

The words of each source form one long stream, cut into blocks of fixed length. A source's target
says how many blocks the mix takes from it. These slots are dealt to the output shards at random,
so a shard's counts per source are multinomial draws that add up to the targets. Slot numbers go
through a pseudorandom permutation of the source's block numbers, and blocks join by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import WORDS_AND_SPACE, as_row, sized, stored

BUCKETS = 4096  # parts of a source whose documents are put in order by themselves
ROUNDS = 16  # of the permutation
MOST = 3  # times a source may be repeated


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                   most: float = MOST) -> DataFrame:
    """Add `target` to rows of (source, source_size), one per source.

    Sources by code point, null last, weigh `weights` in turn and share the sum of all sizes. No
    target exceeds `most` times its source's size; the excess is shared by weight among the others,
    again and again until none is above. That comes to one level per unit of weight for all
    sources below their limit, found by filling up the sources in the order they reach it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    after = full.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    # the level if this source and all behind it stay below their limits; the first that does sets it
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                                 F.struct(F.col("limit") / F.col("weight"), "level")))
                           .over(every)["level"])
    return rows.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
        .cast("double").alias("target"))


def shuffled_number(number: Column, count: Column, seed: Column) -> Column:
    """`number`'s place, from 0, in a pseudorandom order of 0 to `count` - 1 that `seed` selects.

    In each round, a number and its mirror image swap places or don't, as a hash of the larger one
    says. So every round, and the whole, maps the numbers one to one."""
    def swap(i: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(seed, turn), count) - i, count)
        return F.when(F.xxhash64(F.greatest(i, mirror), seed, turn) % 2 == 0, mirror).otherwise(i)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), number.cast("long"), swap)


def _bucket() -> Column:
    """The size counts too, so documents without a key, or with one key, are spread as well."""
    return F.pmod(F.xxhash64("key", "size"), F.lit(BUCKETS))


def _in_order(docs: DataFrame, size: Column, source: str, key: str) -> DataFrame:
    """Each document's place in its bucket and the words before it there."""
    rows = docs.select(as_row(docs), F.col(source).alias("source"), F.col(key).alias("key"),
                       size.alias("size"))
    bucket = Window.partitionBy("source", "bucket").orderBy("key", "size")
    return (rows.withColumn("bucket", _bucket())
            .withColumn("place", F.row_number().over(bucket))
            .withColumn("before", F.sum("size").over(bucket.rowsBetween(
                Window.unboundedPreceding, 0)) - F.col("size")))


def _buckets(facts: DataFrame, block: int) -> DataFrame:
    """For each source and bucket, where it begins in the source's stream and what the source gives:
    whole blocks, full turns and the words of the last turn. BUCKETS rows a source at most."""
    words = facts.groupBy("source", _bucket().alias("bucket")) \
        .agg(F.sum("size").alias("words"))
    sizes = words.groupBy("source").agg(F.sum("words").alias("source_size"))
    stream = Window.partitionBy("source").orderBy("bucket")
    whole = F.greatest("source_size", F.lit(1))
    return (words.withColumn("begin", F.sum("words").over(stream) - F.col("words")).alias("a")
            .join(source_targets(sizes).alias("b"), F.expr("a.source <=> b.source"))
            .select("a.*", "source_size", "target", F.round("target").cast("long").alias("take"))
            .withColumn("turns", F.floor(F.col("take") / whole))
            .withColumn("rest", F.col("take") - F.col("turns") * F.col("source_size"))
            .withColumn("blocks", F.floor(F.col("source_size") / block)))


def _slots(buckets: DataFrame, block: int, shard: int, seed: int) -> DataFrame:
    """One row for each block the mix takes: the block's number, how many of its words, the shard.

    Slots grow with the corpus, so the few buckets are first spread over all tasks."""
    shards = F.greatest(F.ceil(buckets.select(F.sum("words")).scalar() / (block * shard)), F.lit(1))
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, last = F.ceil(F.col("begin") / block), F.ceil((F.col("begin") + F.col("words")) / block) - 1
    slots = (buckets.repartition(tasks, "source", "bucket").withColumn("shards", shards).where((F.col("words") > 0) & (last >= first))
             .withColumn("slot", F.explode(F.sequence(first, last)))
             .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns")))))
    # the short block at the end of a stream keeps its place, so the others fill whole slots
    left = F.when(F.col("turn") < F.col("turns"), F.col("source_size")).otherwise(F.col("rest"))
    order = F.xxhash64("source", "turn", F.lit(seed))
    return (slots.withColumn("taken", F.least(F.lit(block), left - F.col("slot") * block))
            .where("taken > 0")
            .select("source", "turn", "taken",
                    F.when(F.col("slot") < F.col("blocks"),
                           shuffled_number(F.col("slot"), F.col("blocks"), order))
                    .otherwise(F.col("slot")).alias("block"),
                    F.pmod(F.xxhash64(order, "slot"), F.col("shards")).alias("shard_id")))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                block: int = 256, shard: int = 4096, seed: int = 7) -> DataFrame:
    """The documents with `size`, `source_size`, `target` and `runs`, the words the mix takes.

    A run is (turn, start, words, shard_id): `words` words from number `start` on, counted from 0,
    which go to output shard `shard_id`; `turn` is 0 the first time the mix goes through a source,
    then 1 and 2. The runs of a source add up to its target, rounded. `size` counts a document's words,
    `block` those of a block; a shard has `shard` blocks on average. Null sources are one source;
    documents without words have no runs. The same rows give the same mix. All rows and columns stay;
    those named like the new ones are replaced.
    """
    facts = stored(docs.select(F.col(source).alias("source"), F.col(key).alias("key"),
                               size.alias("size")))
    buckets = stored(_buckets(facts, block))
    small = sized(buckets)
    here = _in_order(facts, F.col("size"), "source", "key").drop("row").alias("a") \
        .join(small.alias("b"), F.expr("a.source <=> b.source and a.bucket = b.bucket")) \
        .where("size > 0").select("a.*", (F.col("begin") + F.col("before")).alias("from"))
    number = F.explode(F.sequence(F.floor(F.col("from") / block),
                                  F.floor((F.col("from") + F.col("size") - 1) / block)))
    parts = here.withColumn("block", number)
    low = F.greatest(F.col("from") - F.col("p.block") * block, F.lit(0))
    high = F.least(F.col("from") + F.col("size") - F.col("p.block") * block, F.col("taken"))
    runs = (parts.alias("p").join(_slots(buckets, block, shard, seed).alias("s"),
                                  F.expr("p.source <=> s.source and p.block = s.block"))
            .where(high > low)
            .groupBy("p.source", "bucket", "place").agg(F.sort_array(F.collect_list(F.struct(
                "turn", (F.col("p.block") * block + low - F.col("from")).alias("start"),
                (high - low).alias("words"), "shard_id"))).alias("runs")))
    new = ("size", "source_size", "target", "runs")
    return (_in_order(docs, size, source, key).alias("a")
            .join(small.alias("b"), F.expr("a.source <=> b.source and a.bucket = b.bucket"))
            .join(runs.alias("r"), F.expr("a.source <=> r.source and a.bucket = r.bucket "
                                          "and a.place = r.place"), "left")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], "a.size",
                    "source_size", "target", F.coalesce("runs", F.array()).alias("runs")))


def mixed_texts(docs: DataFrame, size: Column, text: str = "text", source: str = "source",
                key: str = "doc_id") -> DataFrame:
    """The texts of the mix, in the columns of `docs`: a row for each time it takes from a document.

    A document taken whole keeps its text as it is; else the text is what the mix takes of it.
    Documents of which nothing is taken are absent."""
    mixed = mix_sources(docs.select(as_row(docs), F.col(source).alias("source"), F.col(key).alias("key"),
                                    F.col(text).alias("text")), size, "source", "key")
    turns = F.array_distinct(F.transform("runs", lambda run: run["turn"]))
    taken = mixed.select("*", F.explode(turns).alias("turn")) \
        .withColumn("runs", F.filter("runs", lambda run: run["turn"] == F.col("turn")))
    whole = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["words"]) == F.col("size")
    words = F.regexp_extract_all("text", F.lit(WORDS_AND_SPACE), F.lit(0))
    cut = F.rtrim(F.array_join(F.transform("runs", lambda run: F.array_join(F.slice(
        words, (run["start"] + 1).cast("int"), run["words"].cast("int")), "")), ""))
    return taken.withColumn("text", F.when(whole, F.col("text")).otherwise(cut)).select(
        *[F.col("text") if c == text else F.col("row")[c].alias(c) for c in docs.columns])
