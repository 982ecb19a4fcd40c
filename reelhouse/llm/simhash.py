"""Near-duplicate texts by SimHash fingerprints.

Two fingerprints with at most t differing bits are found by the pigeonring principle. The 64 bits
are cut into m = 4t + 1 segments in a ring. In one direction of the ring there is a segment from which on
the differences of the first 1, 2, 3 ... segments stay within 1, 2, 3 ... shares of t / m. Four shares are
less than one bit, so the first four segments of that chain are equal: they are the join key. The longer
chains drop most candidates before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from reelhouse.llm.components import connected_components
from reelhouse.llm.tables import as_row, stored

BITS = 64
EQUAL = 4  # segments at the start of a chain that have no difference
# Fingerprints that share a key are compared in pairs up to this number; beyond it, all links
# among them are found through the fingerprints halfway between two of them.
PAIRED = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits set in over half of the shingles' hashes, as a signed number; 0 without words."""
    # bytes.lower and bytes.split know ASCII letters and white space only, as is wanted
    words = (text or "").encode().lower().split()
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words] * bool(words)
    hashes = np.frombuffer(b"".join(map(xxh64_digest, map(b" ".join, runs), repeat(42))), np.uint8)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 19):  # bounds the memory of very long texts
        ones += np.unpackbits(hashes[part:part + (1 << 19)].reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes) // 8).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """Add `name`, each whole text's SimHash over runs of `shingle` words; 0 for no words."""
    @F.pandas_udf("long")
    def marked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.withColumn(name, marked(F.col(text)))


def _chains(max_bits: int) -> list[list[int]]:
    """For each segment of the ring, masks of the chains from it on that may have 0, 1 ... `max_bits`
    differences, the longest for each number."""
    count = EQUAL * max_bits + 1
    edges = [BITS * i // count for i in range(count + 1)]
    ring = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])] * 2
    lengths = [max(n for n in range(1, count + 1) if n * max_bits // count == bits) for bits in range(max_bits + 1)]
    return [[_signed(sum(ring[first:first + length])) for length in lengths] for first in range(count)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _in_chain(a: str, b: str, first: str, max_bits: int) -> Column:
    """Whether differences from segment `first` on stay within their budgets, the full check last."""
    close = F.lit(True)
    for bits, masks in enumerate(zip(*_chains(max_bits))):
        within = F.get(F.array(*map(F.lit, masks)), F.col(first))
        close = close & (F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(within)) <= bits)
    return close


def _halfway(fp: Column, max_bits: int) -> Column:
    """Points that two numbers share if, and only if, they differ in at most `max_bits` bits.

    These are all numbers within half that distance; for an odd distance, with one bit left out."""
    flips = [F.lit(_signed(sum(1 << b for b in bits))) for n in range(max_bits // 2 + 1)
             for bits in combinations(range(BITS), n)]
    points = F.transform(F.array(*flips), lambda flip: F.struct(F.lit(-1).alias("gap"),
                                                                fp.bitwiseXOR(flip).alias("at")))
    if max_bits % 2 == 0:
        return points
    gaps = F.array(*[F.struct(F.lit(b).alias("gap"), F.lit(_signed(~(1 << b) & (1 << BITS) - 1))
                              .alias("mask")) for b in range(BITS)])
    return F.flatten(F.transform(gaps, lambda g: F.transform(points, lambda p: F.struct(
        g["gap"].alias("gap"), p["at"].bitwiseAND(g["mask"]).alias("at")))))


def link_fingerprints(points: DataFrame, max_bits: int, paired: int = PAIRED) -> DataFrame:
    """Pairs (a, b) that connect all distinct `fp` of `points` with at most `max_bits` differing bits.

    Every two such fingerprints end up in one component of the links, and no others do."""
    keys = F.array(*[F.struct(F.lit(i).alias("segment"), F.col("fp").bitwiseAND(F.lit(masks[0]))
                              .alias("value")) for i, masks in enumerate(_chains(max_bits))])
    entries = points.select("fp", F.explode(keys).alias("key"))
    counts = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(entries.join(counts, "key"))
    few = shared.where(F.col("n") <= paired).select("key", "fp")
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), "key")
             .where("a < b").where(_in_chain("a", "b", "key.segment", max_bits)).select("a", "b"))
    many = shared.where(F.col("n") > paired).select("fp").distinct()
    halfway = many.select("fp", F.explode(_halfway(F.col("fp"), max_bits)).alias("point"))
    # every fingerprint around a point is linked to the least one there, not to all others
    least = halfway.groupBy("point").agg(F.min("fp").alias("a"), F.max("fp").alias("top")) \
        .where("a < top").select("point", "a")
    return pairs.union(halfway.join(least, "point").where("fp != a").select("a", "fp")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """`key`, `fingerprint`, `component`, `group` and `text_hash` of each row of `docs`.

    Texts link if their fingerprints differ in at most `max_bits` bits. `group` is the same number
    for all rows that links connect; `component` is their smallest key. Texts without words have
    fingerprint 0 and link like others. A null key is a component's only if it has no other.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = stored(add_fingerprints(rows, "text", shingle, "fp")
                    .select("key", "fp", F.xxhash64("text").alias("text_hash")))
    points = stored(marked.groupBy("fp").agg(F.min("key").alias("least")))
    roots = connected_components(link_fingerprints(points, max_bits)).withColumnRenamed("node", "fp")
    rooted = points.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.select("fp", "root").join(least, "root")
    return marked.join(named, "fp").select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component",
        F.col("root").alias("group"), "text_hash")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """One row of each group of `near_duplicates`, unchanged: the one with the smallest key."""
    first = F.struct(F.isnull(key).alias("none"), F.col(key).alias("key"), "text_hash")
    best = (near_duplicates(docs, key, text, shingle, max_bits).groupBy("group")
            .agg(F.min(first).alias("first")).select("first.key", "first.text_hash"))
    rows = docs.select(as_row(docs), F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"))
    return (rows.alias("a").join(best.alias("b"), F.expr("a.key <=> b.key and a.text_hash = b.text_hash"),
                                 "left_semi")
            .dropDuplicates(["key", "text_hash"]).select("row.*"))
