"""Hard negatives for contrastive training, by exact scores from subset-sum tables.

The dimensions are cut into groups of eight. For an anchor, a table holds the sum of its components over
each of the 256 subsets of a group. A candidate's components are stored as bit planes: the n-th bits of
eight components make one byte, which is the subset to look up. So a score takes one look-up for each
byte, and a shift for each plane, in place of multiplications.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored
from reelhouse.llm.vectors import block_count, matrix, through_blocks, usable

TOGETHER = 64  # anchors whose tables are in memory at a time


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the anchors' sums over the byte's dimensions."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit:bit + 1]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """Bytes by plane, group and candidate; the last plane holds the signs, as in two's complement."""
    bits = max(int(candidates.max(initial=0)), int(~candidates.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits(candidates >> bit & 1, axis=1, bitorder="little").T for bit in range(bits)])


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of the anchors (rows) with the candidates in `planes`."""
    sums = subset_sums(anchors)
    total = np.zeros((planes.shape[2], len(anchors)), anchors.dtype)
    for number, plane in enumerate(planes[::-1]):
        total <<= 1
        for table, subsets in zip(sums, plane):
            total += table[subsets]
        if number == 0:  # the signs' plane counts negative
            np.negative(total, out=total)
    return total.T


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` largest scores, the largest first; equal ones by place."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")[:count]]


def _search(anchors: DataFrame, candidates: DataFrame, blocks: int, same: bool, schema: str,
            pick: Callable[[pd.Series, np.ndarray, pd.DataFrame], Iterator[tuple]]) -> DataFrame:
    """What `pick(anchor, scores, candidates)` yields for each anchor and block of candidates.

    It gets the candidates with the anchor's label or, unless `same`, those with another one, by key."""
    columns = [part.split()[0] for part in schema.split(", ")]

    def found(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        given = given.sort_values(["key", "row"], ignore_index=True)
        for label, group in asked.groupby("label"):
            fitting = given[(given["label"] == label) == same].reset_index(drop=True)
            if not len(fitting):
                continue
            width = max(map(len, [*group["vector"], *fitting["vector"]]))
            values = matrix(fitting["vector"], width).astype("int64")
            planes = bit_planes(values)
            for at in range(0, len(group), TOGETHER):
                some = group.iloc[at:at + TOGETHER]
                own = matrix(some["vector"], width).astype("int64")
                # sums of partial planes stay below this, so mostly 32 bits do
                largest = int(np.abs(own).sum(1).max()) << len(planes)
                for (_, anchor), row in zip(some.iterrows(), scores(
                        own.astype("int32") if largest < 2 ** 31 else own, planes)):
                    out += pick(anchor, row.astype("int64"), fitting)
        return pd.DataFrame(out, columns=columns)

    return through_blocks(anchors, candidates, blocks, schema, found)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, key: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Components become floor(scale * component), and scores are their exact inner products, which must fit
    63 bits. An anchor's positives are the `positives` other rows of its label with the highest scores. For
    each, the negatives are the `negatives` rows of other labels with the highest scores from `low` to
    `high` percent of the positive's. Ties go to the smaller key; `rank` counts from 1. `is_anchor` is a
    condition on the column `key`. Rows with a null label, or a vector that is null or holds null or
    non-finite components, take no part; shorter vectors are filled up with zeros. Repeated rows count
    one by one.
    """
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    named = vectors.where(F.col(label).isNotNull())
    names = F.struct(F.col(key).alias("key"), F.xxhash64(label).alias("label")).alias("key")
    rows = usable(named.select(names, F.col(vector).alias("vector")), "key", "vector") \
        .select("row", "key.key", "key.label", whole.alias("vector"))
    anchors = rows.where(is_anchor)
    blocks = block_count(rows)

    def nearest(anchor: pd.Series, scores: np.ndarray, given: pd.DataFrame) -> Iterator[tuple]:
        for at in _first(scores, positives + 1):  # the anchor itself may be among them
            if given["row"].iat[at] != anchor["row"]:
                yield anchor["row"], anchor["key"], given["row"].iat[at], given["key"].iat[at], int(scores[at])

    near = _search(anchors, rows, blocks, True,
                   "row long, anchor_id long, other long, positive_id long, positive_score long", nearest)
    order = Window.partitionBy("row").orderBy(F.col("positive_score").desc(), F.col("positive_id").asc_nulls_last(), "other")
    pairs = stored(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives))
    bands = pairs.groupBy("row").agg(F.sort_array(F.collect_set("positive_score")).alias("bands"))

    def hardest(anchor: pd.Series, scores: np.ndarray, given: pd.DataFrame) -> Iterator[tuple]:
        for score in anchor["bands"].tolist():
            within = np.flatnonzero((100 * scores >= low * score) & (100 * scores <= high * score))
            for at in within[_first(scores[within], negatives)]:
                yield anchor["row"], score, given["row"].iat[at], given["key"].iat[at], int(scores[at])

    hard = _search(anchors.join(bands, "row"), rows, blocks, False,
                   "row long, positive_score long, other long, negative_id long, negative_score long", hardest)
    order = Window.partitionBy("row", "positive_score").orderBy(
        F.col("negative_score").desc(), F.col("negative_id").asc_nulls_last(), "other")
    best = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return pairs.select("row", "anchor_id", "positive_id", "positive_score").join(best, ["row", "positive_score"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
