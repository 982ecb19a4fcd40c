"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import hard_negatives
from reelhouse.llm import vectors as vectors_in_blocks
from reelhouse.llm.hard_negatives import bit_planes, mine_hard_negatives, scores
from tests.llm.test_vectors import made, table


@pytest.mark.parametrize("kind", ["int32", "int64"])
def test_scores_from_tables_equal_products(kind):
    pick = np.random.default_rng(1)
    anchors, candidates = pick.integers(-300, 300, (5, 13)), pick.integers(-130, 90, (40, 13))
    assert (scores(anchors.astype(kind), bit_planes(candidates)) == anchors @ candidates.T).all()
    assert (scores(anchors, bit_planes(candidates * 0)) == 0).all()


def brute_force(ids, labels, vectors, is_anchor) -> list[tuple]:
    values, out = np.floor(vectors.astype(float) * 256).astype(int), []
    for a in (i for i in range(len(ids)) if is_anchor(ids[i])):
        score = (values @ values[a]).tolist()
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fitting = [i for i in order if labels[i] != labels[a]
                       and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fitting[:10], 1)]
    return sorted(out)


def labelled(spark, vectors, labels):
    own = spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "vec_id long, label long")
    return table(spark, vectors).join(own, "vec_id")


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors_in_blocks, "CANDIDATES", 100)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 4)
    vectors = made(360)
    labels = [0 if i % 3 else i % 5 for i in range(360)]
    got = mine_hard_negatives(labelled(spark, vectors, labels), F.col("key") % 10 == 0)
    want = brute_force(list(range(360)), labels, vectors, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_odd_rows(spark):
    nan = float("nan")
    vectors = [[1, 0], [1, 0], [0.5, 9], [0.5], None, [nan, 1], [None], [0.5, 0], [-1, 0], [0.8, 0]]
    rows = labelled(spark, vectors, [1, 1, 2, 2, 1, 1, 2, None, 1, 3])
    rows = rows.union(rows.where("vec_id = 3"))  # a repeated row counts again
    got = sorted(map(tuple, mine_hard_negatives(rows, F.col("key") == 0).collect()))
    one, half = 256 * 256, 128 * 256
    assert got == [(0, 1, 1, 9, one, 204 * 256), (0, 1, 2, 2, one, half), (0, 1, 3, 3, one, half), (0, 1, 4, 3, one, half)]
    # the other positive scores below zero, where no score lies in the band
    assert mine_hard_negatives(rows.limit(0), F.col("key") == 0).count() == 0
