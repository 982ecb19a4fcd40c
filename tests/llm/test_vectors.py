"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import vectors as blocks
from reelhouse.llm.maxscore import top_inner_products
from reelhouse.llm.multi_index import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, row string, score string"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    vectors = [v if v is None else list(v) for v in vectors]
    return spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v], "own", "own")
                                  for i, v in zip(ids, vectors)], SCHEMA)


def best(ids, scores, own, k):
    order = sorted((j for j in range(len(ids)) if j != own), key=lambda j: (-scores[j], ids[j]))[:k]
    return [(ids[j], scores[j]) for j in order]


def made(count, width=12):
    values = np.random.default_rng(6).normal(size=(count, width)).astype("f4")
    values[count // 2:count // 2 + count // 3] = values[1]  # a third of all rows are equal
    return values


def answers(found):
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return got


def test_exact_search(spark, monkeypatch):
    monkeypatch.setattr(blocks, "CANDIDATES", 100)
    vectors = made(360)
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    got = answers(top_inner_products(table(spark, vectors), F.col("key") % 10 == 0))
    assert got == {q: best(range(360), (whole @ whole[q]).tolist(), q, 10) for q in range(0, 360, 10)}


def test_candidates_are_sent_once_and_queries_once_to_each_block(spark):
    def pairs(asked, given):
        return asked.merge(given, how="cross").assign(least=given["row"].min())

    found = blocks.through_blocks(spark.range(30).toDF("query"), spark.range(5000).toDF("row"), 7,
                                  "query long, row long, least long", pairs)
    row = found.groupBy("row").agg(F.count("*").alias("n"), F.count_distinct("least").alias("blocks"))
    assert [tuple(r) for r in row.groupBy("n", "blocks").count().collect()] == [(30, 1, 5000)]
    assert found.select("least").distinct().count() == 7


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 0], [1, 0], [0, 0], None, [None, 1], [nan, 1], [inf, 1], [-1, 0], [1], [1, 0], [-2, 0]]
    ids = [0, 3, 2, 4, 5, 6, 7, 8, 9, 0, None]
    rows = top_inner_products(table(spark, vectors, ids), F.col("key") == 0).collect()
    one = 1024 * 1024
    # both rows with id 0 ask, and each finds the other
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == sorted(
        2 * [(1, 0, one), (2, 3, one), (3, 9, one), (4, 2, 0), (5, 8, -one), (6, None, -2 * one)])
    near = nearest_vectors(table(spark, vectors, ids), F.col("key") == 0, share=1.0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in near) == sorted(
        2 * [(1, 0, 1.0), (2, 3, 1.0), (3, 9, 1.0), (4, 8, -1.0), (5, None, -2.0)])
    for search in (top_inner_products, nearest_vectors):
        assert search(table(spark, []), F.col("key") == 0).count() == 0


def test_recall_of_the_index(spark):
    vectors = made(1500, 16).astype(float)
    got = answers(nearest_vectors(table(spark, vectors), F.col("key") % 20 == 0))
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[q]
        least = best(range(1500), scores.tolist(), q, 20)[-1][1]
        hits += sum(score >= least - 1e-9 for _, score in found)
        assert np.allclose([s for _, s in found], [scores[i] for i, _ in found])
    assert len(got) == 75 and hits / (75 * 20) >= 0.9
