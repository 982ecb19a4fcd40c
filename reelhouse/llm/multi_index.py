"""Approximate nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised with codebooks of their own, so a pair of centroids names a
cell. A query goes through the pairs from the nearest on, with a heap over the two sorted lists of
half distances, until the cells hold a given share of all vectors. Their entries are reranked by
the exact measure. The distance is the negative inner product, as that is what is searched for.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.vectors import matrix, search, usable

PASSES = 12  # of k-means
TOGETHER = 128  # queries scored at a time


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids of `points` by k-means, `size` or as many as there are points."""
    size = min(size, len(points))
    centroids = points[np.random.default_rng(0).choice(len(points), size, replace=False)]
    for _ in range(PASSES if size else 0):
        nearest = quantise(points, centroids)
        count = np.bincount(nearest, minlength=size)[:, None]
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, points)
        centroids = np.where(count > 0, total / np.maximum(count, 1), centroids)
    return centroids


def quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids * centroids).sum(1) - 2 * points @ centroids.T, axis=1)


def nearest_cells(left: np.ndarray, right: np.ndarray, filled: np.ndarray, enough: float) -> np.ndarray:
    """Cells by the sum of their `left` and `right` distances until they hold `enough` entries."""
    rows, columns = np.argsort(left), np.argsort(right)
    a, b = left[rows].tolist(), right[columns].tolist()
    rows, columns, entries = rows.tolist(), columns.tolist(), filled.tolist()
    seen = np.zeros(filled.shape, bool)
    heap, reached = [(a[0] + b[0], 0, 0)], 0
    while heap and reached < enough:
        _, i, j = heappop(heap)
        seen[rows[i], columns[j]] = True
        reached += entries[rows[i]][columns[j]]
        if j + 1 < len(b):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):  # the next row begins when this one does
            heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return seen


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding", centroids: int = 32, share: float = 0.6,
                    sample: int = 20_000) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score`: for each query, the k nearest rows found.

    Nearest is the largest inner product, computed from the original vectors; ties go to the smaller
    key. `is_query` is a condition on the column `key`. Each half has `centroids` centroids, fitted on
    `sample` rows at most; all rows are indexed. A query reranks the cells that hold `share` of them, or
    more if these have fewer than k + 1: the share sets recall against time. Vectors that are null or
    zero, or hold null or non-finite components, take no part; shorter ones are filled up with zeros.
    """
    rows = usable(vectors, key, vector).where(F.exists("vector", lambda x: x != 0))
    fitted = rows.orderBy(F.xxhash64("row")).limit(sample).select("vector").toPandas()["vector"]
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    points, half = matrix(fitted, width), (width + 1) // 2
    books = codebook(points[:, :half], centroids), codebook(points[:, half:], centroids)

    @F.pandas_udf("int")
    def cell(batch: pd.Series) -> pd.Series:
        part = matrix(batch, width)
        return pd.Series(quantise(part[:, :half], books[0]) * len(books[1])
                         + quantise(part[:, half:], books[1]), dtype="int32")

    filled = np.zeros(len(books[0]) * len(books[1]), int)
    for row in rows.groupBy(cell("vector").alias("cell")).count().collect():  # one row per cell
        filled[row["cell"]] = row["count"]
    enough = max(share * filled.sum(), k + 1)
    grid = filled.reshape(len(books[0]), len(books[1]))

    @F.pandas_udf("binary")
    def probes(batch: pd.Series) -> pd.Series:
        part = matrix(batch, width)
        left, right = -part[:, :half] @ books[0].T, -part[:, half:] @ books[1].T
        return pd.Series([np.packbits(nearest_cells(*x, grid, enough)).tobytes()
                          for x in zip(left, right)])

    def find(asked: pd.DataFrame, given: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        entries, cells = matrix(given["vector"], width), given["labels"].to_numpy()
        order = np.argsort(cells, kind="stable")
        lists = np.split(order, np.flatnonzero(np.diff(cells[order])) + 1)
        for start in range(0, len(asked), TOGETHER):
            queries = matrix(asked["vector"].iloc[start:start + TOGETHER], width)
            visits = np.stack([np.unpackbits(np.frombuffer(p, np.uint8))
                               for p in asked["probes"].iloc[start:start + TOGETHER]]).astype(bool)
            scores = np.full((len(queries), len(entries)), -np.inf)
            for members in lists:
                visitors = np.flatnonzero(visits[:, cells[members[0]]])
                scores[np.ix_(visitors, members)] = queries[visitors] @ entries[members].T
            for query, row in zip(queries, scores):
                last = max(len(row) - k - 1, 0)
                # equal vectors may differ in the last bits here, so near-ties are scored again
                floor = np.partition(row, last)[last]
                at = np.flatnonzero((row >= floor - 1e-9 * abs(floor)) & (row > -np.inf))
                yield at, (entries[at] * query).sum(axis=1)

    return search(rows, is_query, k, "double", find, probes("vector"), cell("vector"))
