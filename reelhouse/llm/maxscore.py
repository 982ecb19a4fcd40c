"""Exact top-k search by MaxScore over integer term weights.

Every dimension is a term; its score bound is the most it can add for any vector of the block. The
terms with the smallest bounds whose sum can't reach the k-th best score are non-essential. Sums over
the essential terms come first; the others are added, largest bound first, only for vectors
that can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.vectors import matrix, search, usable

BATCH = 2048  # candidates scored before the k-th best score is looked at again
PROBED = 8  # non-essential terms added between two looks at who still competes


def top_by_terms(query: np.ndarray, postings: np.ndarray, high: np.ndarray, low: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all that can be among the k best; `postings` has a row per term."""
    bound = np.maximum(query * high, query * low)
    order = np.argsort(-bound, kind="stable")  # terms, largest bound first
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what terms from here on can add
    at, scores, least = np.zeros(0, int), np.zeros(0, postings.dtype), None
    for start in range(0, postings.shape[1], BATCH):
        part = postings[:, start:start + BATCH]
        essential = len(order) if least is None else int(np.argmax(rest < max(least, 1)))
        sums = query[order[:essential]] @ part[order[:essential]]
        live = np.arange(part.shape[1])
        for term in range(essential, len(order), PROBED):
            keep = sums + rest[term] >= least
            live, sums = live[keep], sums[keep]
            terms = order[term:term + PROBED]
            sums = sums + query[terms] @ part[np.ix_(terms, live)]
        at, scores = np.append(at, live + start), np.append(scores, sums)
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep = scores >= least
            at, scores = at[keep], scores[keep]
    return at, scores


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score`: for each query, the k best other rows.

    Weights are floor(scale * component), and scores their exact integer inner products; ties go to
    the smaller key. `is_query` is a condition on the column `key`. Vectors that are null, or hold null
    or non-finite components, take no part; shorter ones are filled up with zeros. A row is no
    candidate for itself, but repeated rows are for each other.
    """
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    rows = usable(vectors, key, vector).withColumn("vector", whole)

    def find(asked: pd.DataFrame, given: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        postings = np.ascontiguousarray(matrix(given["vector"], max(map(len, asked["vector"]))).T)
        queries = matrix(asked["vector"], len(postings))
        largest = (np.abs(queries).max(initial=0) * np.abs(postings).max(initial=0)) * len(postings)
        if largest >= 2 ** 53:  # beyond it, sums of doubles aren't exact
            queries, postings = queries.astype("int64"), postings.astype("int64")
        high, low = postings.max(1), postings.min(1)
        for query in queries:
            at, scores = top_by_terms(query, postings, high, low, k + 1)
            yield at, scores.astype("int64")

    return search(rows, is_query, k, "long", find)
