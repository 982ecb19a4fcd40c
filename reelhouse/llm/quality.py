"""Quality classifier: logistic regression on hashed word n-grams.

Words and runs of punctuation are tokens; each token and each pair of neighbours is hashed to one
of 2^18 weights. A document's features are the shares of its n-grams. The weights are learned one
document at a time by follow-the-regularised-leader updates; a score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
SIZE = 1 << BITS
REPEAT = 1  # the weight of a token that follows itself, whatever the token
BIAS = 0
_TOKEN = re.compile(rb"[^\s!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+")
# Shares of n-grams are small numbers; this makes a feature that fills a text weigh as much as
# the bias times SCALE.
SCALE = 10.0


def ngrams(text: str | None) -> np.ndarray:
    """Weight positions of all tokens and pairs of neighbours, repeats included."""
    tokens = _TOKEN.findall((text or "").encode())
    one = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) >> np.uint64(64 - BITS)
    two[one[:-1] == one[1:]] = REPEAT
    return np.concatenate([one & np.uint64(SIZE - 1), two]).astype(np.int64)


def learn(texts: list[np.ndarray], labels: list[int], passes: int = 3, alpha: float = 0.3,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after `passes` over the n-grams and 0/1 labels; no rows give all zeros."""
    z, n, w = np.zeros(SIZE), np.zeros(SIZE), np.zeros(SIZE)
    rows = []
    for grams in texts:
        at, count = np.unique(grams, return_counts=True)
        rows.append((np.append(at, BIAS), np.append(count * (SCALE / max(len(grams), 1)), 1.0)))
    for order in range(passes):
        for i in np.random.default_rng(order).permutation(len(rows)):
            at, x = rows[i]
            gradient = (_sigmoid(w[at] @ x) - labels[i]) * x
            square = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / alpha * w[at]
            n[at] += square
            w[at] = np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1)
                             / ((beta + np.sqrt(n[at])) / alpha + l2))
    return w


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", rows: int = 10_000) -> np.ndarray:
    """Learn weights from at most `rows` labelled documents, those whose keys hash lowest.

    One task learns, so `rows` bounds its input. Null labels and keys take no part."""
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).dropna()
    chosen = known.orderBy(F.xxhash64("k"), "y").limit(rows)
    grams = F.pandas_udf(lambda batch: batch.map(lambda t: ngrams(t).astype(np.int32)), "array<int>")
    # the chosen labels are at most `rows` small rows
    sample = (docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
              .join(F.broadcast(chosen), "k")
              .select("k", "y", F.xxhash64("t").alias("h"), grams("t").alias("grams"))
              .orderBy(F.xxhash64("k"), "h", "y").limit(rows))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat([pd.DataFrame({"k": [], "h": [], "y": [], "grams": []}), *batches])
        data = data.sort_values(["k", "h", "y"])
        w = learn(list(data["grams"]), list(data["y"]))
        yield pd.DataFrame({"w": [w.astype("<f4").tobytes()]})

    fitted = sample.coalesce(1).mapInPandas(fit, "w binary").collect()
    return np.frombuffer(fitted[0][0], "<f4") if fitted else np.zeros(SIZE, "f4")


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text",
                  score: str = "score") -> DataFrame:
    """Add `score`, from 0 to 1: how likely each whole text has label 1.

    Empty and null texts get the score of the bias alone. All rows and columns stay; a column
    named `score` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value.astype(float)

        def dot(text: str | None) -> float:
            grams = ngrams(text)
            return float(_sigmoid(w[BIAS] + w[grams].sum() * (SCALE / max(len(grams), 1))))

        for batch in batches:
            yield pd.Series([dot(t) for t in batch], dtype=float)

    return docs.withColumn(score, scored(F.col(text)))
