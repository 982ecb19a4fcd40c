"""Search of many query vectors against all vectors, in blocks that fit one task.

Candidates are dealt to blocks and sent once. Each block stays in the memory of one task while all
queries pass through it, so a query is sent once to each block. Equal vectors are searched once: only
the first few of them by key can reach any result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

CANDIDATES = 32_768  # in a block, about
WORTHWHILE = 4096  # candidates that are worth a task of their own while there are idle ones
TWIN = ("twin_a", "twin_b")  # two hashes that equal vectors share


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """`row` (a number of its own), `key` and `vector` as doubles of the rows without null or
    non-finite components, stored."""
    value = F.col("vector")
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                          F.col(vector).cast("array<double>").alias("vector"))
    return stored(rows.where(value.isNotNull() & F.forall(value, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False)))))


def matrix(rows: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros to the longest or to `width`."""
    width = max([width, *map(len, rows)])
    if all(len(v) == width for v in rows):
        return np.stack(list(rows)) if len(rows) else np.zeros((0, width))
    return np.stack([np.pad(v, (0, width - len(v))) for v in rows])


def block_count(rows: DataFrame) -> int:
    """Blocks for these candidates: few, as queries are copied to each, but enough to keep all cores busy."""
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(-(-count // CANDIDATES), min(cores, -(-count // WORTHWHILE)), 1)


def through_blocks(asked: DataFrame, given: DataFrame, blocks: int, schema: str,
                   find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """The rows of `find(some of asked, a block of given)` for all rows of `asked` and each block.

    `given` has a column `row` that deals its rows to `blocks` blocks. Each is sent to one task and held
    there; the rows of `asked` follow a batch at a time. `schema` has columns of type long and double.
    """
    left, right = asked.columns, given.columns
    types = {"long": pa.int64(), "double": pa.float64()}
    out = pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(","))])
    dealt = given.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))
    copied = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            asks = batch.column("asks")
            if block is None:
                held.append(batch.filter(pc.invert(asks)).select(right))
            queries = batch.filter(asks).select(left)
            if queries.num_rows:  # they come last, so the block is complete
                if block is None:
                    block = pa.Table.from_batches(held).to_pandas()
                    held.clear()
                yield pa.RecordBatch.from_pandas(find(queries.to_pandas(), block), schema=out, preserve_index=False)

    return (dealt.unionByName(copied, allowMissingColumns=True).repartitionById(blocks, "block")
            .sortWithinPartitions("asks").mapInArrow(each, schema))


def search(rows: DataFrame, is_query: Column, k: int, score_type: str,
           find: Callable[[pd.DataFrame, pd.DataFrame], Iterator[tuple[np.ndarray, np.ndarray]]],
           probes: Column | None = None, labels: Column | None = None) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score`: the k best other rows for each query row.

    `rows` are as `usable` returns them. `find(queries, candidates)` yields, for each query in turn,
    the positions and scores of candidates among which are the k + 1 best by score, then key. Both
    have `key` and `vector`, queries also `probes`, and candidates `labels`. Ties go to the smaller
    key; null keys come last.
    """
    twin = [F.xxhash64("vector").alias(TWIN[0]), F.xxhash64(F.lit(1), "vector").alias(TWIN[1])]
    queries = rows.where(is_query).select("row", "key", *twin)
    asked = (rows.where(is_query).select(*twin, "vector").groupBy(*TWIN)
             .agg(F.first("vector").alias("vector"))
             .withColumn("probes", F.lit(None) if probes is None else probes))
    first = Window.partitionBy(*TWIN).orderBy(F.col("key").asc_nulls_last(), "row")
    given = (rows.select("*", *twin).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
             .select("row", "key", "vector", (F.lit(None) if labels is None else labels).alias("labels")))
    def best(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(given):
            given = given.sort_values(["key", "row"], ignore_index=True)
            for i, (at, scores) in enumerate(find(asked, given)):
                order = np.lexsort((at, -scores))[:k + 1]  # positions follow the keys
                out.append(pd.DataFrame({
                    TWIN[0]: asked[TWIN[0]].iat[i], TWIN[1]: asked[TWIN[1]].iat[i],
                    "row": given["row"].values[at[order]], "vec_id": given["key"].values[at[order]],
                    "score": scores[order]}))
        return pd.concat(out) if out else pd.DataFrame(columns=[*TWIN, "row", "vec_id", "score"])

    found = through_blocks(asked, given, block_count(rows), f"{TWIN[0]} long, {TWIN[1]} long, row long, vec_id long, "
                                                 f"score {score_type}", best)
    ranked = Window.partitionBy("q.row", "q.key").orderBy(
        F.col("score").desc(), F.col("vec_id").asc_nulls_last(), "f.row")
    return (queries.alias("q").join(found.alias("f"), list(TWIN)).where("q.row != f.row")
            .select(F.col("q.key").alias("query_id"), F.row_number().over(ranked).alias("rank"),
                    "vec_id", "score").where(F.col("rank") <= k))
