"""Surrogate keys and positions.

Two numbering operators:

* `dense_keys` numbers the distinct values of a dimension 1..n in value order. A dimension
  holds one row per distinct value (a vocabulary of types, dates, countries or genres), so
  one ordered window over it is a small task whatever the size of the fact data.
* `number_rows` numbers data-sized tables without moving them into one partition: a range
  sort spreads the rows over many partitions, each partition counts its rows, a running
  total over those few counts gives each partition its offset, and every row adds its
  place inside its partition. The sorted rows are checkpointed first, so the counts and
  the numbering see the same partitioning even when a task is rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def dense_keys(values: DataFrame, order: Sequence[Column | str], key: str) -> DataFrame:
    """Prepend `key`, numbering the (already distinct) rows 1..n in `order`."""
    window = Window.orderBy(*order)
    return values.select(F.row_number().over(window).cast("long").alias(key), *values.columns)


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position",
                start: int = 0, checkpoint: bool = True) -> DataFrame:
    """Add `position`, the row's place in `order` counted from `start`, computed in parallel.

    `order` should be a total order on the rows that matter; rows equal in every sort key
    are numbered in an arbitrary but consistent order. A random last key spreads runs of
    equal rows over several partitions, so one repeated row cannot land in a single task.
    """
    spark = df.sparkSession
    keys = list(order) + [F.rand(seed=17)]
    tagged = df.orderBy(*keys).withColumn("_rid", F.monotonically_increasing_id())
    if checkpoint:
        ensure_checkpoint_dir(spark)
        tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _PARTITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.col("_rid") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    # one row per partition of the sorted data: a size bounded by the partition count
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(position, (F.col("_offset") + local + F.lit(start)).cast("long"))
            .drop("_part", "_rid", "_offset"))
