"""Idempotent micro-batch changelog and running a stream to completion.

A changelog has a folder for each micro-batch. So that readers needn't go through all of them forever,
`shorten_changelog` stores what they come to as one table beside it; readers take that table and the later
batches. It is taken over in one commit, so a stopped run leaves the log as it was.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelhouse.sources.warehouse import commit, latest_commit, new_version, write_table

LONGEST_TAIL = 100  # batches that readers fold before they are stored as one
MOST_BATCHES = 4  # micro-batches in which a run takes the files of a folder


def batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each batch to `<path>/batch_id=<n>`, replacing any
    earlier attempt of the same batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batches of a changelog with their batch_id (empty if none yet). Batches that were
    stored as one have the batch_id of the last of them."""
    try:
        log = spark.read.schema(schema + ", batch_id long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch_id long")
    folders = latest_commit(spark, _shortened(path))[1]
    if not folders:
        return log
    stored = spark.read.parquet(f"{_shortened(path)}/{folders['rows']}")
    through = stored.agg(F.max("batch_id")).first()[0]
    return stored.unionByName(log.where(F.col("batch_id") > through))


def _shortened(path: str) -> str:
    return f"{path}_shortened"


def shorten_changelog(spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                      longest: int = LONGEST_TAIL) -> None:
    """Store the batches of a changelog as one table once there are more than `longest`.

    `fold` reduces them to rows of the same schema that mean the same to readers."""
    log = read_changelog(spark, path, schema)
    batches, last = log.agg(F.count_distinct("batch_id"), F.max("batch_id")).first()
    if batches > longest:
        folder = new_version()
        write_table(fold(log).withColumn("batch_id", F.lit(last).cast("long")), _shortened(path), folder)
        commit(spark, _shortened(path), {"rows": folder})


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything the source holds now, in as many micro-batches as it takes, then
    stop. Progress is checkpointed, so running again resumes after the last batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream; files added later are picked up.

    Each micro-batch loads and stores all partitions of the state. So unless the caller sets the files of a
    batch, they grow with the folder, and a run has at most `MOST_BATCHES`."""
    if max_files_per_trigger is None:
        max_files_per_trigger = max(1, math.ceil(_count_files(spark, path, schema) / MOST_BATCHES))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def _count_files(spark: SparkSession, path: str, schema) -> int:
    try:
        return len(spark.read.schema(schema).parquet(path).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def latest_rows(changelog: DataFrame, key: str) -> DataFrame:
    """The row of each key from its latest batch."""
    latest = changelog.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return changelog.join(latest, [key, "batch_id"]).drop("batch_id")
