"""A folder of named Parquet tables that is replaced as a whole.

Every save writes its tables to a new folder, `<root>/versions/<id>/<table>`, which nothing ever
writes to again. Once all are complete, one commit record names the folder of each table saved. Readers
open each table where its latest commit put it, so:

* a result that reads an older version stays readable while newer ones are saved;
* a run that stops before its commit leaves the previous tables current;
* jobs may save at the same time: different tables all stay, and of two saves of the same tables one
  is current as a whole.

Commits are one-line JSON files written by Spark itself, each in a folder of its own, so the store
works on any file system that Spark can write to. Old versions stay until the folder's owner deletes
them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


_COMMIT_SCHEMA = "generation long, id string, tables string, source string"


def latest_commit(spark: SparkSession, root: str) -> tuple[int, dict[str, str], str | None]:
    """(generation, table → folder under `root`, source recorded last) over all commits; (0, {}, None)
    if there are none."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/{COMMITS}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}, None
    saved = log.select("generation", "id", "source", F.explode(F.from_json("tables", "map<string,string>")))
    # one row for each table's name
    rows = saved.groupBy("key").agg(F.max(F.struct("generation", "id", "source", "value")).alias("last")).collect()
    if not rows:
        return 0, {}, None
    last = max((row["last"] for row in rows), key=lambda commit: (commit["generation"], commit["id"]))
    folders = {row["key"]: row["last"]["value"] for row in rows if row["last"]["value"]}
    return last["generation"], folders, last["source"]


def new_version() -> str:
    """A folder under the warehouse's root that no other save uses."""
    return f"versions/{uuid.uuid4().hex}"


def write_table(df: DataFrame, root: str, folder: str) -> DataFrame:
    """Write `df` to the new `folder` under `root` and return the stored rows."""
    df.write.parquet(f"{root}/{folder}")
    return df.sparkSession.read.parquet(f"{root}/{folder}")


def commit(spark: SparkSession, root: str, tables: Mapping[str, str | None],
           source: str | None = None) -> dict[str, str]:
    """Make complete tables (name → folder under `root`) current together; others keep their version.

    A table without a folder (None) is taken out of the warehouse. Returns the name → path map of all
    tables, these among them."""
    generation, current, _ = latest_commit(spark, root)
    own = uuid.uuid4().hex
    record = (generation + 1, own, json.dumps(dict(tables), sort_keys=True), source)
    spark.createDataFrame([record], _COMMIT_SCHEMA).coalesce(1).write.json(f"{root}/{COMMITS}/{own}")
    return {name: f"{root}/{folder}" for name, folder in {**current, **tables}.items() if folder}


def source_signature(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A fingerprint of input files: their paths, sizes and modification times.

    Listed with the binaryFile source without reading file contents, and folded to one value
    inside Spark, so only a single row reaches the driver however many files there are.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
               .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    row = listing.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h") % F.lit(1 << 31)).alias("s"),
                      F.bit_xor("h").alias("x")).first()
    return f"{salt}:{row['n']}:{row['s']}:{row['x']}"


def save_warehouse(tables: Mapping[str, DataFrame], root: str, source: str | None = None) -> dict[str, str]:
    """Store each DataFrame under its name, replacing earlier versions together.

    Tables not given keep their current version. `source` (e.g. a `source_signature`) is
    recorded with the commit. Returns the committed name → path map.
    """
    if not tables:
        raise ValueError("nothing to save")
    version = new_version()
    for name, df in tables.items():
        write_table(df, root, f"{version}/{name}")
    spark = next(iter(tables.values())).sparkSession
    return commit(spark, root, {name: f"{version}/{name}" for name in tables}, source)


def warehouse_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Name → path of every table in the latest committed version (empty if none)."""
    return {name: f"{root}/{folder}" for name, folder in latest_commit(spark, root)[1].items()}


def open_warehouse(spark: SparkSession, root: str, register_views: bool = True,
                   folders: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Reopen the stored tables by name; optionally register each as a temp view for SQL.

    `folders` (from `latest_commit`) opens that version without reading the log again.
    """
    if folders is None:
        folders = latest_commit(spark, root)[1]
    if not folders:
        raise FileNotFoundError(f"no committed warehouse under {root}")
    tables = {name: spark.read.parquet(f"{root}/{folder}") for name, folder in folders.items()}
    if register_views:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def table_summary(tables: Mapping[str, DataFrame], order: tuple[str, ...] | None = None) -> DataFrame:
    """One row per table: table_name, n_rows, n_columns, counted in a single Spark job."""
    names = list(order) if order else list(tables)
    parts = [tables[n].agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows",
                     F.lit(len(tables[n].columns)).cast("long").alias("n_columns"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
