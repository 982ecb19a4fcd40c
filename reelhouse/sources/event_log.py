"""A stored log of change events that can be shortened to each key's last one.

New events are added as a table of their own, the log's tail. Compacting writes the last event of every key
to one table and takes the tables it read out of the log in the same commit. Readers always fold all tables
there are, so they find the same last events before, during and after it, and a compaction that stops
changes nothing. Two at the same time are harmless: each leaves a table that holds all it has read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.latest import latest_by_key
from reelhouse.sources.warehouse import commit, latest_commit, new_version, write_table


def append_events(events: DataFrame, root: str) -> None:
    """Add events to the log at `root`; those that it has already change no result."""
    folder = new_version()
    write_table(events, root, folder)
    commit(events.sparkSession, root, {f"tail_{uuid.uuid4().hex}": folder})


def last_events(spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The event of each key that is greatest in `order`, from all tables of the log."""
    tables = latest_commit(spark, root)[1]
    if not tables:
        raise FileNotFoundError(f"no events under {root}")
    return _folded(spark, root, tables, key, order)


def compact_log(spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str]) -> None:
    """Replace the tables of the log by one that holds the last event of each key.

    Events added meanwhile stay in the tail. A log of one compacted table is left as it is."""
    tables = latest_commit(spark, root)[1]
    if not any(name.startswith("tail_") for name in tables) and len(tables) < 2:
        return
    folder = new_version()
    write_table(_folded(spark, root, tables, key, order), root, folder)
    commit(spark, root, {**dict.fromkeys(tables), f"compacted_{uuid.uuid4().hex}": folder})


def _folded(spark: SparkSession, root: str, tables: dict[str, str], key: Sequence[str],
            order: Sequence[str]) -> DataFrame:
    events = reduce(DataFrame.unionByName, [spark.read.parquet(f"{root}/{folder}") for folder in tables.values()])
    return latest_by_key(events, key, order).select(*events.columns)
