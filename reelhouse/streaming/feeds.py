"""Streams over the catalogue change feed and the rating polls.

Each job reads a folder of Parquet files as a stream, keeps its state in the state store,
and returns the current result folded from its changelog once everything available has
been processed. All results depend on event times and ids only, never on the order in
which files or rows arrive, so late and redelivered rows are handled by the state itself.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.catalogue import CATALOGUE_COLUMNS
from reelhouse.functions.missing import null_if_marker
from reelhouse.functions.parse import parse_added_date, parse_grouped_number, parse_score
from reelhouse.streaming.changelog import (
    batch_writer,
    folder_stream,
    latest_rows,
    read_changelog,
    run_available,
    shorten_changelog,
)

UPDATE_SCHEMA = T.StructType(
    [T.StructField("update_id", T.LongType()), T.StructField("changed_at", T.TimestampType()),
     T.StructField("delivered_at", T.TimestampType()), T.StructField("action", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CATALOGUE_COLUMNS])

POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("imdb_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()), T.StructField("imdb_rating", T.StringType()),
    T.StructField("imdb_votes", T.StringType()), T.StructField("metascore", T.StringType()),
])

# The 15 catalogue text columns of an upsert besides imdb_id, in feed order.
TITLE_TEXT_COLUMNS = tuple(c for c in CATALOGUE_COLUMNS if c != "imdb_id")
_WINNER_FIELDS = ("changed_at", "update_id", "action") + TITLE_TEXT_COLUMNS
_WINNER_SCHEMA = "imdb_id string, w struct<changed_at: timestamp, update_id: long, action: string, " + \
    ", ".join(f"{c}: string" for c in TITLE_TEXT_COLUMNS) + ">"


# Each batch holds the whole state of the titles it changed.
_latest_state = partial(latest_rows, key="imdb_id")


# -- current titles -------------------------------------------------------------------------

def run_title_state(spark: SparkSession, source: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> str:
    """Maintain the winning event of every title from the feed folder `source`.

    The state is one aggregate per imdb_id: the maximum of (changed_at, update_id, event),
    which is the winning event however late its row arrives, and unchanged by a redelivered
    copy. Each micro-batch writes the titles it changed to the changelog. Returns the
    changelog folder.
    """
    feed = folder_stream(spark, source, UPDATE_SCHEMA, max_files_per_trigger)
    winners = (feed.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id")
               .agg(F.max(F.struct(*_WINNER_FIELDS)).alias("w")))
    changelog = f"{state_dir}/titles"
    writer = winners.writeStream.outputMode("update").foreachBatch(batch_writer(changelog))
    run_available(writer, f"{state_dir}/checkpoints/titles")
    shorten_changelog(spark, changelog, _WINNER_SCHEMA, _latest_state)
    return changelog


def current_titles(spark: SparkSession, changelog: str) -> DataFrame:
    """Current upserted titles folded from the title changelog (deleted titles dropped)."""
    log = read_changelog(spark, changelog, _WINNER_SCHEMA)
    current = log.groupBy("imdb_id").agg(F.max("w").alias("w"))
    return (current.where(F.col("w.action") == "upsert")
            .select("imdb_id", F.col("w.update_id").alias("update_id"),
                    F.col("w.changed_at").alias("changed_at"),
                    *[F.col("w." + c).alias(c) for c in TITLE_TEXT_COLUMNS]))


def stream_title_upserts(spark: SparkSession, source: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state of every title from the change feed read as a stream."""
    return current_titles(spark, run_title_state(spark, source, state_dir, max_files_per_trigger))


def additions_of(titles: DataFrame) -> DataFrame:
    """Current titles per add year, quarter and exact type text (markers and bad dates out)."""
    typed = titles.select(null_if_marker("type").alias("type_name"),
                          parse_added_date(null_if_marker("added_at")).alias("added"))
    return (typed.where(F.col("type_name").isNotNull() & F.col("added").isNotNull())
            .groupBy(F.year("added").cast("long").alias("year"),
                     F.quarter("added").cast("long").alias("quarter"), "type_name")
            .agg(F.count(F.lit(1)).alias("n_added")))


_GROUP_SCHEMA = ("imdb_id string, w struct<changed_at: timestamp, update_id: long, counted: boolean, "
                 "year: long, quarter: long, type_name: string>")


def stream_additions_by_quarter(spark: SparkSession, source: str, state_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Live count of current titles per add year, quarter and type from the change feed.

    The state holds each title's winning event (latest changed_at, then update_id), reduced to the
    group it counts in. Every micro-batch writes the titles it changed; the counts fold the latest
    entry of each. A delete, a missing type or an unparseable add date counts in no group.
    """
    feed = folder_stream(spark, source, UPDATE_SCHEMA, max_files_per_trigger)
    added = parse_added_date(null_if_marker("added_at"))
    typed = null_if_marker("type")
    winner = F.struct(
        "changed_at", "update_id",
        ((F.col("action") == "upsert") & typed.isNotNull() & added.isNotNull()).alias("counted"),
        F.year(added).cast("long").alias("year"), F.quarter(added).cast("long").alias("quarter"),
        typed.alias("type_name"))
    winners = feed.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(F.max(winner).alias("w"))
    changelog = f"{state_dir}/additions"
    writer = winners.writeStream.outputMode("update").foreachBatch(batch_writer(changelog))
    run_available(writer, f"{state_dir}/checkpoints/additions")
    shorten_changelog(spark, changelog, _GROUP_SCHEMA, _latest_state)
    current = read_changelog(spark, changelog, _GROUP_SCHEMA).groupBy("imdb_id").agg(F.max("w").alias("w"))
    return (current.where("w.counted").groupBy("w.year", "w.quarter", "w.type_name")
            .agg(F.count(F.lit(1)).alias("n_added")))


# -- hourly event counts --------------------------------------------------------------------

_HOURLY_SCHEMA = "window_start timestamp, imdb_id string, n_upserts long, n_deletes long"


def _summed_hours(log: DataFrame) -> DataFrame:
    return log.groupBy("window_start", "imdb_id").agg(F.sum("n_upserts").alias("n_upserts"),
                                                      F.sum("n_deletes").alias("n_deletes"))


def stream_hourly_update_counts(spark: SparkSession, source: str, state_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Change events per UTC hour of change time, each event once, late events included.

    Redelivered copies are dropped by their event id. There is no watermark, so an event counts in its
    hour however late and in whatever order it arrives; the state keeps every event id. Each batch
    writes counts per hour and title; the final fold sums them and counts distinct titles.
    """
    feed = (folder_stream(spark, source, UPDATE_SCHEMA, max_files_per_trigger)
            .dropDuplicates(["update_id"]))

    def per_hour(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "imdb_id")
                .agg(F.count_if(F.col("action") == "upsert").alias("n_upserts"),
                     F.count_if(F.col("action") == "delete").alias("n_deletes")))

    changelog = f"{state_dir}/hourly"
    writer = feed.writeStream.outputMode("append").foreachBatch(batch_writer(changelog, per_hour))
    run_available(writer, f"{state_dir}/checkpoints/hourly")
    shorten_changelog(spark, changelog, _HOURLY_SCHEMA, _summed_hours)
    log = read_changelog(spark, changelog, _HOURLY_SCHEMA)
    return log.groupBy("window_start").agg(
        F.sum("n_upserts").cast("long").alias("n_upserts"),
        F.sum("n_deletes").cast("long").alias("n_deletes"),
        F.count_distinct("imdb_id").alias("n_titles"))


# -- latest poll metrics --------------------------------------------------------------------

_METRICS_SCHEMA = ("imdb_id string, last_polled_at timestamp, "
                   "r struct<polled_at: timestamp, poll_id: long, v: double>, "
                   "v struct<polled_at: timestamp, poll_id: long, v: double>, "
                   "m struct<polled_at: timestamp, poll_id: long, v: double>, n_polls long")


def _latest(value) -> F.Column:
    return F.max(F.when(value.isNotNull(), F.struct("polled_at", "poll_id", value.alias("v"))))


def stream_latest_title_metrics(spark: SparkSession, source: str, state_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest parsed rating, votes and metascore per title from the polls read as a stream.

    A streaming deduplication on poll_id drops stored copies (its state is keyed by poll id,
    so no title concentrates it); per title the state then holds, for each metric, the
    maximum (polled_at, poll_id, value) over polls where the value parses, and the poll
    count. An older poll never wins and a repeated poll id changes nothing.
    """
    polls = folder_stream(spark, source, POLL_SCHEMA, max_files_per_trigger).dropDuplicates(["poll_id"])
    state = polls.groupBy("imdb_id").agg(
        F.max("polled_at").alias("last_polled_at"),
        _latest(parse_score(null_if_marker("imdb_rating"))).alias("r"),
        _latest(parse_grouped_number(null_if_marker("imdb_votes"))).alias("v"),
        _latest(parse_score(null_if_marker("metascore"))).alias("m"),
        F.count(F.lit(1)).alias("n_polls"))
    changelog = f"{state_dir}/polls"
    writer = state.writeStream.outputMode("update").foreachBatch(batch_writer(changelog))
    run_available(writer, f"{state_dir}/checkpoints/polls")
    shorten_changelog(spark, changelog, _METRICS_SCHEMA, _latest_state)
    log = read_changelog(spark, changelog, _METRICS_SCHEMA)
    return _latest_state(log).select("imdb_id", "last_polled_at", F.col("r.v").alias("imdb_rating"),
                          F.col("v.v").alias("imdb_votes"), F.col("m.v").alias("metascore"),
                          F.col("n_polls").cast("long").alias("n_polls"))
