"""Analyses kept up to date from the change feed by what each change adds and removes.

Two tables are stored. `sums` has the partial sums of every group. `changed` has, for every title with
events so far, its last event and what the title adds to the sums. A title's share before its first event
follows from its export rows. So a batch of events reads the titles it names, not the sums' whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.stats import EXACT_TYPE, exact, rounded_ratio
from reelhouse.operators.tokens import first_token
from reelhouse.plans.analyses import decade_of
from reelhouse.plans.changes import winning_events
from reelhouse.plans.clean import clean_columns, clean_titles
from reelhouse.session import ensure_checkpoint_dir
from reelhouse.sources.warehouse import latest_commit, open_warehouse, save_warehouse

_GROUP = ["analysis", "group_name"]
_SUMS = ["n_titles", "n_rated", "ratings"]


def _shares(staging: DataFrame, *keep: str) -> DataFrame:
    """What each row adds to each group it belongs to. Decades and countries count rated titles only."""
    rated = F.col("imdb_rating").isNotNull()

    def group(analysis: str, name: Column) -> Column:
        return F.struct(F.lit(analysis).alias("analysis"), name.alias("group_name"))

    groups = F.array(group("type", F.col("type")),
                     group("decade", F.when(rated, decade_of("year", 10).cast("string"))),
                     group("country", F.when(rated, first_token("country"))))
    rating = F.coalesce(exact("imdb_rating"), F.lit(0).cast(EXACT_TYPE))
    return (staging.select("*", F.inline(groups)).select(*keep, *_GROUP, F.lit(1).cast("long").alias("n_titles"),
                           exact("imdb_rating").isNotNull().cast("long").alias("n_rated"), rating.alias("ratings"))
            .where(F.col("group_name").isNotNull()))


def _summed(shares: DataFrame, *by: str) -> DataFrame:
    return shares.groupBy(*by, *_GROUP).agg(*[F.sum(c).cast(shares.schema[c].dataType).alias(c) for c in _SUMS])


def _title_shares(raw: DataFrame) -> DataFrame:
    """`event_id`, an id as its events name it, and `shares`, what its raw rows add to the sums."""
    cleaned = raw.select(F.col("imdb_id").alias("event_id"), *clean_columns(raw))
    return _summed(_shares(cleaned, "event_id"), "event_id").groupBy("event_id") \
        .agg(F.collect_list(F.struct(*_GROUP, *_SUMS)).alias("shares"))


def start_sums(exports: DataFrame, root: str, source: str | None = None) -> None:
    """Store the sums over the exported catalogue, before any change."""
    none = _title_shares(exports.limit(0)).select(
        F.col("event_id").alias("imdb_id"), F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("update_id"), "shares")
    save_warehouse({"sums": _summed(_shares(clean_titles(exports))), "changed": none}, root, source)


def apply_changes(exports: DataFrame, feed: DataFrame, root: str) -> None:
    """Bring the stored sums up to date with a batch of events, in one commit.

    An event counts if it is later than the last one applied to its title, by (changed_at, update_id). So
    batches may come in any order, and again after a stop, without a change being applied twice.
    """
    spark = exports.sparkSession
    _, folders, source = latest_commit(spark, root)
    stored = open_warehouse(spark, root, register_views=False, folders=folders)
    applied = stored["changed"].select("imdb_id", F.struct("changed_at", "update_id").alias("applied"),
                                       F.col("shares").alias("removed"))
    events = winning_events(feed).join(applied, "imdb_id", "left") \
        .where(F.col("applied").isNull() | (F.struct("changed_at", "update_id") > F.col("applied")))
    added = _title_shares(events.where("action = 'upsert'")).toDF("imdb_id", "added")
    # exported rows count until the first event of their title
    first = events.where("applied IS NULL").select("imdb_id")
    exported = _title_shares(exports.join(first, "imdb_id", "left_semi")).toDF("imdb_id", "exported")
    nothing = F.array().cast(stored["changed"].schema["shares"].dataType)
    changes = (events.join(added, "imdb_id", "left").join(exported, "imdb_id", "left")
               .select("imdb_id", "changed_at", "update_id", F.coalesce("added", nothing).alias("shares"),
                       F.coalesce("removed", "exported", nothing).alias("removed")))
    ensure_checkpoint_dir(spark)
    changes = changes.checkpoint()
    plus = changes.select(F.inline("shares"))
    minus = changes.select(F.inline("removed")).select(*_GROUP, *[(-F.col(c)).alias(c) for c in _SUMS])
    sums = _summed(stored["sums"].unionByName(plus).unionByName(minus)).where("n_titles > 0")
    others = stored["changed"].join(changes, "imdb_id", "left_anti")
    save_warehouse({"sums": sums, "changed": others.unionByName(changes.drop("removed"))}, root, source)


def running_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Titles and mean rating of every type, decade and primary country, from the stored sums."""
    sums = open_warehouse(spark, root, register_views=False)["sums"]
    return sums.select(*_GROUP, "n_titles", rounded_ratio("ratings", "n_rated", 2).alias("avg_rating"))
