"""What the rating polls say over time: monthly snapshots, scores at each change, titles per span of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.changes import dedup_events, latest_metrics_of, parsed_polls, utc_month

METRICS = ("imdb_rating", "imdb_votes", "metascore")


def monthly_metrics(polls: DataFrame) -> DataFrame:
    """Every title's rating, votes and metascore as known at the end of each UTC month.

    One row for each month from the title's first poll to the newest poll of all. Values come from the
    latest poll up to then in which they parse. `n_polls` counts the title's polls within the month. Polls
    are first reduced to one row a title and month with polls; each of these then fills the months up to
    the title's next one.
    """
    parsed = parsed_polls(polls)
    month = utc_month("polled_at")
    polled = latest_metrics_of(parsed, "imdb_id", month.alias("month"))
    titles = Window.partitionBy("imdb_id").orderBy("month")
    newest = polls.select(utc_month(F.max("polled_at"))).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(titles), -1), newest)
    filled = polled.select("imdb_id", F.col("month").alias("polled_month"), "n_polls", until.alias("until"),
                           *[F.last(c, ignorenulls=True).over(titles).alias(c) for c in METRICS])
    every = F.explode(F.sequence("polled_month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return filled.select("*", every).select(
        "imdb_id", "month", *METRICS,
        F.when(F.col("month") == F.col("polled_month"), F.col("n_polls")).otherwise(0).alias("n_polls"))


def ratings_at_versions(feed: DataFrame, polls: DataFrame) -> DataFrame:
    """The scores known of a title when each of its change events happened, for every event once.

    `poll_id` is the title's latest poll up to then; each score is from the latest one in which it parses.
    All are null before the first poll. Polls and events are put in order title by title and day by day,
    and what a day begins with comes from one row for each earlier day. So no task needs all polls of a
    title, however often it is polled.
    """
    events = dedup_events(feed).select("imdb_id", F.col("changed_at").alias("at"), "update_id")
    both = parsed_polls(polls).withColumnRenamed("polled_at", "at").unionByName(events, allowMissingColumns=True) \
        .withColumn("day", F.floor(F.unix_micros("at") / F.lit(86_400_000_000)))
    values = ("poll_id", *METRICS)

    def latest(value: str) -> Column:
        found = F.struct("at", "poll_id", F.col(value).alias("value"))
        return F.max(F.when(F.col(value).isNotNull(), found))["value"].alias(value)

    days = both.groupBy("imdb_id", "day").agg(*map(latest, values))
    earlier = Window.partitionBy("imdb_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    begins = days.select("imdb_id", "day", *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in values])
    # polls stand before the events of the same moment
    so_far = Window.partitionBy("imdb_id", "day").orderBy("at", F.col("poll_id").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.select("imdb_id", "day", "at", "update_id",
                        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in values])
    return known.where("update_id IS NOT NULL").join(begins, ["imdb_id", "day"]).select(
        "update_id", "imdb_id", F.col("at").alias("changed_at"),
        *[F.coalesce(c, f"{c}_before").alias(c) for c in values])


def month_sketches(polls: DataFrame, earlier: DataFrame | None = None, log2_buckets: int = 14) -> DataFrame:
    """`month` and `titles`, a sketch of the distinct titles polled in it, merged with `earlier` sketches.

    Polls that are in a sketch already change nothing, so only new polls have to be read to add them. The
    usual error of a count is 1.04 by the root of the number of buckets: 0.8 percent.
    """
    new = polls.groupBy(utc_month("polled_at").alias("month")) \
        .agg(F.hll_sketch_agg("imdb_id", log2_buckets).alias("titles"))
    if earlier is None:
        return new
    return earlier.unionByName(new).groupBy("month").agg(F.hll_union_agg("titles").alias("titles"))


def titles_by_span(sketches: DataFrame) -> DataFrame:
    """Distinct titles, estimated, for every span from one month of `sketches` to another or the same."""
    months = sketches.select(F.collect_list("month")).scalar()  # as many as the calendar has
    spans = sketches.select("titles", F.col("month").alias("last_month"), F.explode(months).alias("first_month")) \
        .where("first_month <= last_month")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("titles").over(so_far)
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(merged).cast("double").alias("n_titles_est"))
