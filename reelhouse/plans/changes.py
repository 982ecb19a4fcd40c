"""Change feed and rating polls: deduplication, lateness, merging and latest metrics.

Feeds are at-least-once: a redelivered event is an identical copy of the row. Every
operator here is idempotent on such copies (max over a struct, or a deduplication on the
event id), and results depend on event time and id, never on arrival order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.catalogue import CATALOGUE_COLUMNS, FACT_COLUMNS
from reelhouse.functions.missing import null_if_marker
from reelhouse.functions.parse import parse_grouped_number, parse_score
from reelhouse.operators.keys import number_rows
from reelhouse.operators.latest import latest_by_key
from reelhouse.plans.analyses import score_z
from reelhouse.plans.clean import clean_titles

UPDATE_COLUMNS = ("update_id", "changed_at", "delivered_at", "action") + CATALOGUE_COLUMNS


def dedup_events(feed: DataFrame, event_id: str = "update_id") -> DataFrame:
    """One row per event id. Copies of an event are identical, so any one of them will do;
    the deduplication is an aggregate with map-side partial results, so a heavily repeated
    event is reduced before the shuffle."""
    return feed.dropDuplicates([event_id])


def late_events(feed: DataFrame, late_after_seconds: int = 24 * 3600) -> DataFrame:
    """Events delivered more than `late_after_seconds` after they happened, with lateness."""
    micros = F.unix_micros("delivered_at") - F.unix_micros("changed_at")
    return (dedup_events(feed)
            .where(micros > F.lit(late_after_seconds * 1_000_000))
            .select("update_id", "imdb_id", "changed_at", "delivered_at",
                    F.floor(micros / F.lit(1_000_000)).cast("long").alias("lateness_seconds")))


def winning_events(feed: DataFrame) -> DataFrame:
    """Per imdb_id the winning event: greatest changed_at, ties by greatest update_id.

    Arrival time plays no part, so late events win when they are the latest change.
    """
    cols = ["action"] + [c for c in CATALOGUE_COLUMNS if c != "imdb_id"]
    return latest_by_key(feed.where(F.col("imdb_id").isNotNull()), ["imdb_id"],
                         ["changed_at", "update_id"], cols)


def merge_catalogue(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the change feed to exported rows and clean the result into staging rows.

    Export rows of an id with events are replaced by the winning event: its 16 catalogue
    columns when it is an upsert, nothing when it is a delete. Rows of other ids (null ids
    and repeats included) pass through. A function of the inputs only, so applying the same
    feed again, or rerunning after a stop, gives the same rows.
    """
    winners = winning_events(feed)
    kept = exports.select(*CATALOGUE_COLUMNS).join(winners.select("imdb_id"), "imdb_id", "left_anti")
    upserts = winners.where(F.col("action") == "upsert").select(*CATALOGUE_COLUMNS)
    return clean_titles(kept.select(*CATALOGUE_COLUMNS).unionByName(upserts))


def parsed_polls(polls: DataFrame) -> DataFrame:
    """Polls once per poll_id with scores and votes parsed (markers nulled first)."""
    return dedup_events(polls, "poll_id").select(
        "poll_id", "imdb_id", "polled_at",
        parse_score(null_if_marker("imdb_rating")).alias("imdb_rating"),
        parse_grouped_number(null_if_marker("imdb_votes")).alias("imdb_votes"),
        parse_score(null_if_marker("metascore")).alias("metascore"),
    )


def _latest_present(value: str) -> Column:
    """The value of the latest poll (by polled_at, then poll_id) where it parsed."""
    present = F.col(value).isNotNull()
    return F.max(F.when(present, F.struct("polled_at", "poll_id", value)))[value]


def latest_metrics_of(parsed: DataFrame, *by: Column | str) -> DataFrame:
    """Latest parsed values, last poll time and number of polls by title, or by the columns given."""
    return parsed.groupBy(*(by or ["imdb_id"])).agg(
        F.max("polled_at").alias("last_polled_at"),
        _latest_present("imdb_rating").alias("imdb_rating"),
        _latest_present("imdb_votes").alias("imdb_votes"),
        _latest_present("metascore").alias("metascore"),
        F.count(F.lit(1)).alias("n_polls"),
    )


def latest_title_metrics(polls: DataFrame) -> DataFrame:
    """Per title: last poll time, latest parsed rating, votes and metascore, poll count.

    A poll whose value does not parse never replaces an earlier real value.
    """
    return latest_metrics_of(parsed_polls(polls))


def utc_month(ts: str) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def monthly_vote_growth(polls: DataFrame) -> DataFrame:
    """Peak parsed vote count per title and UTC month, and growth over the title's previous
    month with a count. The ordered window runs per title over its months, not its polls."""
    monthly = (parsed_polls(polls).groupBy("imdb_id", utc_month("polled_at").alias("month"))
               .agg(F.max("imdb_votes").alias("max_votes"), F.count(F.lit(1)).alias("n_polls"))
               .where(F.col("max_votes").isNotNull()))
    previous = F.lag("max_votes").over(Window.partitionBy("imdb_id").orderBy("month"))
    return monthly.select("imdb_id", "month", "max_votes",
                          (F.col("max_votes") - previous).alias("growth"), "n_polls")


def vote_velocity_outliers(polls: DataFrame, staging: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Months in which a title's votes grew more than `threshold` deviations above the mean growth of its
    type, to flag campaigns or data errors. A title with several types is judged in each."""
    types = (staging.where(F.col("imdb_id").isNotNull() & F.col("type").isNotNull())
             .select("imdb_id", F.col("type").alias("type_name")).distinct())
    growth = monthly_vote_growth(polls).where(F.col("growth").isNotNull()).join(types, "imdb_id")
    return (score_z(growth, "growth", by=["type_name"]).where(F.col("z") > threshold)
            .select("imdb_id", "month", "type_name", "growth", F.round("z", 2).alias("z_score")))


def refresh_fact_metrics(fact: DataFrame, metrics: DataFrame) -> DataFrame:
    """Fact rows with rating, votes and metascore replaced by the latest polled values where
    those exist; all other rows and columns unchanged."""
    m = metrics.select("imdb_id", F.col("imdb_rating").alias("_r"), F.col("imdb_votes").alias("_v"),
                       F.col("metascore").alias("_m"))
    joined = fact.join(m, "imdb_id", "left")
    return joined.select(*[
        F.coalesce("_r", "imdb_rating").alias("imdb_rating") if c == "imdb_rating" else
        F.coalesce("_v", "imdb_votes").alias("imdb_votes") if c == "imdb_votes" else
        F.coalesce("_m", "metascore").alias("metascore") if c == "metascore" else F.col(c)
        for c in FACT_COLUMNS
    ])


def title_version_history(feed: DataFrame) -> DataFrame:
    """Every event of the change feed as a version of its title, with the interval during
    which it was the title's current state.

    Versions are ordered per title by (changed_at, update_id). valid_to is the changed_at of
    the title's next version, null for its latest; is_current marks the latest. Instead of a
    window per title, which would put all versions of a heavily revised title into one task,
    the events are numbered in one distributed sort and each is joined to the event numbered
    after it, a join on a unique key.
    """
    events = dedup_events(feed).where(F.col("imdb_id").isNotNull()).select(
        "imdb_id", "update_id", "changed_at", "action", "title", "type", "added_at")
    numbered = number_rows(events, [F.col("imdb_id"), F.col("changed_at"), F.col("update_id")], "_pos")
    following = numbered.select(F.col("_pos").alias("_prev"), F.col("imdb_id").alias("_next_id"),
                                F.col("changed_at").alias("_next_at"))
    firsts = numbered.groupBy("imdb_id").agg(F.min("_pos").alias("_first"))
    linked = numbered.join(following, numbered["_pos"] + 1 == following["_prev"], "left")
    same_title = F.col("_next_id") == F.col("imdb_id")
    return (linked.join(firsts, "imdb_id")
            .select("imdb_id", (F.col("_pos") - F.col("_first") + 1).alias("version"), "update_id",
                    "action", F.col("changed_at").alias("valid_from"),
                    F.when(same_title, F.col("_next_at")).alias("valid_to"),
                    F.coalesce(~same_title, F.lit(True)).alias("is_current"),
                    "title", "type", "added_at"))


def title_change_log(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """Every field that an upsert of the change feed changed, with the texts before and after.

    An upsert is compared with the title's previous one, by changed_at, then update_id; the first one with
    all export rows of its title, and not at all if there are none. A text counts as changed if it is in none
    of them; missing markers count as null. `old_values` holds the distinct texts before, in order. As in
    `title_version_history`, events meet their predecessor by number, not in a window per title.
    """
    texts = [c for c in CATALOGUE_COLUMNS if c != "imdb_id"]
    upserts = dedup_events(feed.where((F.col("action") == "upsert") & F.col("imdb_id").isNotNull())).select(
        "update_id", "imdb_id", "changed_at", *[null_if_marker(c).alias(c) for c in texts])
    numbered = number_rows(upserts, [F.col("imdb_id"), F.col("changed_at"), F.col("update_id")], "_pos")

    def before(values: Callable[[str], Column], missing: Callable[[str], Column]) -> Column:
        return F.array(*[F.struct(values(c).alias("texts"), missing(c).alias("missing")) for c in texts]).alias("_before")

    previous = numbered.select((F.col("_pos") + 1).alias("_pos"), F.col("imdb_id").alias("_id"), before(
        lambda c: F.array_compact(F.array(c)), lambda c: F.col(c).isNull()))
    exported = exports.select("imdb_id", *[null_if_marker(c).alias(c) for c in texts]).groupBy("imdb_id").agg(before(
        lambda c: F.array_sort(F.collect_set(c)), lambda c: F.bool_or(F.col(c).isNull())))
    linked = numbered.join(previous, "_pos", "left")
    follows = F.col("_id").eqNullSafe(F.col("imdb_id"))
    compared = linked.where(follows).drop("_id", "_pos").unionByName(
        linked.where(~follows).drop("_id", "_pos", "_before").join(exported, "imdb_id"))

    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_before")[i]["texts"].alias("old_values"),
                                F.col("_before")[i]["missing"].alias("missing"), F.col(c).alias("new_value"))
                       for i, c in enumerate(texts)])
    changed = F.filter(fields, lambda f: F.when(f["new_value"].isNull(), ~f["missing"])
                       .otherwise(~F.array_contains(f["old_values"], f["new_value"])))
    return (compared.select("update_id", "imdb_id", "changed_at", F.explode(changed).alias("field"))
            .select("update_id", "imdb_id", "changed_at", "field.column_name", "field.old_values", "field.new_value"))


def rating_drift(polls: DataFrame) -> DataFrame:
    """Per title: rating and votes at its first and latest poll where each parses, their
    change, and the polls between them.

    First and latest are min and max over (polled_at, poll_id, value) structs, so the job is
    one aggregate with map-side partial results, whatever the number of polls of a title.
    """
    parsed = parsed_polls(polls)

    def first_last(value: str):
        present = F.when(F.col(value).isNotNull(), F.struct("polled_at", "poll_id", value))
        return F.min(present)[value], F.max(present)[value]

    first_r, last_r = first_last("imdb_rating")
    first_v, last_v = first_last("imdb_votes")
    per = parsed.groupBy("imdb_id").agg(
        F.min("polled_at").alias("first_polled_at"), F.max("polled_at").alias("last_polled_at"),
        first_r.alias("first_rating"), last_r.alias("last_rating"),
        first_v.alias("first_votes"), last_v.alias("last_votes"),
        F.count(F.lit(1)).alias("n_polls"))
    return per.select(
        "imdb_id", "first_polled_at", "last_polled_at", "first_rating", "last_rating",
        F.round(F.col("last_rating") - F.col("first_rating"), 1).alias("rating_change"),
        "first_votes", "last_votes", (F.col("last_votes") - F.col("first_votes")).alias("votes_change"),
        "n_polls")


def delete_share_by_month(feed: DataFrame) -> DataFrame:
    """Change events per UTC month of change time: events, deletes and the deletes' share."""
    events = dedup_events(feed)
    per = events.groupBy(utc_month("changed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("action") == "delete").alias("n_deletes"))
    return per.select("month", "n_events", "n_deletes",
                      F.round(F.col("n_deletes") / F.col("n_events"), 4).alias("delete_share")).orderBy("month")


def catalogue_as_of(exports: DataFrame, feed: DataFrame, as_of: str) -> DataFrame:
    """The cleaned catalogue as it stood at `as_of` (an ISO timestamp, UTC): the exports with
    every change event up to and including that time applied, later events ignored."""
    instant = dt.datetime.fromisoformat(as_of)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    until = F.timestamp_micros(F.lit(micros))
    return merge_catalogue(exports, feed.where(F.col("changed_at") <= until))


def stale_poll_titles(polls: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Titles whose latest poll is more than `max_age_days` older than the newest poll of
    all, with that age in whole days: the titles due for a new poll."""
    latest = polls.groupBy("imdb_id").agg(F.max("polled_at").alias("last_polled_at"),
                                          F.countDistinct("poll_id").alias("n_polls"))
    newest = polls.select(F.max("polled_at")).scalar()
    day = 86_400_000_000
    age = F.unix_micros(newest) - F.unix_micros("last_polled_at")
    return (latest.where(age > max_age_days * day)
            .select("imdb_id", "last_polled_at", F.floor(age / F.lit(day)).cast("long").alias("age_days"),
                    "n_polls"))
