"""Constant columns, numbers out of range and times just past a limit, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.parse import parse_score
from reelhouse.functions.stats import rounded_mean
from reelhouse.plans import analyses, changes, reports
from reelhouse.plans.model import Warehouse
from reelhouse.streaming import feeds


@pytest.fixture(scope="module")
def constant(spark):
    """100 facts of one type, all rated 6.6, in four partitions; metascore and runtime vary."""
    fact = spark.range(100, numPartitions=4).select(
        F.concat(F.lit("tt"), "id").alias("imdb_id"), F.lit("t").alias("title"), F.lit(1).alias("type_sk"),
        F.lit(6.6).alias("imdb_rating"), (F.col("id") % 7 + 50.0).alias("metascore"),
        (F.col("id") % 5 + 90.0).alias("runtime_min"), F.lit(10.0).alias("imdb_votes"))
    types = spark.createDataFrame([(1, "movie")], "type_sk int, type_name string")
    return Warehouse(None, types, None, None, None, None, fact)


def test_constant_ratings_correlate_with_nothing(constant):
    assert analyses.metric_correlations(constant).first()[:3] == (None, None, None)
    assert all(r["r"] is None for r in reports.correlations_long(constant).collect())


def test_constant_ratings_have_no_score(constant):
    for found in (analyses.rating_outliers(constant), analyses.zscore_within_type(constant),
                  reports.zscore_series(constant)):
        assert {(r["z_score"], r["category"]) for r in found.collect()} == {(None, "normal")}


def test_fit_to_constant_columns(constant):
    fit = analyses.rating_metascore_fit(constant).first()
    assert fit["r_squared"] is None and fit["slope"] == pytest.approx(0) and fit["n_rows"] == 100
    flat = Warehouse(None, None, None, None, None, None,
                     constant.fact_titles.withColumn("metascore", F.lit(6.6)).withColumn(
                         "imdb_rating", F.rand(1)))
    assert analyses.rating_metascore_fit(flat).first()[:3] == (None, None, None)


def test_labels_of_outliers_can_be_named(constant):
    found = analyses.rating_outliers(constant, labels=("up", "down", "usual")).collect()
    assert {r["category"] for r in found} == {"usual"}


def test_numbers_out_of_range(spark):
    rows = spark.createDataFrame([("9" * 400,), ("7.5",), ("-" + "9" * 400,)], "v string")
    assert [r[0] for r in rows.select(parse_score("v")).collect()] == [None, 7.5, None]
    minutes = spark.createDataFrame([(1e25,), (90.0,), (100.0,)], "v double")
    assert minutes.select(rounded_mean("v", 0)).first()[0] == 95


def test_a_poll_half_a_day_past_the_limit_is_stale(spark):
    newest = dt.datetime(2026, 5, 1)
    polls = spark.createDataFrame(
        [(1, "new", newest), (2, "late", newest - dt.timedelta(days=90, hours=12)),
         (3, "just", newest - dt.timedelta(days=90))], "poll_id long, imdb_id string, polled_at timestamp")
    assert [(r["imdb_id"], r["age_days"]) for r in changes.stale_poll_titles(polls).collect()] == [("late", 90)]


def test_hourly_counts_keep_events_delivered_in_any_order(spark, tmp_path):
    start = dt.datetime(2026, 3, 10)
    events = [(i, start, start + dt.timedelta(hours=h), "upsert", f"tt{i}")
              for i, h in enumerate((100, 90, 60, 18, 18))]
    for event in [*events, events[0]]:
        row = spark.createDataFrame([event], "update_id long, changed_at timestamp, delivered_at timestamp, "
                                             "action string, imdb_id string")
        for field in feeds.UPDATE_SCHEMA:
            if field.name not in row.columns:
                row = row.withColumn(field.name, F.lit(None).cast(field.dataType))
        row.select(*feeds.UPDATE_SCHEMA.names).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    found = feeds.stream_hourly_update_counts(spark, str(tmp_path / "feed"), str(tmp_path / "state")).collect()
    assert [(r["n_upserts"], r["n_titles"]) for r in found] == [(5, 5)]
