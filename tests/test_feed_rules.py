"""Change-feed and poll rules on rows the tests build."""

from __future__ import annotations

import datetime as dt

from reelhouse.catalogue import CATALOGUE_COLUMNS
from reelhouse.plans import changes
from reelhouse.streaming.feeds import POLL_SCHEMA, UPDATE_SCHEMA

T0 = dt.datetime(2025, 5, 1, 12, 0, 0)


def _event(uid, changed, delivered):
    # made-up change event for the test
    return (uid, changed, delivered, "delete", "tt1", *[None] * (len(CATALOGUE_COLUMNS) - 1))


def test_lateness_is_strictly_more_than_the_threshold(spark):
    day = dt.timedelta(days=1)
    rows = [_event(1, T0, T0 + day), _event(2, T0, T0 + day + dt.timedelta(seconds=1)),
            _event(2, T0, T0 + day + dt.timedelta(seconds=1)), _event(3, T0, T0 + 3 * day + dt.timedelta(microseconds=999_999))]
    feed = spark.createDataFrame(rows, UPDATE_SCHEMA)
    got = sorted((r["update_id"], r["lateness_seconds"]) for r in changes.late_events(feed).collect())
    assert got == [(2, 86401), (3, 3 * 86400)]


def test_monthly_growth_skips_months_without_counts(spark):
    # made-up polls for the test
    polls = [(1, "tt1", T0, "7.0", "100", None), (2, "tt1", T0 + dt.timedelta(days=2), "7.0", "120", None),
             (3, "tt1", T0 + dt.timedelta(days=31), "7.0", "N/A", None),
             (4, "tt1", T0 + dt.timedelta(days=62), "7.0", "90", None),
             (4, "tt1", T0 + dt.timedelta(days=62), "7.0", "90", None)]
    df = spark.createDataFrame(polls, POLL_SCHEMA)
    got = [tuple(r) for r in changes.monthly_vote_growth(df).orderBy("month").collect()]
    assert got == [("tt1", dt.date(2025, 5, 1), 120.0, None, 2), ("tt1", dt.date(2025, 7, 1), 90.0, -30.0, 1)]


def test_latest_metrics_keep_real_values_over_unparsed_polls(spark):
    polls = [(1, "tt1", T0, "6.5", "1,000", "55"), (2, "tt1", T0 + dt.timedelta(days=1), "N/A", "n/a", "")]
    got = [tuple(r) for r in changes.latest_title_metrics(spark.createDataFrame(polls, POLL_SCHEMA)).collect()]
    assert got == [("tt1", T0 + dt.timedelta(days=1), 6.5, 1000.0, 55.0, 2)]
