"""Streams over feeds the tests build: late and redelivered events, deletes, restarts."""

from __future__ import annotations

import datetime as dt
from functools import partial
from pathlib import Path

import pytest

from reelhouse.catalogue import CATALOGUE_COLUMNS
from reelhouse.session import new_run_dir
from reelhouse.streaming import changelog, feeds
from tests.compare import rows_of

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def _event(uid, imdb_id, changed_h, delivered_h, action="upsert", type_="movie",
           added="May 1, 2024", title=None):
    # made-up change events for the test
    values = {c: None for c in CATALOGUE_COLUMNS}
    values["imdb_id"] = imdb_id
    if action == "upsert":
        values.update(title=title or f"Title {uid}", type=type_, added_at=added, imdb_rating="7.0")
    return (uid, T0 + dt.timedelta(hours=changed_h), T0 + dt.timedelta(hours=delivered_h), action,
            *[values[c] for c in CATALOGUE_COLUMNS])


def _write(spark, folder, name, events):
    spark.createDataFrame(events, feeds.UPDATE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_latest_change_wins_and_restart_resumes(spark):
    run = new_run_dir(spark, "stream_test")
    source = f"{run}/feed"
    _write(spark, source, "b0", [
        _event(1, "tt1", 0, 0, title="first"),
        _event(2, "tt2", 0, 0),
        _event(3, "tt2", 1, 1, action="delete"),
        _event(3, "tt2", 1, 1, action="delete"),          # redelivered copy
    ])
    _write(spark, source, "b1", [
        _event(4, "tt1", 5, 6, title="newest"),
        _event(5, "tt1", 2, 30, title="late but older"),  # arrives a day late, changed earlier
        _event(6, "tt3", 3, 3, type_="series"),
    ])
    state = f"{run}/state"
    got = {r["imdb_id"]: r["title"] for r in feeds.stream_title_upserts(spark, f"{source}/*", state).collect()}
    assert got == {"tt1": "newest", "tt3": "Title 6"}

    _write(spark, source, "b2", [_event(7, "tt3", 2, 40, action="delete"),     # older than the upsert
                                 _event(8, "tt1", 50, 50, action="delete")])
    got = {r["imdb_id"]: r["title"] for r in feeds.stream_title_upserts(spark, f"{source}/*", state).collect()}
    assert got == {"tt3": "Title 6"}


def test_additions_follow_revisions(spark):
    run = new_run_dir(spark, "stream_test")
    source = f"{run}/feed"
    _write(spark, source, "b0", [_event(1, "tt1", 0, 0, added="May 1, 2024"),
                                 _event(2, "tt2", 0, 0, added="May 2, 2024", type_="N/A")])
    _write(spark, source, "b1", [_event(3, "tt1", 1, 1, added="August 1, 2024")])
    rows = [tuple(r) for r in feeds.stream_additions_by_quarter(spark, f"{source}/*", f"{run}/state").collect()]
    assert rows == [(2024, 3, "movie", 1)]


def test_hourly_counts_keep_late_events_once(spark):
    run = new_run_dir(spark, "stream_test")
    source = f"{run}/feed"
    _write(spark, source, "b0", [_event(1, "tt1", 0, 0), _event(2, "tt2", 0.5, 1)])
    _write(spark, source, "b1", [_event(3, "tt1", 0.2, 70, action="delete"),   # three days late
                                 _event(3, "tt1", 0.2, 70, action="delete"),   # redelivered copy
                                 _event(4, "tt3", 5, 71)])
    rows = sorted(tuple(r) for r in feeds.stream_hourly_update_counts(spark, f"{source}/*", f"{run}/state").collect())
    assert rows == [(T0, 2, 1, 2), (T0 + dt.timedelta(hours=5), 1, 0, 1)]


def test_poll_metrics_ignore_older_and_unparsed_polls(spark):
    run = new_run_dir(spark, "stream_test")
    source = f"{run}/polls"
    # made-up polls for the test, stored out of time order
    polls = [(1, "tt1", T0 + dt.timedelta(days=5), "7.5", "1,000", "N/A"),
             (2, "tt1", T0, "6.0", "900", "55")]
    later = [(3, "tt1", T0 + dt.timedelta(days=6), "N/A", "unknown", "N/A"),
             (1, "tt1", T0 + dt.timedelta(days=5), "7.5", "1,000", "N/A"),      # stored twice
             (4, "tt1", T0 + dt.timedelta(days=1), "9.9", "5", "70")]
    spark.createDataFrame(polls, feeds.POLL_SCHEMA).coalesce(1).write.parquet(f"{source}/b0")
    spark.createDataFrame(later, feeds.POLL_SCHEMA).coalesce(1).write.parquet(f"{source}/b1")
    rows = [tuple(r) for r in feeds.stream_latest_title_metrics(spark, f"{source}/*", f"{run}/state").collect()]
    assert rows == [("tt1", T0 + dt.timedelta(days=6), 7.5, 1000.0, 70.0, 4)]


def test_incremental_additions_equal_a_recount_of_current_titles(spark, sf001):
    from pyspark.sql import functions as F

    from reelhouse.sources.tables import read_table

    run = new_run_dir(spark, "stream_test")
    feed = read_table(spark, sf001, "title_updates")
    # three files in an order unrelated to time, to exercise late events across batches
    for i in (2, 0, 1):
        feed.where(F.col("update_id") % 3 == i).coalesce(1).write.parquet(f"{run}/feed/b{i}")
    live = feeds.stream_additions_by_quarter(spark, f"{run}/feed/*", f"{run}/additions")
    recount = feeds.additions_of(feeds.stream_title_upserts(spark, f"{run}/feed/*", f"{run}/titles"))
    assert rows_of(live.collect()) == rows_of(recount.select("year", "quarter", "type_name", "n_added").collect())


@pytest.mark.parametrize("job", [feeds.stream_title_upserts, feeds.stream_additions_by_quarter,
                                 feeds.stream_hourly_update_counts])
def test_shortened_logs_give_the_same_results(spark, monkeypatch, job):
    run = new_run_dir(spark, "stream_test")
    batches = [[_event(10 * b + n, f"tt{n}", (7 * b + n) % 5, b, "delete" if (b + n) % 4 == 0 else "upsert",
                       added=f"May {b + 1}, 202{n}") for n in range(b, b + 3)] for b in range(4)]
    whole, short = f"{run}/whole", f"{run}/short"
    for first in (0, 2):  # the second time, the log goes on after a stored table
        for b in (first, first + 1):
            _write(spark, f"{run}/feed", f"b{b}", batches[b])
        want = rows_of(job(spark, f"{run}/feed/*", whole).collect())
        with monkeypatch.context() as soon:
            soon.setattr(feeds, "shorten_changelog", partial(changelog.shorten_changelog, longest=1))
            got = rows_of(job(spark, f"{run}/feed/*", short).collect())
        assert got == want and want
        assert len(list(Path(short).glob("*_shortened"))) == 1


@pytest.mark.parametrize("job", [feeds.stream_title_upserts, feeds.stream_additions_by_quarter,
                                 feeds.stream_hourly_update_counts, feeds.stream_latest_title_metrics])
def test_many_files_are_taken_in_few_batches(spark, job):
    run = new_run_dir(spark, "stream_test")
    if job is feeds.stream_latest_title_metrics:  # made-up polls for the test
        rows = spark.createDataFrame([(n, f"tt{n % 5}", T0, "7.5", "1,000", "N/A") for n in range(30)], feeds.POLL_SCHEMA)
    else:
        rows = spark.createDataFrame([_event(n, f"tt{n % 5}", n, n) for n in range(30)], feeds.UPDATE_SCHEMA)
    rows.repartition(10).write.parquet(f"{run}/feed/b0")
    want = rows_of(job(spark, f"{run}/feed/*", f"{run}/by_file", 1).collect())
    assert rows_of(job(spark, f"{run}/feed/*", f"{run}/state").collect()) == want and want
    assert len(list(Path(f"{run}/by_file").glob("*/batch_id=*"))) > 4
    assert 1 < len(list(Path(f"{run}/state").glob("*/batch_id=*"))) <= 4
