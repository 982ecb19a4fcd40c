"""Stored tables that jobs refresh: whole loads, compacted logs, running sums and monthly summaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelhouse.catalogue import CATALOGUE_COLUMNS
from reelhouse.plans import changes, jobs, nightly, polled, running
from reelhouse.session import new_run_dir
from reelhouse.sources import event_log
from reelhouse.sources.warehouse import open_warehouse
from tests.compare import rows_of

KEY, ORDER = ["imdb_id"], ["changed_at", "update_id"]


def _parts(df, key, n=3):
    """The rows in `n` parts by a hash, the last part a second time."""
    parts = [df.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]
    return [*parts, parts[-1]]


def test_a_log_reads_the_same_before_during_and_after_compaction(spark, sf0001, monkeypatch):
    feed = jobs.title_updates(spark, sf0001).select(*changes.UPDATE_COLUMNS)
    want = rows_of(event_log.latest_by_key(feed, KEY, ORDER).select(*feed.columns).collect())
    root = new_run_dir(spark, "log_test")

    def read():
        return rows_of(event_log.last_events(spark, root, KEY, ORDER).collect())

    first, *others = _parts(feed, "update_id")
    event_log.append_events(first, root)
    event_log.compact_log(spark, root, KEY, ORDER)
    for part in others:
        event_log.append_events(part, root)
    assert read() == want
    with monkeypatch.context() as stopped:
        stopped.setattr(event_log, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            event_log.compact_log(spark, root, KEY, ORDER)
    assert read() == want
    seen = event_log.latest_commit(spark, root)
    event_log.compact_log(spark, root, KEY, ORDER)
    assert read() == want and len(open_warehouse(spark, root, False)) == 1
    with monkeypatch.context() as late:  # a second compaction that began before the first one's commit
        late.setattr(event_log, "latest_commit", lambda *_: seen)
        event_log.compact_log(spark, root, KEY, ORDER)
    assert read() == want


def test_merging_a_compacted_log_equals_merging_the_feed(spark, sf0001):
    exports, feed = jobs.raw_exports(spark, sf0001), jobs.title_updates(spark, sf0001)
    assert rows_of(changes.merge_catalogue(exports, jobs.compact_changelog(spark, sf0001)).collect()) == \
        rows_of(changes.merge_catalogue(exports, feed).collect())


def test_running_sums_take_changes_in_any_order(spark, sf0001, monkeypatch):
    exports, feed = jobs.raw_exports(spark, sf0001), jobs.title_updates(spark, sf0001)
    results = []
    for seed in (None, 1, 2):
        root = new_run_dir(spark, "sums_test")
        running.start_sums(exports, root)
        parts = [feed] if seed is None else _parts(feed, "update_id")
        random.Random(seed).shuffle(parts)
        for part in parts:
            running.apply_changes(exports, part, root)
        results.append(rows_of(running.running_aggregates(spark, root).collect()))
    assert results[0] == results[1] == results[2]
    with monkeypatch.context() as stopped:
        stopped.setattr(running, "save_warehouse", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            running.apply_changes(exports, feed, root)
    assert rows_of(running.running_aggregates(spark, root).collect()) == results[0]


def test_groups_go_with_their_last_title(spark):
    # made-up titles for the test
    def row(imdb_id, kind, rating):
        given = {"imdb_id": imdb_id, "type": kind, "imdb_rating": rating, "country": "Chad", "year": "1999"}
        return tuple(given.get(c) for c in CATALOGUE_COLUMNS)

    schema = ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS)
    exports = spark.createDataFrame([row("t1", "movie", "5.0"), row("t1", "movie", "6.0"), row("t2", "series", "N/A")], schema)
    feed = spark.createDataFrame([(1, "delete", *row("t1", None, None)), (2, "upsert", *row("t3", "movie", "9.0")),
                                  (3, "delete", *row("t4", None, None)), (4, "delete", *row("t2", None, None))],
                                 f"update_id long, action string, {schema}") \
        .withColumn("changed_at", F.timestamp_seconds("update_id"))
    root = new_run_dir(spark, "sums_test")
    running.start_sums(exports, root)
    before = {tuple(r) for r in running.running_aggregates(spark, root).collect()}
    assert before == {("type", "movie", 2, 5.5), ("type", "series", 1, None), ("decade", "1990", 2, 5.5),
                      ("country", "Chad", 2, 5.5)}
    running.apply_changes(exports, feed, root)
    after = {tuple(r) for r in running.running_aggregates(spark, root).collect()}
    assert after == {("type", "movie", 1, 9.0), ("decade", "1990", 1, 9.0), ("country", "Chad", 1, 9.0)}


def test_a_stopped_nightly_run_leaves_the_warehouse(spark, sf0001, monkeypatch):
    inputs = jobs.raw_exports(spark, sf0001), jobs.title_updates(spark, sf0001), jobs.rating_polls(spark, sf0001)
    root = new_run_dir(spark, "nightly_test")

    def stored():
        return {name: rows_of(df.collect()) for name, df in open_warehouse(spark, root, False).items()}

    nightly.refresh_warehouse(*inputs, root)
    first = stored()
    assert len(first) == 8 and first["analyses"]
    with monkeypatch.context() as stopped:
        stopped.setattr(nightly, "results_as_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.refresh_warehouse(inputs[0].limit(5), *inputs[1:], root)
    assert stored() == first
    nightly.refresh_warehouse(*inputs, root)
    assert stored() == first


def test_without_changes_and_polls_nothing_moves(spark, sf0001):
    exports, feed, polls = (jobs.raw_exports(spark, sf0001), jobs.title_updates(spark, sf0001),
                            jobs.rating_polls(spark, sf0001))
    after = nightly.refresh_warehouse(exports, feed.limit(0), polls.limit(0), new_run_dir(spark, "nightly_test"))
    rows = nightly.moved_by_type(jobs.stored_warehouse(spark, sf0001), after).collect()
    assert rows and all((r.n_before, r.avg_rating_before) == (r.n_after, r.avg_rating_after) for r in rows)


@pytest.fixture
def export_folder(tmp_path):
    # made-up export files for the test
    header = ",".join(CATALOGUE_COLUMNS)

    def line(title, votes):
        return ",".join({"title": title, "imdb_votes": votes, "imdb_id": "t1"}.get(c, "") for c in CATALOGUE_COLUMNS)

    files = {
        "good.csv": [header, line("A", '"1,234"'), line("B", "N/A"), line("C", "")],
        "lines.csv": ["\ufeff" + header + "\r", line('"Two\r\nlines"', "7") + "\r"],
        "votes.csv": [header, line("D", "1.2K"), line("E", "5"), line("F", '"N/A "'), line("G", "1.2K")],
        "short.csv": [header.replace(",awards", "").replace(",rated", ""), "t5,H"],
        "empty.csv": [header],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    return str(tmp_path)


def test_files_are_loaded_whole_or_refused(spark, export_folder):
    root = new_run_dir(spark, "load_test")
    report = {r.file_name: tuple(r)[1:] for r in nightly.load_strictly(spark, export_folder, root).collect()}
    assert report == {"good.csv": (3, 0, 0, True), "lines.csv": (1, 0, 0, True), "votes.csv": (4, 0, 3, False),
                      "short.csv": (1, 2, 0, False), "empty.csv": (0, 0, 0, True)}
    tables = open_warehouse(spark, root, False)
    assert {r.title for r in tables["staging"].collect()} == {"A", "B", "C", "Two\nlines"}
    assert {tuple(r) for r in tables["refused_values"].collect()} == {("votes.csv", "1.2K", 2), ("votes.csv", "N/A ", 1)}


def test_summaries_take_new_months_and_repeated_polls(spark, sf001):
    polls = jobs.rating_polls(spark, sf001)
    cut = polls.agg(F.expr("timestamp_micros(int(unix_micros(percentile_approx(polled_at, 0.6)) / 1000000) * 1000000L)")) \
        .first()[0]
    stored = polled.month_sketches(polls.where(F.col("polled_at") < cut)).checkpoint()
    both = polled.month_sketches(polls.where(F.col("polled_at") >= cut), stored)
    again = polled.month_sketches(polls, both)
    exact = polls.select("imdb_id", changes.utc_month("polled_at").alias("m")).distinct().toPandas()
    for sketches in (both, again):
        spans = polled.titles_by_span(sketches).collect()
        months = exact["m"].nunique()
        assert len(spans) == months * (months + 1) // 2
        for r in spans:
            n = exact[(exact["m"] >= r.first_month) & (exact["m"] <= r.last_month)]["imdb_id"].nunique()
            assert abs(r.n_titles_est - n) <= 0.05 * n


def test_scores_at_versions_of_a_title_with_most_polls(spark):
    # made-up polls for the test: one title has nearly all of them
    polls = [(i, "hot", 3600 * i, f"{i % 9}.5" if i % 4 else "N/A", None, None) for i in range(2000)]
    polls += [(9000, "cold", 50, "7.0", "1,000", "x")]
    feed = [(i, "hot", 3600 * 40 * i + i % 2) for i in range(50)] + [(98, "cold", 49), (99, "cold", 50), (100, "none", 60)]
    poll_rows = spark.createDataFrame(polls, "poll_id long, imdb_id string, s long, imdb_rating string, imdb_votes string, "
                                             "metascore string").withColumn("polled_at", F.timestamp_seconds("s"))
    events = spark.createDataFrame(feed, "update_id long, imdb_id string, s long") \
        .withColumn("changed_at", F.timestamp_seconds("s"))
    got = {r.update_id: (r.poll_id, r.imdb_rating, r.imdb_votes) for r in polled.ratings_at_versions(events, poll_rows).collect()}
    for update_id, title, at in feed:
        known = [p for p in polls if p[1] == title and p[2] <= at]
        rated = [float(p[3]) for p in known if p[3] != "N/A"]
        votes = 1000.0 if title == "cold" and known else None
        assert got[update_id] == (known[-1][0] if known else None, rated[-1] if rated else None, votes)
