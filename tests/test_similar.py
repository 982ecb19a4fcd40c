"""Rows with most in common, against a comparison of all pairs, and the log of changed fields."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reelhouse.catalogue import CATALOGUE_COLUMNS
from reelhouse.plans import changes


def _by_pairs(rows, k):
    want = set()
    for key, main, minor in rows:
        shared = [(-len(set(main or ()) & set(m or ()) - {None}), -len(set(minor or ()) & set(n or ()) - {None}), other)
                  for other, m, n in rows if other != key]
        for place, (a, b, other) in enumerate(sorted(s for s in shared if s[0])[:k]):
            want.add((key, place + 1, other, -a, -b))
    return want


def test_changed_fields_are_listed_with_the_texts_before(spark):
    schema = ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS)
    at = dt.datetime(2026, 1, 1)

    def row(**texts):
        return tuple(texts.get(c) for c in CATALOGUE_COLUMNS)

    exports = spark.createDataFrame([row(imdb_id="t1", title="B", year="1999"), row(imdb_id="t1", title="A", year="N/A"),
                                     row(imdb_id="t1", title="A", year="N/A")], schema)
    events = [(1, at, at, "upsert", *row(imdb_id="t1", title="C", year="")),  # a missing year is known
              (2, at, at, "upsert", *row(imdb_id="t1", title="N/A", year="2000")),
              (2, at, at, "upsert", *row(imdb_id="t1", title="N/A", year="2000")),  # delivered again
              (3, at, at, "delete", *row(imdb_id="t1")),
              (4, at, at, "upsert", *row(imdb_id="t1", title="null", year="2000", type="movie")),
              (5, at, at, "upsert", *row(imdb_id="new", title="D")),  # nothing to compare with
              (6, at, at, "upsert", *row(imdb_id="new", title="E"))]
    feed = spark.createDataFrame(events, f"update_id long, changed_at timestamp, delivered_at timestamp, action string, {schema}")
    got = {(r.update_id, r.imdb_id, r.column_name, tuple(r.old_values), r.new_value)
           for r in changes.title_change_log(exports, feed).collect()}
    assert got == {(1, "t1", "title", ("A", "B"), "C"), (2, "t1", "title", ("C",), None), (2, "t1", "year", (), "2000"),
                   (4, "t1", "type", (), "movie"), (6, "new", "title", ("D",), "E")}
