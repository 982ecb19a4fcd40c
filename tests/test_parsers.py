"""Parsers and the missing-marker rule on hand-picked values, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import (
    MISSING_MARKERS,
    null_if_marker,
    parse_added_date,
    parse_grouped_number,
    parse_release_date,
    parse_runtime,
    parse_score,
    parse_start_year,
)
from reelhouse.functions.stats import band, shorten


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


CASES = {
    parse_runtime: [("97 min", 97.0), ("97min", 97.0), ("1 h 37 min", 1.0), ("0 h 30 min", 0.0),
                    ("007 min", 7.0), ("min", None), (None, None), ("", None)],
    parse_start_year: [("2018–", 2018), ("2011–2014", 2011), ("2011-2014", 2011), ("1999.0", 1999),
                       ("99", None), ("19999", 1999), (None, None)],
    parse_added_date: [("November 12, 2019", dt.date(2019, 11, 12)), ("MARCH 3, 2021", dt.date(2021, 3, 3)),
                       ("march 3, 2021", dt.date(2021, 3, 3)), ("March 03, 2021", dt.date(2021, 3, 3)),
                       ("March 003, 2021", None), (" March 3, 2021", None), ("March 3, 2021 ", None),
                       ("February 30, 2023", None), ("Mar 3, 2021", None), ("soon", None),
                       ("Coming soon", None), ("TBA", None), (None, None)],
    parse_release_date: [("31 Mar 1999", dt.date(1999, 3, 31)), ("5 May 2000", dt.date(2000, 5, 5)),
                         ("05 MAY 2000", dt.date(2000, 5, 5)), ("31 Apr 2003", None),
                         ("2003-04-11", None), ("05 March 2000", None), ("005 May 2000", None)],
    parse_grouped_number: [("283,945", 283945.0), ("28,39,45", 283945.0), ("1,234,567", 1234567.0),
                           ("40", 40.0), ("1.2K", None), ("unknown", None), ("--", None),
                           ("NaN", None), (",", None), (None, None)],
    parse_score: [("7.0", 7.0), ("7", 7.0), ("70.0", 70.0), ("NaN", None), ("Infinity", None),
                  ("inf", None), ("N/A ", None), ("abc", None), (None, None)],
}


@pytest.mark.parametrize("fn", list(CASES), ids=lambda f: f.__name__)
def test_parser_cases(spark, fn):
    values, expected = zip(*CASES[fn])
    assert _apply(spark, fn, list(values)) == list(expected)


def test_markers_are_whole_and_case_sensitive(spark):
    values = list(MISSING_MARKERS) + ["N/A ", "none", "Null", "Drama", None]
    got = _apply(spark, null_if_marker, values)
    assert got == [None] * len(MISSING_MARKERS) + ["N/A ", "none", "Null", "Drama", None]


def test_band_edges_are_inclusive(spark):
    df = spark.createDataFrame([(x,) for x in (8.0, 7.99, 6.5, 6.49, 5.0, 4.9, None)], "r double")
    got = [r[0] for r in df.select(band("r")).collect()]
    assert got == ["excellent", "good", "good", "average", "average", "poor", None]


def test_shorten_counts_code_points(spark):
    # made-up titles for the test: an accented one, one with an emoji and an embedded newline
    values = ["A Very Long Concert Night Film", "Short", "Ça va 🎬 très\nbien, merci beaucoup", None]
    got = _apply(spark, lambda c: shorten(c, 20), values)
    assert got == ["A Very Long Concert …", "Short", "Ça va 🎬 très\nbien, m…", None]
