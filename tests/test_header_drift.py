"""Header checks on header lines the test builds."""

from __future__ import annotations

from reelhouse.plans.quality import header_drift


def test_header_variants(spark):
    full = ("imdb_id,title,type,rated,year,released_at,added_at,runtime,genre,director,language,"
            "country,metascore,imdb_rating,imdb_votes,awards")
    # made-up header lines for the test
    lines = [
        ("plain.csv", full),
        ("bom_crlf.csv", "﻿" + full + ",plot\r"),
        ("quoted.csv", '"imdb_id","title","Type",rated,"a,b"'),
        ("reordered.csv", "title,imdb_id,awards"),
    ]
    got = {r["file_name"]: tuple(r)[1:] for r in header_drift(spark.createDataFrame(lines, "file_name string, line string")).collect()}
    assert got["plain.csv"] == (16, [], [], True, False, False)
    assert got["bom_crlf.csv"] == (17, [], ["plot"], True, True, True)
    missing = sorted(set(full.split(",")) - {"imdb_id", "title", "rated"})
    assert got["quoted.csv"] == (5, missing, ["Type", "a,b"], True, False, False)
    assert got["reordered.csv"][3] is False
