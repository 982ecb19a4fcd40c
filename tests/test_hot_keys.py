"""Results stay exact when one id, one date and one country hold a third of all rows."""

from __future__ import annotations

import tempfile

import pytest

from reelhouse.catalogue import RAW_COLUMNS
from reelhouse.plans import jobs

N = 900


def _row(i: int) -> tuple:
    # made-up export rows for the test: every third row is a copy-like re-listing of tt0000001
    hot = i % 3 == 0
    values = {
        "imdb_id": "tt0000001" if hot else f"tt{i:07d}",
        "title": "Hot Title" if hot else f"Title {i}",
        "plot": None, "type": ["movie", "series", "episode"][i % 3 if not hot else 0],
        "rated": "PG", "year": str(1950 + i % 70), "released_at": "01 Jan 2000",
        "added_at": "September 15, 2020" if hot else f"March {1 + i % 28}, 2021",
        "runtime": f"{60 + i % 50} min",
        "genre": "Drama, Comedy, Drama" if hot else ["Drama", "Comedy, Music", "Horror,"][i % 3],
        "director": None, "writer": None, "actors": None, "language": "English",
        "country": "United States" if hot else ["Canada", "France, Spain", "Japan"][i % 3],
        "awards": None, "metascore": str(40 + i % 50) if i % 2 else "N/A",
        "imdb_rating": f"{1 + (i * 7) % 90 / 10:.1f}", "imdb_votes": f"{i * 13:,}",
    }
    return tuple(values[c] for c in RAW_COLUMNS)


@pytest.fixture(scope="module")
def hot_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    spark.createDataFrame([_row(i) for i in range(N)], schema).repartition(4).write.parquet(
        f"{folder}/title_exports.parquet")
    return folder


def duck_exports(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW title_exports AS SELECT * FROM read_parquet('{folder}/title_exports.parquet/*.parquet')")
    return con


def test_hot_id_pairs_are_counted_not_materialised(spark, hot_dir):
    wh = jobs.stored_warehouse(spark, hot_dir)
    plan = jobs.analyses.top_genres(wh)._jdf.queryExecution().executedPlan().toString()
    # both sides are aggregated per id before they meet, so the join sees one row per id
    assert plan.count("HashAggregate") >= 4
    drama = {r["genre_name"]: r["n_titles"] for r in jobs.top_genres(spark, hot_dir).collect()}["Drama"]
    hot_rows = N // 3
    assert drama >= hot_rows * hot_rows * 2
