"""Compare Spark results with DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("title_exports", "export_lines", "title_updates", "rating_polls")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        x = float(v)
        return None if math.isnan(x) else round(x, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in records)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    if ordered:
        assert [tuple(norm(x, digits) for x in r) for r in got] == \
               [tuple(norm(x, digits) for x in r) for r in want]
        return
    g, w = rows_of(got, digits), rows_of(want, digits)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:5]}, "
        f"unexpected {list(extra.items())[:5]}")
