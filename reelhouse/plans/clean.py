"""Cleaning: raw catalogue text rows into typed staging rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import CATALOGUE_COLUMNS, STAGING_COLUMNS
from reelhouse.functions.missing import MISSING_MARKERS, null_if_marker
from reelhouse.functions.parse import (
    parse_added_date,
    parse_grouped_number,
    parse_release_date,
    parse_runtime,
    parse_score,
    parse_start_year,
)


def _raw(df: DataFrame, name: str, markers: list[str]) -> Column:
    src = F.col(name) if name in df.columns else F.lit(None).cast("string")
    return null_if_marker(src, markers)


def clean_columns(df: DataFrame, markers: Iterable[str] = MISSING_MARKERS) -> list[Column]:
    """The sixteen staging expressions over a raw frame whose columns are addressed by name."""
    m = list(markers)
    return [
        _raw(df, "imdb_id", m).alias("imdb_id"),
        _raw(df, "title", m).alias("title"),
        _raw(df, "type", m).alias("type"),
        _raw(df, "rated", m).alias("rated"),
        parse_start_year(_raw(df, "year", m)).alias("year"),
        parse_release_date(_raw(df, "released_at", m)).alias("released_at"),
        parse_added_date(_raw(df, "added_at", m)).alias("added_at"),
        parse_runtime(_raw(df, "runtime", m)).alias("runtime_min"),
        _raw(df, "genre", m).alias("genre"),
        _raw(df, "director", m).alias("director"),
        _raw(df, "language", m).alias("language"),
        _raw(df, "country", m).alias("country"),
        parse_score(_raw(df, "metascore", m)).alias("metascore"),
        parse_score(_raw(df, "imdb_rating", m)).alias("imdb_rating"),
        parse_grouped_number(_raw(df, "imdb_votes", m)).alias("imdb_votes"),
        _raw(df, "awards", m).alias("awards"),
    ]


def clean_titles(raw: DataFrame, markers: Iterable[str] = MISSING_MARKERS) -> DataFrame:
    """Typed 16-column staging rows, one per raw row; nothing dropped, merged or deduplicated.

    Missing markers become null in every column first; the five text fields are parsed, the
    two scores typed, and a value that fails to parse becomes null. A single narrow
    projection: no shuffle, and the scan reads only the sixteen columns it needs.
    """
    return raw.select(*clean_columns(raw, markers))


# Raw column and parser of every field the cleaning parses, for quality reports.
PARSED_FIELDS = (
    ("runtime", parse_runtime),
    ("added_at", parse_added_date),
    ("released_at", parse_release_date),
    ("year", parse_start_year),
    ("imdb_votes", parse_grouped_number),
    ("metascore", parse_score),
    ("imdb_rating", parse_score),
)


def profile_table(staging: DataFrame, n: int = 3,
                  order: Iterable[str] = ("imdb_id", "title")) -> tuple[DataFrame, DataFrame]:
    """Row count, column count and column types of a table, and its first `n` rows.

    The summary has one row per column (position, column_name, data_type, n_rows,
    n_columns). The preview takes the first rows in `order`, nulls last, as a distributed
    top-k, since a Spark table has no file order.
    """
    spark = staging.sparkSession
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(staging.schema.fields)]
    schema_rows = spark.createDataFrame(cols, "position int, column_name string, data_type string")
    n_rows = staging.select(F.count(F.lit(1))).scalar()
    summary = schema_rows.select("position", "column_name", "data_type", n_rows.alias("n_rows"),
                                 F.lit(len(cols)).cast("long").alias("n_columns"))
    preview = staging.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
    return summary, preview


__all__ = ["clean_titles", "clean_columns", "profile_table", "PARSED_FIELDS", "STAGING_COLUMNS",
           "CATALOGUE_COLUMNS"]
