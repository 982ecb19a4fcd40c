"""Data-quality reports on raw catalogue exports and the warehouse built from them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import CATALOGUE_COLUMNS, RAW_COLUMNS
from reelhouse.functions.missing import MISSING_MARKERS, null_if_marker
from reelhouse.plans import model
from reelhouse.plans.clean import PARSED_FIELDS, clean_columns


def duplicate_id_report(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Ids on two or more raw rows: rows, distinct rows, and the rows a self-join yields.

    Ids are counted first (a partial aggregate, so a hot id costs one row per task); only the
    rows of repeated ids are then grouped by their full content to count distinct rows.
    """
    ids = (raw.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id")
           .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2))
    repeated = raw.select(*columns).join(ids.select("imdb_id"), "imdb_id", "left_semi")
    distinct_rows = (repeated.groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
                     .groupBy("imdb_id").agg(F.count(F.lit(1)).alias("n_distinct_rows")))
    return (ids.join(distinct_rows, "imdb_id")
            .select("imdb_id", "n_rows", "n_distinct_rows",
                    (F.col("n_rows") * F.col("n_rows")).alias("self_join_rows")))


def missing_marker_counts(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                          markers: Iterable[str] = MISSING_MARKERS) -> DataFrame:
    """Per column and missing form (a marker string, or null for a true null): row counts."""
    long = raw.select(*columns).unpivot([], list(columns), "column_name", "form")
    missing = long.where(F.col("form").isNull() | F.col("form").isin(list(markers)))
    return missing.groupBy("column_name", "form").agg(F.count(F.lit(1)).alias("n_rows"))


def quarantine_unparseable(raw: DataFrame, markers: Iterable[str] = MISSING_MARKERS) -> DataFrame:
    """Raw values present after marker nulling whose parse fails, per id, column and value."""
    m = list(markers)
    checks = []
    for name, parser in PARSED_FIELDS:
        value = null_if_marker(name, m)
        checks.append(F.struct(F.lit(name).alias("column_name"), value.alias("raw_value"),
                               (value.isNotNull() & parser(value).isNull()).alias("failed")))
    exploded = raw.select(null_if_marker("imdb_id", m).alias("imdb_id"),
                          F.explode(F.array(*checks)).alias("c"))
    return (exploded.where(F.col("c.failed"))
            .groupBy("imdb_id", F.col("c.column_name").alias("column_name"),
                     F.col("c.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


# Commas outside double quotes: followed by an even number of quotes up to the end.
_OUTSIDE_QUOTES_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(name: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(name, '^"(.*)"$', 1), '""', '"')
    return F.when(name.rlike('^".*"$'), inner).otherwise(name)


def header_drift(header_lines: DataFrame, expected: Sequence[str] = CATALOGUE_COLUMNS) -> DataFrame:
    """Check header lines (file_name, line) against the expected column names.

    Reports the number of names, expected names missing and extra names (both sorted),
    whether the expected names present keep their expected order, and whether the line
    carries a byte-order mark or ends in a carriage return.
    """
    line = F.col("line")
    text = F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")
    names = F.transform(F.split(text, _OUTSIDE_QUOTES_COMMA, -1), _unquote)
    ref = F.array(*[F.lit(c) for c in expected])
    with_names = header_lines.select("file_name", line.alias("line"), names.alias("names"))
    present_in_order = F.filter(F.col("names"), lambda n: F.array_contains(ref, n))
    expected_present = F.filter(ref, lambda r: F.array_contains(F.col("names"), r))
    return with_names.select(
        "file_name",
        F.size("names").cast("long").alias("n_columns"),
        F.array_sort(F.array_except(ref, F.col("names"))).alias("missing_columns"),
        F.array_sort(F.array_except(F.col("names"), ref)).alias("extra_columns"),
        (present_in_order == expected_present).alias("reference_order"),
        F.col("line").startswith("﻿").alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
    )


def export_header_drift(export_lines: DataFrame,
                        expected: Sequence[str] = CATALOGUE_COLUMNS) -> DataFrame:
    """Header check of every file stored line by line: line 1 of each file."""
    return header_drift(export_lines.where(F.col("line_no") == 1).select("file_name", "line"),
                        expected)


def fact_key_coverage(raw: DataFrame, markers: Iterable[str] = MISSING_MARKERS) -> DataFrame:
    """Per dimension (type, time, country): fact rows, keyed rows, rows whose raw attribute is
    missing, and rows whose raw attribute is present but found no key (failed to parse)."""
    m = list(markers)
    base = raw.select(*clean_columns(raw, m),
                      null_if_marker("type", m).alias("_raw_type"),
                      null_if_marker("added_at", m).alias("_raw_time"),
                      null_if_marker("country", m).alias("_raw_country"))
    keyed = model.attach_keys(base, model.dim_type(base).select("type_sk", "type_name"),
                              model.dim_time(base).select("time_sk", "added_date"),
                              model.dim_country(base).select("country_sk", "country_name"))
    dims = (("type", "type_sk", "_raw_type"), ("time", "time_sk", "_raw_time"),
            ("country", "country_sk", "_raw_country"))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for dim, key, attr in dims:
        aggs += [F.count(key).alias(f"{dim}_keyed"),
                 F.count_if(F.col(attr).isNull()).alias(f"{dim}_missing"),
                 F.count_if(F.col(attr).isNotNull() & F.col(key).isNull()).alias(f"{dim}_unparsed")]
    totals = keyed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(dim).alias("dimension"),
                              F.col(f"{dim}_keyed").alias("n_keyed"),
                              F.col(f"{dim}_missing").alias("n_missing"),
                              F.col(f"{dim}_unparsed").alias("n_unparsed"))
                     for dim, _, _ in dims])
    return totals.select("n_rows", F.inline(rows)).select(
        "dimension", "n_rows", "n_keyed", "n_missing", "n_unparsed")
