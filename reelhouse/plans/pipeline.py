"""Whole jobs: the analysis script, the chart-table jobs and the end-to-end catalogue run."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.catalogue import CATALOGUE_COLUMNS, WAREHOUSE_TABLES
from reelhouse.plans import analyses, model, reports
from reelhouse.plans.clean import clean_titles, profile_table
from reelhouse.sources.csv import load_staging, read_raw_csv, write_clean_csv
from reelhouse.sources.warehouse import (
    commit,
    new_version,
    open_warehouse,
    save_warehouse,
    table_summary,
    write_table,
)

# The eight analyses of the analysis script, in the order it runs them.
ANALYSES: tuple[tuple[str, Callable[[model.Warehouse], DataFrame]], ...] = (
    ("top_genres", analyses.top_genres),
    ("additions_by_quarter", analyses.additions_by_quarter),
    ("top_countries", analyses.top_countries),
    ("ratings_by_decade", analyses.ratings_by_decade),
    ("compare_types", analyses.compare_types),
    ("rating_bands", analyses.rating_bands),
    ("metric_correlations", analyses.metric_correlations),
    ("rating_outliers", analyses.rating_outliers),
)


def results_as_rows(results: Mapping[str, DataFrame]) -> DataFrame:
    """Several results of different shapes as one table: (step, name, row as JSON).

    Each result keeps its own rows and order; `step` is the result's place in `results`.
    """
    parts = [df.select(F.lit(i + 1).cast("int").alias("step"), F.lit(name).alias("name"),
                       F.to_json(F.struct(*df.columns)).alias("row"))
             for i, (name, df) in enumerate(results.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_warehouse_analyses(spark: SparkSession, root: str) -> DataFrame:
    """Open the stored warehouse at `root` and run the eight analyses in order."""
    wh = model.Warehouse.from_tables(open_warehouse(spark, root))
    return results_as_rows({name: fn(wh) for name, fn in ANALYSES})


def rating_chart_tables(wh: model.Warehouse) -> dict[str, DataFrame]:
    """Tables behind the rating charts: genres, additions pivot, countries, decade trend, types."""
    return {
        "chart_genres": analyses.top_genres(wh),
        "chart_additions": reports.additions_pivot(wh),
        "chart_countries": analyses.top_countries(wh).drop("avg_runtime_min"),
        "chart_decades": reports.decade_trend(wh),
        "chart_types": analyses.compare_types(wh).drop("avg_votes", "avg_metascore"),
    }


def outlier_chart_tables(wh: model.Warehouse) -> dict[str, DataFrame]:
    """Tables behind the correlation and z-score charts."""
    series = reports.zscore_series(wh)
    return {
        "chart_correlations": reports.correlations_long(wh),
        "chart_zscores": series,
        "chart_outlier_labels": reports.outlier_labels(series),
    }


def store_chart_tables(spark: SparkSession, root: str, name: str,
                       build: Callable[[model.Warehouse], dict[str, DataFrame]]) -> DataFrame:
    """Build chart tables from the stored warehouse at `root`, store them beside it under
    `<root>_charts_<name>`, and return (table_name, n_rows, n_columns) read back."""
    tables = build(model.Warehouse.from_tables(open_warehouse(spark, root, register_views=False)))
    paths = save_warehouse(tables, f"{root}_charts_{name}")
    return table_summary({table: spark.read.parquet(paths[table]) for table in tables}, tuple(tables))


def build_and_store(spark: SparkSession, staging: DataFrame, root: str,
                    source: str | None = None) -> DataFrame:
    """Store staging, then the dimensions built from it, then bridge and fact, and make the seven
    tables current in one commit, with which `source` is recorded. A run that stops earlier leaves
    the previous seven. Returns (table_name, n_rows, n_columns) of the stored tables."""
    version = new_version()
    built = model.build_model(staging, lambda name, table: write_table(table, root, f"{version}/{name}"))
    commit(spark, root, {name: f"{version}/{name}" for name in WAREHOUSE_TABLES}, source)
    return table_summary(built.tables(), WAREHOUSE_TABLES)


def catalogue_end_to_end(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Clean raw catalogue rows, store the warehouse, run the analyses and store the chart
    tables, in that order. Returns one row per produced table or analysis with its size."""
    built = build_and_store(spark, clean_titles(raw.select(*[c for c in CATALOGUE_COLUMNS if c in raw.columns])), root)
    results = run_warehouse_analyses(spark, root)
    analysis_counts = results.groupBy("step", "name").agg(F.count(F.lit(1)).alias("n_rows"))
    charts = [store_chart_tables(spark, root, "ratings", rating_chart_tables),
              store_chart_tables(spark, root, "outliers", outlier_chart_tables)]
    out = built.select(F.lit("warehouse").alias("stage"), F.col("table_name").alias("name"), "n_rows")
    out = out.unionByName(analysis_counts.select(F.lit("analysis").alias("stage"), "name", "n_rows"))
    for c in charts:
        out = out.unionByName(c.select(F.lit("chart").alias("stage"), F.col("table_name").alias("name"), "n_rows"))
    return out


def clean_export_files(spark: SparkSession, paths, out: str) -> DataFrame:
    """The cleaning job over CSV export files: read them by header name, clean every record,
    write the staging rows as a headed CSV folder at `out` (replacing earlier output), and
    print its row and column counts and column types. Returns the staging rows."""
    staging = clean_titles(read_raw_csv(spark, paths))
    write_clean_csv(staging, out)
    summary, _ = profile_table(load_staging(spark, out))
    summary.show(20, truncate=False)
    return staging
