"""Job entry points: each takes a SparkSession and the folder holding the input tables.

The input folder holds one Parquet table per name: `title_exports` (raw catalogue export
rows), `export_lines` (catalogue export files, one row per physical line), `title_updates`
(the catalogue change feed) and `rating_polls` (periodic score observations). Jobs that
store tables write under the session's warehouse dir (see `reelhouse.session`), in a
folder kept apart per input folder.

Analysis and report jobs read the stored warehouse of their input: it is built and stored
on first use, and rebuilt when the export files (paths, sizes, modification times) or the
library's code differ from those recorded with it. So a catalogue is cleaned and modelled
once, and every analysis afterwards reads the compact stored tables. Jobs whose purpose is
the model itself (dimensions, bridge, fact) return it as a lazy plan over the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.catalogue import RAW_COLUMNS, WAREHOUSE_TABLES
from reelhouse.functions.missing import normalize_missing as _normalize
from reelhouse.functions.missing import null_if_marker
from reelhouse.functions.parse import (
    parse_added_date as _parse_added_date,
    parse_grouped_number as _parse_grouped_number,
    parse_release_date as _parse_release_date,
    parse_runtime as _parse_runtime,
    parse_score as _parse_score,
    parse_start_year as _parse_start_year,
)
from reelhouse.plans import analyses, changes, credits, mining, nightly, pipeline, polled, quality, reports, running
from reelhouse.plans import clean as clean_plan
from reelhouse.plans import model
from reelhouse.session import warehouse_root
from reelhouse.sources import csv
from reelhouse.sources.event_log import append_events, compact_log, last_events
from reelhouse.sources.tables import read_table, table_path
from reelhouse.sources.warehouse import (
    latest_commit,
    open_warehouse,
    save_warehouse,
    source_signature,
)


def raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_exports")


def staging_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_plan.clean_titles(raw_exports(spark, data_dir))


def model_from_exports(spark: SparkSession, data_dir: str) -> model.Warehouse:
    """The star schema as a lazy plan over the raw exports (nothing stored)."""
    return model.build_model(staging_from_exports(spark, data_dir))


def _code_fingerprint() -> str:
    """Hash of this package's source files, so a changed cleaning or model rebuilds."""
    import hashlib
    from pathlib import Path

    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


def exports_signature(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint of the exports' files and of this library's code."""
    return source_signature(spark, [table_path(data_dir, "title_exports")], salt=_code_fingerprint())


def stored_warehouse(spark: SparkSession, data_dir: str) -> model.Warehouse:
    """The stored warehouse of these exports, built and stored first when it is missing or
    was built from other files (or by another library version)."""
    root = warehouse_root(spark, data_dir)
    signature = exports_signature(spark, data_dir)
    _, folders, source = latest_commit(spark, root)
    if not (all(name in folders for name in WAREHOUSE_TABLES) and source == signature):
        pipeline.build_and_store(spark, staging_from_exports(spark, data_dir), root, signature)
        _, folders, _ = latest_commit(spark, root)
    return model.Warehouse.from_tables(open_warehouse(spark, root, register_views=False, folders=folders))


# -- cleaning -------------------------------------------------------------------------------

def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows with every missing marker nulled in all 19 columns."""
    return _normalize(raw_exports(spark, data_dir), RAW_COLUMNS)


def _distinct_parsed(spark: SparkSession, data_dir: str, column: str, parser, out: str) -> DataFrame:
    raw = raw_exports(spark, data_dir).select(null_if_marker(column).alias(column)).distinct()
    return raw.select(column, parser(F.col(column)).alias(out))


def parse_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw runtime text with its minutes."""
    return _distinct_parsed(spark, data_dir, "runtime", _parse_runtime, "runtime_min")


def parse_added_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw add-date text with its date."""
    return _distinct_parsed(spark, data_dir, "added_at", _parse_added_date, "added_date")


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw release-date text with its date."""
    return _distinct_parsed(spark, data_dir, "released_at", _parse_release_date, "released_date")


def parse_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw year text with its start year."""
    return _distinct_parsed(spark, data_dir, "year", _parse_start_year, "start_year")


def parse_grouped_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw vote-count text with its number."""
    return _distinct_parsed(spark, data_dir, "imdb_votes", _parse_grouped_number, "votes")


def parse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score column and distinct raw value with its number."""
    raw = raw_exports(spark, data_dir)
    parts = [raw.select(F.lit(c).alias("column_name"), null_if_marker(c).alias("raw_value")).distinct()
             for c in ("metascore", "imdb_rating")]
    both = parts[0].unionByName(parts[1])
    return both.select("column_name", "raw_value", _parse_score(F.col("raw_value")).alias("score"))


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows, one per raw export row."""
    return staging_from_exports(spark, data_dir)


# -- warehouse model ------------------------------------------------------------------------

def dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_type(staging_from_exports(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_time(staging_from_exports(spark, data_dir))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_country(staging_from_exports(spark, data_dir))


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dim_genre(staging_from_exports(spark, data_dir))


def bridge_title_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_from_exports(spark, data_dir).bridge_title_genre


def fact_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_from_exports(spark, data_dir).fact_titles


# -- analyses -------------------------------------------------------------------------------

def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_genres(stored_warehouse(spark, data_dir))


def additions_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.additions_by_quarter(stored_warehouse(spark, data_dir))


def additions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.additions_by_month(stored_warehouse(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_countries(stored_warehouse(spark, data_dir))


def ratings_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.ratings_by_decade(stored_warehouse(spark, data_dir))


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.ratings_by_release_year(stored_warehouse(spark, data_dir))


def compare_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.compare_types(stored_warehouse(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.metric_correlations(stored_warehouse(spark, data_dir))


def rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.rating_outliers(stored_warehouse(spark, data_dir))


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.rating_bands(stored_warehouse(spark, data_dir))


def genre_ratings_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_ratings_by_decade(stored_warehouse(spark, data_dir))


def country_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.country_genre_ratings(stored_warehouse(spark, data_dir))


def approx_distinct_titles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.approx_distinct_titles_by_country(stored_warehouse(spark, data_dir))


def approx_rating_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.approx_rating_quantiles_by_type(stored_warehouse(spark, data_dir))


def median_rating_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.median_rating_by_decade(stored_warehouse(spark, data_dir))


def zscore_within_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.zscore_within_type(stored_warehouse(spark, data_dir))


def rating_metascore_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.rating_metascore_fit(stored_warehouse(spark, data_dir))


# -- report tables --------------------------------------------------------------------------

def additions_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.additions_pivot(stored_warehouse(spark, data_dir))


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.decade_trend(stored_warehouse(spark, data_dir))


def correlations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correlations_long(stored_warehouse(spark, data_dir))


def zscore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zscore_series(stored_warehouse(spark, data_dir))


def outlier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outlier_labels(reports.zscore_series(stored_warehouse(spark, data_dir)))


# -- quality --------------------------------------------------------------------------------

def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_id_report(raw_exports(spark, data_dir))


def missing_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_marker_counts(raw_exports(spark, data_dir))


def quarantine_unparseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing raw values, also written as the `quarantine` table beside the warehouse.

    The cleaned staging keeps the failing rows with nulls; this table is where they can be
    inspected. Returns the stored table read back.
    """
    failures = quality.quarantine_unparseable(raw_exports(spark, data_dir))
    root = warehouse_root(spark, data_dir) + "_quarantine"
    paths = save_warehouse({"quarantine": failures}, root)
    return spark.read.parquet(paths["quarantine"])


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.export_header_drift(read_table(spark, data_dir, "export_lines"))


def fact_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_key_coverage(raw_exports(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the staging table; the first three rows are printed as a preview."""
    summary, preview = clean_plan.profile_table(staging_from_exports(spark, data_dir))
    preview.show(truncate=40)
    return summary


# -- change feed and polls ------------------------------------------------------------------

def title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_updates")


def rating_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_polls")


def dedup_title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.dedup_events(title_updates(spark, data_dir)).select(*changes.UPDATE_COLUMNS)


def late_title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.late_events(title_updates(spark, data_dir))


def latest_title_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.latest_title_metrics(rating_polls(spark, data_dir))


def monthly_vote_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.monthly_vote_growth(rating_polls(spark, data_dir))


def refresh_fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table with the latest polled metrics, stored as the refreshed fact.

    The refreshed fact is written to the slot its previous version does not use and then
    committed, so the old one stays readable until the new one is complete. It is kept
    beside the warehouse, so analyses of the exports themselves are unaffected. Returns the
    stored rows.
    """
    fact = stored_warehouse(spark, data_dir).fact_titles
    refreshed = changes.refresh_fact_metrics(fact, changes.latest_title_metrics(rating_polls(spark, data_dir)))
    paths = save_warehouse({"fact_titles": refreshed}, warehouse_root(spark, data_dir) + "_refreshed")
    return spark.read.parquet(paths["fact_titles"])


def merged_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.merge_catalogue(raw_exports(spark, data_dir), title_updates(spark, data_dir))


def incremental_catalogue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports with the change feed applied, stored as the `merged_catalogue` table.

    The merge is a function of the exports and the whole feed, so a rerun, or a restart
    after a stop, rewrites the same rows and never applies an event twice.
    """
    paths = save_warehouse({"merged_catalogue": merged_catalogue(spark, data_dir)},
                           warehouse_root(spark, data_dir) + "_merged")
    return spark.read.parquet(paths["merged_catalogue"])


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the seven warehouse tables from the merged catalogue."""
    staging = incremental_catalogue_merge(spark, data_dir)
    return store_warehouse(spark, staging, warehouse_root(spark, data_dir) + "_merged")


# -- files and the stored warehouse ---------------------------------------------------------

def store_warehouse(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Store staging once, build the other six tables from the stored copy, commit them,
    and return (table_name, n_rows, n_columns) of the tables read back."""
    return pipeline.build_and_store(spark, staging, root)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load job: clean the exports, store staging, build and store the star schema."""
    return pipeline.build_and_store(spark, staging_from_exports(spark, data_dir),
                                    warehouse_root(spark, data_dir), exports_signature(spark, data_dir))


def save_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the seven tables built from the exports, replacing earlier versions together."""
    return build_warehouse(spark, data_dir)


def open_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen the stored tables by name (as temp views) and list them with their sizes."""
    stored_warehouse(spark, data_dir)
    open_warehouse(spark, warehouse_root(spark, data_dir))
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in WAREHOUSE_TABLES))


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging as a headed CSV folder (replacing earlier output) and read it back."""
    path = warehouse_root(spark, data_dir) + "_csv/written"
    csv.write_clean_csv(staging_from_exports(spark, data_dir), path)
    return csv.load_staging(spark, path)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned CSV folder into typed staging and store it once as a table."""
    path = warehouse_root(spark, data_dir) + "_csv/loaded"
    csv.write_clean_csv(staging_from_exports(spark, data_dir), path)
    staging = csv.load_staging(spark, path)
    paths = save_warehouse({"staging": staging}, warehouse_root(spark, data_dir) + "_loaded")
    return spark.read.parquet(paths["staging"])


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: raw exports in, staging written as a CSV folder (replacing earlier
    output), row and column counts, column types and the first three rows printed.

    Returns the staging rows, the same rows the written folder holds; they are not parsed
    back from the CSV text here (write_clean_csv and load_staging cover the round trip).
    """
    staging = staging_from_exports(spark, data_dir)
    csv.write_clean_csv(staging, warehouse_root(spark, data_dir) + "_csv/cleaned")
    summary, preview = clean_plan.profile_table(staging)
    summary.show(20, truncate=False)
    preview.show(truncate=40)
    return staging


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_pair_counts(stored_warehouse(spark, data_dir).staging)


def run_warehouse_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis script: open the stored warehouse and run the eight analyses in order.

    Returns every result row as (step, name, row as JSON)."""
    stored_warehouse(spark, data_dir)
    return pipeline.run_warehouse_analyses(spark, warehouse_root(spark, data_dir))


def chart_tables_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rating chart tables built from the stored warehouse; returns their sizes."""
    stored_warehouse(spark, data_dir)
    return pipeline.store_chart_tables(spark, warehouse_root(spark, data_dir), "ratings",
                                       pipeline.rating_chart_tables)


def chart_tables_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the correlation and z-score chart tables; returns their sizes."""
    stored_warehouse(spark, data_dir)
    return pipeline.store_chart_tables(spark, warehouse_root(spark, data_dir), "outliers",
                                       pipeline.outlier_chart_tables)


def title_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change event as a version of its title, with the interval it was current."""
    return changes.title_version_history(title_updates(spark, data_dir))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and votes at each title's first and latest poll, and their change."""
    return changes.rating_drift(rating_polls(spark, data_dir))


def delete_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events and deletes per UTC month of change time."""
    return changes.delete_share_by_month(title_updates(spark, data_dir))


# The point in time catalogue_as_of reports: the start of 2026, UTC.
AS_OF = "2026-01-01 00:00:00"


def catalogue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalogue as it stood at the start of 2026 (UTC)."""
    return changes.catalogue_as_of(raw_exports(spark, data_dir), title_updates(spark, data_dir), AS_OF)


def stale_poll_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose latest poll is over 90 days older than the newest poll."""
    return changes.stale_poll_titles(rating_polls(spark, data_dir))


def catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and means by add year, type and country, with every subtotal."""
    return analyses.catalogue_cube(stored_warehouse(spark, data_dir))


def catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additions and running totals per quarter and type; stores the wide table for the chart."""
    wh = stored_warehouse(spark, data_dir)
    save_warehouse({"chart_growth": reports.additions_pivot(wh, types=None)},
                   warehouse_root(spark, data_dir) + "_charts_growth")
    return reports.catalogue_growth(wh)


def vote_velocity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of unusually fast vote growth for a title's type."""
    return changes.vote_velocity_outliers(rating_polls(spark, data_dir), staging_from_exports(spark, data_dir))


# -- patterns in the catalogue --------------------------------------------------------------

def release_to_add_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.release_to_add_lag(staging_from_exports(spark, data_dir))


def catalogue_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which types, countries, genres and rating bands tend to occur together."""
    return mining.catalogue_rules(staging_from_exports(spark, data_dir))


def link_same_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles listed under several ids."""
    return mining.same_titles(staging_from_exports(spark, data_dir))


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ratings of unrated titles, and of the rated ones whose id ends in 7 as a test of them."""
    return mining.estimated_ratings(staging_from_exports(spark, data_dir), F.col("imdb_id").endswith("7"))


# -- stored tables kept up to date ----------------------------------------------------------

def monthly_metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled title's metrics at the end of each month, stored as `title_months`."""
    paths = save_warehouse({"title_months": polled.monthly_metrics(rating_polls(spark, data_dir))},
                           warehouse_root(spark, data_dir) + "_months")
    return spark.read.parquet(paths["title_months"])


def rating_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public scores each title had when the provider changed it."""
    return polled.ratings_at_versions(title_updates(spark, data_dir), rating_polls(spark, data_dir))


def distinct_titles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles polled in every span of months, from one stored summary for each month.

    Polls are read only if their files have changed since the summaries were stored."""
    root = warehouse_root(spark, data_dir) + "_polled_titles"
    signature = source_signature(spark, [table_path(data_dir, "rating_polls")])
    _, folders, source = latest_commit(spark, root)
    if source != signature:
        folders = None
        save_warehouse({"months": polled.month_sketches(rating_polls(spark, data_dir))}, root, signature)
    return polled.titles_by_span(open_warehouse(spark, root, register_views=False, folders=folders)["months"])


def nightly_catalogue_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, rebuild the warehouse, take over polled metrics; report what moved per type."""
    after = nightly.refresh_warehouse(raw_exports(spark, data_dir), title_updates(spark, data_dir),
                                      rating_polls(spark, data_dir), warehouse_root(spark, data_dir) + "_nightly")
    return nightly.moved_by_type(stored_warehouse(spark, data_dir), after)


def publish_title_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star schema as one wide title table for spreadsheets and dashboards."""
    return nightly.publish_mart(stored_warehouse(spark, data_dir), warehouse_root(spark, data_dir) + "_mart")


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored change log with this feed added, shortened to each title's last event."""
    root = warehouse_root(spark, data_dir) + "_change_log"
    key, order = ["imdb_id"], ["changed_at", "update_id"]
    append_events(title_updates(spark, data_dir).select(*changes.UPDATE_COLUMNS), root)
    compact_log(spark, root, key, order)
    return last_events(spark, root, key, order)


def incremental_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and mean rating by type, decade and country, kept up to date from the change feed."""
    root = warehouse_root(spark, data_dir) + "_running"
    exports, signature = raw_exports(spark, data_dir), exports_signature(spark, data_dir)
    if latest_commit(spark, root)[2] != signature:
        running.start_sums(exports, root, signature)
    running.apply_changes(exports, title_updates(spark, data_dir), root)
    return running.running_aggregates(spark, root)


def build_credits_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people behind the titles, with their titles per role and average rating."""
    return credits.store_credits(raw_exports(spark, data_dir), warehouse_root(spark, data_dir) + "_credits")


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles that have most people, then genres, in common with each title."""
    return credits.similar_titles(raw_exports(spark, data_dir))


def title_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field changed by the change feed, with the texts before and after."""
    return changes.title_change_log(raw_exports(spark, data_dir), title_updates(spark, data_dir))
