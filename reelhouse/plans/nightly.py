"""Jobs that refresh stored tables as a whole: the nightly run, strict file loads and the wide title table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.catalogue import CATALOGUE_COLUMNS, WAREHOUSE_TABLES
from reelhouse.functions.missing import null_if_marker
from reelhouse.functions.parse import parse_grouped_number
from reelhouse.functions.stats import band, rounded_mean
from reelhouse.plans import model
from reelhouse.plans.analyses import score_z
from reelhouse.plans.changes import latest_title_metrics, merge_catalogue, refresh_fact_metrics
from reelhouse.plans.clean import clean_titles
from reelhouse.plans.pipeline import ANALYSES, results_as_rows
from reelhouse.sources.csv import read_csv_files, read_raw_csv
from reelhouse.sources.warehouse import commit, new_version, save_warehouse, write_table


def refresh_warehouse(exports: DataFrame, feed: DataFrame, polls: DataFrame, root: str) -> model.Warehouse:
    """Store the warehouse of the catalogue with all changes applied and the latest polled metrics.

    The eight analyses run on the new tables and are stored with them as `analyses`. All become current in
    one commit, so a run that stops earlier leaves the previous warehouse, results included. The result
    follows from the inputs alone: a rerun applies no event twice.
    """
    version = new_version()

    def keep(name: str, table: DataFrame) -> DataFrame:
        if name == "fact_titles":
            table = refresh_fact_metrics(table, latest_title_metrics(polls))
        return write_table(table, root, f"{version}/{name}")

    built = model.build_model(merge_catalogue(exports, feed), keep)
    keep("analyses", results_as_rows({name: analyse(built) for name, analyse in ANALYSES}))
    commit(exports.sparkSession, root, {name: f"{version}/{name}" for name in (*WAREHOUSE_TABLES, "analyses")})
    return built


def moved_by_type(before: model.Warehouse, after: model.Warehouse) -> DataFrame:
    """Titles and mean rating of every type before and after a refresh."""
    def per_type(wh: model.Warehouse, when: str) -> DataFrame:
        sums = wh.fact_titles.groupBy("type_sk").agg(F.count(F.lit(1)).alias(f"n_{when}"),
                                                     rounded_mean("imdb_rating", 2).alias(f"avg_rating_{when}"))
        return sums.join(wh.dim_type, "type_sk").drop("type_sk")

    both = per_type(before, "before").join(per_type(after, "after"), "type_name", "full")
    return both.select("type_name", F.coalesce("n_before", F.lit(0)).alias("n_before"),
                       F.coalesce("n_after", F.lit(0)).alias("n_after"), "avg_rating_before", "avg_rating_after")


def load_strictly(spark: SparkSession, paths: str | Sequence[str], root: str) -> DataFrame:
    """Load each export file whole or not at all, and report on every file.

    A file is refused if a vote count in it is neither missing nor a number, or if its header lacks a column
    of the catalogue. One commit stores `staging`, the cleaned rows of all other files, `files`, the report
    returned, and `refused_values`, the bad vote counts of each refused file with their number of records.
    """
    headers, _ = read_csv_files(spark, paths)
    rows = read_raw_csv(spark, paths)
    votes = null_if_marker("imdb_votes")
    bad = votes.isNotNull() & parse_grouped_number(votes).isNull()
    found = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(bad).alias("n_bad_votes"))
    missing = F.size(F.array_except(F.array(*map(F.lit, CATALOGUE_COLUMNS)), F.col("names"))).cast("long")
    report = headers.join(found, "file_name", "left").select(
        "file_name", F.coalesce("n_records", F.lit(0)).alias("n_records"), missing.alias("n_missing_columns"),
        F.coalesce("n_bad_votes", F.lit(0)).alias("n_bad_votes")) \
        .withColumn("loaded", (F.col("n_missing_columns") == 0) & (F.col("n_bad_votes") == 0))
    version = new_version()
    files = write_table(report, root, f"{version}/files")
    # a row for each file, stored, so the planner knows its size
    write_table(clean_titles(rows.join(files.where("loaded"), "file_name", "left_semi")), root, f"{version}/staging")
    write_table(rows.where(bad).groupBy("file_name", "imdb_votes").agg(F.count(F.lit(1)).alias("n_records")),
                root, f"{version}/refused_values")
    commit(spark, root, {name: f"{version}/{name}" for name in ("files", "staging", "refused_values")})
    return files


# Labels of the wide title table: rating bands from lowest to highest, then scores far above the mean,
# far below it and between.
MART_BANDS = ("Podprůměrné (<5)", "Průměrné (5–6.5)", "Dobré (6.5–8)", "Výborné (8+)")
MART_CATEGORIES = ("Výjimečně dobré", "Výjimečně špatné", "Běžné")


def title_mart(wh: model.Warehouse, bands: Sequence[str] = MART_BANDS,
               categories: Sequence[str] = MART_CATEGORIES) -> DataFrame:
    """One wide row for each fact row: names in place of keys, the id's genres as a sorted list, and labels
    of its rating band and of its distance from the mean rating. Unrated titles have neither label."""
    genres = (wh.bridge_title_genre.where(F.col("imdb_id").isNotNull()).distinct().join(wh.dim_genre, "genre_sk")
              .groupBy("imdb_id").agg(F.array_sort(F.collect_set("genre_name")).alias("genres")))
    scored = score_z(wh.fact_titles, labels=categories)
    return (scored.join(wh.dim_type, "type_sk", "left").join(wh.dim_time.select("time_sk", "added_date"), "time_sk", "left")
            .join(wh.dim_country, "country_sk", "left").join(genres, "imdb_id", "left")
            .select("imdb_id", "title", "type_name", "added_date", "country_name", "release_year",
                    F.coalesce("genres", F.array().cast("array<string>")).alias("genres"), "imdb_rating",
                    band("imdb_rating", labels=bands).alias("band"),
                    F.when(F.col("imdb_rating").isNotNull(), F.col("category")).alias("category")))


def publish_mart(wh: model.Warehouse, root: str, bands: Sequence[str] = MART_BANDS,
                 categories: Sequence[str] = MART_CATEGORIES) -> DataFrame:
    """Store the wide title table at `root`, replacing the earlier one, and return its rows."""
    paths = save_warehouse({"title_mart": title_mart(wh, bands, categories)}, root)
    return wh.fact_titles.sparkSession.read.parquet(paths["title_mart"])
