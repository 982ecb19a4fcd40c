"""Chart-ready tables: the data work behind the catalogue's charts, done in Spark."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.stats import shorten
from reelhouse.operators.keys import number_rows
from reelhouse.plans import analyses
from reelhouse.plans.model import Warehouse

CONTENT_TYPES = ("movie", "series", "episode")


def additions_pivot(wh: Warehouse, types: Sequence[str] | None = CONTENT_TYPES) -> DataFrame:
    """Additions per quarter ('2020 Q3') with one count column per type, 0 where none.

    Every period of the quarterly additions appears, whatever its types; other type values
    get no column. Without `types`, every type found in the data has a column, by name;
    names equal but for their case are numbered.
    """
    q = analyses.additions_by_quarter(wh)
    if types is None:
        types = [r["type_name"] for r in q.select("type_name").distinct().orderBy("type_name").collect()]
    period = F.concat(F.col("year").cast("string"), F.lit(" Q"), F.col("quarter").cast("string"))
    counts = [F.coalesce(F.sum(F.when(F.col("type_name") == t, F.col("n_added"))), F.lit(0)).cast("long").alias(name)
              for t, name in zip(types, _distinct_names(types))]
    return (q.groupBy("year", "quarter").agg(period.alias("period"), *counts)
            .orderBy("year", "quarter").drop("year", "quarter"))


def _distinct_names(values: Sequence[str]) -> list[str]:
    """The values as column names; one that differs from an earlier one only in case gets a number."""
    seen: Counter[str] = Counter({"period": 1, "year": 1, "quarter": 1})
    names = []
    for value in values:
        seen[value.lower()] += 1
        names.append(value if seen[value.lower()] == 1 else f"{value}_{seen[value.lower()]}")
    return names


def catalogue_growth(wh: Warehouse) -> DataFrame:
    """Additions per quarter and type, and the type's running total, for every type in the data.

    Each quarter with any addition has a row for every type, with 0 where it has none of that type."""
    added = analyses.additions_by_quarter(wh)
    types = added.select(F.collect_set("type_name")).scalar()
    every = added.select("year", "quarter").distinct().withColumn("type_name", F.explode(types))
    so_far = Window.partitionBy("type_name").orderBy("year", "quarter")
    filled = every.join(added, ["year", "quarter", "type_name"], "left").fillna(0, ["n_added"])
    period = F.concat(F.col("year").cast("string"), F.lit(" Q"), F.col("quarter").cast("string"))
    return filled.select(period.alias("period"), "type_name", "n_added",
                         F.sum("n_added").over(so_far).alias("n_total"))


def decade_trend(wh: Warehouse, min_year: int = 1940) -> DataFrame:
    """Ratings by decade for titles released in `min_year` or later (inclusive)."""
    return analyses.ratings_by_decade(wh, min_year=min_year)


def correlations_long(wh: Warehouse) -> DataFrame:
    """The three rating correlations as rows (metric, r), flagged non-negative or not."""
    wide = analyses.metric_correlations(wh).drop("n_rows")
    long = wide.unpivot([], ["corr_runtime", "corr_votes", "corr_metascore"], "metric", "r")
    return long.select("metric", "r", (F.col("r") >= 0).alias("non_negative"))


def zscore_series(wh: Warehouse, threshold: float = 2.0) -> DataFrame:
    """Every rated fact row with its rating z-score and label, numbered from 0 in ascending
    rounded z (ties by imdb_id, then title; nulls last)."""
    scored = analyses.score_z(wh.fact_titles.where(F.col("imdb_rating").isNotNull()),
                              threshold=threshold)
    scored = scored.withColumn("z_score", F.round("z", 2))
    order = [F.col("z_score").asc_nulls_last(), F.col("imdb_id").asc_nulls_last(),
             F.col("title").asc_nulls_last(), F.col("imdb_rating").asc_nulls_last()]
    numbered = number_rows(scored.select("imdb_id", "title", "imdb_rating", "z_score", "category"),
                           order, "position", start=0)
    return numbered.select("position", "title", "imdb_rating", "z_score", "category")


def outlier_labels(series: DataFrame, width: int = 20) -> DataFrame:
    """The 'high' and 'low' rows of a z-score series with short labels, positions unchanged."""
    return (series.where(F.col("category").isin("high", "low"))
            .select("position", shorten("title", width).alias("label"), "z_score", "category"))
