"""The star schema: four dimensions, the title-genre bridge and the title fact table.

Dimensions hold one row per distinct value with keys 1..n in value order, so a rebuild
from the same staging gives the same keys. The fact keeps every staging row; a missing
attribute gives a null key. Dimension lookups are equi-joins the planner may broadcast,
because a dimension's size follows its vocabulary, not the fact's.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import FACT_COLUMNS, WAREHOUSE_TABLES
from reelhouse.operators.keys import dense_keys
from reelhouse.operators.tokens import first_token, token_bridge, token_dimension


def dim_type(staging: DataFrame) -> DataFrame:
    """Distinct non-null type values, compared exactly, keyed in code-point order."""
    values = staging.where(F.col("type").isNotNull()).select(F.col("type").alias("type_name")).distinct()
    return dense_keys(values, [F.col("type_name")], "type_sk")


def dim_time(staging: DataFrame) -> DataFrame:
    """Distinct observed add dates with calendar parts, keyed in date order."""
    dates = (staging.where(F.col("added_at").isNotNull())
             .select(F.col("added_at").alias("added_date")).distinct())
    keyed = dense_keys(dates, [F.col("added_date")], "time_sk")
    d = F.col("added_date")
    return keyed.select(
        "time_sk", "added_date",
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.quarter(d).cast("long").alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def dim_country(staging: DataFrame) -> DataFrame:
    """Distinct primary countries (trimmed text before the first comma), keyed by name."""
    names = (staging.where(F.col("country").isNotNull())
             .select(first_token("country").alias("country_name")).distinct())
    return dense_keys(names, [F.col("country_name")], "country_sk")


def dim_genre(staging: DataFrame) -> DataFrame:
    """Distinct trimmed genre tokens, case-sensitive, the empty token included."""
    return token_dimension(staging, "genre", "genre_sk", "genre_name")


def bridge_title_genre(staging: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per staging row and genre token: (imdb_id, genre_sk); nothing deduplicated."""
    return token_bridge(staging, "imdb_id", "genre", genres, "genre_sk", "genre_name")


def attach_keys(staging: DataFrame, types: DataFrame, times: DataFrame,
                countries: DataFrame) -> DataFrame:
    """Staging rows with type_sk, time_sk and country_sk looked up by left joins."""
    keyed = (staging
             .withColumn("_country_name", first_token("country"))
             .join(types, F.col("type") == types["type_name"], "left")
             .join(times, F.col("added_at") == times["added_date"], "left")
             .join(countries, F.col("_country_name") == countries["country_name"], "left"))
    return keyed


def fact_titles(staging: DataFrame, types: DataFrame, times: DataFrame,
                countries: DataFrame) -> DataFrame:
    """One row per staging row with dimension keys in place of type, add date and country."""
    keyed = attach_keys(staging, types.select("type_sk", "type_name"),
                        times.select("time_sk", "added_date"),
                        countries.select("country_sk", "country_name"))
    return keyed.select(
        "imdb_id", "title", "type_sk", "time_sk", "country_sk",
        F.col("year").alias("release_year"),
        "runtime_min", "imdb_rating", "metascore", "imdb_votes", "rated",
    ).select(*FACT_COLUMNS)


@dataclass
class Warehouse:
    """The seven warehouse tables as DataFrames (lazy plans or stored tables)."""

    staging: DataFrame
    dim_type: DataFrame
    dim_time: DataFrame
    dim_country: DataFrame
    dim_genre: DataFrame
    bridge_title_genre: DataFrame
    fact_titles: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        return cls(**{name: tables[name] for name in WAREHOUSE_TABLES})


def build_model(staging: DataFrame,
                keep: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> Warehouse:
    """All seven tables from one staging table, dimensions before bridge and fact.

    `keep(name, table)` may store a table and return the stored rows. The bridge and the fact then join
    stored dimensions, whose small size the planner knows, so no fact row is shuffled for them.
    """
    staging = keep("staging", staging)
    types, times = keep("dim_type", dim_type(staging)), keep("dim_time", dim_time(staging))
    countries, genres = keep("dim_country", dim_country(staging)), keep("dim_genre", dim_genre(staging))
    return Warehouse(
        staging=staging,
        dim_type=types,
        dim_time=times,
        dim_country=countries,
        dim_genre=genres,
        bridge_title_genre=keep("bridge_title_genre", bridge_title_genre(staging, genres)),
        fact_titles=keep("fact_titles", fact_titles(staging, types, times, countries)),
    )
