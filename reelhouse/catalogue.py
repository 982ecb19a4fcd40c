"""Column lists and the staging schema of the title catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a full catalogue export, in the provider's order.
RAW_COLUMNS = (
    "imdb_id", "title", "plot", "type", "rated", "year", "released_at", "added_at",
    "runtime", "genre", "director", "writer", "actors", "language", "country", "awards",
    "metascore", "imdb_rating", "imdb_votes",
)

# The sixteen raw columns the cleaning reads, in staging order.
CATALOGUE_COLUMNS = (
    "imdb_id", "title", "type", "rated", "year", "released_at", "added_at", "runtime",
    "genre", "director", "language", "country", "metascore", "imdb_rating", "imdb_votes",
    "awards",
)

STAGING_SCHEMA = T.StructType([
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("rated", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("released_at", T.DateType()),
    T.StructField("added_at", T.DateType()),
    T.StructField("runtime_min", T.DoubleType()),
    T.StructField("genre", T.StringType()),
    T.StructField("director", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("metascore", T.DoubleType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("imdb_votes", T.DoubleType()),
    T.StructField("awards", T.StringType()),
])

STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)

FACT_COLUMNS = (
    "imdb_id", "title", "type_sk", "time_sk", "country_sk", "release_year", "runtime_min",
    "imdb_rating", "metascore", "imdb_votes", "rated",
)

# Warehouse tables in build order.
WAREHOUSE_TABLES = (
    "staging", "dim_type", "dim_time", "dim_country", "dim_genre", "bridge_title_genre",
    "fact_titles",
)
