"""Analyses over the warehouse: rankings, trends, comparisons, correlation and outliers.

Each function takes a `Warehouse` (lazy or stored tables) and returns a DataFrame. Facts are
aggregated on their keys before dimensions are joined, so a dimension join touches one row
per group instead of one per fact. Genre analyses count every pair of a rated fact row and a
bridge row of the same id; both sides are first reduced to one row per id (and genre), so
the pair counts and rating sums come from products of per-id counts and never from
materialised pairs, whatever the number of copies of an id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.stats import (
    EXACT_TYPE,
    RATING_BAND_EDGES,
    RATING_BAND_LABELS,
    Z_LABELS,
    band,
    exact,
    exact_sum,
    guarded_corr,
    rounded_mean,
    rounded_ratio,
    varies,
    z_category,
)
from reelhouse.operators.tokens import split_tokens
from reelhouse.plans.model import Warehouse


def _rated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("imdb_rating").isNotNull())


def decade_of(year: Column | str, width: int = 10) -> Column:
    """The year rounded down to a multiple of `width` (1937 gives 1930 for width 10)."""
    y = F.col(year) if isinstance(year, str) else year
    return (F.floor(y / F.lit(width)) * F.lit(width)).cast("int")


def _genre_pairs(wh: Warehouse, fact_rows: DataFrame, fact_keys: Sequence[str]) -> DataFrame:
    """Pair counts and rating sums per (fact_keys..., genre_sk) without materialising pairs.

    `fact_rows` are the rated fact rows of the population with a non-null imdb_id.
    """
    fact_side = (fact_rows.groupBy("imdb_id", *fact_keys)
                 .agg(F.count(F.lit(1)).alias("_n"), exact_sum("imdb_rating").alias("_s")))
    bridge_side = (wh.bridge_title_genre.where(F.col("imdb_id").isNotNull())
                   .groupBy("imdb_id", "genre_sk").agg(F.count(F.lit(1)).alias("_m")))
    joined = fact_side.join(bridge_side, "imdb_id")
    return (joined.groupBy(*fact_keys, "genre_sk")
            .agg(F.sum(F.col("_n") * F.col("_m")).alias("n_titles"),
                 F.sum(F.col("_s") * F.col("_m")).alias("_sum")))


def top_genres(wh: Warehouse, k: int = 10) -> DataFrame:
    """Genres ranked by the rounded mean rating of their (rated fact row, bridge row) pairs."""
    rows = _rated(wh.fact_titles).where(F.col("imdb_id").isNotNull())
    per_genre = _genre_pairs(wh, rows, [])
    ranked = (per_genre.join(wh.dim_genre, "genre_sk")
              .select("genre_name", rounded_ratio("_sum", "n_titles", 2).alias("avg_rating"),
                      F.col("n_titles").cast("long").alias("n_titles")))
    return ranked.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("genre_name").asc()).limit(k)


def additions_by_quarter(wh: Warehouse) -> DataFrame:
    """Fact rows per add year, quarter and type name, ordered by year, quarter and type."""
    counts = (wh.fact_titles.where(F.col("time_sk").isNotNull() & F.col("type_sk").isNotNull())
              .groupBy("time_sk", "type_sk").agg(F.count(F.lit(1)).alias("_n")))
    joined = counts.join(wh.dim_time, "time_sk").join(wh.dim_type, "type_sk")
    return (joined.groupBy("year", "quarter", "type_name").agg(F.sum("_n").alias("n_added"))
            .select("year", "quarter", F.col("n_added").cast("long").alias("n_added"), "type_name")
            .orderBy("year", "quarter", "type_name"))


def additions_by_month(wh: Warehouse, movie_type: str = "movie") -> DataFrame:
    """Fact rows per add year and month, with how many of them are of type `movie_type`."""
    counts = (wh.fact_titles.where(F.col("time_sk").isNotNull())
              .groupBy("time_sk", "type_sk").agg(F.count(F.lit(1)).alias("_n")))
    joined = (counts.join(wh.dim_type, "type_sk", "left").join(wh.dim_time, "time_sk"))
    is_movie = F.col("type_name") == F.lit(movie_type)
    return (joined.groupBy("year", "month", "month_name")
            .agg(F.sum("_n").cast("long").alias("n_added"),
                 F.coalesce(F.sum(F.when(is_movie, F.col("_n"))), F.lit(0)).cast("long").alias("n_movies"))
            .orderBy("year", "month"))


def top_countries(wh: Warehouse, k: int = 10) -> DataFrame:
    """Primary countries ranked by their number of rated fact rows, ties by name."""
    per_country = (_rated(wh.fact_titles).where(F.col("country_sk").isNotNull())
                   .groupBy("country_sk")
                   .agg(F.count(F.lit(1)).alias("n_titles"),
                        rounded_mean("imdb_rating", 2).alias("avg_rating"),
                        rounded_mean("runtime_min", 0).alias("avg_runtime_min")))
    return (per_country.join(wh.dim_country, "country_sk")
            .select("country_name", "n_titles", "avg_rating", "avg_runtime_min")
            .orderBy(F.col("n_titles").desc(), F.col("country_name").asc()).limit(k))


def ratings_by_decade(wh: Warehouse, width: int = 10, min_year: int | None = None,
                      bucket: str = "decade") -> DataFrame:
    """Rated fact rows with a release year, by decade (or buckets of `width` years), ascending.

    `min_year` keeps only rows released in or after that year, an inclusive bound applied
    before grouping.
    """
    rows = _rated(wh.fact_titles).where(F.col("release_year").isNotNull())
    if min_year is not None:
        rows = rows.where(F.col("release_year") >= F.lit(min_year))
    key = F.col("release_year").cast("int") if width == 1 else decade_of("release_year", width)
    return (rows.groupBy(key.alias(bucket))
            .agg(F.count(F.lit(1)).alias("n_titles"),
                 rounded_mean("imdb_rating", 2).alias("avg_rating"),
                 rounded_mean("metascore", 1).alias("avg_metascore"))
            .orderBy(bucket))


def ratings_by_release_year(wh: Warehouse) -> DataFrame:
    """The decade analysis with one-year buckets."""
    return ratings_by_decade(wh, width=1, bucket="release_year")


def compare_types(wh: Warehouse) -> DataFrame:
    """Per type: rows (rated or not) and rounded means of runtime, rating, votes, metascore."""
    per_type = (wh.fact_titles.where(F.col("type_sk").isNotNull()).groupBy("type_sk")
                .agg(F.count(F.lit(1)).alias("n_titles"),
                     rounded_mean("runtime_min", 0).alias("avg_runtime_min"),
                     rounded_mean("imdb_rating", 2).alias("avg_rating"),
                     rounded_mean("imdb_votes", 0).alias("avg_votes"),
                     rounded_mean("metascore", 1).alias("avg_metascore")))
    return per_type.join(wh.dim_type, "type_sk").select(
        "type_name", "n_titles", "avg_runtime_min", "avg_rating", "avg_votes", "avg_metascore")


def metric_correlations(wh: Warehouse) -> DataFrame:
    """Pearson r of runtime, votes and metascore with the rating; always exactly one row.

    The population has runtime, rating and metascore; votes may be missing, so the votes
    coefficient uses the rows of it that have votes.
    """
    pop = wh.fact_titles.where(F.col("runtime_min").isNotNull() & F.col("imdb_rating").isNotNull()
                               & F.col("metascore").isNotNull())
    return pop.agg(
        F.round(guarded_corr("runtime_min", "imdb_rating"), 4).alias("corr_runtime"),
        F.round(guarded_corr("imdb_votes", "imdb_rating"), 4).alias("corr_votes"),
        F.round(guarded_corr("metascore", "imdb_rating"), 4).alias("corr_metascore"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def score_z(rows: DataFrame, value: str = "imdb_rating", by: Sequence[str] = (),
            threshold: float = 2.0, group_attributes: DataFrame | None = None,
            labels: Sequence[str] = Z_LABELS) -> DataFrame:
    """Add `z` (unrounded) and `category` to `rows`, with mean and sample deviation of `value`
    over all rows, or over each group of `by`.

    z is computed as (x·n − Σx) / (n·sd) with the numerator in exact decimals, so it does not
    depend on the order in which partial sums meet, and values lying symmetrically around
    the mean get exactly opposite scores (equal |z| ties are then broken by the caller's
    keys, not by rounding noise). Over all rows the statistics are a scalar subquery: one
    parallel aggregate whose single result every task reads, instead of an empty window
    that would move every row into one task. Per group they are one aggregate row per group
    joined back on the group key; `group_attributes` (keyed by `by`, such as a dimension) is
    joined onto those few statistics rows first, so the rows meet one small table once. A
    group of equal values, or of one, gives a null z, which is 'normal'. `labels` name the categories
    above the threshold, below its negative and between them.
    """
    stats_cols = [F.count(value).alias("n"), exact_sum(value).alias("s"),
                  F.when(varies(value), F.stddev_samp(value)).alias("sd")]
    if by:
        stats = rows.groupBy(*by).agg(*[c.alias("_" + name) for c, name in
                                        zip(stats_cols, ("n", "s", "sd"))])
        if group_attributes is not None:
            stats = stats.join(group_attributes, list(by))
        joined = rows.join(stats, list(by))
        n, total, sd = F.col("_n"), F.col("_s"), F.col("_sd")
    else:
        joined = rows
        stats = rows.select(F.struct(*stats_cols).alias("stats")).scalar()
        n, total, sd = stats["n"], stats["s"], stats["sd"]
    numerator = F.col(value).cast(EXACT_TYPE) * n - total
    z = F.try_divide(numerator.cast("double"), n.cast("double") * sd)
    return (joined.withColumn("z", z).withColumn("category", z_category("z", threshold, *labels))
            .drop("_n", "_s", "_sd"))


def rating_outliers(wh: Warehouse, k: int = 15, threshold: float = 2.0,
                    labels: Sequence[str] = Z_LABELS) -> DataFrame:
    """The k rated, typed fact rows with the largest absolute rating z-score, labelled.

    Ranking is a distributed top-k over the fact rows; the type names are looked up for the
    k rows that remain.
    """
    pop = _rated(wh.fact_titles).where(F.col("type_sk").isNotNull())
    # rows of one id and title can tie on |z| from both sides of the mean: higher z first
    order = [F.abs("z").desc_nulls_last(), F.col("imdb_id").asc_nulls_last(),
             F.col("title").asc_nulls_last(), F.col("z").desc_nulls_last()]
    top = score_z(pop, threshold=threshold, labels=labels).orderBy(*order).limit(k)
    return (top.join(wh.dim_type, "type_sk").orderBy(*order)
            .select("title", "type_name", "imdb_rating", F.round("z", 2).alias("z_score"), "category"))


def zscore_within_type(wh: Warehouse, threshold: float = 2.0) -> DataFrame:
    """Every rated, typed fact row with its rating z-score within its own type."""
    pop = _rated(wh.fact_titles).where(F.col("type_sk").isNotNull())
    scored = score_z(pop, by=["type_sk"], threshold=threshold, group_attributes=wh.dim_type)
    return scored.select("imdb_id", "title", "type_name", "imdb_rating",
                         F.round("z", 2).alias("z_score"), "category")


def rating_bands(wh: Warehouse, edges: Sequence[float] = RATING_BAND_EDGES,
                 labels: Sequence[str] = RATING_BAND_LABELS) -> DataFrame:
    """Rated, typed fact rows per rating band and type, with rounded mean votes.

    Ordered by band label text and then type name, not by band rank.
    """
    per_band = (_rated(wh.fact_titles).where(F.col("type_sk").isNotNull())
                .groupBy(band("imdb_rating", edges, labels).alias("band"), "type_sk")
                .agg(F.count(F.lit(1)).alias("n_titles"),
                     rounded_mean("imdb_votes", 0).alias("avg_votes")))
    return (per_band.join(wh.dim_type, "type_sk")
            .select("band", "type_name", "n_titles", "avg_votes").orderBy("band", "type_name"))


def catalogue_cube(wh: Warehouse) -> DataFrame:
    """Title counts, mean rating and mean runtime by add year, type and country, with all subtotals.

    all_years, all_types and all_countries mark the dimensions a row sums over; a null value elsewhere
    is the group without that attribute. Facts are summed per key first, so the eight groupings expand
    those sums and not the facts."""
    metrics = {"rating": "imdb_rating", "runtime": "runtime_min"}
    sums = [f(c).alias(f"{part}_{name}") for name, c in metrics.items()
            for part, f in (("sum", exact_sum), ("count", lambda c: F.count(exact(c))))]
    keyed = (wh.fact_titles.groupBy("time_sk", "type_sk", "country_sk").agg(F.count(F.lit(1)).alias("n"), *sums)
             .join(wh.dim_time.select("time_sk", "year"), "time_sk", "left")
             .join(wh.dim_type, "type_sk", "left").join(wh.dim_country, "country_sk", "left"))

    def mean(name: str, digits: int) -> Column:
        return rounded_ratio(F.sum(f"sum_{name}"), F.sum(f"count_{name}"), digits)

    return keyed.cube("year", "type_name", "country_name").agg(
        (F.grouping("year") == 1).alias("all_years"), (F.grouping("type_name") == 1).alias("all_types"),
        (F.grouping("country_name") == 1).alias("all_countries"), F.sum("n").alias("n_titles"),
        mean("rating", 2).alias("avg_rating"), mean("runtime", 0).alias("avg_runtime_min"))


def genre_ratings_by_decade(wh: Warehouse) -> DataFrame:
    """Mean rating of (fact row, bridge row) pairs per genre and decade of release."""
    rows = (_rated(wh.fact_titles)
            .where(F.col("imdb_id").isNotNull() & F.col("release_year").isNotNull())
            .withColumn("decade", decade_of("release_year")))
    per = _genre_pairs(wh, rows, ["decade"])
    return (per.join(wh.dim_genre, "genre_sk")
            .select("genre_name", "decade", F.col("n_titles").cast("long").alias("n_titles"),
                    rounded_ratio("_sum", "n_titles", 2).alias("avg_rating")))


def country_genre_ratings(wh: Warehouse) -> DataFrame:
    """Mean rating of (fact row, bridge row) pairs per primary country and genre."""
    rows = (_rated(wh.fact_titles)
            .where(F.col("imdb_id").isNotNull() & F.col("country_sk").isNotNull()))
    per = _genre_pairs(wh, rows, ["country_sk"])
    return (per.join(wh.dim_country, "country_sk").join(wh.dim_genre, "genre_sk")
            .select("country_name", "genre_name", F.col("n_titles").cast("long").alias("n_titles"),
                    rounded_ratio("_sum", "n_titles", 2).alias("avg_rating")))


def approx_distinct_titles_by_country(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct title ids per primary country (HyperLogLog++, relative sd `rsd`)."""
    per = (wh.fact_titles.where(F.col("country_sk").isNotNull() & F.col("imdb_id").isNotNull())
           .groupBy("country_sk")
           .agg(F.approx_count_distinct("imdb_id", rsd).cast("double").alias("n_titles_est")))
    return per.join(wh.dim_country, "country_sk").select("country_name", "n_titles_est")


def closest_rank_quantiles(rows: DataFrame, by: Sequence[str], value: str,
                           probs: Sequence[float], within: float = 0.01) -> DataFrame:
    """Per group: (by..., n, q0, q1, ...), each q the observed value whose share of the group
    at or below it reaches its target share less `within`: the smallest such value.

    Rows are counted per group and distinct value first; the running shares are then taken
    over distinct values, not over rows.
    """
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*by)
    w_run = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = (counts.withColumn("_n", F.sum("_c").over(w_all))
              .withColumn("_le", F.sum("_c").over(w_run) / F.col("_n")))
    picks = [F.min(F.when(F.col("_le") >= p - within, F.col(value))).alias(f"q{i}")
             for i, p in enumerate(probs)]
    return shares.groupBy(*by).agg(F.first("_n").alias("n"), *picks)


def approx_rating_quantiles_by_type(wh: Warehouse) -> DataFrame:
    """Quartiles and median of ratings per type, each the smallest observed rating whose
    share of the type at or below it is at most 0.01 short of 0.25, 0.5 or 0.75."""
    rows = _rated(wh.fact_titles).where(F.col("type_sk").isNotNull())
    q = closest_rank_quantiles(rows, ["type_sk"], "imdb_rating", [0.25, 0.5, 0.75])
    return q.join(wh.dim_type, "type_sk").select(
        "type_name", F.col("n").cast("long").alias("n_titles"), F.col("q0").alias("p25"),
        F.col("q1").alias("p50"), F.col("q2").alias("p75"))


def exact_median(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Exact median of `value` per group: (by..., n, median).

    Rows are first counted per group and distinct value, so the ordered running count that
    locates the middle runs over distinct values, not over rows.
    """
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*by)
    w_run = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("_n", F.sum("_c").over(w_all))
              .withColumn("_cum", F.sum("_c").over(w_run)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col("_c")
    v = F.col(value).cast(EXACT_TYPE)
    return (ranked.groupBy(*by)
            .agg(F.first("_n").alias("n"),
                 F.max(F.when((prev < lo) & (lo <= F.col("_cum")), v)).alias("_lo"),
                 F.max(F.when((prev < hi) & (hi <= F.col("_cum")), v)).alias("_hi"))
            .select(*by, "n", ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median")))


def median_rating_by_decade(wh: Warehouse) -> DataFrame:
    """Exact median rating of rated fact rows with a release year, per decade."""
    rows = (_rated(wh.fact_titles).where(F.col("release_year").isNotNull())
            .withColumn("decade", decade_of("release_year")))
    med = exact_median(rows, ["decade"], "imdb_rating")
    return med.select("decade", F.col("n").cast("long").alias("n_titles"),
                      F.col("median").alias("median_rating")).orderBy("decade")


def rating_metascore_fit(wh: Warehouse) -> DataFrame:
    """Least-squares line imdb_rating = intercept + slope * metascore, with r squared."""
    pop = wh.fact_titles.where(F.col("imdb_rating").isNotNull() & F.col("metascore").isNotNull())
    stats = pop.agg(F.covar_samp("metascore", "imdb_rating").alias("_cov"),
                    F.when(varies("metascore"), F.var_samp("metascore")).alias("_var"),
                    F.avg("metascore").alias("_mx"), F.avg("imdb_rating").alias("_my"),
                    guarded_corr("metascore", "imdb_rating").alias("_r"),
                    F.count(F.lit(1)).alias("n_rows"))
    slope = F.try_divide(F.col("_cov"), F.col("_var"))
    return stats.select(slope.alias("slope"),
                        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                        (F.col("_r") * F.col("_r")).alias("r_squared"), "n_rows")


def genre_pair_counts(staging: DataFrame) -> DataFrame:
    """Pairs of different genre tokens listed on the same staging row, with row counts and
    the rows' rounded mean rating.

    Each row's distinct tokens are sorted; rows with the same token list are aggregated
    first, so pairs are generated once per distinct list, and only from within a row.
    """
    rows = staging.where(F.col("genre").isNotNull()).select(
        F.array_sort(F.array_distinct(split_tokens("genre"))).alias("_tokens"), "imdb_rating")
    per_list = rows.groupBy("_tokens").agg(F.count(F.lit(1)).alias("_n"),
                                           exact_sum("imdb_rating").alias("_s"),
                                           F.count("imdb_rating").alias("_nr"))
    firsts = per_list.select(F.explode("_tokens").alias("genre_a"), "_tokens", "_n", "_s", "_nr")
    pairs = firsts.select("genre_a",
                          F.explode(F.filter("_tokens", lambda t: t > F.col("genre_a"))).alias("genre_b"),
                          "_n", "_s", "_nr")
    return (pairs.groupBy("genre_a", "genre_b")
            .agg(F.sum("_n").alias("n_rows"), F.sum("_s").alias("_s"), F.sum("_nr").alias("_nr"))
            .select("genre_a", "genre_b", F.col("n_rows").cast("long").alias("n_rows"),
                    rounded_ratio("_s", "_nr", 2).alias("avg_rating")))


def release_to_add_lag(staging: DataFrame) -> DataFrame:
    """Median days from release to add date per type and add year, and the titles added before release.

    The exact median of a group keeps a count for each different lag, not each title."""
    lag = F.datediff("added_at", "released_at")
    return (staging.where(F.col("type").isNotNull() & lag.isNotNull())
            .groupBy(F.col("type").alias("type_name"), F.year("added_at").cast("long").alias("add_year"))
            .agg(F.count(F.lit(1)).alias("n_titles"), F.median(lag).alias("median_lag_days"),
                 F.count_if(lag < 0).alias("n_before_release")))
