"""Laws that hold on any input: fact and staging sizes, dense keys, bridge size, pivot sums,
idempotence, and results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.plans import analyses, changes, jobs, model, reports
from reelhouse.plans.clean import clean_titles
from reelhouse.sources.tables import read_table
from tests.compare import rows_of


def _dense(df, key):
    n, lo, hi, distinct = df.agg(F.count("*"), F.min(key), F.max(key), F.countDistinct(key)).first()
    return n == distinct == (hi - lo + 1 if n else 0) and (n == 0 or lo == 1)


def test_model_laws_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    wh = jobs.model_from_exports(spark, odd)
    assert wh.fact_titles.count() == wh.staging.count() == read_table(spark, odd, "title_exports").count()
    for dim, key in (("dim_type", "type_sk"), ("dim_time", "time_sk"), ("dim_country", "country_sk"),
                     ("dim_genre", "genre_sk")):
        assert _dense(getattr(wh, dim), key), dim
    tokens = wh.staging.where("genre IS NOT NULL").select(F.sum(F.size(F.split("genre", ","))))
    assert wh.bridge_title_genre.count() == tokens.first()[0]
    # every non-null key exists in its dimension
    for key, dim in (("type_sk", "dim_type"), ("time_sk", "dim_time"), ("country_sk", "dim_country")):
        orphans = wh.fact_titles.where(F.col(key).isNotNull()).join(getattr(wh, dim), key, "left_anti")
        assert orphans.count() == 0


def test_pivot_columns_sum_to_quarterly_additions(spark, sf0001):
    wh = jobs.model_from_exports(spark, sf0001)
    q = analyses.additions_by_quarter(wh)
    pivot = reports.additions_pivot(wh)
    for t in ("movie", "series", "episode"):
        want = q.where(F.col("type_name") == t).agg(F.sum("n_added")).first()[0] or 0
        assert pivot.agg(F.sum(t)).first()[0] == want


def test_results_survive_repartitioning(spark, sf0001):
    raw = read_table(spark, sf0001, "title_exports")
    a = model.build_model(clean_titles(raw))
    b = model.build_model(clean_titles(raw.repartition(7, "title")))
    for fn in (analyses.top_genres, analyses.compare_types, analyses.rating_bands,
               analyses.country_genre_ratings):
        assert rows_of(fn(a).collect()) == rows_of(fn(b).collect())
    assert rows_of(reports.zscore_series(a).collect()) == rows_of(reports.zscore_series(b).collect())


def test_rebuild_gives_same_keys(spark, sf0001):
    first = jobs.dim_genre(spark, sf0001).collect()
    second = jobs.dim_genre(spark, sf0001).collect()
    assert rows_of(first) == rows_of(second)


def test_merge_is_idempotent(spark, sf0001):
    exports = read_table(spark, sf0001, "title_exports")
    feed = read_table(spark, sf0001, "title_updates")
    once = changes.merge_catalogue(exports, feed)
    twice = changes.merge_catalogue(exports, feed.unionByName(feed))
    assert rows_of(once.collect()) == rows_of(twice.collect())


def test_dedup_is_idempotent(spark, sf0001):
    feed = read_table(spark, sf0001, "title_updates")
    once = changes.dedup_events(feed)
    assert once.count() == feed.select("update_id").distinct().count()
    assert changes.dedup_events(once).count() == once.count()


def test_cleaning_ignores_column_order_and_extra_columns(spark, sf0001):
    raw = read_table(spark, sf0001, "title_exports")
    shuffled = raw.select(*reversed(raw.columns), F.lit("extra").alias("unused"))
    assert rows_of(clean_titles(raw).collect()) == rows_of(clean_titles(shuffled).collect())
    assert clean_titles(shuffled).count() == raw.count()


def test_counting_laws(spark, sf001):
    wh = jobs.stored_warehouse(spark, sf001)
    fact = wh.fact_titles
    # genre pairs: a row with k distinct tokens adds k(k-1)/2 pairs
    k = F.size(F.array_distinct(F.transform(F.split("genre", ","), lambda t: F.trim(t))))
    want_pairs = wh.staging.where("genre IS NOT NULL").select(F.sum(k * (k - 1) / 2)).first()[0]
    assert analyses.genre_pair_counts(wh.staging).agg(F.sum("n_rows")).first()[0] == want_pairs
    # additions per month and per quarter sum to the fact rows with the needed keys
    with_time = fact.where("time_sk IS NOT NULL").count()
    assert analyses.additions_by_month(wh).agg(F.sum("n_added")).first()[0] == with_time
    both = fact.where("time_sk IS NOT NULL AND type_sk IS NOT NULL").count()
    assert analyses.additions_by_quarter(wh).agg(F.sum("n_added")).first()[0] == both
    # one-year buckets add up to their decade
    years = analyses.ratings_by_release_year(wh).groupBy(
        (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")).agg(F.sum("n_titles").alias("n"))
    decades = analyses.ratings_by_decade(wh).select("decade", F.col("n_titles").alias("n"))
    assert rows_of(years.collect()) == rows_of(decades.collect())


def test_coverage_parts_add_up_and_rebuild_is_stable(spark, sf0001):
    for r in jobs.fact_key_coverage(spark, sf0001).collect():
        assert r["n_keyed"] + r["n_missing"] + r["n_unparsed"] == r["n_rows"], r["dimension"]
    first = jobs.build_warehouse(spark, sf0001).collect()
    dims_first = {n: rows_of(getattr(jobs.stored_warehouse(spark, sf0001), n).collect())
                  for n in ("dim_type", "dim_time", "dim_country", "dim_genre", "fact_titles")}
    second = jobs.build_warehouse(spark, sf0001).collect()
    dims_second = {n: rows_of(getattr(jobs.stored_warehouse(spark, sf0001), n).collect())
                   for n in ("dim_type", "dim_time", "dim_country", "dim_genre", "fact_titles")}
    assert rows_of(first) == rows_of(second)
    assert dims_first == dims_second
