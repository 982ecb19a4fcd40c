"""Empty tables, a single row, a constant rating and an all-null row."""

from __future__ import annotations

from reelhouse.catalogue import CATALOGUE_COLUMNS
from reelhouse.plans import analyses, model, reports
from reelhouse.plans.clean import clean_titles

RAW_SCHEMA = ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS)


def _wh(spark, rows):
    return model.build_model(clean_titles(spark.createDataFrame(rows, RAW_SCHEMA)))


def _row(i, rating, **extra):
    # made-up catalogue row for the test
    base = dict(imdb_id=f"t{i}", title=f"Title {i}", type="movie", rated="PG", year="2001",
                released_at="01 Jan 2001", added_at="March 3, 2021", runtime="90 min", genre="Drama",
                director=None, language="English", country="USA", metascore="60",
                imdb_rating=rating, imdb_votes="1,000", awards=None)
    base.update(extra)
    return tuple(base[c] for c in CATALOGUE_COLUMNS)


def test_empty_catalogue(spark):
    wh = _wh(spark, [])
    assert wh.fact_titles.count() == 0
    assert analyses.top_genres(wh).count() == 0
    assert [tuple(r) for r in analyses.metric_correlations(wh).collect()] == [(None, None, None, 0)]
    assert reports.zscore_series(wh).count() == 0
    assert [tuple(r) for r in analyses.rating_metascore_fit(wh).collect()] == [(None, None, None, 0)]


def test_single_row(spark):
    wh = _wh(spark, [_row(1, "7.0")])
    assert [tuple(r) for r in analyses.top_genres(wh).collect()] == [("Drama", 7.0, 1)]
    assert [tuple(r) for r in analyses.metric_correlations(wh).collect()] == [(None, None, None, 1)]
    assert [tuple(r) for r in analyses.rating_outliers(wh).collect()] == [
        ("Title 1", "movie", 7.0, None, "normal")]
    assert [tuple(r) for r in reports.zscore_series(wh).collect()] == [(0, "Title 1", 7.0, None, "normal")]
    assert [tuple(r) for r in analyses.median_rating_by_decade(wh).collect()] == [(2000, 1, 7.0)]


def test_constant_rating(spark):
    wh = _wh(spark, [_row(i, "6.5", runtime=f"{80 + i} min") for i in range(5)])
    corr = analyses.metric_correlations(wh).first()
    assert corr["corr_runtime"] is None and corr["n_rows"] == 5
    assert {r["category"] for r in analyses.zscore_within_type(wh).collect()} == {"normal"}
    fit = analyses.rating_metascore_fit(wh).first()
    assert fit["slope"] is None and fit["r_squared"] is None


def test_all_null_row_stays_in_fact(spark):
    empty = tuple(None for _ in CATALOGUE_COLUMNS)
    wh = _wh(spark, [empty, _row(1, "7.0")])
    assert wh.fact_titles.count() == 2
    assert wh.bridge_title_genre.count() == 1
    assert analyses.compare_types(wh).first()["n_titles"] == 1


def test_even_median_is_mean_of_middle_values(spark):
    wh = _wh(spark, [_row(i, r) for i, r in enumerate(["5.0", "6.0", "7.0", "9.0"])])
    assert [tuple(r) for r in analyses.median_rating_by_decade(wh).collect()] == [(2000, 4, 6.5)]
