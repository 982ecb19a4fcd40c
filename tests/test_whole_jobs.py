"""The analysis script, the chart-table jobs and reopening agree with the single analyses."""

from __future__ import annotations

import json

from reelhouse.plans import analyses, jobs, reports
from reelhouse.plans.pipeline import ANALYSES
from reelhouse.session import warehouse_root
from reelhouse.sources.warehouse import open_warehouse
from tests.compare import rows_of


def _json_rows(df, columns):
    return [tuple(json.loads(r["row"]).get(c) for c in columns) for r in df.collect()]


def test_analysis_script_returns_every_analysis(spark, sf0001):
    results = jobs.run_warehouse_analyses(spark, sf0001)
    wh = jobs.stored_warehouse(spark, sf0001)
    for step, (name, fn) in enumerate(ANALYSES, start=1):
        direct = fn(wh)
        got = _json_rows(results.where(f"step = {step}"), direct.columns)
        assert rows_of(got, 4) == rows_of(direct.collect(), 4), name


def test_chart_tables_are_stored_as_built(spark, sf0001):
    sizes = {r["table_name"]: r["n_rows"] for r in jobs.chart_tables_ratings(spark, sf0001).collect()}
    sizes.update({r["table_name"]: r["n_rows"] for r in jobs.chart_tables_outliers(spark, sf0001).collect()})
    stored = {}
    for name in ("ratings", "outliers"):
        stored |= open_warehouse(spark, f"{warehouse_root(spark, sf0001)}_charts_{name}", register_views=False)
    wh = jobs.stored_warehouse(spark, sf0001)
    expected = {
        "chart_genres": analyses.top_genres(wh),
        "chart_additions": reports.additions_pivot(wh),
        "chart_countries": analyses.top_countries(wh).drop("avg_runtime_min"),
        "chart_decades": reports.decade_trend(wh),
        "chart_types": analyses.compare_types(wh).drop("avg_votes", "avg_metascore"),
        "chart_correlations": reports.correlations_long(wh),
        "chart_zscores": reports.zscore_series(wh),
    }
    for name, df in expected.items():
        assert rows_of(stored[name].collect()) == rows_of(df.collect()), name
        assert sizes[name] == stored[name].count()
    labels = stored["chart_outlier_labels"].collect()
    assert {r["position"] for r in labels} <= {r["position"] for r in stored["chart_zscores"].collect()}


def test_reopened_tables_have_built_sizes(spark, sf0001):
    built = {r["table_name"]: r["n_rows"] for r in jobs.build_warehouse(spark, sf0001).collect()}
    reopened = {r["table_name"]: r["n_rows"] for r in jobs.open_warehouse_job(spark, sf0001).collect()}
    assert built == reopened
