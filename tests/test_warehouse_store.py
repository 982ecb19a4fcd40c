"""The warehouse store replaces tables together and survives a stopped run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import jobs, model, pipeline
from reelhouse.session import new_run_dir
from reelhouse.sources import warehouse
from reelhouse.sources.warehouse import open_warehouse, save_warehouse


def _table(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def _values(df):
    return sorted(r[0] for r in df.collect())


def test_rerun_replaces_never_appends(spark):
    root = new_run_dir(spark, "store_test")
    save_warehouse({"a": _table(spark, [1, 2]), "b": _table(spark, [3])}, root)
    save_warehouse({"a": _table(spark, [1, 2]), "b": _table(spark, [3])}, root)
    tables = open_warehouse(spark, root, register_views=False)
    assert _values(tables["a"]) == [1, 2] and _values(tables["b"]) == [3]


def test_stopped_run_leaves_previous_tables(spark):
    root = new_run_dir(spark, "store_test")
    save_warehouse({"a": _table(spark, [1]), "b": _table(spark, [2])}, root)
    broken = _table(spark, [5]).select(F.raise_error(F.lit("stopped")).cast("long").alias("v"))
    with pytest.raises(Exception):
        save_warehouse({"a": _table(spark, [10]), "b": broken}, root)
    tables = open_warehouse(spark, root, register_views=False)
    assert _values(tables["a"]) == [1] and _values(tables["b"]) == [2]
    save_warehouse({"a": _table(spark, [10]), "b": _table(spark, [20])}, root)
    tables = open_warehouse(spark, root, register_views=False)
    assert _values(tables["a"]) == [10] and _values(tables["b"]) == [20]


def test_open_registers_views(spark):
    root = new_run_dir(spark, "store_test")
    save_warehouse({"store_probe": _table(spark, [7])}, root)
    open_warehouse(spark, root)
    assert spark.sql("SELECT sum(v) FROM store_probe").first()[0] == 7


def test_a_result_stays_readable_while_newer_versions_are_saved(spark):
    root = new_run_dir(spark, "store_test")
    save_warehouse({"a": _table(spark, [1, 2])}, root)
    held = open_warehouse(spark, root, register_views=False)["a"]
    for value in (3, 4):
        save_warehouse({"a": _table(spark, [value])}, root)
    assert _values(held) == [1, 2]


def test_saves_at_the_same_time_are_each_whole(spark):
    root = new_run_dir(spark, "store_test")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda v: save_warehouse({"a": _table(spark, [v]), "b": _table(spark, [v])}, root), range(8)))
    tables = open_warehouse(spark, root, register_views=False)
    assert _values(tables["a"]) == _values(tables["b"])


def test_different_tables_saved_from_one_generation_both_stay(spark, monkeypatch):
    root = new_run_dir(spark, "store_test")
    save_warehouse({"a": _table(spark, [0]), "b": _table(spark, [0])}, root)
    seen = warehouse.latest_commit(spark, root)
    with monkeypatch.context() as both:  # as if neither had seen the other's commit
        both.setattr(warehouse, "latest_commit", lambda *_: seen)
        save_warehouse({"a": _table(spark, [1])}, root)
        save_warehouse({"b": _table(spark, [2])}, root)
    tables = open_warehouse(spark, root, register_views=False)
    assert _values(tables["a"]) == [1] and _values(tables["b"]) == [2]


def test_analyses_started_together_on_an_empty_folder(spark, sf0001, tmp_path):
    data = str(tmp_path / "tables")
    spark.read.parquet(f"{sf0001}/title_exports.parquet").write.parquet(f"{data}/title_exports.parquet")
    names = ("top_genres", "additions_by_quarter", "top_countries", "ratings_by_release_year", "compare_types",
             "rating_bands", "build_warehouse", "save_warehouse_job")
    with ThreadPoolExecutor(len(names)) as pool:
        counts = list(pool.map(lambda name: len(getattr(jobs, name)(spark, data).collect()), names))
    assert all(counts)


def test_a_stopped_rebuild_leaves_all_seven_tables(spark, sf0001, monkeypatch):
    root = new_run_dir(spark, "store_test")
    staging = jobs.staging_from_exports(spark, sf0001)
    pipeline.build_and_store(spark, staging.limit(20), root)
    before = {name: df.count() for name, df in open_warehouse(spark, root, False).items()}

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(model, "fact_titles", stop)
    with pytest.raises(RuntimeError):
        pipeline.build_and_store(spark, staging, root)
    assert {name: df.count() for name, df in open_warehouse(spark, root, False).items()} == before
