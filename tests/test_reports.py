"""Reconciling archives with the raw tables, and the report of several refreshes."""

import datetime as dt

from clickmart.plans import load, reconcile
from clickmart.schemas import MART_TABLES
from clickmart.sources.tables import read_mart


def test_archives_are_in_sync_after_a_load(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    before = reconcile.reconcile_archives(spark, root).collect()
    assert not all(r.in_sync for r in before)
    assert all(r.matching_rows <= min(r.archive_rows, r.stored_rows) for r in before)
    load.load_range(spark, root, warehouse=scratch)
    after = reconcile.reconcile_archives(spark, root, scratch).collect()
    assert all(r.in_sync for r in after)
    assert {(r.object_key, r.feed, r.archive_rows) for r in after} == {(r.object_key, r.feed, r.archive_rows) for r in before}


def test_equal_rows_match_as_often_as_both_sides_hold_them(spark):
    def rows(*values):
        return spark.createDataFrame(values, "click_id string, input_file_name string")

    archives = spark.createDataFrame([("a",), ("b",), ("empty",)], "object_key string")
    new = rows(("x", "a"), ("x", "a"), ("x", "a"), (None, "a"), ("y", "b"))
    old = rows(("x", "a"), ("x", "a"), (None, "a"), ("z", "a"), ("x", "other"))
    found = {tuple(r) for r in reconcile.compare_rows(new, old, archives).collect()}
    assert found == {("a", 4, 4, 3), ("b", 1, 0, 0), ("empty", 0, 0, 0)}


def test_refresh_report_tells_failed_runs(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    ranges = [(dt.date(2026, 4, 27), dt.date(2026, 4, 27)), (None, None)]
    report = load.refresh_report(spark, root, ranges, scratch).collect()
    assert [(r.run, r.step) for r in report] == [(run, step) for run in (1, 2) for step in ("load", *MART_TABLES)]
    totals = spark.read.parquet(f"{scratch}/load_report.parquet").groupBy().sum("rows").first()[0]
    assert report[6].rows_written == totals and report[6].archives_rejected > 0
    for r in report:
        if r.run_failed:
            assert r.step == "load" or (r.rows_written is None and r.started_at is None)
        else:
            assert r.started_at <= r.finished_at
            assert r.step == "load" or r.rows_written == read_mart(spark, scratch, r.step).count()
    assert {r.run_failed for r in report if r.run == 2} == {True}
