"""Incremental traffic mart, refresh with shared inputs, and resuming a stopped refresh."""

import datetime as dt

import pytest
from compare import assert_same_rows, rows_of

from clickmart import schemas
from clickmart.plans import incremental, load, marts
from clickmart.sources.tables import RawTables, read_archives, read_mart


def test_incremental_equals_full_rebuild(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    wh = f"{scratch}/wh"
    got = rows_of(incremental.incremental_hourly_events(spark, root, None, None, wh))
    raw = RawTables(spark, wh)
    assert_same_rows(got, rows_of(marts.hourly_events(raw.browser, raw.location, raw.device)))


def test_load_after_one_that_stopped(spark, data_dir, scratch, monkeypatch):
    root, wh = f"{data_dir}/sf0.001", f"{scratch}/wh"

    def stop(*_):
        raise RuntimeError("stopped before the mart was written")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "replace_mart_hours", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.incremental_hourly_events(spark, root, dt.date(2026, 4, 20), dt.date(2026, 4, 25), wh)
    raw = RawTables(spark, wh)
    full = rows_of(marts.hourly_events(raw.browser, raw.location, raw.device))
    assert sorted(rows_of(read_mart(spark, wh, schemas.HOURLY_EVENTS)), key=repr) != sorted(full, key=repr)

    day = dt.date(2026, 4, 28)
    got = rows_of(incremental.incremental_hourly_events(spark, root, day, day, wh))
    raw = RawTables(spark, wh)
    assert_same_rows(got, rows_of(marts.hourly_events(raw.browser, raw.location, raw.device)))


def test_resume_equals_uninterrupted(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    start, end = dt.date(2026, 4, 27), dt.date(2026, 4, 28)
    clean = f"{scratch}/clean"
    want = {r.table_name: r.row_count for r in load.refresh_range(spark, root, start, end, clean).collect()}

    stopped = f"{scratch}/stopped"
    load.open_warehouse(spark, stopped, seed_root=root)
    run = load.RefreshRun(spark, read_archives(spark, root), stopped, start, end)
    run._record("started")
    run.prepare()
    run.write_raw(schemas.BROWSER)
    got = {r.table_name: r.row_count for r in load.resume_refresh(spark, root, start, end, stopped).collect()}
    assert got == want
    for name in schemas.RAW_TABLES:
        assert_same_rows(rows_of(RawTables(spark, stopped).table(name)),
                         rows_of(RawTables(spark, clean).table(name)))
    for name in schemas.MART_TABLES:
        assert_same_rows(rows_of(read_mart(spark, stopped, name)), rows_of(read_mart(spark, clean, name)))
