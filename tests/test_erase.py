"""Erasing accounts, also when the erasure stops part way. The rows are made up for the test."""

from collections import Counter

import pytest

from clickmart.plans import erase, load
from clickmart.schemas import BROWSER, DEVICE, GEO, HOURLY_EVENTS, LOCATION, MART_TABLES, RAW_SCHEMAS, RAW_TABLES
from clickmart.sources import store
from clickmart.sources.tables import RawTables, read_mart

FILES = [f"year=2024/month=03/day=0{d}/a.zip" for d in (1, 2, 3)]
CLICKS = ["gone", "mixed", "kept", "other", None]
ROWS = {
    BROWSER: [("click_id", c, "event_id", f"e{i % 7}" if i % 5 else None) for i, c in enumerate(CLICKS * 4)],
    LOCATION: [("event_id", f"e{i % 9}", "page_url_path", "/confirmation") for i in range(20)],
    GEO: [("click_id", c, "geo_country", "DE") for c in CLICKS * 2],
    DEVICE: [("click_id", c, "user_custom_id", u) for c, u in [
        ("gone", "u7"), ("gone", None), ("mixed", "ann"), ("mixed", "x7"), ("kept", "ann"), ("kept", "7u"),
        ("other", None), (None, "u7"), (None, "ann"), (None, None)]],
}


def brute_force():
    """What stays in each table."""
    clicks = {r[1] for r in ROWS[DEVICE] if r[1] and r[3] and r[3].endswith("7")}
    events = {r[3] for r in ROWS[BROWSER] if r[1] in clicks}
    return {
        BROWSER: [r for r in ROWS[BROWSER] if r[1] not in clicks],
        LOCATION: [r for r in ROWS[LOCATION] if r[1] not in events],
        GEO: [r for r in ROWS[GEO] if r[1] not in clicks],
        DEVICE: [r for r in ROWS[DEVICE] if r[1] not in clicks and not (r[1] is None and r[3] == "u7")],
    }


def stored(spark, warehouse):
    raw = RawTables(spark, warehouse)
    return {t: Counter(tuple(r) for r in raw.table(t).select(rows[0][0], rows[0][2]).collect()) for t, rows in ROWS.items()}


@pytest.fixture
def tables(spark, scratch):
    for table, rows in ROWS.items():
        names = RAW_SCHEMAS[table].fieldNames()
        values = [{r[0]: r[1], r[2]: r[3], "input_file_name": FILES[i % 3]} for i, r in enumerate(rows)]
        spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], RAW_SCHEMAS[table]).write.parquet(
            f"{scratch}/in/{table}.parquet"
        )
    return f"{scratch}/in"


@pytest.mark.parametrize("stop_after", [0, 2])
def test_erasure_completes_after_a_stop(spark, tables, scratch, monkeypatch, stop_after):
    warehouse = f"{scratch}/wh"
    load.open_warehouse(spark, warehouse, seed_root=tables)
    expected = {t: Counter((r[1], r[3]) for r in rows) for t, rows in brute_force().items()}
    commits, commit = [], store.commit

    def stopping_commit(*args):
        if len(commits) == stop_after:
            raise RuntimeError("stopped")
        commits.append(args[1])
        commit(*args)

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", stopping_commit)
        with pytest.raises(RuntimeError, match="stopped"):
            erase.erase_accounts(spark, tables, warehouse=warehouse)
    partly = stored(spark, warehouse)
    assert all(not expected[t] - partly[t] for t in ROWS)
    found = {r.table_name: r for r in erase.erase_accounts(spark, tables, warehouse=warehouse).collect()}
    assert stored(spark, warehouse) == expected
    assert set(found) == {*RAW_TABLES, *MART_TABLES}
    assert all(found[t].row_count == sum(expected[t].values()) for t in ROWS)
    if not stop_after:
        assert {t: found[t].removed_rows for t in ROWS} == {t: len(rows) - sum(expected[t].values()) for t, rows in ROWS.items()}
    assert all(found[t].removed_rows is None for t in MART_TABLES)
    assert read_mart(spark, warehouse, HOURLY_EVENTS).count() == found[HOURLY_EVENTS].row_count
    again = erase.erase_accounts(spark, tables, ["u7", "x7"], warehouse)
    assert {r.removed_rows for r in again.collect()} == {0, None}


def test_surplus_copies_are_removed(spark, scratch):
    rows = [("e1", "a", 0), ("e1", "a", 2), ("e1", "a", 0), ("e1", "b", 1), ("e2", None, 1), ("e2", None, 0),
            ("e3", "", 1), ("e3", None, 1), (None, "a", 0), (None, "a", 0), ("e4", "a", 2), ("e4", "a", 2)]
    for table in RAW_TABLES:
        schema = RAW_SCHEMAS[table]
        column = "page_url_path" if table == LOCATION else "click_id"
        values = [{"event_id": e, column: x, "input_file_name": FILES[f]} for e, x, f in rows]
        spark.createDataFrame([tuple(v.get(n) for n in schema.fieldNames()) for v in values], schema).write.parquet(
            f"{scratch}/in/{table}.parquet"
        )
    found = {r.table_name: r for r in erase.remove_duplicate_events(spark, f"{scratch}/in", f"{scratch}/wh").collect()}
    left = Counter({("e1", "a", 0): 1, ("e1", "b", 1): 1, ("e2", None, 0): 1, ("e3", "", 1): 1, ("e3", None, 1): 1,
                    (None, "a", 0): 2, ("e4", "a", 2): 1})
    raw = RawTables(spark, f"{scratch}/wh")
    for table, column in ((BROWSER, "click_id"), (LOCATION, "page_url_path")):
        stored_rows = raw.table(table).select("event_id", column, "input_file_name").collect()
        assert Counter((e, x, FILES.index(f)) for e, x, f in stored_rows) == left
        assert (found[table].removed_rows, found[table].row_count, found[table].conflicting_events) == (4, 8, 2)
    assert (found[GEO].removed_rows, found[DEVICE].row_count, found[GEO].conflicting_events) == (0, 12, None)
    again = erase.remove_duplicate_events(spark, scratch, f"{scratch}/wh")
    assert {r.removed_rows for r in again.collect()} == {0, None}
