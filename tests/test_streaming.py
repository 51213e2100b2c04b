"""Streamed marts after a batch that stopped part way and was replayed."""

import datetime as dt
import io
import json
import zipfile

import pytest
from compare import assert_same_rows, rows_of

from clickmart import schemas
from clickmart.plans.rebuild import mart_frames, materialize_shared_inputs
from clickmart.plans import load, marts
from clickmart.sources.tables import RawTables, table_path
from clickmart.streaming.archives import ArchiveLoadStep
from clickmart.streaming import marts as streaming


def _batch(spark, rows):
    """Rows of several feeds in one envelope, as the stream hands them on."""
    fields = streaming._envelope_columns(streaming.STREAMED_TABLES)
    schema = f"{streaming.FEED} string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return spark.createDataFrame([(feed, *[row.get(f.name) for f in fields]) for feed, row in rows], schema)


def _event(click, event, time, path):
    return [
        (schemas.BROWSER, {"click_id": click, "event_id": event, "event_timestamp": time, "input_file_name": "m"}),
        (schemas.LOCATION, {"event_id": event, "page_url_path": path, "utm_source": "s", "input_file_name": "m"}),
    ]


def _device(click, user, file):
    return (schemas.DEVICE, {"click_id": click, "user_custom_id": user, "input_file_name": file})


def test_replay_after_stop_equals_rebuild(spark, scratch, monkeypatch):
    """A late device row gives user A's purchase to user B, so A's earlier view no longer counts."""
    step = streaming.MartStream(spark, scratch, list(streaming.MART_INPUTS))
    first = _event("c1", "e1", "2024-03-01 10:00:00", "/product_1")
    first += _event("c2", "e2", "2024-03-01 12:00:00", "/confirmation")
    step(_batch(spark, [*first, _device("c1", "A", "m"), _device("c2", "A", "m")]), 0)
    assert streaming.stored_mart(spark, scratch, schemas.LEADING_PAGES).count() == 1

    def stop(*args):
        raise RuntimeError("stopped")

    late = _batch(spark, [_device("c2", "B", "a")])
    with monkeypatch.context() as patch:
        patch.setattr(streaming, "replace_mart_hours", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            step(late, 1)
    step(late, 1)

    raw = RawTables(spark, step.state_dir)
    empty_geo = spark.createDataFrame([], schemas.RAW_SCHEMAS[schemas.GEO])
    monkeypatch.setattr(RawTables, "geo", property(lambda self: empty_geo))
    rebuilt = mart_frames(*materialize_shared_inputs(spark, raw, f"{scratch}/shared"))
    for name in streaming.MART_INPUTS:
        assert_same_rows(rows_of(streaming.stored_mart(spark, scratch, name)), rows_of(rebuilt[name]))


def test_leading_pages_pair_events_once_per_batch(spark, scratch, monkeypatch):
    paired, pair = [], marts.events_with_page
    for module in (marts, streaming):
        monkeypatch.setattr(module, "events_with_page", lambda *tables: paired.append(tables) or pair(*tables))
    counted, count = [], streaming.leading_page_counts_from
    monkeypatch.setattr(streaming, "leading_page_counts_from", lambda *args: counted.append(args) or count(*args))
    step = streaming.MartStream(spark, scratch, [schemas.LEADING_PAGES])
    rows = _event("c1", "e1", "2024-03-01 10:00:00", "/product_1") + _event("c1", "e2", "2024-03-01 12:00:00", "/confirmation")
    step(_batch(spark, [*rows, _device("c1", "A", "m")]), 0)
    assert streaming.stored_mart(spark, scratch, schemas.LEADING_PAGES).count() == 1
    # The counts read the pairs and devices several times, so both come from stored files and not from a join.
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in counted[0][:2]]
    assert len(paired) == 1 and not any("Exchange" in plan for plan in plans)


def _archive(lines):
    """A made-up archive with one browser member."""
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.writestr("browser_events.jsonl", "\n".join(lines))
    return file.getvalue()


def test_archives_do_not_depend_on_batches(spark, scratch):
    """A key arrives well, corrected and then broken; another arrives broken and then well."""
    keys = [f"year=2024/month=03/day=01/{name}.zip" for name in "abc"]
    good, corrected, broken = [[json.dumps({"event_id": e}) for e in events] for events in ("12", "3", "4")]
    broken.append("{")
    arrivals = [(keys[0], good), (keys[1], broken), (keys[0], corrected), (keys[2], good), (keys[1], good), (keys[0], broken)]
    rows = [(key, 1, dt.datetime(2024, 3, 1, i), bytearray(_archive(lines))) for i, (key, lines) in enumerate(arrivals)]
    expected = {("3", keys[0]), *((e, key) for e in "12" for key in keys[1:])}
    for batches in ([rows], [rows[:2], rows[2:]], [rows, rows]):
        warehouse = f"{scratch}/{len(batches)}-{len(batches[0])}"
        step = ArchiveLoadStep(spark, warehouse, None, None)
        for number, batch in enumerate(batches):
            step(spark.createDataFrame(batch, schemas.ARCHIVE_SCHEMA), number)
        stored = RawTables(spark, warehouse).browser.select("event_id", "input_file_name").collect()
        assert sorted(map(tuple, stored)) == sorted(expected)

    landing, last = f"{scratch}/landing", {row[0]: row for row, (_, lines) in zip(rows, arrivals) if lines is not broken}
    spark.createDataFrame(list(last.values()), schemas.ARCHIVE_SCHEMA).write.parquet(table_path(landing, schemas.ARCHIVES))
    for table in schemas.RAW_TABLES:
        spark.createDataFrame([], schemas.RAW_SCHEMAS[table]).write.parquet(table_path(landing, table))
    load.load_range(spark, landing, warehouse=f"{scratch}/range")
    assert_same_rows(rows_of(RawTables(spark, f"{scratch}/range").browser), rows_of(RawTables(spark, warehouse).browser))
