"""Archive ingest on generated landing folders, checked against a plain-Python reading of the rules.

All archives, keys and JSON lines here are made up for the test, including the broken ones.
"""

import datetime as dt
import io
import json
import os
import zipfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickmart.plans import load
from clickmart.schemas import RAW_SCHEMAS, feed_columns
from clickmart.sources import archives as arc
from clickmart.sources.tables import read_archives

D = "exports/year=2024/month=03/day={d}/{name}.zip"


def _zip(members, truncate=False):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
        z.writestr(zipfile.ZipInfo("folder/"), b"")
    raw = buf.getvalue()
    return raw[: len(raw) // 2] if truncate else raw


def _lines(rows, end=b"\n"):
    return b"".join(json.dumps(r, ensure_ascii=False).encode() + end for r in rows)


def _browser(i, click="c1", ts="2024-03-01 10:00:00"):
    return {"click_id": click, "event_id": f"e{i}", "event_timestamp": ts, "event_type": "page_view",
            "browser_name": "Chrome", "browser_language": "ru", "browser_user_agent": "UA"}


GOOD = D.format(d="01", name="good")
RELOAD = D.format(d="02", name="reload")
REJECT = D.format(d="03", name="reject")
OBJECTS = {
    GOOD: _zip({
        "p/browser_events_0.jsonl": _lines([_browser(1), _browser(2)], b"\r\n"),
        "p/browser_events_1.jsonl": _lines([_browser(3)]),
        "p/geo_events_browser_events.jsonl": _lines([_browser(4) | {"extra": 1}]),
        "p/Browser_Events.jsonl": _lines([_browser(99)]),
        "p/notes.txt": b"hello\n",
        "p/location_events.jsonl": _lines([{"event_id": "e1", "page_url_path": "/confirmation",
                                            "utm_source": " Google "}]),
        "p/device_events.jsonl": _lines([{"click_id": "c1", "device_type": "Mobile",
                                          "device_is_mobile": True, "user_custom_id": 7},
                                         {"click_id": "c2", "device_is_mobile": "true"}]),
        "p/geo_events.jsonl": _lines([{"click_id": "c1", "geo_latitude": "55.75",
                                       "geo_longitude": 37.6}, {"click_id": "c2",
                                       "geo_latitude": "north", "geo_longitude": None}]),
    }),
    RELOAD: _zip({
        "browser_events.jsonl": _lines([_browser(10, ts="2024-03-02 09:00:00")]),
        "device_events.jsonl": b"",
    }),
    REJECT: _zip({"browser_events.jsonl": _lines([_browser(20)]) + b"   \n" + b"{broken\n",
                  "location_events.jsonl": b"[1, 2]\n\xff\xfe\n"}),
    D.format(d="04", name="truncated"): _zip({"browser_events.jsonl": _lines([_browser(30)])},
                                             truncate=True),
    "exports/year=2024/month=3/day=5/hour=05/late 'quote'.zip": _zip(
        {"browser_events.jsonl": _lines([_browser(40)])}),
    "exports/year=2024/month=13/day=01/bad.zip": b"not a zip",
    "exports/year=2024/month=03/nodate.zip": b"",
    "exports/day=09/month=03/year=2023/year=2024/reordered.zip": _zip(
        {"browser_events.jsonl": _lines([_browser(50)])}),
    "exports/year=2024/month=03/day=06/readme.txt": b"text\n",
    "exports/year=2024/month=04/day=01/outside.zip": _zip({"browser_events.jsonl": b"{}\n"}),
}
OLD_KEY_KEPT = "exports/year=2024/month=02/day=28/old.zip"


def _write_tables(root):
    os.makedirs(root, exist_ok=True)
    keys = sorted(OBJECTS)
    pq.write_table(pa.table({
        "object_key": keys,
        "size_bytes": pa.array([len(OBJECTS[k]) for k in keys], pa.int64()),
        "last_modified": pa.array([dt.datetime(2024, 3, 7)] * len(keys), pa.timestamp("us", "UTC")),
        "content": pa.array([OBJECTS[k] for k in keys], pa.binary()),
    }), f"{root}/archive_objects.parquet")
    old = {
        "raw_browser_events": [dict(_browser(11), input_file_name=RELOAD),
                               dict(_browser(12), input_file_name=RELOAD),
                               dict(_browser(13), input_file_name=OLD_KEY_KEPT),
                               dict(_browser(21), input_file_name=REJECT)],
        "raw_device_events": [{"click_id": "c9", "input_file_name": RELOAD}],
        "raw_geo_events": [{"click_id": "c9", "input_file_name": RELOAD}],
        "raw_location_events": [{"event_id": "e11", "input_file_name": RELOAD}],
    }
    for table, rows in old.items():
        schema = RAW_SCHEMAS[table]
        arrays = {}
        for f in schema.fields:
            typ = {"DoubleType()": pa.float64(), "BooleanType()": pa.bool_()}.get(
                repr(f.dataType), pa.string())
            arrays[f.name] = pa.array([r.get(f.name) for r in rows], typ)
        pq.write_table(pa.table(arrays), f"{root}/{table}.parquet")


def _feed(name):
    for feed in ("browser_events", "geo_events", "location_events", "device_events"):
        if feed in name:
            return feed
    return None


def _expected(start, end):
    """Plain-Python reading of the listing, unzip, routing, validation and decoding rules."""
    listing, members, bad = {}, [], []
    for key, content in OBJECTS.items():
        parts = {}
        for seg in key.split("/"):
            for p in ("year", "month", "day"):
                if seg.startswith(p + "="):
                    parts[p] = seg.split("=", 1)[1]
        day = None
        if len(parts) == 3 and parts["year"].isdigit() and len(parts["year"]) == 4:
            try:
                day = dt.date(int(parts["year"]), int(parts["month"]), int(parts["day"]))
            except ValueError:
                day = None
        listing[key] = (day, "no_date" if len(parts) < 3 else ("dated" if day else "bad_date"))
        if day is None or not (start <= day <= end):
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            files = {i.filename: z.read(i) for i in z.infolist() if not i.is_dir()}
        except Exception:
            bad.append((key, None, None, "not_zip"))
            continue
        for name, data in files.items():
            lines = data.split(b"\n")
            if lines and lines[-1] == b"":
                lines = lines[:-1]
            members.append((key, name, _feed(name), lines))
            if _feed(name) is None:
                continue
            for n, line in enumerate(lines, 1):
                try:
                    text = line.decode("utf-8").strip()
                except UnicodeDecodeError:
                    bad.append((key, name, n, "not_utf8"))
                    continue
                if not text:
                    bad.append((key, name, n, "blank"))
                    continue
                try:
                    value = json.loads(text)
                except ValueError:
                    bad.append((key, name, n, "not_json"))
                    continue
                if not isinstance(value, dict):
                    bad.append((key, name, n, "not_object"))
    return listing, members, bad


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    _write_tables(root)
    return root


START, END = dt.date(2024, 3, 1), dt.date(2024, 3, 31)


def test_listing_and_range(spark, landing):
    listing, _, _ = _expected(START, END)
    got = {r.object_key: (r.archive_date, r.status) for r in load.archive_listing(spark, landing).collect()}
    assert got == listing
    picked = {r.object_key for r in load.archives_in_range(spark, landing, START, END).collect()}
    assert picked == {k for k, (d, s) in listing.items() if s == "dated" and START <= d <= END}


def test_members_routing_and_validation(spark, landing, scratch):
    _, members, bad = _expected(START, END)
    plan = load.LoadPlan(spark, read_archives(spark, landing), START, END, scratch)
    routed = {(r.object_key, r.member): (r.feed, r.line_count)
              for r in arc.route_members(plan.staged).collect()}
    assert routed == {(k, m): (f, len(lines)) for k, m, f, lines in members}
    lines = Counter((r.object_key, r.member, r.line_number, bytes(r.line))
                    for r in arc.archive_members(plan.staged).collect())
    assert lines == Counter((k, m, n, line) for k, m, _, ls in members for n, line in enumerate(ls, 1))
    assert Counter(tuple(r) for r in plan.validation.collect()) == Counter(bad)


def test_schema_drift(spark, landing):
    _, members, bad = _expected(START, END)
    broken, expected = {b[:3] for b in bad}, {}
    for key, member, feed, lines in members:
        objects = [set(json.loads(line)) for n, line in enumerate(lines, 1) if feed and (key, member, n) not in broken]
        if objects:
            known = set(feed_columns(f"raw_{feed}"))
            extra = set().union(*objects) - known
            expected[key, member] = (
                feed, len(objects), sum(not known <= o for o in objects), sum(not o <= known for o in objects), sorted(extra)
            )
    found = load.schema_drift_report(spark, landing, START, END).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_missing_days(spark, landing):
    listing, _, bad = _expected(START, END)
    rejected = {b[0] for b in bad}
    start, end = dt.date(2024, 2, 27), dt.date(2024, 3, 31)
    arrived = Counter(day for key, (day, _) in listing.items() if key not in rejected)
    # The raw tables hold archives of these three days from the start.
    loaded = Counter([dt.date(2024, 3, 2), dt.date(2024, 2, 28), dt.date(2024, 3, 3)])
    days = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
    expected = [(d, arrived[d], loaded[d], not arrived[d] and not loaded[d]) for d in days]
    assert sorted(tuple(r) for r in load.missing_archive_days(spark, landing, start, end).collect()) == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_days_read_the_raw_rows_once(spark, landing):
    assert "FileScan" not in _plan(load.missing_archive_days(spark, landing))


def test_line_check_strips_each_text_once(spark):
    staged = spark.createDataFrame([("k.zip", "m", 1, b"{}", arc.LINE, None, "browser_events")], arc.STAGED_SCHEMA)
    assert _plan(arc.validate_archive_lines(staged)).count("regexp_replace") == 1


def test_decode_and_merge(spark, landing, scratch):
    _, members, bad = _expected(START, END)
    rejected = {b[0] for b in bad}
    wh = f"{scratch}/wh"
    got = load.replace_raw_browser(spark, landing, START, END, wh)
    want = Counter()
    for key, name, feed, lines in members:
        if feed == "browser_events" and key not in rejected:
            for line in lines:
                obj = json.loads(line.decode().strip())
                want[tuple(None if obj.get(c) is None else str(obj[c])
                           for c in feed_columns("raw_browser_events")) + (key,)] += 1
    # Rows of archives that this load does not replace stay, the reloaded archive's old rows go.
    want[tuple(_browser(13).values()) + (OLD_KEY_KEPT,)] += 1
    want[tuple(_browser(21).values()) + (REJECT,)] += 1
    assert Counter(tuple(r) for r in got.collect()) == want

    device = {r.click_id: r for r in load.replace_raw_device(spark, landing, START, END, wh).collect()}
    assert "c9" not in device  # the reloaded archive's device member is empty now
    assert device["c1"].user_custom_id == "7" and device["c1"].device_is_mobile is True
    assert device["c2"].device_is_mobile is None
    geo = {r.click_id: r for r in load.replace_raw_geo(spark, landing, START, END, wh).collect()}
    assert "c9" in geo  # no geo member in the reloaded archive: old rows stay
    assert (geo["c1"].geo_latitude, geo["c1"].geo_longitude) == (55.75, 37.6)
    assert geo["c2"].geo_latitude is None
    location = load.replace_raw_location(spark, landing, START, END, wh).collect()
    assert {r.utm_source for r in location if r.event_id == "e1"} == {" Google "}


def test_load_twice_equals_once(spark, landing, scratch):
    wh = f"{scratch}/wh"
    first = Counter(tuple(r) for r in load.load_range(spark, landing, START, END, wh).collect())
    second = Counter(tuple(r) for r in load.load_range(spark, landing, START, END, wh).collect())
    assert first == second
    report = {(r.object_key, r.member): (r.status, r.rows)
              for r in spark.read.parquet(f"{wh}/load_report.parquet").collect()}
    assert report[(GOOD, "p/notes.txt")] == ("skipped", 0)
    assert report[(GOOD, "p/browser_events_0.jsonl")] == ("loaded", 2)
    assert report[(REJECT, "browser_events.jsonl")][0] == "rejected"
    assert report[(D.format(d="04", name="truncated"), None)] == ("not_zip", 0)
    assert report[("exports/year=2024/month=13/day=01/bad.zip", None)] == ("bad_date", 0)
    assert report[("exports/year=2024/month=03/nodate.zip", None)] == ("no_date", 0)
    assert not any(k.endswith("outside.zip") for k, _ in report)


def test_refresh_skips_marts_when_rejected(spark, landing, scratch):
    wh = f"{scratch}/wh"
    written = {r.table_name for r in load.refresh_range(spark, landing, START, END, wh).collect()}
    assert written == {"raw_browser_events", "raw_geo_events", "raw_location_events",
                       "raw_device_events"}
    with pytest.raises(load.ArchivesRejected):
        load.refresh_range(spark, landing, START, END, wh, fail_on_rejected=True)
    ok = {r.table_name for r in load.refresh_range(
        spark, landing, dt.date(2024, 3, 1), dt.date(2024, 3, 2), wh, fail_on_rejected=True).collect()}
    assert "browser_device_hourly_events_agg" in ok and len(ok) == 9


def test_landing_folder_source(spark, scratch):
    """Archives read from a folder of objects select and unzip like the landing table."""
    folder = f"{scratch}/landing"
    keys = [GOOD, RELOAD, "exports/year=2024/month=13/day=01/bad.zip"]
    for key in keys:
        path = os.path.join(folder, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(OBJECTS[key])
    objects = arc.read_landing_folder(spark, folder)
    listing = {r.object_key: r.status for r in arc.archive_listing(objects).collect()}
    assert listing == {GOOD: "dated", RELOAD: "dated",
                       "exports/year=2024/month=13/day=01/bad.zip": "bad_date"}
    (selected,) = arc.selected_content(objects, START, dt.date(2024, 3, 1))
    assert [r.object_key for r in selected.collect()] == [GOOD]
    batches = [[r.object_key for r in b.collect()] for b in arc.selected_content(objects, START, END, 1)]
    assert sorted(batches) == sorted([[GOOD], [RELOAD]])
    plan = load.LoadPlan(spark, objects, START, END, f"{scratch}/work")
    routed = {r.member for r in arc.route_members(plan.staged).collect() if r.object_key == GOOD}
    assert "p/notes.txt" in routed and plan.validation.count() == 0


def test_line_check_and_decoding(spark):
    """Made-up lines: text after the object is rejected, any white space around it is not."""
    good = ['{"click_id":"a"}', '\f{"click_id":"a"}\v', '\u00a0{"click_id":"a"}\u00a0', ' {"click_id":"a"}\r']
    bad = ['{"click_id":"a"}]', '{"click_id":"a"}] x', '{"click_id":"a"},{}', '{"click_id":"a"', '{"click_id":"a"}],[1']
    rows = spark.createDataFrame([("k", bytearray(t, "utf-8")) for t in good + bad], "object_key string, line binary")
    found = rows.select(arc.line_problem(rows["line"]).alias("reason")).collect()
    assert [r.reason for r in found] == [None] * len(good) + ["not_json"] * len(bad)
    decoded = arc.decode_lines(rows.limit(len(good)), "raw_browser_events").collect()
    assert [r.click_id for r in decoded] == ["a"] * len(good)


def test_numbers_in_text_columns_stay_as_written(spark):
    """Made-up line: bare numbers, numbers inside strings, and a nested value."""
    line = (r'{"click_id": 1.50, "event_id":1e5,"event_timestamp":-0,"event_type":"a\"b: 2.50, 3",'
            r'"browser_name":true,"browser_language":{"x":[1,2]},"browser_user_agent":12345678901234567890123}')
    rows = spark.createDataFrame([("k", bytearray(line, "utf-8"))], "object_key string, line binary")
    got = arc.decode_lines(rows, "raw_browser_events").first()
    assert (got.click_id, got.event_id, got.event_timestamp) == ("1.50", "1e5", "-0")
    assert (got.event_type, got.browser_name) == ('a"b: 2.50, 3', "true")
    assert (got.browser_language, got.browser_user_agent) == ('{"x":[1,2]}', "12345678901234567890123")


def test_long_lines_are_read_whole(spark, scratch):
    """Lines longer than the blocks a member is read in, blank ones, and a last one without a line feed."""
    lines = [b"a" * 700_000, b"", b"b" * 2_500_000, b"c\r", b"d" * 999_999, b"", b"e"]
    objects = spark.createDataFrame([(GOOD, bytearray(_zip({"browser_events": b"\n".join(lines)})))], "object_key string, content binary")
    found = arc.unzip_archives(objects).where("kind = 'line'").orderBy("line_number").collect()
    assert [bytes(r.line) for r in found] == lines
    assert [r.line_number for r in found] == list(range(1, len(lines) + 1))
