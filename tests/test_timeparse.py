import datetime as dt

import pytest
from compare import duck

from clickmart.functions.timeparse import event_hour, event_time_sql, parse_event_time

T = dt.datetime(2024, 3, 1, 10, 15)
CASES = [
    ("2024-03-01 10:15:00", T),
    ("2024-03-01T10:15:00Z", T),
    ("2024-03-01T13:15:00+03:00", T),
    ("2024-03-01T08:45:00-01:30", T),
    ("1709288100", T),
    ("20240301101500", T),
    ("01/03/2024 10:15:00", T),
    ("Fri, 01 Mar 2024 10:15:00 GMT", T),
    ("Mon, 01 Mar 2024 10:15:00 GMT", T),  # the weekday is not checked
    ("  2024-03-01 10:15:00\t", T),
    ("2024-03-01T10:15:00.1234567Z", dt.datetime(2024, 3, 1, 10, 15, 0, 123456)),
    ("2024-03-01", dt.datetime(2024, 3, 1)),
    ("2024-02-30 10:00:00", None),
    ("2024-03-01 10:15:00+99:99", None),
    ("2024-03-01 10:15:00+03:60", None),
    ("2024-03-01 24:00:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("10:15:00", None),
    ("2024", None),
    ("20241301101500", None),
    ("2024-03-01 10:15", None),
    ("01 Mar 2024 10:15:00 GMT", None),
]


def test_parse_forms(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "s string")
    got = df.select("s", parse_event_time("s").alias("t"), event_hour("s").alias("h")).collect()
    for (text, want), row in zip(CASES, got):
        assert row.s == text
        assert row.t == want, text
        assert row.h == (want.replace(minute=0, second=0, microsecond=0) if want else None)


def test_sql_form_agrees(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = tmp_path / "t.parquet"
    pq.write_table(pa.table({"s": [c for c, _ in CASES]}), path)
    rows = duck(str(tmp_path), f"SELECT s, {event_time_sql('s')} FROM t")
    assert {r[0]: r[1] for r in rows} == {c: w for c, w in CASES}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_raw_times_match_sql(spark, data_dir, sf):
    from compare import assert_same_rows, rows_of

    from clickmart.plans import jobs, marts_sql

    root = f"{data_dir}/{sf}"
    assert_same_rows(
        rows_of(jobs.event_time_parse(spark, root)), duck(root, marts_sql.EVENT_TIME_PARSE_SQL)
    )


def test_plain_shape_fast_path_rejects_non_digits(spark):
    texts = ["2024-03-01 10:15:00", "2024-0a-01 10:15:00", "+024-03-01 10:15:00",
             "2024-03-01 10:15:6x", "２０２４-03-01 10:15:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [T, None, None, None, None]
