"""Replacing archives in a stored raw table, also when a write stops part way."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickmart.schemas import CAMPAIGN_PURCHASES, GEO, RAW_SCHEMAS
from clickmart.sources import store
from clickmart.sources.tables import read_mart, read_raw, table_path

KEY = "exports/year=2024/month=03/day={}/{}.zip"
SAME_DAY, RELOADED, OTHER_DAY = KEY.format("01", "a"), KEY.format("01", "b"), KEY.format("02", "a")


def _rows(spark, clicks):
    schema = RAW_SCHEMAS[GEO]
    df = spark.createDataFrame(clicks, "click_id string, input_file_name string")
    for field in schema.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.select(*schema.fieldNames())


def _stored(spark, warehouse):
    return Counter(tuple(r) for r in read_raw(spark, warehouse, GEO)
                   .select("click_id", "input_file_name").collect())


OLD = [("1", SAME_DAY), ("2", RELOADED), ("2", RELOADED), ("3", OTHER_DAY), ("4", "undated.zip")]
NEW = [("5", RELOADED)]


def _reload(spark, warehouse, rows=NEW):
    keys = spark.createDataFrame([(RELOADED,)], "object_key string")
    store.replace_archives(spark, _rows(spark, rows), keys, warehouse, GEO)


@pytest.mark.parametrize("stop", ["before files", "before commit", "inside commit"])
def test_stopped_write_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch, stop):
    store.import_raw_table(_rows(spark, OLD), scratch, GEO)

    def fail(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop == "inside commit":
            commit = store.commit

            def half_commit(session, table, snapshot):
                commit(session, table, snapshot)
                os.remove(f"{table}/_commits/{snapshot.next_commit}/_SUCCESS")
                fail()

            patch.setattr(store, "commit", half_commit)
        else:
            patch.setattr(store, "_write_version" if stop == "before files" else "commit", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            _reload(spark, scratch)
    assert _stored(spark, scratch) == Counter(OLD)
    _reload(spark, scratch)
    assert _stored(spark, scratch) == Counter([r for r in OLD if r[1] != RELOADED] + NEW)


def test_archive_without_rows_is_emptied(spark, scratch):
    store.import_raw_table(_rows(spark, [("2", RELOADED)]), scratch, GEO)
    _reload(spark, scratch, [])
    assert not _stored(spark, scratch)
    _reload(spark, scratch)
    assert _stored(spark, scratch) == Counter(NEW)


def test_second_load_from_the_same_state_fails(spark, scratch):
    store.import_raw_table(_rows(spark, OLD), scratch, GEO)
    path = table_path(scratch, GEO)
    snapshot = store.read_snapshot(spark, path)
    _reload(spark, scratch)
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        store.commit(spark, path, snapshot)
    assert _stored(spark, scratch)[("5", RELOADED)] == 1


def _mart(spark, rows):
    return spark.createDataFrame(rows, "hour string, utm_source string, utm_campaign string, cnt long").withColumn(
        "hour", F.to_timestamp("hour")
    )


OLD_MART = [("2024-03-01 10:00:00", "ads", "a", 1), ("2024-03-01 11:00:00", "ads", "a", 2),
            ("2024-04-01 10:00:00", None, None, 3), (None, "mail", None, 4)]


@pytest.mark.parametrize("stop", ["_write_version", "commit"])
def test_stopped_mart_write_keeps_the_old_mart(spark, scratch, monkeypatch, stop):
    def stored():
        return {r.cnt for r in read_mart(spark, scratch, CAMPAIGN_PURCHASES).collect()}

    def fail(*args):
        raise RuntimeError("stopped")

    store.write_mart(_mart(spark, OLD_MART), scratch, CAMPAIGN_PURCHASES)
    hours = _mart(spark, [OLD_MART[0], OLD_MART[3]]).select("hour")
    new = _mart(spark, [("2024-03-01 10:00:00", "ads", "b", 10)])
    with monkeypatch.context() as patch:
        patch.setattr(store, stop, fail)
        with pytest.raises(RuntimeError, match="stopped"):
            store.write_mart(new, scratch, CAMPAIGN_PURCHASES)
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace_mart_hours(spark, new, hours, scratch, CAMPAIGN_PURCHASES)
    assert stored() == {1, 2, 3, 4}
    store.replace_mart_hours(spark, new, hours, scratch, CAMPAIGN_PURCHASES)
    assert stored() == {10, 2, 3}
    store.write_mart(new.limit(0), scratch, CAMPAIGN_PURCHASES)
    assert stored() == set()


def test_rows_of_other_archives_are_copied_without_a_shuffle(spark, scratch, monkeypatch):
    store.import_raw_table(_rows(spark, OLD), scratch, GEO)
    write, plans = store._write_version, []

    def spy(rows, *args):
        plans.append(args[-1]._jdf.queryExecution().executedPlan().toString())
        return write(rows, *args)

    monkeypatch.setattr(store, "_write_version", spy)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _reload(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    assert _stored(spark, scratch) == Counter([r for r in OLD if r[1] != RELOADED] + NEW)


@pytest.mark.parametrize("rows_per_file, files", [(1, 3), (1_000, 1)])
def test_import_shuffles_only_scattered_rows(spark, scratch, monkeypatch, rows_per_file, files):
    """Three tasks hold one day's rows: each writes them as they stand, unless the files would be too small."""
    monkeypatch.setattr(store, "ROWS_PER_FILE", rows_per_file)
    rows = [(str(i), SAME_DAY) for i in range(30)]
    store.import_raw_table(_rows(spark, rows).repartition(3), scratch, GEO)
    assert _stored(spark, scratch) == Counter(rows)
    assert len(read_raw(spark, scratch, GEO).inputFiles()) == files


def test_import_reads_the_date_once_for_each_archive(spark, scratch, monkeypatch):
    read, with_partitions = [], store.with_raw_partitions

    def counted(df, **options):
        read.append(df.count())
        return with_partitions(df, **options)

    monkeypatch.setattr(store, "with_raw_partitions", counted)
    keys = [SAME_DAY, RELOADED, "undated.zip", None]
    rows = [(f"c{i % 7}", keys[i % 4]) for i in range(200)]
    store.import_raw_table(_rows(spark, rows).coalesce(1), scratch, GEO)
    assert _stored(spark, scratch) == Counter(rows)
    assert max(read) == len(keys)
