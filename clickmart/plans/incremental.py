"""Keeping the stored traffic mart current after a load without rebuilding untouched hours.

A load replaces whole archives in the raw tables. A mart row of hour h can change only if some joined
row of h changes, and a joined row changes only when one of its parts does:

* its browser row sits in a replaced browser archive (old or new rows),
* its event_id has a location row in a replaced location archive, or
* its click has a device row in a replaced device archive, which may change the click's kept row.

The touched hours are collected from the raw tables both before and after the write and recomputed
from the loaded tables. The mart is stored by month; each touched month is rewritten from its recomputed
hours and a copy of its untouched hours, and all other months are left alone.

A journal in the warehouse names each load before it writes and after the mart holds it. A load that stopped in
between leaves its hours and archives behind, and the next one, of whatever range, recomputes those hours too. The same step serves the streaming marts,
where each micro-batch adds rows instead of replacing archives.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.timeparse import event_hour
from clickmart.operators.dedup import device_per_click
from clickmart.operators.enrich import events_with_page
from clickmart.plans import load as loading
from clickmart.plans import marts
from clickmart.sources import archives as arc
from clickmart.sources.store import replace_mart_hours, write_mart
from clickmart.sources.tables import RawTables, read_archives, read_mart, table_path
from clickmart.sources.versions import read_snapshot

# One row when a load begins to write, and one when the mart holds it.
LOADS_TABLE = "mart_loads"
LOADS_SCHEMA = "load string, finished boolean"


def touched_hours(
    browser: DataFrame,
    changed_browser_files: DataFrame | None = None,
    changed_event_ids: DataFrame | None = None,
    changed_click_ids: DataFrame | None = None,
) -> DataFrame:
    """Distinct hours (null included) of browser rows in changed archives or of changed events/clicks.

    Each ``changed_*`` frame is a one-column set; the browser table is semi-joined with it, so only the
    matching rows are read past the join.
    """
    parts = []
    if changed_browser_files is not None:
        parts.append(browser.join(F.broadcast(changed_browser_files), "input_file_name", "left_semi"))
    if changed_event_ids is not None:
        parts.append(browser.join(changed_event_ids, "event_id", "left_semi"))
    if changed_click_ids is not None:
        parts.append(browser.join(changed_click_ids, "click_id", "left_semi"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.select(event_hour("event_timestamp").alias("hour")).distinct()


def hourly_events_for_hours(raw: RawTables, hours: DataFrame) -> DataFrame:
    """The traffic mart's rows for the given hours, computed from the raw tables."""
    browser = raw.browser.withColumn("hour", event_hour("event_timestamp"))
    picked = browser.join(
        hours.withColumnRenamed("hour", "_h"), F.col("hour").eqNullSafe(F.col("_h")), "left_semi"
    )
    pairs = events_with_page(picked.drop("hour"), raw.location).withColumn(
        "hour", event_hour("event_timestamp")
    )
    # Every click's device row: their rows shrink to one per click before a shuffle, but not before a semi join.
    return marts.hourly_events_from(pairs, device_per_click(raw.device))


def _replaced_archives(plan: loading.LoadPlan) -> DataFrame:
    """``feed, input_file_name`` of every archive whose rows the load replaces."""
    feeds = [
        arc.participating_archives(plan.staged, plan.validation, feed).select(
            F.lit(feed).alias("feed"), F.col("object_key").alias("input_file_name")
        )
        for feed in ("browser_events", "location_events", "device_events")
    ]
    return feeds[0].unionByName(feeds[1]).unionByName(feeds[2])


def _archive_touch(raw: RawTables, archives: DataFrame) -> DataFrame:
    def files(feed: str) -> DataFrame:
        return archives.where(F.col("feed") == feed).select("input_file_name").distinct()

    event_ids = raw.location.join(F.broadcast(files("location_events")), "input_file_name", "left_semi").select(
        "event_id"
    ).where(F.col("event_id").isNotNull()).distinct()
    click_ids = raw.device.join(F.broadcast(files("device_events")), "input_file_name", "left_semi").select(
        "click_id"
    ).where(F.col("click_id").isNotNull()).distinct()
    return touched_hours(raw.browser, files("browser_events"), event_ids, click_ids)


def _journal(spark: SparkSession, warehouse: str, loads: list[str], finished: bool) -> None:
    rows = spark.createDataFrame([(load, finished) for load in loads], LOADS_SCHEMA).coalesce(1)
    rows.write.mode("append").parquet(table_path(warehouse, LOADS_TABLE))


def _unfinished_loads(spark: SparkSession, warehouse: str) -> list[str]:
    """Loads that began to write and whose hours the mart may not hold yet."""
    journal = spark.read.schema(LOADS_SCHEMA).parquet(table_path(warehouse, LOADS_TABLE))
    return [r.load for r in journal.groupBy("load").agg(F.max("finished").alias("done")).where("NOT done").collect()]


def incremental_hourly_events(
    spark: SparkSession,
    root: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the range into the warehouse and update its stored traffic mart hour by hour.

    A warehouse without a stored traffic mart gets one built in full first, from its raw tables as
    they are before the load. Returns the stored mart afterwards.
    """
    warehouse, raw = loading.warehouse_for(spark, root, warehouse)
    if read_snapshot(spark, table_path(warehouse, schemas.HOURLY_EVENTS)) is None:
        write_mart(marts.hourly_events(raw.browser, raw.location, raw.device), warehouse,
                   schemas.HOURLY_EVENTS)
    load = uuid.uuid4().hex[:12]
    folder = f"{warehouse}/_load"
    plan = loading.LoadPlan(spark, read_archives(spark, root), start_date, end_date, f"{folder}/{load}")

    _replaced_archives(plan).write.parquet(f"{folder}/{load}/replaced")
    replaced = spark.read.parquet(f"{folder}/{load}/replaced")
    _archive_touch(raw, replaced).write.parquet(f"{folder}/{load}/hours_before")
    _journal(spark, warehouse, [load], finished=False)
    loading.write_load_tables(plan, warehouse, schemas.RAW_TABLES)

    after = RawTables(spark, warehouse)
    loads = _unfinished_loads(spark, warehouse)
    before = spark.read.parquet(*[f"{folder}/{name}/hours_before" for name in loads])
    replaced = spark.read.parquet(*[f"{folder}/{name}/replaced" for name in loads])
    hours_path = f"{folder}/{load}/hours"
    before.unionByName(_archive_touch(after, replaced)).distinct().write.parquet(hours_path)
    hours = spark.read.parquet(hours_path)

    replace_mart_hours(
        spark, hourly_events_for_hours(after, hours), hours, warehouse, schemas.HOURLY_EVENTS
    )
    _journal(spark, warehouse, loads, finished=True)
    return read_mart(spark, warehouse, schemas.HOURLY_EVENTS)
