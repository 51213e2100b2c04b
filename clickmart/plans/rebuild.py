"""Rebuilding all five marts from the raw tables in one pass over their shared inputs.

The marts share their expensive inputs: the event-page pairs (the browser-location join, the largest
shuffle of the run) and the kept device and geo rows per click. A rebuild writes those three once into
its work folder, which also cuts the lineage, and then builds every mart from the written copies. A
lost executor during a mart build then recomputes from those files, not from the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.timeparse import event_hour
from clickmart.operators.dedup import device_per_click, geo_per_click
from clickmart.operators.enrich import events_with_page
from clickmart.plans import marts
from clickmart.session import run_concurrently
from clickmart.sources.store import write_mart
from clickmart.sources.tables import RawTables, read_mart


def materialize_shared_inputs(
    spark: SparkSession, raw: RawTables, work_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the event-page pairs (with their hour) and the kept device and geo rows; read them back."""
    pairs = events_with_page(raw.browser, raw.location).withColumn(
        "hour", event_hour("event_timestamp")
    )
    outputs = {
        "events_with_page": pairs.drop("browser_file", "location_file"),
        "device_per_click": device_per_click(raw.device),
        "geo_per_click": geo_per_click(raw.geo),
    }
    run_concurrently(
        [
            lambda n=name, df=df: df.write.mode("overwrite").parquet(f"{work_dir}/{n}")
            for name, df in outputs.items()
        ]
    )
    frames = [spark.read.parquet(f"{work_dir}/{name}") for name in outputs]
    return frames[0], frames[1], frames[2]


def mart_frames(pairs: DataFrame, devices: DataFrame, geos: DataFrame) -> dict[str, DataFrame]:
    """The five marts, by table name, from the shared inputs."""
    return {
        schemas.HOURLY_EVENTS: marts.hourly_events_from(pairs, devices),
        schemas.LEADING_PAGES: marts.leading_pages_from(pairs, devices),
        schemas.CAMPAIGN_PURCHASES: marts.campaign_purchases_from(pairs),
        schemas.HOURLY_SOURCE_USERS: marts.hourly_source_users_from(pairs, devices),
        schemas.HOURLY_REGION_BUYERS: marts.hourly_region_buyers_from(pairs, devices, geos),
    }


def rebuild_marts(
    spark: SparkSession, raw: RawTables, warehouse: str, work_dir: str, times: dict | None = None
) -> dict:
    """Replace all five marts in ``warehouse``; returns the stored marts as DataFrames.

    ``times`` receives when each mart was started and finished, by name.
    """
    pairs, devices, geos = materialize_shared_inputs(spark, raw, work_dir)
    frames = mart_frames(pairs, devices, geos)
    times = {} if times is None else times

    def build(name: str) -> None:
        started = dt.datetime.now(dt.timezone.utc)
        write_mart(frames[name], warehouse, name)
        times[name] = started, dt.datetime.now(dt.timezone.utc)

    run_concurrently([lambda n=name: build(n) for name in frames])
    return {name: read_mart(spark, warehouse, name) for name in frames}


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of several tables, as one lazy DataFrame."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
