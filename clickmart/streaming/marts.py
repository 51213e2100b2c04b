"""Keeping the hourly marts current while raw rows stream in.

Browser, location and device rows arrive as file streams, in any interleaving and any order of event
time; a row's partner may arrive days later, and no row may be dropped for being late. A stream-stream
join with a watermark would have to drop late partners or keep unbounded state, so the marts are kept
instead by incremental recomputation in ``foreachBatch``:

1. The batch's rows are written into the stream's state tables under ``batch_id=<id>``, replacing
   that partition. A batch replayed after a restart rewrites the same partition, so no row is counted
   twice; Structured Streaming's checkpoint makes sure no batch is skipped.
2. The hours the batch can change are found by semi joins: hours of its browser rows, of stored
   browser rows whose event_id got a location row, and of stored browser rows whose click got a
   device row (a new device row can change which row a click keeps, and so its device type and user).
   For the leading-pages mart the hours of every product view of each affected user are added, since
   a late purchase credits a user's views in any earlier hour.
3. Only those hours are recomputed from the state tables and replaced in the month-partitioned mart.

The same recomputation is exact whatever order rows arrive in, so after the last row the marts equal
those built in one batch from the whole tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart import schemas
from clickmart.functions.pages import product_condition
from clickmart.functions.timeparse import event_hour
from clickmart.operators.attribution import leading_page_counts_from
from clickmart.operators.dedup import device_per_click
from clickmart.operators.enrich import events_with_page
from clickmart.plans import marts
from clickmart.plans.incremental import touched_hours
from clickmart.plans.marts import leading_pairs
from clickmart.session import configure
from clickmart.sources.store import replace_mart_hours, write_mart
from clickmart.sources.tables import RawTables, path_exists, read_mart, table_path
from clickmart.sources.versions import read_snapshot

FEED = "feed"
BATCH = "batch_id"

STREAMED_TABLES = (schemas.BROWSER, schemas.LOCATION, schemas.DEVICE)

# Which state tables each streaming mart needs.
MART_INPUTS = {
    schemas.HOURLY_EVENTS: STREAMED_TABLES,
    schemas.CAMPAIGN_PURCHASES: (schemas.BROWSER, schemas.LOCATION),
    schemas.HOURLY_SOURCE_USERS: STREAMED_TABLES,
    schemas.LEADING_PAGES: STREAMED_TABLES,
}


def _envelope_columns(tables: Sequence[str]) -> list[T.StructField]:
    seen: dict[str, T.StructField] = {}
    for table in tables:
        for field in schemas.RAW_SCHEMAS[table].fields:
            seen.setdefault(field.name, field)
    return list(seen.values())


def feed_stream(spark: SparkSession, folders: dict[str, str], max_files: int = 1) -> DataFrame:
    """One stream of rows from several raw-table folders, each row tagged with its table name.

    Each folder is read as a Parquet file stream with the table's schema; the streams are unioned
    into one envelope with the union of their columns, so one ``foreachBatch`` sees all feeds.
    """
    fields = _envelope_columns(list(folders))
    streams = []
    for table, folder in folders.items():
        schema = schemas.RAW_SCHEMAS[table]
        s = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(folder)
        )
        names = set(schema.fieldNames())
        streams.append(
            s.select(
                F.lit(table).alias(FEED),
                *[
                    (F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType)).alias(
                        f.name
                    )
                    for f in fields
                ],
            )
        )
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


class StateBefore(RawTables):
    """The streamed rows of batches before ``batch_id``, also while that batch is being replayed."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int):
        super().__init__(spark, root)
        self.batch_id = batch_id

    def table(self, name: str) -> DataFrame:
        schema = schemas.RAW_SCHEMAS[name]
        stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        rows = self.spark.read.schema(stored).parquet(table_path(self.root, name))
        return rows.where(F.col(BATCH) < self.batch_id).select(*schema.fieldNames())


class MartStream:
    """The foreachBatch step that keeps one or more marts current from streamed raw rows."""

    def __init__(self, spark: SparkSession, warehouse: str, mart_names: Sequence[str]):
        self.spark = spark
        self.warehouse = warehouse
        self.state_dir = f"{warehouse}/_stream_state"
        self.mart_names = list(mart_names)
        tables = sorted({t for m in self.mart_names for t in MART_INPUTS[m]})
        self.tables = tables
        for name in self.mart_names:
            self._ensure_mart(name)
        for table in tables:
            self._ensure_state(table)

    def _ensure_mart(self, name: str) -> None:
        if read_snapshot(self.spark, table_path(self.warehouse, name)) is None:
            write_mart(self.spark.createDataFrame([], schemas.MART_SCHEMAS[name]), self.warehouse, name)

    def _ensure_state(self, table: str) -> None:
        path = table_path(self.state_dir, table)
        if not path_exists(self.spark, path):
            schema = schemas.RAW_SCHEMAS[table]
            empty = self.spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("long"))
            empty.write.mode("overwrite").partitionBy(BATCH).parquet(path)

    def state(self) -> RawTables:
        return RawTables(self.spark, self.state_dir)

    def _touched_clicks(self, raw: RawTables, batch: DataFrame) -> DataFrame:
        b = batch.where(F.col(FEED) == schemas.BROWSER).select("click_id")
        loc_ids = batch.where(F.col(FEED) == schemas.LOCATION).select("event_id")
        via_location = raw.browser.join(loc_ids, "event_id", "left_semi").select("click_id")
        d = batch.where(F.col(FEED) == schemas.DEVICE).select("click_id")
        return b.unionByName(via_location).unionByName(d).where(
            F.col("click_id").isNotNull()
        ).distinct()

    def _users_of(self, raw: RawTables, clicks: DataFrame) -> DataFrame:
        devices = device_per_click(raw.device.join(clicks, "click_id", "left_semi"))
        return devices.select("user_custom_id").distinct()

    def _stored(self, rows: DataFrame, path: str) -> DataFrame:
        """Rows that several steps of a batch read, computed once."""
        rows.write.mode("overwrite").parquet(path, compression="zstd")
        return self.spark.read.schema(rows.schema).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        configure(spark)
        work = f"{self.warehouse}/_stream_work/{batch_id}"
        batch = self._stored(batch, f"{work}/batch")

        leading = schemas.LEADING_PAGES in self.mart_names
        if leading:
            before = StateBefore(spark, self.state_dir, batch_id)
            clicks_before = self._touched_clicks(before, batch)
            self._users_of(before, clicks_before).write.mode("overwrite").parquet(
                f"{work}/users_before"
            )

        for table in self.tables:
            schema = schemas.RAW_SCHEMAS[table]
            rows = batch.where(F.col(FEED) == table).select(*schema.fieldNames())
            (
                rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .parquet(table_path(self.state_dir, table), compression="zstd")
            )

        raw = self.state()
        b_rows = batch.where(F.col(FEED) == schemas.BROWSER)
        loc_ids = batch.where(F.col(FEED) == schemas.LOCATION).select("event_id").distinct()
        dev_clicks = batch.where(F.col(FEED) == schemas.DEVICE).select("click_id").distinct()
        own = b_rows.select(event_hour("event_timestamp").alias("hour"))
        hours = own.unionByName(touched_hours(raw.browser, None, loc_ids, dev_clicks)).distinct()
        hours_path = f"{work}/hours"
        hours.write.mode("overwrite").parquet(hours_path)
        hours = spark.read.parquet(hours_path)

        for name in self.mart_names:
            if name == schemas.LEADING_PAGES:
                devices = device_per_click(raw.device).select("click_id", "device_type", "user_custom_id")
                devices = self._stored(devices, f"{work}/devices")
                pairs = self._stored(leading_pairs(raw.browser, raw.location), f"{work}/leading_pairs")
                lp_hours = self._leading_hours(raw, batch, work, hours, pairs, devices)
                rows = leading_page_counts_from(pairs, devices, lp_hours)
                replace_mart_hours(spark, rows, lp_hours, self.warehouse, name)
            else:
                rows = self._recompute(raw, name, hours)
                replace_mart_hours(spark, rows, hours, self.warehouse, name)

    def _leading_hours(
        self, raw: RawTables, batch: DataFrame, work: str, hours: DataFrame, pairs: DataFrame, devices: DataFrame
    ) -> DataFrame:
        clicks = self._touched_clicks(raw, batch)
        users = (
            self.spark.read.parquet(f"{work}/users_before")
            .unionByName(devices.join(clicks, "click_id", "left_semi").select("user_custom_id"))
            .distinct()
        )
        user_clicks = devices.join(
            users.withColumnRenamed("user_custom_id", "_u"),
            F.col("user_custom_id").eqNullSafe(F.col("_u")),
            "left_semi",
        ).select("click_id")
        views = pairs.where(product_condition("page_url_path")).join(user_clicks, "click_id", "left_semi")
        view_hours = views.select(event_hour("event_timestamp").alias("hour"))
        return self._stored(hours.unionByName(view_hours).distinct(), f"{work}/leading_hours")

    def _recompute(self, raw: RawTables, name: str, hours: DataFrame) -> DataFrame:
        with_hour = raw.browser.withColumn("hour", event_hour("event_timestamp"))
        picked = with_hour.join(
            hours.withColumnRenamed("hour", "_h"), F.col("hour").eqNullSafe(F.col("_h")), "left_semi"
        ).drop("hour")
        pairs = events_with_page(picked, raw.location)
        if name == schemas.CAMPAIGN_PURCHASES:
            return marts.campaign_purchases_from(pairs)
        devices = device_per_click(raw.device)
        if name == schemas.HOURLY_EVENTS:
            return marts.hourly_events_from(pairs, devices)
        return marts.hourly_source_users_from(pairs, devices)


def run_mart_stream(
    spark: SparkSession,
    folders: dict[str, str],
    warehouse: str,
    mart_names: Sequence[str],
    checkpoint: str | None = None,
    max_files: int = 1,
) -> None:
    """Process every file now in the input folders, then stop; a later call resumes from there."""
    configure(spark)
    step = MartStream(spark, warehouse, mart_names)
    query = (
        feed_stream(spark, folders, max_files)
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint or f"{warehouse}/_checkpoints/marts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_mart(spark, warehouse, name)
