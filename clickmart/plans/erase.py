"""Deleting rows from the raw tables: the clickstream of chosen customers, and surplus copies of events.

A visit is erased when any of its device rows names one of the accounts. The new files of all four raw tables
are written first; then the tables switch to them one after the other, the device table last. It is the one
that tells which visits to erase, and location rows are found through browser rows, so an erasure that stops at
any moment is completed by running it again. Rows of other visits stay as they are.

Replaced files stay in the table's folder until a retention job removes them (``sources.versions``). Run that job
soon after an erasure.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.operators.key_filter import MAYBE, key_filter
from clickmart.plans.load import warehouse_for
from clickmart.plans.rebuild import rebuild_marts, row_counts
from clickmart.session import run_concurrently, store_rows
from clickmart.sources.store import Deletion
from clickmart.sources.tables import RawTables
from clickmart.sources.versions import RAW_PARTITIONS


Step = Callable[[DataFrame], DataFrame]


def marked(keys: DataFrame, key: str, also: Column | None = None) -> tuple[Step, Step]:
    """The two steps of a deletion (``store.Deletion``) of rows whose ``key`` is in the one-column table ``keys``, or
    for which ``also`` holds."""
    listed = keys.withColumn("_listed", F.lit(True))
    found, others = F.col("_listed").isNotNull(), F.lit(False) if also is None else F.coalesce(also, F.lit(False))
    maybe = key_filter(keys, key)
    return (
        lambda rows: maybe(rows).withColumn(MAYBE, F.col(MAYBE) | others),
        lambda rows: rows.join(listed, key, "left").withColumn("deleted", found | others).drop("_listed"),
    )


def delete_accounts(spark: SparkSession, warehouse: str, accounts: Column) -> dict[str, int]:
    """Delete the rows of all visits for which ``accounts``, a condition on device rows, holds once.

    Returns the number of rows removed from each raw table.
    """
    raw = RawTables(spark, warehouse)
    clicks = store_rows(raw.device.where(accounts & F.col("click_id").isNotNull()).select("click_id").distinct(), "erased-clicks")
    events = raw.browser.join(clicks, "click_id", "left_semi").where(F.col("event_id").isNotNull())
    events = store_rows(events.select("event_id").distinct(), "erased-events")
    marks = {
        schemas.LOCATION: marked(events, "event_id"),
        schemas.BROWSER: marked(clicks, "click_id"),
        schemas.GEO: marked(clicks, "click_id"),
        schemas.DEVICE: marked(clicks, "click_id", F.col("click_id").isNull() & accounts),
    }
    deletions = run_concurrently([lambda t=table, s=steps: Deletion(spark, warehouse, t, *s) for table, steps in marks.items()])
    for deletion in deletions:
        deletion.apply()
    return {table: deletion.removed for table, deletion in zip(marks, deletions)}


def erase_accounts(
    spark: SparkSession, root: str, user_ids: Sequence[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Erase accounts from the warehouse, then rebuild its marts: ``table_name, removed_rows, row_count``.

    Without ``user_ids`` every account whose id ends in 7 is erased, a sample of a tenth. A warehouse without
    raw tables starts with those of ``root``. ``removed_rows`` is null for marts.
    """
    warehouse, _ = warehouse_for(spark, root, warehouse)
    account = F.col("user_custom_id")
    removed = delete_accounts(spark, warehouse, account.endswith("7") if user_ids is None else account.isin(list(user_ids)))
    return after_deletion(spark, warehouse, removed)


def after_deletion(spark: SparkSession, warehouse: str, removed: dict[str, int]) -> DataFrame:
    """Rebuild the marts of a warehouse; its tables with the rows removed from each and those left."""
    raw = RawTables(spark, warehouse)
    marts = rebuild_marts(spark, raw, warehouse, f"{warehouse}/_runs/delete-{uuid.uuid4().hex[:12]}")
    counts = row_counts({name: raw.table(name) for name in schemas.RAW_TABLES} | marts)
    number = F.create_map(*[F.lit(x) for pair in removed.items() for x in pair])
    return counts.select("table_name", number[F.col("table_name")].cast("long").alias("removed_rows"), "row_count")


def surplus_copies(rows: DataFrame) -> tuple[Step, Step]:
    """The two steps of a deletion (``store.Deletion``) of all but one row of each set of copies in a raw table.

    Copies share an event id and agree in every column but the archive they came from; one from the archive
    with the smallest key stays. Rows without an event id have no copies. Only rows whose event id
    repeats are compared, and only rows that have a copy are sorted, within their archive.
    """
    several = rows.where("event_id IS NOT NULL").groupBy("event_id").count().where("count > 1")
    suspect = key_filter(several.select("event_id"), "event_id")
    columns = [c for c in rows.columns if c not in ("input_file_name", *RAW_PARTITIONS.fieldNames())]
    content = F.when(F.col("event_id").isNotNull(), F.sha2(F.to_json(F.struct(*columns)), 256))
    repeated = (
        suspect(rows).where(MAYBE).select(content.alias("_content"), "input_file_name")
        .where(F.col("_content").isNotNull())
        .groupBy("_content")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("input_file_name").alias("_kept_file"))
        .where("_copies > 1")
    )
    repeated = store_rows(repeated.drop("_copies"), "copied-events")

    def mark(part: DataFrame) -> DataFrame:
        joined = part.withColumn("_content", content).join(repeated, "_content", "left")
        place = F.row_number().over(Window.partitionBy("_content", "input_file_name").orderBy(F.lit(0)))
        surplus = (F.col("input_file_name") != F.col("_kept_file")) | (F.col("_place") > 1)
        copies = joined.where(F.col("_kept_file").isNotNull()).withColumn("_place", place).withColumn("deleted", surplus)
        others = joined.where(F.col("_kept_file").isNull()).withColumn("deleted", F.lit(False))
        return others.unionByName(copies.drop("_place")).drop("_content", "_kept_file")

    return suspect, mark


def remove_duplicate_events(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Leave one of each set of copied browser and location rows, then rebuild the marts.

    Returns ``table_name, removed_rows, row_count, conflicting_events``; the last one counts event ids that
    still have several rows, which differ in more than their archive. A warehouse without raw tables starts
    with those of ``root``. A run that stops can be repeated.
    """
    warehouse, raw = warehouse_for(spark, root, warehouse)
    removed, conflicts = {schemas.DEVICE: 0, schemas.GEO: 0}, None
    for table in (schemas.BROWSER, schemas.LOCATION):
        deletion = Deletion(spark, warehouse, table, *surplus_copies(raw.table(table)))
        deletion.apply()
        removed[table] = deletion.removed
        several = raw.table(table).where("event_id IS NOT NULL").groupBy("event_id").count().where("count > 1")
        counted = several.agg(F.count(F.lit(1)).alias("conflicting_events")).withColumn("table_name", F.lit(table))
        conflicts = counted if conflicts is None else conflicts.unionByName(counted)
    return after_deletion(spark, warehouse, removed).join(F.broadcast(conflicts), "table_name", "left")
