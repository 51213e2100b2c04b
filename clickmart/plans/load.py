"""Loading landing archives into the raw tables, and the daily refresh of the marts.

A load selects the archives dated in a range, unzips them once into its work folder, validates every
line of every routed member, and only then writes. An archive with any bad line, or one that is not a
readable ZIP archive, is rejected whole and changes nothing. For every other archive and each feed
with at least one member routed to it (even an empty one), the raw table's rows of that archive are
replaced by the rows decoded from all its members of that feed (``clickmart.sources.store``), so loading
the same range twice leaves the tables unchanged.

The refresh runs a load and then, if no selected archive was rejected, rebuilds all five marts from the
whole raw history. Its steps are recorded in a journal table in the warehouse, so a refresh that
stopped part way can be resumed: finished raw-table writes are not repeated, and the marts are rebuilt.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart import schemas
from clickmart.functions.archive_keys import DATED
from clickmart.plans.rebuild import rebuild_marts, row_counts
from clickmart.session import configure, materialize, new_run_dir, run_concurrently
from clickmart.sources import archives as arc
from clickmart.sources.store import import_raw_table, replace_archives
from clickmart.sources.tables import RawTables, path_exists, read_archives, read_raw, table_path
from clickmart.sources.versions import read_snapshot

REPORT_TABLE = "load_report"
JOURNAL_TABLE = "refresh_journal"
LOAD_STEP = "load"

FEED_OF_TABLE = {table: feed for feed, table in schemas.FEED_TABLE.items()}


def open_warehouse(
    spark: SparkSession,
    warehouse: str,
    seed_root: str | None = None,
    tables: tuple[str, ...] = schemas.RAW_TABLES,
) -> RawTables:
    """The raw tables of a warehouse, first importing any missing one of ``tables`` from
    ``seed_root``.

    Importing stores an existing raw table in the partitioned layout; it happens once, when a
    warehouse is started from tables kept elsewhere.
    """
    configure(spark)
    missing = [n for n in tables if read_snapshot(spark, table_path(warehouse, n)) is None]
    if missing and seed_root is None:
        raise FileNotFoundError(f"{table_path(warehouse, missing[0])} does not exist")
    run_concurrently(
        [
            lambda n=name: import_raw_table(read_raw(spark, seed_root, n), warehouse, n)
            for name in missing
        ]
    )
    return RawTables(spark, warehouse)


class LoadPlan:
    """What a load of one date range will do, computed and validated before any raw-table write."""

    def __init__(
        self,
        spark: SparkSession,
        landing: DataFrame,
        start: dt.date | None,
        end: dt.date | None,
        work_dir: str,
        staged: DataFrame | None = None,
        validation: DataFrame | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.start = start
        self.end = end
        self.work_dir = work_dir
        self.staged = staged if staged is not None else arc.stage_archive_lines(
            spark, landing, start, end, work_dir
        )
        if validation is None:
            path = f"{work_dir}/validation"
            arc.validate_archive_lines(self.staged).write.mode("overwrite").parquet(path)
            validation = spark.read.parquet(path)
        self.validation = validation

    @classmethod
    def resume(cls, spark, landing, start, end, work_dir) -> LoadPlan:
        """The plan of an earlier run whose staged lines and validation are in ``work_dir``."""
        staged = spark.read.schema(arc.STAGED_SCHEMA).parquet(f"{work_dir}/archive_lines")
        validation = spark.read.parquet(f"{work_dir}/validation")
        return cls(spark, landing, start, end, work_dir, staged, validation)

    def rejected_count(self) -> int:
        return arc.rejected_archives(self.validation).count()

    def table_rows(self, table: str) -> DataFrame:
        """Decoded rows of ``table`` from the archives this load accepts."""
        return arc.decode_feed(self.staged, self.validation, FEED_OF_TABLE[table])

    def replaced_archives(self, table: str) -> DataFrame:
        """Keys of the archives whose rows of ``table`` this load replaces."""
        return arc.participating_archives(self.staged, self.validation, FEED_OF_TABLE[table])

    def report(self) -> DataFrame:
        """Per object and member: what the load did (loaded, skipped, rejected, not_zip, undated)."""
        listing = arc.archive_listing(self.landing)
        undated = listing.where(F.col("status") != DATED).select(
            "object_key",
            F.lit(None).cast("string").alias("member"),
            F.lit(None).cast("string").alias("feed"),
            "status",
            F.lit(0).cast("long").alias("rows"),
        )
        not_zip = arc.unreadable_archives(self.staged).select(
            "object_key",
            F.lit(None).cast("string").alias("member"),
            F.lit(None).cast("string").alias("feed"),
            F.lit(arc.NOT_ZIP).alias("status"),
            F.lit(0).cast("long").alias("rows"),
        )
        rejected = arc.rejected_archives(self.validation).withColumn("rejected", F.lit(True))
        members = arc.route_members(self.staged).join(rejected, "object_key", "left")
        status = (
            F.when(F.col("feed").isNull(), F.lit("skipped"))
            .when(F.col("rejected"), F.lit("rejected"))
            .otherwise(F.lit("loaded"))
        )
        per_member = members.select(
            "object_key",
            "member",
            "feed",
            status.alias("status"),
            F.when(status == "loaded", F.col("line_count")).otherwise(0).cast("long").alias("rows"),
        )
        return undated.unionByName(not_zip).unionByName(per_member)


def write_load_table(plan: LoadPlan, warehouse: str, table: str) -> None:
    """Replace the participating archives' rows of one raw table."""
    replace_archives(
        plan.spark,
        plan.table_rows(table),
        plan.replaced_archives(table),
        warehouse,
        table,
    )


def write_load_tables(plan: LoadPlan, warehouse: str, tables) -> None:
    """Replace the participating archives' rows of several raw tables, as concurrent jobs."""
    run_concurrently([lambda t=table: write_load_table(plan, warehouse, t) for table in tables])


def write_report(plan: LoadPlan, warehouse: str) -> DataFrame:
    path = table_path(warehouse, REPORT_TABLE)
    plan.report().write.mode("overwrite").parquet(path)
    return plan.spark.read.parquet(path)


def raw_file_counts(raw: RawTables) -> DataFrame:
    """(table_name, input_file_name, row_count) over the four raw tables."""
    out = None
    for name in schemas.RAW_TABLES:
        part = (
            raw.table(name)
            .groupBy("input_file_name")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "input_file_name", "row_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_for(
    spark: SparkSession,
    root: str,
    warehouse: str | None,
    tables: tuple[str, ...] = schemas.RAW_TABLES,
) -> tuple[str, RawTables]:
    """The given warehouse, or a fresh one, with raw tables seeded from ``root`` where missing."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    return warehouse, open_warehouse(spark, warehouse, seed_root=root, tables=tables)


def load_range(
    spark: SparkSession,
    root: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the landing archives of ``root`` dated in [start_date, end_date] into the warehouse.

    Returns (table_name, input_file_name, row_count) of the raw tables after the load.
    """
    warehouse, raw = warehouse_for(spark, root, warehouse)
    plan = LoadPlan(spark, read_archives(spark, root), start_date, end_date,
                    f"{warehouse}/_load/{uuid.uuid4().hex[:12]}")
    write_load_tables(plan, warehouse, schemas.RAW_TABLES)
    write_report(plan, warehouse)
    return raw_file_counts(raw)


def replace_raw_table(
    spark: SparkSession,
    root: str,
    table: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge a load into one raw table and return the table afterwards."""
    warehouse, raw = warehouse_for(spark, root, warehouse, tables=(table,))
    plan = LoadPlan(spark, read_archives(spark, root), start_date, end_date,
                    f"{warehouse}/_load/{uuid.uuid4().hex[:12]}")
    write_load_table(plan, warehouse, table)
    return raw.table(table)


def replace_raw_browser(spark, root, start_date=None, end_date=None, warehouse=None) -> DataFrame:
    return replace_raw_table(spark, root, schemas.BROWSER, start_date, end_date, warehouse)


def replace_raw_location(spark, root, start_date=None, end_date=None, warehouse=None) -> DataFrame:
    return replace_raw_table(spark, root, schemas.LOCATION, start_date, end_date, warehouse)


def replace_raw_device(spark, root, start_date=None, end_date=None, warehouse=None) -> DataFrame:
    return replace_raw_table(spark, root, schemas.DEVICE, start_date, end_date, warehouse)


def replace_raw_geo(spark, root, start_date=None, end_date=None, warehouse=None) -> DataFrame:
    return replace_raw_table(spark, root, schemas.GEO, start_date, end_date, warehouse)


def load_report(
    spark: SparkSession,
    root: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """What a load of the range does per object and member, written as a table and returned."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    configure(spark)
    plan = LoadPlan(spark, read_archives(spark, root), start_date, end_date,
                    f"{warehouse}/_load/{uuid.uuid4().hex[:12]}")
    return write_report(plan, warehouse)


# The refresh journal: one row per finished step of a refresh run, with its start where it was timed.
JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("step", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


class ArchivesRejected(RuntimeError):
    """A refresh found archives that cannot be loaded, so it kept the marts as they were."""


class RefreshRun:
    """One refresh of a date range, step by step, each finished step recorded in the journal."""

    def __init__(
        self,
        spark: SparkSession,
        landing: DataFrame,
        warehouse: str,
        start: dt.date | None,
        end: dt.date | None,
        run_id: str | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.warehouse = warehouse
        self.start = start
        self.end = end
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.work_dir = f"{warehouse}/_runs/{self.run_id}"
        self.plan: LoadPlan | None = None
        self.rejected = 0
        self.times: dict[str, tuple[dt.datetime, dt.datetime]] = {}

    def _record(self, step: str, detail: str = "") -> None:
        self._record_all([(step, detail, None, dt.datetime.now(dt.timezone.utc))])

    def _record_all(self, steps: list[tuple[str, str, dt.datetime | None, dt.datetime]]) -> None:
        rows = [(self.run_id, self.start, self.end, *step) for step in steps]
        (
            self.spark.createDataFrame(rows, JOURNAL_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(table_path(self.warehouse, JOURNAL_TABLE))
        )

    def done_steps(self) -> set[str]:
        path = table_path(self.warehouse, JOURNAL_TABLE)
        if not path_exists(self.spark, path):
            return set()
        rows = (
            self.spark.read.schema(JOURNAL_SCHEMA)
            .parquet(path)
            .where(F.col("run_id") == self.run_id)
            .select("step")
            .distinct()
            .collect()
        )
        return {r.step for r in rows}

    def prepare(self) -> LoadPlan:
        """Unzip and validate, or pick up the staged lines of an earlier attempt of this run."""
        if "validated" in self.done_steps():
            self.plan = LoadPlan.resume(
                self.spark, self.landing, self.start, self.end, self.work_dir
            )
        else:
            self.plan = LoadPlan(self.spark, self.landing, self.start, self.end, self.work_dir)
            self._record("validated")
        return self.plan

    def write_raw(self, table: str) -> None:
        write_load_table(self.plan, self.warehouse, table)
        self._record(f"raw:{table}")

    def run(self) -> DataFrame:
        """Finish every step not yet recorded; returns (table_name, row_count) of tables written."""
        began = dt.datetime.now(dt.timezone.utc)
        done = self.done_steps()
        if "started" not in done:
            self._record("started")
        plan = self.prepare()
        pending = [t for t in schemas.RAW_TABLES if f"raw:{t}" not in done]
        write_load_tables(plan, self.warehouse, pending)
        for table in pending:
            self._record(f"raw:{table}")
        write_report(plan, self.warehouse)
        self.times[LOAD_STEP] = began, dt.datetime.now(dt.timezone.utc)
        raw = RawTables(self.spark, self.warehouse)
        written = {name: raw.table(name) for name in schemas.RAW_TABLES}
        self.rejected = plan.rejected_count()
        if self.rejected == 0:
            marts = rebuild_marts(self.spark, raw, self.warehouse, f"{self.work_dir}/shared", self.times)
            written.update(marts)
            self._record("finished", "marts rebuilt")
        else:
            self._record("failed", "archives rejected; marts kept")
        self._record_all([(step, "", started, finished) for step, (started, finished) in self.times.items()])
        return row_counts(written)


def refresh_range(
    spark: SparkSession,
    root: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    warehouse: str | None = None,
    fail_on_rejected: bool = False,
) -> DataFrame:
    """Load the range, then rebuild all five marts when no archive was rejected.

    Returns (table_name, row_count) of the tables written. With ``fail_on_rejected`` a run that rejected
    archives raises ``ArchivesRejected`` after loading the others, so that a scheduler sees it fail.
    """
    warehouse, _ = warehouse_for(spark, root, warehouse)
    run = RefreshRun(spark, read_archives(spark, root), warehouse, start_date, end_date)
    written = run.run()
    if fail_on_rejected and run.rejected:
        raise ArchivesRejected(f"{run.rejected} archives rejected, marts kept; see {REPORT_TABLE}")
    return written


def unfinished_run(
    spark: SparkSession, warehouse: str, start: dt.date | None, end: dt.date | None
) -> str | None:
    """The id of the latest run of this range that has no finished or failed record."""
    path = table_path(warehouse, JOURNAL_TABLE)
    if not path_exists(spark, path):
        return None
    journal = spark.read.schema(JOURNAL_SCHEMA).parquet(path)
    same = F.col("start_date").eqNullSafe(F.lit(start).cast("date")) & F.col(
        "end_date"
    ).eqNullSafe(F.lit(end).cast("date"))
    runs = (
        journal.where(same)
        .groupBy("run_id")
        .agg(
            F.max("recorded_at").alias("last"),
            F.count_if(F.col("step").isin("finished", "failed")).alias("closed"),
        )
        .where(F.col("closed") == 0)
        .orderBy(F.col("last").desc())
        .limit(1)
        .collect()
    )
    return runs[0].run_id if runs else None


def resume_refresh(
    spark: SparkSession,
    root: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Finish a refresh of the range that stopped part way, or run one if none is pending.

    Raw-table writes that the stopped attempt recorded are not repeated; a write it did not record
    is repeated, which is safe because each write replaces whole archives. The marts are rebuilt.
    """
    warehouse, _ = warehouse_for(spark, root, warehouse)
    run_id = unfinished_run(spark, warehouse, start_date, end_date)
    run = RefreshRun(spark, read_archives(spark, root), warehouse, start_date, end_date, run_id)
    return run.run()


RUN_REPORT_TABLE = "refresh_report"
RUN_REPORT_SCHEMA = (
    "run long, start_date date, end_date date, step string, run_failed boolean, rows_written long, archives_loaded long, "
    "archives_rejected long, members_skipped long, started_at timestamp, finished_at timestamp"
)
# The months that the first exports cover.
FIRST_MONTHS = tuple(
    (dt.date(2026, month, 1), dt.date(2026, month + 1, 1) - dt.timedelta(days=1)) for month in (2, 3, 4)
)


def refresh_report(
    spark: SparkSession,
    root: str,
    ranges: Sequence[tuple[dt.date | None, dt.date | None]] = FIRST_MONTHS,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh several date ranges one after the other and report each run's steps.

    One row per run and step (the load and each mart) with its times and totals. ``run_failed`` is true for a
    run that rejected an archive; it rebuilt no mart, so its marts have no rows and times. The report is
    stored in the warehouse as ``refresh_report``, and again after every run, so an operator can follow it.
    """
    warehouse, _ = warehouse_for(spark, root, warehouse)
    landing, rows = read_archives(spark, root), []
    for number, (start, end) in enumerate(ranges, 1):
        run = RefreshRun(spark, landing, warehouse, start, end)
        written = {r.table_name: r.row_count for r in run.run().collect()}
        loaded, skipped = spark.read.parquet(table_path(warehouse, REPORT_TABLE)).agg(
            F.coalesce(F.sum("rows"), F.lit(0)), F.count_if(F.col("status") == "skipped")
        ).first()
        accepted = arc.archives_in_range(landing, start, end).count() - run.rejected
        common = (number, start, end)
        rows.append((*common, LOAD_STEP, run.rejected > 0, loaded, accepted, run.rejected, skipped, *run.times[LOAD_STEP]))
        for name in schemas.MART_TABLES:
            times = run.times.get(name, (None, None))
            rows.append((*common, name, run.rejected > 0, written.get(name), None, None, None, *times))
        report = spark.createDataFrame(rows, RUN_REPORT_SCHEMA).coalesce(1)
        report.write.mode("overwrite").parquet(table_path(warehouse, RUN_REPORT_TABLE))
    return spark.createDataFrame(rows, RUN_REPORT_SCHEMA)


# Jobs over the landing folder of a table folder (``<root>/archive_objects.parquet``).


def _staged_plan(
    spark: SparkSession, root: str, start: dt.date | None, end: dt.date | None
) -> LoadPlan:
    configure(spark)
    return LoadPlan(spark, read_archives(spark, root), start, end, new_run_dir(spark, "load"))


def archive_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every landing object with the date its key gives, or why it has none."""
    configure(spark)
    return arc.archive_listing(read_archives(spark, root))


def archives_in_range(
    spark: SparkSession, root: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    configure(spark)
    return arc.archives_in_range(read_archives(spark, root), start_date, end_date)


def archive_members(
    spark: SparkSession, root: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    return arc.archive_members(_staged_plan(spark, root, start_date, end_date).staged)


def route_members(
    spark: SparkSession, root: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    return arc.route_members(_staged_plan(spark, root, start_date, end_date).staged)


def validate_archive_lines(
    spark: SparkSession, root: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    return _staged_plan(spark, root, start_date, end_date).validation


def _decode(spark, root, table, start_date, end_date) -> DataFrame:
    plan = _staged_plan(spark, root, start_date, end_date)
    return arc.decode_feed(plan.staged, plan.validation, FEED_OF_TABLE[table])


def decode_browser_feed(spark, root, start_date=None, end_date=None) -> DataFrame:
    return _decode(spark, root, schemas.BROWSER, start_date, end_date)


def decode_location_feed(spark, root, start_date=None, end_date=None) -> DataFrame:
    return _decode(spark, root, schemas.LOCATION, start_date, end_date)


def decode_device_feed(spark, root, start_date=None, end_date=None) -> DataFrame:
    return _decode(spark, root, schemas.DEVICE, start_date, end_date)


def decode_geo_feed(spark, root, start_date=None, end_date=None) -> DataFrame:
    return _decode(spark, root, schemas.GEO, start_date, end_date)


def schema_drift_report(
    spark: SparkSession, root: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Per routed member: JSON-object lines lacking expected keys or carrying unexpected ones."""
    plan = _staged_plan(spark, root, start_date, end_date)
    return arc.schema_drift(plan.staged, plan.validation)


def missing_archive_days(
    spark: SparkSession, root: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Days in [start_date, end_date] with no loadable landing archive and no loaded archive.

    Without bounds the range runs from the earliest to the latest date of either kind of archive.
    """
    plan = _staged_plan(spark, root, start_date, end_date)
    dated = arc.archives_in_range(plan.landing, start_date, end_date)
    landing = (
        dated.join(arc.rejected_archives(plan.validation), "object_key", "left_anti")
        .groupBy(F.col("archive_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("landing_archives"))
    )
    # Stored, as the dates would otherwise be read from the key of every raw row instead of once per archive.
    loaded_keys = materialize(read_raw(spark, root, schemas.BROWSER).select("input_file_name").distinct())
    loaded = arc.archive_listing(
        loaded_keys.select(
            F.col("input_file_name").alias("object_key"), F.lit(None).cast("long").alias("size_bytes")
        )
    ).where(arc.in_date_range(F.col("archive_date"), start_date, end_date))
    loaded = loaded.groupBy(F.col("archive_date").alias("day")).agg(
        F.count(F.lit(1)).alias("loaded_archives")
    )
    # One row per day, used for the range as well.
    counts = materialize(landing.join(loaded, "day", "full"))
    lo = F.lit(start_date) if start_date is not None else counts.select(F.min("day")).scalar()
    hi = F.lit(end_date) if end_date is not None else counts.select(F.max("day")).scalar()
    days = spark.range(1).select(
        F.explode(F.sequence(lo.cast("date"), hi.cast("date"), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return days.join(counts, "day", "left").select(
        "day",
        F.coalesce("landing_archives", F.lit(0)).cast("long").alias("landing_archives"),
        F.coalesce("loaded_archives", F.lit(0)).cast("long").alias("loaded_archives"),
        (
            (F.coalesce("landing_archives", F.lit(0)) == 0)
            & (F.coalesce("loaded_archives", F.lit(0)) == 0)
        ).alias("missing"),
    )
