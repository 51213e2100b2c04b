"""Writing marts, raw tables and exports.

Both kinds of tables are stored in partitions and switched to new files by one commit record
(``clickmart.sources.versions``), so a write that stops before that changes nothing, and readers see either the
old rows or the new ones.

Marts are small hourly aggregates, partitioned by month, so that an update can replace single months.

Raw tables are large and grow with every load, and a reload must replace exactly the rows that an archive
loaded before. They are partitioned by the archive's date (read from its key) and, optionally, a hash bucket of
the key: ``archive_day=YYYY-MM-DD/archive_bucket=n``. A daily load writes archives of one day, so it touches that
day's folders only; the partition count grows with days, not with archives. Replacing archives, or deleting rows,
writes the partitions that hold them anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.archive_keys import archive_date
from clickmart.operators.key_filter import MAYBE
from clickmart.schemas import MART_SCHEMAS, RAW_SCHEMAS
from clickmart.sources.tables import table_path
from clickmart.sources.versions import (
    BUCKET_COLUMN,
    DAY_COLUMN,
    MART_PARTITIONS,
    MONTH_COLUMN,
    RAW_PARTITIONS,
    Snapshot,
    commit,
    partition_folder,
    partition_folders,
    read_snapshot,
    read_versions,
)

# Hash buckets per archive day. One keeps a folder per day; a larger number spreads a day over more
# folders, so replacing one archive rewrites a smaller share of its day.
DEFAULT_BUCKETS = 1

# Rows that the files of an imported table hold on average at least.
ROWS_PER_FILE = 1_000


def with_raw_partitions(df: DataFrame, key: str = "input_file_name", buckets: int = DEFAULT_BUCKETS):
    """Add the partition columns of an archive key: its date as text, and its hash bucket."""
    return df.withColumn(DAY_COLUMN, archive_date(F.col(key)).cast("string")).withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add the partition column of a mart: the month of ``hour`` (null for the null hour)."""
    return df.withColumn(MONTH_COLUMN, F.date_format("hour", "yyyyMM"))


def _write_version(
    rows: DataFrame | None, path: str, schema: T.StructType, partitions: T.StructType, in_place: DataFrame | None = None
) -> dict[str, str]:
    """Write rows to a new version folder and return the partition folders that it holds.

    Adaptive execution gives a large partition to several tasks. ``in_place`` has rows whose tasks read few
    partitions each, such as those of stored partitions. They are written too, but as they stand, without a shuffle.
    """
    version = f"v{uuid.uuid4().hex[:16]}"
    folder, names = f"{path}/version={version}", partitions.fieldNames()
    parts = [] if rows is None else [rows.hint("rebalance", *names)]
    parts += [] if in_place is None else [in_place]
    written = reduce(DataFrame.unionByName, [part.select(*schema.fieldNames(), *names) for part in parts])
    written.write.partitionBy(*names).parquet(folder, compression="zstd")
    return dict.fromkeys(partition_folders(written.sparkSession.read.schema(partitions).parquet(folder), partitions), version)


def _replace_partitions(
    spark,
    rows: DataFrame | None,
    path: str,
    schema: T.StructType,
    partitions: T.StructType,
    before: Snapshot | None,
    touched: set[str] | None,
    in_place: DataFrame | None = None,
) -> None:
    """Switch the ``touched`` partitions (None: the whole table) to ``rows`` and the stored rows ``in_place``.

    ``before`` is the state that the rows were made from; if another write changed it, this one fails.
    """
    versions, next_commit = before or Snapshot({}, 1)
    written = _write_version(rows, path, schema, partitions, in_place)
    untouched = {} if touched is None else {f: v for f, v in versions.items() if f not in touched}
    commit(spark, path, Snapshot(untouched | written, next_commit))


def _stored_partitions(
    spark, path: str, schema: T.StructType, partitions: T.StructType, before: Snapshot | None, touched: set[str]
) -> DataFrame:
    """The rows that the ``touched`` partitions hold."""
    held = {f: v for f, v in before.versions.items() if f in touched} if before else {}
    return read_versions(spark, path, held, schema, partitions)


def write_mart(df: DataFrame, warehouse: str, name: str) -> str:
    """Replace a mart by the rows of ``df``; returns the mart's path."""
    path = table_path(warehouse, name)
    before = read_snapshot(df.sparkSession, path)
    _replace_partitions(df.sparkSession, with_month(df), path, MART_SCHEMAS[name], MART_PARTITIONS, before, None)
    return path


def replace_mart_hours(spark, new_rows: DataFrame, hours: DataFrame, warehouse: str, name: str) -> str:
    """Replace the given hours of a mart with ``new_rows``.

    ``hours`` lists every hour to replace (column ``hour``, null included), also hours that end up with no
    rows. Each touched month is written anew from the stored rows of its other hours and the new ones; a
    month of a mart is small (one row per hour and dimension).
    """
    path, schema = table_path(warehouse, name), MART_SCHEMAS[name]
    touched = partition_folders(with_month(hours), MART_PARTITIONS)
    before = read_snapshot(spark, path)
    stored = _stored_partitions(spark, path, schema, MART_PARTITIONS, before, touched)
    kept = stored.join(hours, stored["hour"].eqNullSafe(hours["hour"]), "left_anti")
    fresh = with_month(new_rows.select(*schema.fieldNames()))
    _replace_partitions(spark, kept.unionByName(fresh), path, schema, MART_PARTITIONS, before, touched)
    return path


def replace_archives(
    spark,
    new_rows: DataFrame,
    archive_keys: DataFrame,
    warehouse: str,
    name: str,
    buckets: int = DEFAULT_BUCKETS,
) -> str:
    """Replace the rows of the archives in ``archive_keys`` (column ``object_key``) by ``new_rows``.

    The touched partitions are those of the replaced archives; their number is bounded by the days of
    the load times the bucket count, so the list is collected. The keys, one per archive, are broadcast, so the
    stored rows of other archives are copied without a shuffle. ``buckets`` must be the number that the table was
    imported with.
    """
    path, schema = table_path(warehouse, name), RAW_SCHEMAS[name]
    replaced = with_raw_partitions(
        archive_keys.select(F.col("object_key").alias("input_file_name")), buckets=buckets
    )
    touched = partition_folders(replaced, RAW_PARTITIONS)
    if not touched:
        return path
    before = read_snapshot(spark, path)
    kept = _stored_partitions(spark, path, schema, RAW_PARTITIONS, before, touched).join(
        F.broadcast(replaced.select("input_file_name")), "input_file_name", "left_anti"
    )
    fresh = with_raw_partitions(new_rows, buckets=buckets)
    _replace_partitions(spark, fresh, path, schema, RAW_PARTITIONS, before, touched, in_place=kept)
    return path


class Deletion:
    """Rows to delete from a stored raw table: written without them at once, made visible by ``apply``.

    ``suspect`` adds a column ``_maybe_listed``, false for rows that surely stay; these are copied as they stand.
    ``mark`` takes the other rows and adds a column ``deleted``, true for the rows that go. Only partitions
    that hold such rows are written anew. ``removed`` is the number of deleted rows.
    """

    def __init__(
        self,
        spark,
        warehouse: str,
        name: str,
        suspect: Callable[[DataFrame], DataFrame],
        mark: Callable[[DataFrame], DataFrame],
    ):
        self._spark, self._path, schema = spark, table_path(warehouse, name), RAW_SCHEMAS[name]
        self._before = read_snapshot(spark, self._path)
        rows = suspect(read_versions(spark, self._path, self._before.versions, schema, RAW_PARTITIONS))
        gone = mark(rows.where(MAYBE).drop(MAYBE)).where("deleted")
        counts = gone.groupBy(*RAW_PARTITIONS.fieldNames()).agg(F.count(F.lit(1)).alias("n")).collect()
        self.removed = sum(r.n for r in counts)
        touched = {partition_folder(r, RAW_PARTITIONS) for r in counts}
        self._versions = {f: v for f, v in self._before.versions.items() if f not in touched}
        if touched:
            stored = suspect(_stored_partitions(spark, self._path, schema, RAW_PARTITIONS, self._before, touched))
            kept = mark(stored.where(MAYBE).drop(MAYBE)).where(~F.coalesce("deleted", F.lit(False)))
            self._versions |= _write_version(kept, self._path, schema, RAW_PARTITIONS, in_place=stored.where(~F.col(MAYBE)))

    def apply(self) -> None:
        if self.removed:
            commit(self._spark, self._path, Snapshot(self._versions, self._before.next_commit))


def _scattered(df: DataFrame, buckets: int) -> bool:
    """Whether the tasks that read a raw table would write it as very many small files.

    Tables mostly grow archive by archive, so a task reads the rows of few archive days.
    """
    counts = df.groupBy(F.spark_partition_id().alias("task"), "input_file_name").agg(F.count(F.lit(1)).alias("n"))
    files = with_raw_partitions(counts, buckets=buckets).groupBy("task", *RAW_PARTITIONS.fieldNames()).agg(F.sum("n").alias("n"))
    return files.agg(F.avg("n") < ROWS_PER_FILE).first()[0] or False


def import_raw_table(
    df: DataFrame, warehouse: str, name: str, buckets: int = DEFAULT_BUCKETS
) -> str:
    """Store an existing raw table in the partitioned layout, e.g. to start a warehouse.

    Its rows are shuffled by archive day only where they are scattered. The day is read once from each archive's key,
    not from every row, and the keys, one for thousands of rows, are broadcast.
    """
    path, spark = table_path(warehouse, name), df.sparkSession
    before = read_snapshot(spark, path)
    archives = with_raw_partitions(df.select("input_file_name").distinct(), buckets=buckets)
    archives = F.broadcast(archives.withColumnRenamed("input_file_name", "_key"))
    rows = df.join(archives, F.col("input_file_name").eqNullSafe(F.col("_key"))).drop("_key")
    shuffled, in_place = (rows, None) if _scattered(df, buckets) else (None, rows)
    _replace_partitions(spark, shuffled, path, RAW_SCHEMAS[name], RAW_PARTITIONS, before, None, in_place)
    return path


def csv_field(value: F.Column) -> F.Column:
    """One CSV field: quoted when it holds a comma, a quote, a line break, or leading or trailing
    white space, or is empty; inner quotes doubled; a null is an empty unquoted field."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\\r\\n]') | text.rlike("^\\s|\\s$") | (text == "")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def export_csv(df: DataFrame, folder: str) -> str:
    """Write rows as UTF-8 CSV files, each starting with one header line.

    Each line is formatted by ``csv_field`` with built-in functions and written as text, so no
    writer re-quotes it. Each task puts the header in front of its lines, so every file has one.
    """
    header = ",".join(df.columns)
    lines = df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("value"))

    def with_header(batches):
        import pandas as pd

        yield pd.DataFrame({"value": [header]})
        yield from batches

    lines.mapInPandas(with_header, "value string").write.mode("overwrite").text(folder)
    return folder


def read_csv_export(spark, folder: str, columns: list[str]) -> DataFrame:
    """Read an export back with every field as text; an empty unquoted field is null and ``""``
    is the empty string."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
