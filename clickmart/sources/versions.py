"""Which files of a stored raw table or mart are current.

Every write goes to a folder of its own, such as ``version=<id>/archive_day=.../archive_bucket=...``, and touches
no file that readers use. A small commit record then lists the folder that holds each
partition from now on. A record counts once Spark has put its ``_SUCCESS`` file there, so a write that
stops at any moment leaves the table as it was, and one that finished shows all its rows at once.

Commits are numbered. Two loads that start from the same record want the same number, and the second
one fails instead of undoing the first. Replaced files stay in place, which lets a running query finish
on the rows it started with; a retention job may remove every ``version=`` partition folder that the
latest record does not list.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

DAY_COLUMN = "archive_day"
BUCKET_COLUMN = "archive_bucket"
MONTH_COLUMN = "month_part"
# The partition columns of raw tables and of marts.
RAW_PARTITIONS = T.StructType().add(DAY_COLUMN, "string").add(BUCKET_COLUMN, "integer")
MART_PARTITIONS = T.StructType().add(MONTH_COLUMN, "string")

COMMITS = "_commits"
COMMIT_SCHEMA = "folder string, version string"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(row: Row, partitions: T.StructType) -> str:
    """The folder, below a version's, of a row's partition."""
    values = ((name, row[name]) for name in partitions.fieldNames())
    return "/".join(f"{name}={NULL_PARTITION if value is None else value}" for name, value in values)


def partition_folders(rows: DataFrame, partitions: T.StructType) -> set[str]:
    """The folders of the partitions that hold any of the rows."""
    return {partition_folder(r, partitions) for r in rows.select(*partitions.fieldNames()).distinct().collect()}


class Snapshot(NamedTuple):
    """The state of a stored table: the version of each partition folder, and the next commit's number."""

    versions: dict[str, str]
    next_commit: int


def read_snapshot(spark: SparkSession, table: str) -> Snapshot | None:
    """The latest committed state of the table folder ``table``, or None where nothing was committed.

    The record has one row per partition, so it is small enough for the driver.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(f"{table}/{COMMITS}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    numbers = sorted((int(s.getPath().getName()) for s in files.listStatus(folder)), reverse=True)
    for number in numbers:
        record = f"{table}/{COMMITS}/{number}"
        if files.exists(path(f"{record}/_SUCCESS")):
            rows = spark.read.schema(COMMIT_SCHEMA).parquet(record).collect()
            return Snapshot({r.folder: r.version for r in rows}, numbers[0] + 1)
    return None


def commit(spark: SparkSession, table: str, snapshot: Snapshot) -> None:
    """Make ``snapshot`` the table's state; fails if another load took its number first."""
    (
        spark.createDataFrame(list(snapshot.versions.items()), COMMIT_SCHEMA)
        .coalesce(1)
        .write.mode("errorifexists")
        .parquet(f"{table}/{COMMITS}/{snapshot.next_commit}")
    )


def read_versions(
    spark: SparkSession, table: str, versions: dict[str, str], schema: T.StructType, partitions: T.StructType
) -> DataFrame:
    """The rows of the given partitions, with the columns of ``schema`` and the partition columns."""
    stored = T.StructType([*schema.fields, *partitions.fields])
    if not versions:
        return spark.createDataFrame([], stored)
    folders = [f"{table}/version={version}/{folder}" for folder, version in versions.items()]
    rows = spark.read.schema(stored).option("basePath", table).parquet(*folders)
    return rows.select(*stored.fieldNames())
