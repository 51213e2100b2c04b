"""Reading the raw tables, the landing folder and the marts from a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. It may be a single file
or a folder of files; raw tables and marts written by this library are folders with a commit record that names
the current files (see ``clickmart.sources.versions``). Readers always apply the table's fixed schema, so a dataset that lacks
a column reads it as null and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickmart.schemas import ARCHIVE_SCHEMA, ARCHIVES, MART_SCHEMAS, RAW_SCHEMAS
from clickmart.sources.versions import MART_PARTITIONS, RAW_PARTITIONS, read_snapshot, read_versions


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _read_stored(spark: SparkSession, path: str, schema: T.StructType, partitions: T.StructType) -> DataFrame:
    snapshot = read_snapshot(spark, path)
    if snapshot is None:
        return spark.read.schema(schema).parquet(path)
    return read_versions(spark, path, snapshot.versions, schema, partitions).select(*schema.fieldNames())


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw feed table with its fixed schema, as of now if the loader wrote it."""
    return _read_stored(spark, table_path(root, name), RAW_SCHEMAS[name], RAW_PARTITIONS)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """The landing folder as a table: object_key, size_bytes, last_modified, content."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(root, ARCHIVES))


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored mart, as of now."""
    return _read_stored(spark, table_path(root, name), MART_SCHEMAS[name], MART_PARTITIONS)


class RawTables:
    """The four raw feeds of one table folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @property
    def browser(self) -> DataFrame:
        return self.table("raw_browser_events")

    @property
    def location(self) -> DataFrame:
        return self.table("raw_location_events")

    @property
    def device(self) -> DataFrame:
        return self.table("raw_device_events")

    @property
    def geo(self) -> DataFrame:
        return self.table("raw_geo_events")
