"""Loading archive objects continuously as they land.

The landing folder is read as a file stream of ``archive_objects`` rows, oldest files first. Each
micro-batch is loaded exactly as ``clickmart.plans.load`` loads a range: objects dated outside the
range are ignored, every line is validated before any write, a rejected archive changes nothing, and
each accepted archive replaces its earlier rows feed by feed. When a key arrives again its later content
replaces the earlier rows, also within one batch, so the tables do not depend on how arrivals are batched.

Replacing whole archives makes every batch idempotent, so a batch replayed after a restart loads
nothing twice, and the stream's checkpoint makes sure no batch is skipped. Rejected archives are
reported per batch in the ``stream_rejections`` table as they arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.plans import load as loading
from clickmart.session import configure
from clickmart.sources.tables import table_path

REJECTIONS_TABLE = "stream_rejections"


def archive_stream(spark: SparkSession, folder: str, max_files: int = 1) -> DataFrame:
    """Landing objects as a stream of (object_key, size_bytes, last_modified, content) rows."""
    return (
        spark.readStream.schema(schemas.ARCHIVE_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def in_arrival_order(objects: DataFrame) -> DataFrame:
    """Add ``arrival``: 1 for the first object of each key, 2 for the next one with that key, and so on."""
    order = Window.partitionBy("object_key").orderBy("last_modified", "size_bytes", "content")
    return objects.withColumn("arrival", F.row_number().over(order))


class ArchiveLoadStep:
    """The foreachBatch step: load the batch's archives into the warehouse's raw tables."""

    def __init__(
        self, spark: SparkSession, warehouse: str, start: dt.date | None, end: dt.date | None
    ):
        self.spark = spark
        self.warehouse = warehouse
        self.start = start
        self.end = end

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        configure(self.spark)
        work = f"{self.warehouse}/_stream_load/{batch_id}"
        landed = f"{work}/objects"
        in_arrival_order(batch).write.mode("overwrite").parquet(landed)
        objects = self.spark.read.parquet(landed)
        # An archive that arrived twice is loaded twice, as it would be in two batches: a broken second one
        # is rejected and leaves the first. Other archives all belong to the first round.
        findings = None
        for arrival in range(1, (objects.agg(F.max("arrival")).first()[0] or 0) + 1):
            landing = objects.where(F.col("arrival") == arrival).drop("arrival")
            plan = loading.LoadPlan(self.spark, landing, self.start, self.end, f"{work}/{arrival}")
            loading.write_load_tables(plan, self.warehouse, schemas.RAW_TABLES)
            findings = plan.validation if findings is None else findings.unionByName(plan.validation)
        if findings is None:
            return
        (
            findings.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path(self.warehouse, REJECTIONS_TABLE))
        )


def run_archive_stream(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    checkpoint: str | None = None,
    max_files: int = 1,
) -> None:
    """Load every object file now in ``folder``, then stop; a later call resumes from there."""
    configure(spark)
    query = (
        archive_stream(spark, folder, max_files)
        .writeStream.foreachBatch(ArchiveLoadStep(spark, warehouse, start, end))
        .option("checkpointLocation", checkpoint or f"{warehouse}/_checkpoints/archives")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_rejections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Validation findings of the archives the stream rejected, with the batch that saw them."""
    return spark.read.parquet(table_path(warehouse, REJECTIONS_TABLE))
