"""Comparing the landing archives with what the raw tables hold of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.plans.load import FEED_OF_TABLE, LoadPlan
from clickmart.session import configure, new_run_dir
from clickmart.sources.tables import RawTables, read_archives


def compare_rows(archive_rows: DataFrame, stored_rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Per archive key, the rows of both sides and how many they have in common, repeats counted.

    Equal rows are counted on each side first, so a row that is there m and n times matches min(m, n) times
    and nothing is paired. ``archives`` lists the keys (``object_key``) to report, also those without rows.
    """
    columns = archive_rows.columns
    stored = stored_rows.join(archives, stored_rows["input_file_name"] == archives["object_key"], "left_semi")
    sides = archive_rows.select("*", F.lit(1).alias("_new"), F.lit(0).alias("_old")).unionByName(
        stored.select(*columns, F.lit(0).alias("_new"), F.lit(1).alias("_old"))
    )
    equal = sides.groupBy(*columns).agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    counts = equal.groupBy(F.col("input_file_name").alias("object_key")).agg(
        F.sum("_new").alias("archive_rows"),
        F.sum("_old").alias("stored_rows"),
        F.sum(F.least("_new", "_old")).alias("matching_rows"),
    )
    return archives.join(counts, "object_key", "left").na.fill(0, ["archive_rows", "stored_rows", "matching_rows"])


def reconcile_archives(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """For each loadable archive and feed it holds, whether the raw table has exactly its rows.

    ``in_sync`` is false for archives that were never loaded, were loaded in part, or were corrected since.
    The raw tables are those of ``warehouse``, or else of ``root``. Nothing is changed.
    """
    configure(spark)
    plan = LoadPlan(spark, read_archives(spark, root), None, None, new_run_dir(spark, "reconcile"))
    raw, found = RawTables(spark, warehouse or root), None
    for table in schemas.RAW_TABLES:
        compared = compare_rows(plan.table_rows(table), raw.table(table), plan.replaced_archives(table))
        part = compared.select(
            "object_key",
            F.lit(FEED_OF_TABLE[table]).alias("feed"),
            "archive_rows",
            "stored_rows",
            "matching_rows",
            ((F.col("archive_rows") == F.col("matching_rows")) & (F.col("stored_rows") == F.col("matching_rows"))).alias("in_sync"),
        )
        found = part if found is None else found.unionByName(part)
    return found
