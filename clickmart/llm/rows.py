"""Numbering rows and sending Arrow batches through Python tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import store_rows

_ROW_BITS = 33  # monotonically_increasing_id() keeps the row within its partition in the low 33 bits.


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the place of each row, from 0, when all rows are sorted by ``order``.

    Rows are range-partitioned and stored; one row per partition then gives the place where each
    partition begins, so no task sees more than its own range. Rows that tie in ``order`` are numbered
    in any order, once and for all.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed(store_rows(ordered.withColumn("_row_id", F.monotonically_increasing_id()), "numbered"), name)


def placed(stored: DataFrame, name: str) -> DataFrame:
    """Replace ``_row_id``, the monotonically increasing ids of stored rows, by gapless numbers from 0."""
    stored = stored.withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
    rows = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        stored.join(F.broadcast(starts), "_part").withColumn(name, place).drop("_part", "_row_id", "_start")
    )


def drawn_share(key: Column, seed: int) -> Column:
    """A number from 0 to 1 (exclusive) drawn from a row's key, to take a fixed share of the rows."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
