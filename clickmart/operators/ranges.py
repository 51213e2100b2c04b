"""Cutting long histories into ranges, so that no task holds a whole one.

Work that looks at the next or last row of a history would sort all rows of a busy visit or account in one
task. Rows are range-partitioned by the history's key and order instead, which cuts a history wherever the row
counts ask for it. A job then looks inside each part, and takes what it needs from other parts from one row per
history and part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.session import materialize

PART = "_part"


def in_ranges(rows: DataFrame, order: list[str] | list[Column], partitions: int | None = None) -> DataFrame:
    """``rows`` with the number of their range in ``_part``; ranges follow each other in ``order``.

    Rows that are equal in ``order`` share a range. The session's shuffle settings decide on the number of
    ranges unless ``partitions`` gives it.
    """
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    return materialize(ranged.withColumn(PART, F.spark_partition_id()))
