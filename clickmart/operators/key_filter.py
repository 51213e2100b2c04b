"""Telling the few rows that may have a listed key from the many that surely have none, without a shuffle.

The listed keys set bits in a bitmap of a fixed number of bits, cut into small pieces that are broadcast. A row
whose bit is not set has none of the keys. The others may have one, which an exact join of these few rows
decides. With more keys than the bitmap is made for, more rows need that join, and no result changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.session import store_rows

FILTER_BITS = 1 << 27
MAYBE = "_maybe_listed"


def _position(key: str, filter_bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(filter_bits)) + 1


def key_filter(keys: DataFrame, key: str, filter_bits: int = FILTER_BITS) -> Callable[[DataFrame], DataFrame]:
    """Adds ``_maybe_listed`` to rows: false only where ``key`` is null or surely not in the table ``keys``."""
    position = _position(key, filter_bits)
    bitmaps = store_rows(
        keys.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(position).alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("_bitmap")),
        "key-filter",
    )
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.getbit(byte.cast("long"), F.pmod(bit, F.lit(8)).cast("int")) == 1
    maybe = F.col(key).isNotNull() & F.coalesce(is_set, F.lit(False))

    def add(rows: DataFrame) -> DataFrame:
        found = rows.withColumn("_bucket", F.bitmap_bucket_number(position)).join(F.broadcast(bitmaps), "_bucket", "left")
        return found.withColumn(MAYBE, maybe).drop("_bucket", "_bitmap")

    return add
