"""Keeping one whole row per key in a fixed order.

A click's device and geo rows repeat once per event of the click, and they sometimes disagree. The
click-level joins need exactly one row per click, and which one must not depend on row order. The kept
row is the smallest row under an ordering of its columns, each ascending with nulls last.

This is a grouped ``min`` over a struct, not a window: the hash aggregate combines rows on the map side
before the shuffle, so a click that holds a tenth of all rows shrinks to one row per map task instead
of being sorted whole in one reducer. The struct keeps every column, so no value mixes two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that order a click's device rows, and its geo rows; the first row in this order is kept.
DEVICE_ORDER = (
    "input_file_name",
    "device_type",
    "user_custom_id",
    "device_is_mobile",
    "user_domain_id",
    "os",
    "os_name",
    "os_timezone",
)
GEO_ORDER = (
    "input_file_name",
    "geo_country",
    "geo_region_name",
    "geo_timezone",
    "ip_address",
    "geo_latitude",
    "geo_longitude",
)


def nulls_last_struct(columns: Sequence[str], extra: Sequence[str] = ()) -> Column:
    """A struct whose natural order is the columns' order, ascending with nulls last."""
    fields: list[Column] = []
    for i, name in enumerate(columns):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(name))
    fields.extend(F.col(name).alias(name) for name in extra)
    return F.struct(*fields)


def one_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One whole row per non-null key: the first in ``order`` (ascending, nulls last)."""
    columns = df.columns
    rest = [c for c in columns if c != key and c not in order]
    first = F.min(nulls_last_struct(order, rest)).alias("kept")
    kept = df.where(F.col(key).isNotNull()).groupBy(key).agg(first)
    return kept.select(key, *[F.col(f"kept.{c}").alias(c) for c in columns if c != key]).select(
        *columns
    )


def device_per_click(device: DataFrame) -> DataFrame:
    """The one device row per click that the click-level joins use."""
    return one_per_key(device, "click_id", DEVICE_ORDER)


def geo_per_click(geo: DataFrame) -> DataFrame:
    """The one geo row per click that the region joins use."""
    return one_per_key(geo, "click_id", GEO_ORDER)
