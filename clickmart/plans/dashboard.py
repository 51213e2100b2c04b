"""The datasets behind the dashboard's charts, and its filters.

Every chart reads a mart. The functions here take mart DataFrames and return the rows a chart shows:
series per hour, bars per dimension, top-ten lists, and the period, dimension and cross filters. Top-k
lists break ties by their keys so that the ten rows are unique, and Spark plans ``orderBy().limit(k)``
as a per-partition top-k (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOP_K = 10


def events_per_hour(hourly_events: DataFrame) -> DataFrame:
    """Total events per hour over browsers and device types; the null hour is left out."""
    return (
        hourly_events.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.sum("total_event_count").cast("long").alias("total_events"))
    )


def purchases_per_hour(hourly_events: DataFrame) -> DataFrame:
    """Purchases per hour over browsers and device types; the null hour is left out."""
    return (
        hourly_events.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.sum("buy_cnt").cast("long").alias("purchases"))
    )


def events_by_browser_device(hourly_events: DataFrame) -> DataFrame:
    """Events per hour for each browser and device type; the null hour is left out."""
    return hourly_events.where(F.col("hour").isNotNull()).select(
        "hour", "browser_name", "device_type", F.col("total_event_count").alias("events")
    )


def purchases_by_browser_device(hourly_events: DataFrame) -> DataFrame:
    """Purchases per browser and device type over the whole history, the null hour included."""
    return hourly_events.groupBy("browser_name", "device_type").agg(
        F.sum("buy_cnt").cast("long").alias("purchases")
    )


def top_pages(leading_pages: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k pages with the most views that led to a purchase, ties by page_url."""
    return (
        leading_pages.groupBy("page_url")
        .agg(F.sum("cnt").cast("long").alias("leading_views"))
        .orderBy(F.col("leading_views").desc(), F.col("page_url").asc_nulls_last())
        .limit(k)
    )


def top_pages_by_browser_device(leading_pages: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k (page, device type, browser) combinations with the most leading views overall."""
    return (
        leading_pages.groupBy("page_url", "device_type", "browser_name")
        .agg(F.sum("cnt").cast("long").alias("leading_views"))
        .orderBy(
            F.col("leading_views").desc(),
            F.col("page_url").asc_nulls_last(),
            F.col("device_type").asc_nulls_last(),
            F.col("browser_name").asc_nulls_last(),
        )
        .limit(k)
    )


def purchases_by_source(campaign_purchases: DataFrame) -> DataFrame:
    """Purchases per utm source and campaign over the whole history."""
    return campaign_purchases.groupBy("utm_source", "utm_campaign").agg(
        F.sum("cnt").cast("long").alias("purchases")
    )


def source_user_share(hourly_source_users: DataFrame) -> DataFrame:
    """Each source's user-hours and its share of all user-hours (null when there are none).

    The total is a one-row scalar subquery, so no join or collect is needed to divide by it.
    """
    per_source = hourly_source_users.groupBy("utm_source").agg(
        F.sum("cnt_users").cast("long").alias("user_hours")
    )
    total = hourly_source_users.select(F.sum("cnt_users").cast("double")).scalar()
    return per_source.select(
        "utm_source",
        "user_hours",
        F.try_divide(F.col("user_hours").cast("double"), total).alias("share"),
    )


def top_regions(hourly_region_buyers: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k (country, region) pairs with the most buyer-hours, ties by country then region."""
    return (
        hourly_region_buyers.groupBy("geo_country", "geo_region_name")
        .agg(F.sum("cnt_users").cast("long").alias("buyer_hours"))
        .orderBy(
            F.col("buyer_hours").desc(),
            F.col("geo_country").asc_nulls_last(),
            F.col("geo_region_name").asc_nulls_last(),
        )
        .limit(k)
    )


def last_day(mart: DataFrame, as_of: dt.datetime | F.Column | None = None) -> DataFrame:
    """Rows whose hour lies in the 24 hours before ``as_of``; null hours are never kept.

    Without ``as_of`` the window ends at the end of the latest hour in the mart, a scalar subquery,
    which is the dashboard's default view of the most recent day of data.
    """
    if as_of is None:
        end = mart.select(F.max("hour") + F.expr("INTERVAL 1 HOUR")).scalar()
    elif isinstance(as_of, F.Column):
        end = as_of
    else:
        end = F.lit(as_of).cast("timestamp")
    start = end - F.expr("INTERVAL 24 HOURS")
    return mart.where((F.col("hour") >= start) & (F.col("hour") < end))


def _in_list(column: str, values: Iterable[str] | None) -> F.Column:
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(F.col(column).isin(values), F.lit(False))


def filtered_traffic(
    hourly_events: DataFrame,
    browser_names: Sequence[str] | None = None,
    device_types: Sequence[str] | None = None,
) -> DataFrame:
    """Hourly events and purchases for chosen browsers and device types.

    An absent list does not filter and an empty list keeps nothing; matching is exact text, and a null
    value never matches a list. The filter runs before the aggregation.
    """
    kept = hourly_events.where(
        _in_list("browser_name", browser_names) & _in_list("device_type", device_types)
    )
    return (
        kept.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.sum("total_event_count").cast("long").alias("events"),
            F.sum("buy_cnt").cast("long").alias("purchases"),
        )
    )


SELECTION_BROADCAST_LIMIT = 10_000

SELECTION_SCHEMA = T.StructType(
    [T.StructField("browser_name", T.StringType()), T.StructField("device_type", T.StringType())]
)


def cross_filtered_pages(
    spark: SparkSession,
    leading_pages: DataFrame,
    selection: Sequence[tuple[str | None, str | None]],
    k: int = TOP_K,
) -> DataFrame:
    """Top pages restricted to the selected (browser_name, device_type) bars; null matches null.

    The selection is what a user clicked; its size is known here, and it is broadcast into the semi
    join only below ``SELECTION_BROADCAST_LIMIT`` pairs, otherwise shuffled like any join side.
    """
    pairs = list(selection)
    picked = spark.createDataFrame(pairs, SELECTION_SCHEMA)
    if len(pairs) <= SELECTION_BROADCAST_LIMIT:
        picked = F.broadcast(picked)
    cond = leading_pages["browser_name"].eqNullSafe(picked["browser_name"]) & leading_pages[
        "device_type"
    ].eqNullSafe(picked["device_type"])
    kept = leading_pages.join(picked, cond, "left_semi")
    return top_pages(kept, k)
