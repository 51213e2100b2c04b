"""Period and campaign analyses over the joined events, exact and estimated.

Distinct users over a period cannot be summed from hourly counts, so the period queries count over
the joined rows directly. The estimated forms use mergeable HyperLogLog sketches (Spark's
``hll_sketch_agg``): a sketch per (hour, source) is built with partial aggregation, and sketches of
many hours union into a period estimate without holding every user id of a large source in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.pages import is_product_view, is_purchase, purchase_condition
from clickmart.functions.timeparse import event_hour
from clickmart.operators.dedup import device_per_click, geo_per_click
from clickmart.operators.enrich import events_with_page

# log2 of the HyperLogLog bucket count: 2^14 buckets give a relative standard error near 0.8%.
SKETCH_LG_K = 14


def _bound(value: dt.datetime | None) -> Column | None:
    return None if value is None else F.lit(value).cast("timestamp")


def _in_period(hour: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    cond = hour.isNotNull()
    if start is not None:
        cond = cond & (hour >= _bound(start))
    if end is not None:
        cond = cond & (hour < _bound(end))
    return cond


def _source_users_per_click(
    browser: DataFrame, location: DataFrame, device: DataFrame
) -> DataFrame:
    """(hour, utm_source, user) of joined rows, pre-aggregated per click before the device join."""
    pairs = browser.select("event_id", "click_id", "event_timestamp").join(
        location.select("event_id", "utm_source"), "event_id"
    )
    per_click = pairs.select(
        "click_id", event_hour("event_timestamp").alias("hour"), "utm_source"
    ).distinct()
    users = device_per_click(device).select("click_id", "user_custom_id")
    return per_click.join(users, "click_id").drop("click_id")


def _region_buyers_per_click(
    browser: DataFrame, location: DataFrame, device: DataFrame, geo: DataFrame
) -> DataFrame:
    purchases = location.where(purchase_condition("page_url_path")).select("event_id")
    pairs = browser.select("event_id", "click_id", "event_timestamp").join(purchases, "event_id")
    per_click = pairs.select("click_id", event_hour("event_timestamp").alias("hour")).distinct()
    users = device_per_click(device).select("click_id", "user_custom_id")
    regions = geo_per_click(geo).select("click_id", "geo_country", "geo_region_name")
    return per_click.join(users, "click_id").join(regions, "click_id").drop("click_id")


def period_source_users(
    browser: DataFrame,
    location: DataFrame,
    device: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Distinct signed-in users per utm source over hours in [start, end); null hours excluded."""
    rows = _source_users_per_click(browser, location, device)
    return (
        rows.where(_in_period(F.col("hour"), start, end))
        .groupBy("utm_source")
        .agg(F.count_distinct("user_custom_id").alias("users"))
    )


def period_region_buyers(
    browser: DataFrame,
    location: DataFrame,
    device: DataFrame,
    geo: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Distinct purchasing users per country and region over hours in [start, end)."""
    rows = _region_buyers_per_click(browser, location, device, geo)
    return (
        rows.where(_in_period(F.col("hour"), start, end))
        .groupBy("geo_country", "geo_region_name")
        .agg(F.count_distinct("user_custom_id").alias("buyers"))
    )


def campaign_funnel(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Events, product views and purchases per utm source and campaign of each row's own page."""
    pairs = events_with_page(browser, location)
    return pairs.groupBy("utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_product_view("page_url_path")).alias("product_views"),
        F.count_if(is_purchase("page_url_path")).alias("purchases"),
    )


def _sketch(column: str) -> Column:
    """A sketch of a text column's values. Sketches skip empty texts, so each value gets a prefix."""
    return F.hll_sketch_agg(F.concat(F.lit("u"), F.col(column)), SKETCH_LG_K)


def _estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def hourly_source_user_sketches(
    browser: DataFrame, location: DataFrame, device: DataFrame
) -> DataFrame:
    """A HyperLogLog sketch of user ids per (hour, utm_source); null users are not counted."""
    rows = _source_users_per_click(browser, location, device)
    return rows.groupBy("hour", "utm_source").agg(_sketch("user_custom_id").alias("users_sketch"))


def approx_hourly_source_users(
    browser: DataFrame, location: DataFrame, device: DataFrame
) -> DataFrame:
    """Estimated distinct users per (hour, utm_source)."""
    sketches = hourly_source_user_sketches(browser, location, device)
    return sketches.select("hour", "utm_source", _estimate(F.col("users_sketch")).alias("est_users"))


def approx_period_source_users(
    browser: DataFrame, location: DataFrame, device: DataFrame
) -> DataFrame:
    """Estimated distinct users per utm source over all history, as a union of hourly sketches."""
    sketches = hourly_source_user_sketches(browser, location, device)
    return sketches.groupBy("utm_source").agg(
        _estimate(F.hll_union_agg("users_sketch", True)).alias("est_users")
    )


def users_from_sketches(
    sketches: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Estimated distinct users per utm source over hours in [start, end), from hourly sketches alone."""
    return sketches.where(_in_period(F.col("hour"), start, end)).groupBy("utm_source").agg(
        _estimate(F.hll_union_agg("users_sketch", True)).alias("est_users")
    )


def approx_hourly_region_buyers(
    browser: DataFrame, location: DataFrame, device: DataFrame, geo: DataFrame
) -> DataFrame:
    """Estimated distinct buyers per (hour, geo_country, geo_region_name)."""
    rows = _region_buyers_per_click(browser, location, device, geo)
    return rows.groupBy("hour", "geo_country", "geo_region_name").agg(
        _estimate(_sketch("user_custom_id")).alias("est_buyers")
    )
