"""The five hourly marts that the dashboard reads.

Each mart has two forms. ``<mart>_from`` takes the shared inputs: the event-page pairs (browser joined
to location by event_id, ``enrich.events_with_page``) and the kept device and geo rows per click. The
plain ``<mart>`` takes raw feed DataFrames and builds those inputs itself. A full refresh materialises
the shared inputs once and builds all five marts from them, so the big event_id join runs once.

Click-level joins come after a per-click pre-aggregation: a click's events collapse to one row per
(hour, dimension) on the map side before they are shuffled to meet the click's device or geo row. A
click that holds a tenth of all events therefore ships a few hundred rows, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.pages import is_purchase, product_condition, purchase_condition
from clickmart.functions.timeparse import event_hour
from clickmart.operators.attribution import leading_page_counts_from
from clickmart.operators.dedup import device_per_click, geo_per_click
from clickmart.operators.enrich import events_with_page
from clickmart.session import materialize


def hour_of(pairs: DataFrame) -> Column:
    """The pair's hour: a stored ``hour`` column when the pairs carry one, else parsed."""
    if "hour" in pairs.columns:
        return F.col("hour")
    return event_hour("event_timestamp").alias("hour")


def hourly_events_from(pairs: DataFrame, devices: DataFrame) -> DataFrame:
    """Events and purchases per (hour, browser_name, device_type)."""
    per_click = pairs.groupBy("click_id", hour_of(pairs), "browser_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_purchase("page_url_path")).alias("buys"),
    )
    clicks = devices.select("click_id", "device_type")
    return (
        per_click.join(clicks, "click_id")
        .groupBy("hour", "browser_name", "device_type")
        .agg(
            F.sum("events").cast("long").alias("total_event_count"),
            F.sum("buys").cast("long").alias("buy_cnt"),
        )
    )


def campaign_purchases_from(pairs: DataFrame) -> DataFrame:
    """Purchases per (hour, utm_source, utm_campaign), sorted by count descending."""
    purchases = pairs.where(purchase_condition("page_url_path"))
    return (
        purchases.groupBy(hour_of(purchases), "utm_source", "utm_campaign")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc())
    )


def hourly_source_users_from(pairs: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct signed-in users per (hour, utm_source), sorted by hour and source, nulls last."""
    per_click = pairs.select("click_id", hour_of(pairs), "utm_source").distinct()
    users = devices.select("click_id", "user_custom_id")
    return (
        per_click.join(users, "click_id")
        .groupBy("hour", "utm_source")
        .agg(F.count_distinct("user_custom_id").alias("cnt_users"))
        .orderBy(F.col("hour").asc_nulls_last(), F.col("utm_source").asc_nulls_last())
    )


def hourly_region_buyers_from(pairs: DataFrame, devices: DataFrame, geos: DataFrame) -> DataFrame:
    """Distinct purchasing users per (hour, geo_country, geo_region_name), sorted, nulls last."""
    purchases = pairs.where(purchase_condition("page_url_path"))
    per_click = purchases.select("click_id", hour_of(purchases)).distinct()
    users = devices.select("click_id", "user_custom_id")
    regions = geos.select("click_id", "geo_country", "geo_region_name")
    return (
        per_click.join(users, "click_id")
        .join(regions, "click_id")
        .groupBy("hour", "geo_country", "geo_region_name")
        .agg(F.count_distinct("user_custom_id").alias("cnt_users"))
        .orderBy(
            F.col("hour").asc_nulls_last(),
            F.col("geo_country").asc_nulls_last(),
            F.col("geo_region_name").asc_nulls_last(),
        )
    )


def leading_pages_from(pairs: DataFrame, devices: DataFrame) -> DataFrame:
    """Product views later followed by the same user's purchase, per hour, page, browser, device."""
    return leading_page_counts_from(pairs, devices)


def hourly_events(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    return hourly_events_from(events_with_page(browser, location), device_per_click(device))


def leading_pairs(browser: DataFrame, location: DataFrame) -> DataFrame:
    """The event-page pairs that the leading-pages mart counts, purchases and product views, without other columns."""
    return (
        events_with_page(browser, location)
        .where(purchase_condition("page_url_path") | product_condition("page_url_path"))
        .select("click_id", "event_timestamp", "page_url_path", "browser_name")
    )


def leading_pages(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """The leading-pages mart from raw feeds. The attribution reads its pairs three times, so they are written once first."""
    return leading_pages_from(materialize(leading_pairs(browser, location)), device_per_click(device))


def campaign_purchases(browser: DataFrame, location: DataFrame) -> DataFrame:
    return campaign_purchases_from(events_with_page(browser, location))


def hourly_source_users(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    return hourly_source_users_from(events_with_page(browser, location), device_per_click(device))


def hourly_region_buyers(
    browser: DataFrame, location: DataFrame, device: DataFrame, geo: DataFrame
) -> DataFrame:
    return hourly_region_buyers_from(
        events_with_page(browser, location), device_per_click(device), geo_per_click(geo)
    )
