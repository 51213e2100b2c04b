"""Joining the four feeds into events.

Browser rows pair with page-location rows by event_id; that pairing is the base of every mart. A
pair then takes its click's device row and, for the region mart, its click's geo row, always the one
row per click that ``dedup`` keeps. All joins are inner: null ids never match and unmatched rows drop
out. Browser and location rows are never de-duplicated, so a repeated event multiplies.

The device and geo tables grow with traffic, so no join here forces a broadcast of them. A click can
hold a tenth of all events, so the click joins spread the rows of such hot clicks over several tasks
(``operators.skew``); the hot clicks are counted on the browser table's click_id column alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.pages import purchase_condition
from clickmart.functions.timeparse import event_hour
from clickmart.operators.dedup import device_per_click, geo_per_click
from clickmart.operators.skew import hot_keys, salted_join

# Event columns hashed to spread a hot click's rows.
EVENT_SALT = ("event_id", "event_timestamp")


def events_with_page(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Every browser row paired with every location row of the same event_id."""
    b = browser.select(
        "event_id",
        "click_id",
        "event_timestamp",
        "browser_name",
        F.col("input_file_name").alias("browser_file"),
    )
    loc = location.select(
        "event_id",
        "page_url_path",
        "utm_source",
        "utm_campaign",
        F.col("input_file_name").alias("location_file"),
    )
    return b.join(loc, "event_id", "inner").select(
        "event_id",
        "click_id",
        "event_timestamp",
        "browser_name",
        "page_url_path",
        "utm_source",
        "utm_campaign",
        "browser_file",
        "location_file",
    )


def hot_clicks(browser: DataFrame) -> DataFrame:
    """Clicks with more browser rows than one join task should take, with their salt counts."""
    return hot_keys(browser.select("click_id"), "click_id")


def with_click_device(
    events: DataFrame, device: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Add device_type and user_custom_id of the click's kept device row; clicks without one drop.

    ``hot`` lists the hot clicks (``hot_clicks``); without it they are counted on ``events``.
    """
    kept = device_per_click(device).select("click_id", "device_type", "user_custom_id")
    hot = hot if hot is not None else hot_keys(events, "click_id")
    return salted_join(events, kept, "click_id", hot, EVENT_SALT)


def with_click_geo(events: DataFrame, geo: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Add geo_country and geo_region_name of the click's kept geo row; clicks without one drop."""
    kept = geo_per_click(geo).select("click_id", "geo_country", "geo_region_name")
    hot = hot if hot is not None else hot_keys(events, "click_id")
    return salted_join(events, kept, "click_id", hot, EVENT_SALT)


def events_with_device(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """Event-page pairs with their click's device type and user."""
    pairs = events_with_page(browser, location)
    return with_click_device(pairs, device, hot_clicks(browser)).select(
        "event_id",
        "click_id",
        "event_timestamp",
        "browser_name",
        "page_url_path",
        "utm_source",
        "utm_campaign",
        "device_type",
        "user_custom_id",
    )


def events_with_geo(browser: DataFrame, geo: DataFrame) -> DataFrame:
    """Browser rows with their click's country and region."""
    b = browser.select("event_id", "click_id", "event_timestamp", "browser_name")
    return with_click_geo(b, geo, hot_clicks(browser)).select(
        "event_id",
        "click_id",
        "event_timestamp",
        "browser_name",
        "geo_country",
        "geo_region_name",
    )


def events_enriched(
    browser: DataFrame, location: DataFrame, device: DataFrame, geo: DataFrame
) -> DataFrame:
    """One wide row per event with page, campaign, device, user and region (all four feeds).

    The device and geo rows of a click are joined first, so the events are shuffled by click only once.
    """
    devices = device_per_click(device).select("click_id", "device_type", "user_custom_id")
    regions = geo_per_click(geo).select("click_id", "geo_country", "geo_region_name")
    pairs = events_with_page(browser, location).drop("browser_file", "location_file")
    rows = salted_join(pairs, devices.join(regions, "click_id"), "click_id", hot_clicks(browser), EVENT_SALT)
    return rows.select(
        "event_id",
        "click_id",
        "event_timestamp",
        event_hour("event_timestamp").alias("hour"),
        "browser_name",
        "page_url_path",
        "utm_source",
        "utm_campaign",
        "device_type",
        "user_custom_id",
        "geo_country",
        "geo_region_name",
    )


def purchase_events(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Event-page pairs whose page is exactly the order confirmation, with hour and campaign tags.

    The path filter is applied to the location side before the join, so it reaches the Parquet scan.
    """
    purchases = location.where(purchase_condition("page_url_path"))
    return events_with_page(browser, purchases).select(
        "event_id",
        "click_id",
        event_hour("event_timestamp").alias("hour"),
        "utm_source",
        "utm_campaign",
    )
