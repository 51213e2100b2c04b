"""Runnable jobs: each reads the tables of a folder and returns one result DataFrame.

``root`` is a table folder holding ``<table>.parquet`` datasets (see ``clickmart.sources.tables``).
Jobs that write (the marts, exports, dashboard datasets) take a ``warehouse`` folder; without one they
write into a fresh folder below the session's checkpoint folder (``clickmart.session``). Parameters
such as periods and filters are keyword arguments whose defaults cover the whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.timeparse import event_hour, parse_event_time
from clickmart.operators import attribution, cube, dedup, enrich, identities, journeys, quality, source_chain
from clickmart.plans import analytics, dashboard, marts
from clickmart.plans.rebuild import rebuild_marts, row_counts
from clickmart.session import configure, new_run_dir, run_concurrently, store_rows
from clickmart.sources.store import export_csv, read_csv_export, write_mart
from clickmart.sources.tables import RawTables, read_mart, table_path
from clickmart.sources.versions import read_snapshot


def _raw(spark: SparkSession, root: str) -> RawTables:
    configure(spark)
    return RawTables(spark, root)


def _store_mart(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None) -> DataFrame:
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    write_mart(df, warehouse, name)
    return read_mart(spark, warehouse, name)


# Marts: each overwrites its table in the warehouse and returns the stored rows.


def hourly_events(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Events and purchases per hour, browser and device type (the traffic mart)."""
    r = _raw(spark, root)
    df = marts.hourly_events(r.browser, r.location, r.device)
    return _store_mart(spark, df, schemas.HOURLY_EVENTS, warehouse)


def leading_pages(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Product views later followed by the same user's purchase, per hour, page, browser, device."""
    r = _raw(spark, root)
    df = marts.leading_pages(r.browser, r.location, r.device)
    return _store_mart(spark, df, schemas.LEADING_PAGES, warehouse)


def campaign_purchases(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Purchases per hour, utm source and campaign, delivered by count descending."""
    r = _raw(spark, root)
    df = marts.campaign_purchases(r.browser, r.location)
    return _store_mart(spark, df, schemas.CAMPAIGN_PURCHASES, warehouse).orderBy(
        F.col("cnt").desc()
    )


def hourly_source_users(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Distinct signed-in users per hour and utm source, delivered sorted, nulls last."""
    r = _raw(spark, root)
    df = marts.hourly_source_users(r.browser, r.location, r.device)
    return _store_mart(spark, df, schemas.HOURLY_SOURCE_USERS, warehouse).orderBy(
        F.col("hour").asc_nulls_last(), F.col("utm_source").asc_nulls_last()
    )


def hourly_region_buyers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Distinct purchasing users per hour, country and region, delivered sorted, nulls last."""
    r = _raw(spark, root)
    df = marts.hourly_region_buyers(r.browser, r.location, r.device, r.geo)
    return _store_mart(spark, df, schemas.HOURLY_REGION_BUYERS, warehouse).orderBy(
        F.col("hour").asc_nulls_last(),
        F.col("geo_country").asc_nulls_last(),
        F.col("geo_region_name").asc_nulls_last(),
    )


# Building blocks of the marts.


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event_timestamp text with the instant and hour it names."""
    texts = _raw(spark, root).browser.select("event_timestamp").distinct()
    instant = parse_event_time("event_timestamp")
    return texts.select(
        "event_timestamp",
        instant.alias("event_time"),
        event_hour("event_timestamp").alias("hour"),
    )


def device_per_click(spark: SparkSession, root: str) -> DataFrame:
    return dedup.device_per_click(_raw(spark, root).device)


def geo_per_click(spark: SparkSession, root: str) -> DataFrame:
    return dedup.geo_per_click(_raw(spark, root).geo)


def events_with_page(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return enrich.events_with_page(r.browser, r.location)


def events_with_device(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return enrich.events_with_device(r.browser, r.location, r.device)


def events_with_geo(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return enrich.events_with_geo(r.browser, r.geo)


def events_enriched(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return enrich.events_enriched(r.browser, r.location, r.device, r.geo)


def purchase_events(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return enrich.purchase_events(r.browser, r.location)


def purchase_segments(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return attribution.purchase_segments(r.browser, r.location, r.device)


def attributed_views(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return attribution.attributed_views(r.browser, r.location, r.device)


def converted_segments(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return attribution.converted_segments(
        attribution.purchase_segments(r.browser, r.location, r.device)
    )


# Dashboard datasets, computed from the marts of the raw tables.


def _hourly_events(r: RawTables) -> DataFrame:
    return marts.hourly_events(r.browser, r.location, r.device)


def _leading_pages(r: RawTables) -> DataFrame:
    return marts.leading_pages(r.browser, r.location, r.device)


def events_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.events_per_hour(_hourly_events(_raw(spark, root)))


def purchases_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.purchases_per_hour(_hourly_events(_raw(spark, root)))


def events_by_browser_device(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.events_by_browser_device(_hourly_events(_raw(spark, root)))


def purchases_by_browser_device(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.purchases_by_browser_device(_hourly_events(_raw(spark, root)))


def top_pages(spark: SparkSession, root: str, k: int = dashboard.TOP_K) -> DataFrame:
    return dashboard.top_pages(_leading_pages(_raw(spark, root)), k)


def top_pages_by_browser_device(
    spark: SparkSession, root: str, k: int = dashboard.TOP_K
) -> DataFrame:
    return dashboard.top_pages_by_browser_device(_leading_pages(_raw(spark, root)), k)


def purchases_by_source(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return dashboard.purchases_by_source(marts.campaign_purchases(r.browser, r.location))


def source_user_share(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return dashboard.source_user_share(marts.hourly_source_users(r.browser, r.location, r.device))


def top_regions(spark: SparkSession, root: str, k: int = dashboard.TOP_K) -> DataFrame:
    r = _raw(spark, root)
    mart = marts.hourly_region_buyers(r.browser, r.location, r.device, r.geo)
    return dashboard.top_regions(mart, k)


def dashboard_last_day(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """The traffic mart for the 24 hours before ``as_of`` (default: the end of the latest hour).

    The default reads the mart twice, to find the latest hour and then its day, so it is stored first.
    """
    mart = _hourly_events(_raw(spark, root))
    return dashboard.last_day(store_rows(mart, "traffic") if as_of is None else mart, as_of)


# A sample selection standing for what a dashboard user picks.
DEFAULT_BROWSERS = ("Chrome", "Firefox")
DEFAULT_DEVICE_TYPES = ("Computer", "Mobile")
DEFAULT_SELECTION = (("Chrome", "Computer"), ("Safari", "Mobile"))


def dashboard_filtered(
    spark: SparkSession,
    root: str,
    browser_names: Sequence[str] | None = DEFAULT_BROWSERS,
    device_types: Sequence[str] | None = DEFAULT_DEVICE_TYPES,
) -> DataFrame:
    return dashboard.filtered_traffic(
        _hourly_events(_raw(spark, root)), browser_names, device_types
    )


def dashboard_cross_filter(
    spark: SparkSession,
    root: str,
    selection: Sequence[tuple[str | None, str | None]] = DEFAULT_SELECTION,
    k: int = dashboard.TOP_K,
) -> DataFrame:
    return dashboard.cross_filtered_pages(spark, _leading_pages(_raw(spark, root)), selection, k)


def export_chart_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write purchases per source and campaign as CSV and return the written files read back."""
    r = _raw(spark, root)
    rows = dashboard.purchases_by_source(marts.campaign_purchases(r.browser, r.location))
    folder = folder or f"{new_run_dir(spark, 'export')}/purchases_by_source"
    export_csv(rows, folder)
    return read_csv_export(spark, folder, rows.columns)


def dashboard_datasets(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the marts once, then write all nine chart datasets from the stored marts.

    Returns (dataset, row_count) for each written dataset.
    """
    r = _raw(spark, root)
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    stored = rebuild_marts(spark, r, warehouse, f"{warehouse}/_work")
    m1 = stored[schemas.HOURLY_EVENTS]
    m2 = stored[schemas.LEADING_PAGES]
    datasets = {
        "events_per_hour": dashboard.events_per_hour(m1),
        "purchases_per_hour": dashboard.purchases_per_hour(m1),
        "top_pages": dashboard.top_pages(m2),
        "events_by_browser_device": dashboard.events_by_browser_device(m1),
        "purchases_by_browser_device": dashboard.purchases_by_browser_device(m1),
        "top_pages_by_browser_device": dashboard.top_pages_by_browser_device(m2),
        "purchases_by_source": dashboard.purchases_by_source(stored[schemas.CAMPAIGN_PURCHASES]),
        "source_user_share": dashboard.source_user_share(stored[schemas.HOURLY_SOURCE_USERS]),
        "top_regions": dashboard.top_regions(stored[schemas.HOURLY_REGION_BUYERS]),
    }
    run_concurrently(
        [
            lambda n=name, df=df: df.write.mode("overwrite").parquet(f"{warehouse}/dashboard/{n}")
            for name, df in datasets.items()
        ]
    )
    written = {name: spark.read.parquet(f"{warehouse}/dashboard/{name}") for name in datasets}
    return row_counts(written).withColumnRenamed("table_name", "dataset")


# Data quality.


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return quality.duplicate_events(r.browser, r.location)


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return quality.join_coverage(r.browser, r.location, r.device, r.geo)


def device_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.device_conflicts(_raw(spark, root).device)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_events(_raw(spark, root).browser)


# Period and campaign analyses.


def period_source_users(
    spark: SparkSession,
    root: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    r = _raw(spark, root)
    return analytics.period_source_users(r.browser, r.location, r.device, start, end)


def period_region_buyers(
    spark: SparkSession,
    root: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    r = _raw(spark, root)
    return analytics.period_region_buyers(r.browser, r.location, r.device, r.geo, start, end)


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return analytics.campaign_funnel(r.browser, r.location)


def approx_hourly_source_users(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return analytics.approx_hourly_source_users(r.browser, r.location, r.device)


def approx_period_source_users(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return analytics.approx_period_source_users(r.browser, r.location, r.device)


def approx_hourly_region_buyers(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return analytics.approx_hourly_region_buyers(r.browser, r.location, r.device, r.geo)


def hourly_source_user_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable HyperLogLog sketches of user ids per (hour, utm_source), for period estimates."""
    r = _raw(spark, root)
    return analytics.hourly_source_user_sketches(r.browser, r.location, r.device)


# Visits and the people behind them.


def stitch_identities(spark: SparkSession, root: str) -> DataFrame:
    """Each visit with the person it belongs to, through shared accounts and cookies."""
    return identities.stitch_identities(_raw(spark, root).device)


def last_touch_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per hour and campaign that last brought the customer."""
    r = _raw(spark, root)
    return journeys.last_touch_purchases(r.browser, r.location, r.device)


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors go from one page to another, and where visits end."""
    r = _raw(spark, root)
    return journeys.page_transitions(r.browser, r.location)


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product page, the ten others most often viewed in the same visits."""
    r = _raw(spark, root)
    return journeys.related_products(r.browser, r.location)


def visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit with its times, pages, purchases, campaign, device and region."""
    r = _raw(spark, root)
    return journeys.visit_summary(r.browser, r.location, r.device, r.geo)


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per person with activity, purchases and first campaign over all their visits."""
    r = _raw(spark, root)
    return journeys.customer_profiles(r.browser, r.location, r.device, r.geo)


def click_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """The clicks and users that hold the most event rows."""
    r = _raw(spark, root)
    return quality.click_skew(r.browser, r.location, r.device)


def period_source_users_from_sketches(
    spark: SparkSession,
    root: str,
    start: dt.datetime | None = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime | None = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
    warehouse: str | None = None,
) -> DataFrame:
    """Estimated distinct users per source over a period, from the sketches stored in ``warehouse``.

    A warehouse without sketches gets them from the raw tables of ``root`` first; every later period is
    answered without reading those. Rebuild them with ``store_source_user_sketches`` after a load.
    """
    configure(spark)
    name = schemas.SOURCE_USER_SKETCHES
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    if read_snapshot(spark, table_path(warehouse, name)) is None:
        store_source_user_sketches(spark, root, warehouse)
    return analytics.users_from_sketches(read_mart(spark, warehouse, name), start, end)


def store_source_user_sketches(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Build the hourly sketches of users per source from the raw tables and store them as a mart."""
    return _store_mart(spark, hourly_source_user_sketches(spark, root), schemas.SOURCE_USER_SKETCHES, warehouse)


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Visits per device type that get from a product page to cart, checkout and purchase."""
    r = _raw(spark, root)
    return journeys.checkout_funnel(r.browser, r.location, r.device)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each first week come back and buy in later weeks."""
    r = _raw(spark, root)
    return journeys.weekly_retention(r.browser, r.location, r.device)


def label_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of browsers, sources, campaigns and pages that split dashboard figures."""
    r = _raw(spark, root)
    return quality.label_spellings(r.browser, r.location)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Events, purchases and distinct users for every combination of the dashboard's filters."""
    r = _raw(spark, root)
    return cube.dashboard_cube(r.browser, r.location, r.device)


def source_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases shared among all traffic sources on the way to them."""
    r = _raw(spark, root)
    return source_chain.source_attribution(r.browser, r.location, r.device)
