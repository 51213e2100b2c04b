"""Schemas of the raw clickstream tables, the landing folder and the five hourly marts.

Raw tables hold one row per loaded JSON line of a tracker feed, stamped with the key of the archive the
line came from. Every column is nullable because a missing JSON key loads as null. The marts are the
hourly aggregates that the dashboard reads; their column order is their schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

BROWSER = "raw_browser_events"
LOCATION = "raw_location_events"
DEVICE = "raw_device_events"
GEO = "raw_geo_events"
ARCHIVES = "archive_objects"

RAW_TABLES = (BROWSER, GEO, LOCATION, DEVICE)

# Feed names as they appear in archive member names, in the order in which a member name is matched
# against them; the first one contained in the name wins.
FEED_ORDER = ("browser_events", "geo_events", "location_events", "device_events")
FEED_TABLE = {
    "browser_events": BROWSER,
    "geo_events": GEO,
    "location_events": LOCATION,
    "device_events": DEVICE,
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    BROWSER: _struct(
        [
            ("click_id", S),
            ("event_id", S),
            ("event_timestamp", S),
            ("event_type", S),
            ("browser_name", S),
            ("browser_language", S),
            ("browser_user_agent", S),
            ("input_file_name", S),
        ]
    ),
    GEO: _struct(
        [
            ("click_id", S),
            ("geo_country", S),
            ("geo_timezone", S),
            ("geo_region_name", S),
            ("ip_address", S),
            ("geo_latitude", T.DoubleType()),
            ("geo_longitude", T.DoubleType()),
            ("input_file_name", S),
        ]
    ),
    LOCATION: _struct(
        [
            ("event_id", S),
            ("page_url", S),
            ("page_url_path", S),
            ("referer_url", S),
            ("referer_medium", S),
            ("utm_medium", S),
            ("utm_source", S),
            ("utm_content", S),
            ("utm_campaign", S),
            ("input_file_name", S),
        ]
    ),
    DEVICE: _struct(
        [
            ("click_id", S),
            ("device_type", S),
            ("device_is_mobile", T.BooleanType()),
            ("user_custom_id", S),
            ("user_domain_id", S),
            ("os", S),
            ("os_name", S),
            ("os_timezone", S),
            ("input_file_name", S),
        ]
    ),
}


def feed_columns(table: str) -> list[str]:
    """The JSON keys a feed line carries: the raw table's columns without the archive key."""
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name != "input_file_name"]


ARCHIVE_SCHEMA = _struct(
    [
        ("object_key", S),
        ("size_bytes", T.LongType()),
        ("last_modified", T.TimestampType()),
        ("content", T.BinaryType()),
    ]
)

# Mart table names, as the dashboard knows them.
HOURLY_EVENTS = "browser_device_hourly_events_agg"
LEADING_PAGES = "browser_device_hourly_buy_leading_pages_agg"
CAMPAIGN_PURCHASES = "source_campaign_buy_events_agg"
HOURLY_SOURCE_USERS = "hourly_sources_users_agg"
HOURLY_REGION_BUYERS = "hourly_country_regions_users_agg"

MART_TABLES = (
    HOURLY_EVENTS,
    LEADING_PAGES,
    CAMPAIGN_PURCHASES,
    HOURLY_SOURCE_USERS,
    HOURLY_REGION_BUYERS,
)

# Sketches of user ids per hour and source, from which distinct users of any period are estimated.
SOURCE_USER_SKETCHES = "hourly_source_user_sketches"

L = T.LongType()
TS = T.TimestampType()

MART_SCHEMAS: dict[str, T.StructType] = {
    HOURLY_EVENTS: _struct(
        [
            ("hour", TS),
            ("browser_name", S),
            ("device_type", S),
            ("total_event_count", L),
            ("buy_cnt", L),
        ]
    ),
    LEADING_PAGES: _struct(
        [("hour", TS), ("page_url", S), ("browser_name", S), ("device_type", S), ("cnt", L)]
    ),
    CAMPAIGN_PURCHASES: _struct(
        [("hour", TS), ("utm_source", S), ("utm_campaign", S), ("cnt", L)]
    ),
    HOURLY_SOURCE_USERS: _struct([("hour", TS), ("utm_source", S), ("cnt_users", L)]),
    HOURLY_REGION_BUYERS: _struct(
        [("hour", TS), ("geo_country", S), ("geo_region_name", S), ("cnt_users", L)]
    ),
    SOURCE_USER_SKETCHES: _struct(
        [("hour", TS), ("utm_source", S), ("users_sketch", T.BinaryType())]
    ),
}
