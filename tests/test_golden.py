"""Hand-derived mart rows for a fifteen-event micro history (made up for the test)."""

import datetime as dt

import pytest

from clickmart.operators import attribution
from clickmart.plans import marts
from clickmart.schemas import BROWSER, DEVICE, GEO, LOCATION, RAW_SCHEMAS

KEY = "year=2024/month=03/day=01/a.zip"
# event_id, click_id, time, browser, path (None: no location row), source, campaign
EVENTS = [
    ("e01", "c1", "09:50", "Chrome", "/product_a", "google", "campaign_1"),
    ("e02", "c1", "09:55", "Chrome", "/product_a", "google", "campaign_1"),
    ("e03", "c1", "10:05", "Chrome", "/confirmation", "google", "campaign_1"),
    ("e04", "c1", "10:10", "Chrome", "/product_b", "google", "campaign_1"),
    ("e05", "c2", "11:00", "Safari", "/confirmation", "instagram", "campaign_2"),
    ("e06", "c2", "11:05", "Safari", "/product_c", "instagram", "campaign_2"),
    ("e07", "c3", "10:20", "Chrome", "/products", "google", "campaign_1"),
    ("e08", "c3", "10:40", "Chrome", "/product_b", "google", "campaign_1"),
    ("e09", "c3", "10:30", "Chrome", "/confirmation", "google", "campaign_1"),
    ("e10", "c3", "10:40", "Chrome", "/confirmation", "google", "campaign_1"),
    ("e11", "c4", "10:45", "Firefox", "/confirmation", "google", None),
    ("e12", "c3", "n/a", "Chrome", "/home", "google", "campaign_1"),
    ("e13", "c1", "10:15", "Chrome", None, None, None),
    ("e14", "c5", "11:30", "Firefox", "/confirmation", "instagram", "campaign_2"),
    ("e15", "c6", "11:40", "Safari", "/confirmation", "instagram", "campaign_2"),
]
DEVICES = [
    ("c1", "Computer", "u1"),
    ("c1", "Computer", "u1"),
    ("c2", "Mobile", "u1"),
    ("c3", "Computer", "u2"),
    ("c5", "Mobile", None),
    ("c6", "Mobile", "u3"),
]
GEOS = [
    ("c1", "RU", "Moscow"),
    ("c1", "RU", "Moscow"),
    ("c2", "RU", "Moscow"),
    ("c3", "RU", "Moscow"),
    ("c4", "DE", "Berlin"),
    ("c5", "DE", "Berlin"),
]


def H(hour):
    return None if hour is None else dt.datetime(2024, 3, 1, hour)


def _frame(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def feeds(spark):
    def ts(t):
        return t if t == "n/a" else f"2024-03-01 {t}:00"

    browser = _frame(
        spark,
        BROWSER,
        [
            dict(event_id=e, click_id=c, event_timestamp=ts(t), browser_name=b, input_file_name=KEY)
            for e, c, t, b, *_ in EVENTS
        ],
    )
    location = _frame(
        spark,
        LOCATION,
        [
            dict(event_id=e, page_url_path=p, utm_source=s, utm_campaign=g, input_file_name=KEY)
            for e, _, _, _, p, s, g in EVENTS
            if p is not None
        ],
    )
    device = _frame(
        spark,
        DEVICE,
        [dict(click_id=c, device_type=t, user_custom_id=u, input_file_name=KEY) for c, t, u in DEVICES],
    )
    geo = _frame(
        spark,
        GEO,
        [
            dict(click_id=c, geo_country=k, geo_region_name=r, input_file_name=KEY)
            for c, k, r in GEOS
        ],
    )
    return browser, location, device, geo


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hourly_events(feeds):
    b, loc, d, _ = feeds
    assert _rows(marts.hourly_events(b, loc, d)) == sorted(
        [
            (H(9), "Chrome", "Computer", 2, 0),
            (H(10), "Chrome", "Computer", 6, 3),
            (H(11), "Firefox", "Mobile", 1, 1),
            (H(11), "Safari", "Mobile", 3, 2),
            (None, "Chrome", "Computer", 1, 0),
        ],
        key=repr,
    )


def test_leading_pages(feeds):
    b, loc, d, _ = feeds
    want = [(H(9), "/product_a", "Chrome", "Computer", 2), (H(10), "/product_b", "Chrome", "Computer", 2)]
    assert _rows(marts.leading_pages(b, loc, d)) == sorted(want, key=repr)
    views = attribution.attributed_views(b, loc, d)
    assert sorted(r.event_id for r in views.collect()) == ["e01", "e02", "e04", "e08"]


def test_campaign_purchases_sorted(feeds):
    b, loc, _, _ = feeds
    rows = [tuple(r) for r in marts.campaign_purchases(b, loc).collect()]
    assert sorted(rows, key=repr) == sorted(
        [(H(10), "google", "campaign_1", 3), (H(10), "google", None, 1),
         (H(11), "instagram", "campaign_2", 3)],
        key=repr,
    )
    assert [r[3] for r in rows] == sorted([r[3] for r in rows], reverse=True)


def test_hourly_source_users_sorted_nulls_last(feeds):
    b, loc, d, _ = feeds
    rows = [tuple(r) for r in marts.hourly_source_users(b, loc, d).collect()]
    assert rows == [(H(9), "google", 1), (H(10), "google", 2), (H(11), "instagram", 2),
                    (None, "google", 1)]


def test_hourly_region_buyers(feeds):
    b, loc, d, g = feeds
    rows = [tuple(r) for r in marts.hourly_region_buyers(b, loc, d, g).collect()]
    assert rows == [(H(10), "RU", "Moscow", 2), (H(11), "DE", "Berlin", 0), (H(11), "RU", "Moscow", 1)]


def test_purchases_never_exceed_campaign_purchases(feeds):
    b, loc, d, _ = feeds
    m1 = sum(r.buy_cnt for r in marts.hourly_events(b, loc, d).collect())
    m3 = sum(r.cnt for r in marts.campaign_purchases(b, loc).collect())
    assert m1 <= m3
