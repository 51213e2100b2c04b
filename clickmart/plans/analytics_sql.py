"""DuckDB SQL stating what the exact period and campaign analyses return (whole-history defaults)."""

from __future__ import annotations

from clickmart.plans.marts_sql import HOUR, KEPT_DEVICE_CTE, KEPT_GEO_CTE

PERIOD_SOURCE_USERS_SQL = f"""
WITH {KEPT_DEVICE_CTE},
j AS (SELECT {HOUR} AS hour, l.utm_source, d.user_custom_id
      FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
      JOIN kept_device d ON b.click_id = d.click_id)
SELECT utm_source, count(DISTINCT user_custom_id) AS users
FROM j WHERE hour IS NOT NULL GROUP BY utm_source"""

PERIOD_REGION_BUYERS_SQL = f"""
WITH {KEPT_DEVICE_CTE}, {KEPT_GEO_CTE},
j AS (SELECT {HOUR} AS hour, g.geo_country, g.geo_region_name, d.user_custom_id
      FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
      JOIN kept_device d ON b.click_id = d.click_id JOIN kept_geo g ON b.click_id = g.click_id
      WHERE l.page_url_path = '/confirmation')
SELECT geo_country, geo_region_name, count(DISTINCT user_custom_id) AS buyers
FROM j WHERE hour IS NOT NULL GROUP BY ALL"""

CAMPAIGN_FUNNEL_SQL = """
SELECT l.utm_source, l.utm_campaign, count(*) AS events,
       count(*) FILTER (WHERE starts_with(l.page_url_path, '/product_')) AS product_views,
       count(*) FILTER (WHERE l.page_url_path = '/confirmation') AS purchases
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
GROUP BY ALL"""
