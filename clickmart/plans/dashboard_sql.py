"""DuckDB SQL stating what the dashboard datasets return, over the raw-table views.

The parameterised datasets are stated for the jobs' default parameters (``clickmart.plans.jobs``).
"""

from __future__ import annotations

from clickmart.plans.marts_sql import (
    CAMPAIGN_PURCHASES_SQL,
    HOURLY_EVENTS_SQL,
    HOURLY_REGION_BUYERS_SQL,
    HOURLY_SOURCE_USERS_SQL,
    LEADING_PAGES_SQL,
)

M1 = f"({HOURLY_EVENTS_SQL})"
M2 = f"({LEADING_PAGES_SQL})"
M3 = f"({CAMPAIGN_PURCHASES_SQL})"
M4 = f"({HOURLY_SOURCE_USERS_SQL})"
M5 = f"({HOURLY_REGION_BUYERS_SQL})"

EVENTS_PER_HOUR_SQL = f"""
SELECT hour, CAST(sum(total_event_count) AS BIGINT) AS total_events
FROM {M1} m WHERE hour IS NOT NULL GROUP BY hour"""

PURCHASES_PER_HOUR_SQL = f"""
SELECT hour, CAST(sum(buy_cnt) AS BIGINT) AS purchases
FROM {M1} m WHERE hour IS NOT NULL GROUP BY hour"""

EVENTS_BY_BROWSER_DEVICE_SQL = f"""
SELECT hour, browser_name, device_type, total_event_count AS events
FROM {M1} m WHERE hour IS NOT NULL"""

PURCHASES_BY_BROWSER_DEVICE_SQL = f"""
SELECT browser_name, device_type, CAST(sum(buy_cnt) AS BIGINT) AS purchases
FROM {M1} m GROUP BY ALL"""

TOP_PAGES_SQL = f"""
SELECT page_url, CAST(sum(cnt) AS BIGINT) AS leading_views
FROM {M2} m GROUP BY page_url
ORDER BY leading_views DESC, page_url NULLS LAST LIMIT 10"""

TOP_PAGES_BY_BROWSER_DEVICE_SQL = f"""
SELECT page_url, device_type, browser_name, CAST(sum(cnt) AS BIGINT) AS leading_views
FROM {M2} m GROUP BY ALL
ORDER BY leading_views DESC, page_url NULLS LAST, device_type NULLS LAST, browser_name NULLS LAST
LIMIT 10"""

PURCHASES_BY_SOURCE_SQL = f"""
SELECT utm_source, utm_campaign, CAST(sum(cnt) AS BIGINT) AS purchases
FROM {M3} m GROUP BY ALL"""

SOURCE_USER_SHARE_SQL = f"""
WITH per_source AS (
  SELECT utm_source, CAST(sum(cnt_users) AS BIGINT) AS user_hours FROM {M4} m GROUP BY ALL)
SELECT utm_source, user_hours,
       CAST(user_hours AS DOUBLE) / nullif((SELECT sum(user_hours) FROM per_source), 0) AS share
FROM per_source"""

TOP_REGIONS_SQL = f"""
SELECT geo_country, geo_region_name, CAST(sum(cnt_users) AS BIGINT) AS buyer_hours
FROM {M5} m GROUP BY ALL
ORDER BY buyer_hours DESC, geo_country NULLS LAST, geo_region_name NULLS LAST LIMIT 10"""

DASHBOARD_LAST_DAY_SQL = f"""
WITH m AS (SELECT * FROM {M1} x),
     bounds AS (SELECT max(hour) + INTERVAL 1 HOUR AS as_of FROM m)
SELECT m.* FROM m, bounds
WHERE m.hour >= bounds.as_of - INTERVAL 24 HOURS AND m.hour < bounds.as_of"""

DASHBOARD_FILTERED_SQL = f"""
SELECT hour, CAST(sum(total_event_count) AS BIGINT) AS events,
       CAST(sum(buy_cnt) AS BIGINT) AS purchases
FROM {M1} m
WHERE browser_name IN ('Chrome', 'Firefox') AND device_type IN ('Computer', 'Mobile')
  AND hour IS NOT NULL
GROUP BY hour"""

DASHBOARD_CROSS_FILTER_SQL = f"""
SELECT page_url, CAST(sum(cnt) AS BIGINT) AS leading_views
FROM {M2} m
WHERE (browser_name IS NOT DISTINCT FROM 'Chrome' AND device_type IS NOT DISTINCT FROM 'Computer')
   OR (browser_name IS NOT DISTINCT FROM 'Safari' AND device_type IS NOT DISTINCT FROM 'Mobile')
GROUP BY page_url
ORDER BY leading_views DESC, page_url NULLS LAST LIMIT 10"""

EXPORT_CHART_CSV_SQL = f"""
SELECT utm_source, utm_campaign, CAST(sum(cnt) AS VARCHAR) AS purchases
FROM {M3} m GROUP BY utm_source, utm_campaign"""
