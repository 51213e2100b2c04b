"""DuckDB SQL stating what the visit analyses return, written with windows over whole visits."""

from __future__ import annotations

from clickmart.functions.timeparse import event_time_sql
from clickmart.plans.marts_sql import KEPT_DEVICE_CTE, KEPT_GEO_CTE

TIME = event_time_sql("b.event_timestamp")

LAST_TOUCH_PURCHASES_SQL = f"""
WITH {KEPT_DEVICE_CTE},
rows AS (
  SELECT coalesce('u' || d.user_custom_id, 'v' || b.click_id) AS visitor, {TIME} AS t,
         l.page_url_path = '/confirmation' AS bought, l.utm_source, l.utm_campaign
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
  JOIN kept_device d ON b.click_id = d.click_id),
touches AS (
  SELECT DISTINCT ON (visitor, t) visitor, t, utm_source, utm_campaign FROM rows
  WHERE utm_source IS NOT NULL AND t IS NOT NULL
  ORDER BY visitor, t, utm_source, utm_campaign NULLS LAST),
credited AS (
  SELECT r.t, c.utm_source, c.utm_campaign
  FROM (SELECT * FROM rows WHERE bought AND t IS NOT NULL) r
  ASOF LEFT JOIN touches c ON r.visitor = c.visitor AND r.t >= c.t
  UNION ALL SELECT t, utm_source, utm_campaign FROM rows WHERE bought AND t IS NULL)
SELECT date_trunc('hour', t) AS hour, utm_source, utm_campaign, count(*) AS purchases
FROM credited GROUP BY ALL"""

PAGE_TRANSITIONS_SQL = f"""
WITH steps AS (
  SELECT DISTINCT b.click_id, {TIME} AS t, b.event_id, l.page_url_path AS page
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
  WHERE b.click_id IS NOT NULL AND l.page_url_path IS NOT NULL),
moves AS (
  SELECT click_id, page AS from_page,
         lead(page) OVER (PARTITION BY click_id ORDER BY t, event_id, page) AS to_page
  FROM steps WHERE t IS NOT NULL)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT click_id) AS visits
FROM moves GROUP BY ALL"""

RELATED_PRODUCTS_SQL = """
WITH seen AS (
  SELECT DISTINCT b.click_id, l.page_url_path AS page
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
  WHERE b.click_id IS NOT NULL AND starts_with(l.page_url_path, '/product_')),
pairs AS (
  SELECT a.page AS page_url, z.page AS related_page, count(*) AS shared_visits
  FROM seen a JOIN seen z ON a.click_id = z.click_id AND a.page <> z.page GROUP BY ALL),
visits AS (SELECT page AS related_page, count(*) AS related_visits FROM seen GROUP BY ALL)
SELECT page_url,
       row_number() OVER (PARTITION BY page_url ORDER BY shared_visits DESC, related_visits, related_page) AS rank,
       related_page, shared_visits, related_visits
FROM pairs JOIN visits USING (related_page) QUALIFY rank <= 10"""

ROW_ORDER = "t, event_id, page NULLS LAST, utm_source NULLS LAST, utm_campaign NULLS LAST"
VISIT_SUMMARY_SQL = f"""
WITH {KEPT_DEVICE_CTE}, {KEPT_GEO_CTE},
rows AS (
  SELECT b.click_id, {TIME} AS t, b.event_id, l.page_url_path AS page, l.utm_source, l.utm_campaign
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
  WHERE b.click_id IS NOT NULL),
counts AS (
  SELECT click_id, count(DISTINCT event_id) AS events,
         count(DISTINCT event_id) FILTER (WHERE starts_with(page, '/product_')) AS product_views,
         count(DISTINCT event_id) FILTER (WHERE page = '/confirmation') AS purchases
  FROM rows GROUP BY ALL),
places AS (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY {ROW_ORDER}) AS place,
         count(*) OVER (PARTITION BY click_id) AS places,
         row_number() OVER (PARTITION BY click_id, utm_source IS NULL ORDER BY {ROW_ORDER}) AS tagged
  FROM rows WHERE t IS NOT NULL)
SELECT c.click_id, f.t AS started_at, l.t AS ended_at, events, product_views, purchases,
       f.page AS entry_page, l.page AS exit_page, s.utm_source, s.utm_campaign,
       d.device_type, d.user_custom_id, g.geo_country, g.geo_region_name
FROM counts c
LEFT JOIN places f ON f.click_id = c.click_id AND f.place = 1
LEFT JOIN places l ON l.click_id = c.click_id AND l.place = l.places
LEFT JOIN places s ON s.click_id = c.click_id AND s.tagged = 1 AND s.utm_source IS NOT NULL
LEFT JOIN kept_device d ON d.click_id = c.click_id
LEFT JOIN kept_geo g ON g.click_id = c.click_id"""

CHECKOUT_FUNNEL_SQL = f"""
WITH {KEPT_DEVICE_CTE},
steps AS (
  SELECT click_id, page, row_number() OVER (PARTITION BY click_id ORDER BY t, event_id, page) AS place
  FROM (SELECT DISTINCT b.click_id, {TIME} AS t, b.event_id, l.page_url_path AS page
        FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
        WHERE b.click_id IS NOT NULL AND l.page_url_path IS NOT NULL)
  WHERE t IS NOT NULL),
one AS (SELECT click_id, min(place) AS since FROM steps WHERE starts_with(page, '/product_') GROUP BY ALL),
two AS (SELECT s.click_id, min(place) AS since FROM steps s JOIN one r ON s.click_id = r.click_id AND place > since
        WHERE page = '/cart' GROUP BY ALL),
three AS (SELECT s.click_id, min(place) AS since FROM steps s JOIN two r ON s.click_id = r.click_id AND place > since
          WHERE page = '/checkout' GROUP BY ALL),
four AS (SELECT DISTINCT s.click_id FROM steps s JOIN three r ON s.click_id = r.click_id AND place > since
         WHERE page = '/confirmation'),
visits AS (
  SELECT DISTINCT s.click_id, d.device_type FROM steps s LEFT JOIN kept_device d ON s.click_id = d.click_id),
counts AS (
  SELECT device_type, unnest([1, 2, 3, 4]) AS stage,
         unnest([count(*) FILTER (click_id IN (SELECT click_id FROM one)),
                 count(*) FILTER (click_id IN (SELECT click_id FROM two)),
                 count(*) FILTER (click_id IN (SELECT click_id FROM three)),
                 count(*) FILTER (click_id IN (SELECT click_id FROM four))]) AS visits,
         count(*) FILTER (click_id IN (SELECT click_id FROM one)) AS first
  FROM visits GROUP BY device_type)
SELECT device_type, stage, visits, CASE WHEN first > 0 THEN visits / first END AS share FROM counts"""

WEEKLY_RETENTION_SQL = f"""
WITH {KEPT_DEVICE_CTE},
weeks AS (
  SELECT d.user_custom_id, CAST(date_trunc('week', {TIME}) AS DATE) AS week,
         bool_or(coalesce(l.page_url_path = '/confirmation', false)) AS bought
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
  JOIN kept_device d ON b.click_id = d.click_id
  WHERE d.user_custom_id IS NOT NULL GROUP BY ALL),
firsts AS (SELECT user_custom_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY ALL)
SELECT f.cohort_week, (w.week - f.cohort_week) // 7 AS weeks_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) FILTER (w.bought) AS buyers, count(*) / any_value(cohort_users) AS retention
FROM weeks w JOIN firsts f USING (user_custom_id) JOIN sizes s ON f.cohort_week = s.cohort_week
WHERE w.week IS NOT NULL GROUP BY ALL"""

DASHBOARD_CUBE_SQL = f"""
WITH {KEPT_DEVICE_CTE},
rows AS (
  SELECT CAST({TIME} AS DATE) AS day, b.browser_name, d.device_type, l.utm_source, l.utm_campaign,
         d.user_custom_id, l.page_url_path
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
  JOIN kept_device d ON b.click_id = d.click_id)
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END,
                 CASE WHEN grouping(browser_name) = 0 THEN 'browser_name' END,
                 CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
                 CASE WHEN grouping(utm_source) = 0 THEN 'utm_source' END,
                 CASE WHEN grouping(utm_campaign) = 0 THEN 'utm_campaign' END) AS grouped_by,
       day, browser_name, device_type, utm_source, utm_campaign, count(*) AS events,
       count(*) FILTER (page_url_path = '/confirmation') AS purchases, count(DISTINCT user_custom_id) AS users
FROM rows GROUP BY CUBE (day, browser_name, device_type, utm_source, utm_campaign)"""
