"""DuckDB SQL stating what the join operators and the five marts return.

Each constant is a self-contained query over views named after the raw tables. They are written
plainly, with windows where the Spark jobs use aggregates, so that a second engine checks the Spark
plans. The tests run both and compare the rows.
"""

from __future__ import annotations

from clickmart.functions.timeparse import event_hour_sql, event_time_sql

KEPT_DEVICE_CTE = """kept_device AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY click_id
      ORDER BY input_file_name NULLS LAST, device_type NULLS LAST, user_custom_id NULLS LAST,
               device_is_mobile NULLS LAST, user_domain_id NULLS LAST, os NULLS LAST,
               os_name NULLS LAST, os_timezone NULLS LAST) AS rn
    FROM raw_device_events WHERE click_id IS NOT NULL)
  WHERE rn = 1)"""

KEPT_GEO_CTE = """kept_geo AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY click_id
      ORDER BY input_file_name NULLS LAST, geo_country NULLS LAST, geo_region_name NULLS LAST,
               geo_timezone NULLS LAST, ip_address NULLS LAST, geo_latitude NULLS LAST,
               geo_longitude NULLS LAST) AS rn
    FROM raw_geo_events WHERE click_id IS NOT NULL)
  WHERE rn = 1)"""

HOUR = event_hour_sql("b.event_timestamp")

DEVICE_PER_CLICK_SQL = f"WITH {KEPT_DEVICE_CTE} SELECT * FROM kept_device"
GEO_PER_CLICK_SQL = f"WITH {KEPT_GEO_CTE} SELECT * FROM kept_geo"

EVENT_TIME_PARSE_SQL = f"""
SELECT event_timestamp, {event_time_sql('event_timestamp')} AS event_time,
       {event_hour_sql('event_timestamp')} AS hour
FROM (SELECT DISTINCT event_timestamp FROM raw_browser_events)"""

EVENTS_WITH_PAGE_SQL = """
SELECT b.event_id, b.click_id, b.event_timestamp, b.browser_name, l.page_url_path, l.utm_source,
       l.utm_campaign, b.input_file_name AS browser_file, l.input_file_name AS location_file
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id"""

EVENTS_WITH_DEVICE_SQL = f"""
WITH {KEPT_DEVICE_CTE}
SELECT b.event_id, b.click_id, b.event_timestamp, b.browser_name, l.page_url_path, l.utm_source,
       l.utm_campaign, d.device_type, d.user_custom_id
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
JOIN kept_device d ON b.click_id = d.click_id"""

EVENTS_WITH_GEO_SQL = f"""
WITH {KEPT_GEO_CTE}
SELECT b.event_id, b.click_id, b.event_timestamp, b.browser_name, g.geo_country, g.geo_region_name
FROM raw_browser_events b JOIN kept_geo g ON b.click_id = g.click_id"""

EVENTS_ENRICHED_SQL = f"""
WITH {KEPT_DEVICE_CTE}, {KEPT_GEO_CTE}
SELECT b.event_id, b.click_id, b.event_timestamp, {HOUR} AS hour, b.browser_name, l.page_url_path,
       l.utm_source, l.utm_campaign, d.device_type, d.user_custom_id, g.geo_country,
       g.geo_region_name
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
JOIN kept_device d ON b.click_id = d.click_id
JOIN kept_geo g ON b.click_id = g.click_id"""

PURCHASE_EVENTS_SQL = f"""
SELECT b.event_id, b.click_id, {HOUR} AS hour, l.utm_source, l.utm_campaign
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
WHERE l.page_url_path = '/confirmation'"""

HOURLY_EVENTS_SQL = f"""
WITH {KEPT_DEVICE_CTE}
SELECT {HOUR} AS hour, b.browser_name, d.device_type,
       count(*) AS total_event_count,
       count(*) FILTER (WHERE l.page_url_path = '/confirmation') AS buy_cnt
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
JOIN kept_device d ON b.click_id = d.click_id
GROUP BY ALL"""

CAMPAIGN_PURCHASES_SQL = f"""
SELECT {HOUR} AS hour, l.utm_source, l.utm_campaign, count(*) AS cnt
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
WHERE l.page_url_path = '/confirmation'
GROUP BY ALL ORDER BY cnt DESC"""

HOURLY_SOURCE_USERS_SQL = f"""
WITH {KEPT_DEVICE_CTE}
SELECT {HOUR} AS hour, l.utm_source, count(DISTINCT d.user_custom_id) AS cnt_users
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
JOIN kept_device d ON b.click_id = d.click_id
GROUP BY ALL ORDER BY hour NULLS LAST, utm_source NULLS LAST"""

HOURLY_REGION_BUYERS_SQL = f"""
WITH {KEPT_DEVICE_CTE}, {KEPT_GEO_CTE}
SELECT {HOUR} AS hour, g.geo_country, g.geo_region_name,
       count(DISTINCT d.user_custom_id) AS cnt_users
FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
JOIN kept_device d ON b.click_id = d.click_id
JOIN kept_geo g ON b.click_id = g.click_id
WHERE l.page_url_path = '/confirmation'
GROUP BY ALL ORDER BY hour NULLS LAST, geo_country NULLS LAST, geo_region_name NULLS LAST"""

# Per-user running count of purchases from each row to the end of the user's history; RANGE frames
# treat rows equal in the whole order as peers, so repeats share one count.
SEGMENTED_ROWS_CTE = f"""
joined AS (
  SELECT b.event_id, b.event_timestamp, b.browser_name, l.page_url_path, d.device_type,
         d.user_custom_id, coalesce(l.page_url_path = '/confirmation', false) AS is_purchase
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
  JOIN kept_device d ON b.click_id = d.click_id),
segmented AS (
  SELECT *, sum(CASE WHEN is_purchase THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_custom_id
      ORDER BY event_timestamp NULLS LAST, is_purchase, event_id NULLS LAST
      RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS confirmation_group
  FROM joined)"""

PURCHASE_SEGMENTS_SQL = f"""
WITH {KEPT_DEVICE_CTE}, {SEGMENTED_ROWS_CTE}
SELECT user_custom_id, event_id, event_timestamp, page_url_path, is_purchase,
       CAST(confirmation_group AS BIGINT) AS confirmation_group
FROM segmented"""

ATTRIBUTED_VIEWS_SQL = f"""
WITH {KEPT_DEVICE_CTE}, {SEGMENTED_ROWS_CTE}
SELECT user_custom_id, event_id, event_timestamp, {event_hour_sql('event_timestamp')} AS hour,
       page_url_path, browser_name, device_type
FROM segmented
WHERE confirmation_group >= 1 AND starts_with(page_url_path, '/product_')"""

LEADING_PAGES_SQL = f"""
WITH {KEPT_DEVICE_CTE}, {SEGMENTED_ROWS_CTE}
SELECT {event_hour_sql('event_timestamp')} AS hour, page_url_path AS page_url, browser_name,
       device_type, count(*) AS cnt
FROM segmented
WHERE confirmation_group >= 1 AND starts_with(page_url_path, '/product_')
GROUP BY ALL"""

CONVERTED_SEGMENTS_SQL = f"""
WITH {KEPT_DEVICE_CTE}, {SEGMENTED_ROWS_CTE}
SELECT user_custom_id, CAST(confirmation_group AS BIGINT) AS confirmation_group,
       count(*) FILTER (WHERE is_purchase) AS purchase_rows,
       list_sort(coalesce(list(page_url_path) FILTER (WHERE starts_with(page_url_path, '/product_')),
                          []::VARCHAR[])) AS product_paths,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM segmented WHERE confirmation_group >= 1
GROUP BY user_custom_id, confirmation_group"""
