"""DuckDB SQL stating what the data-quality checks return, over the raw-table views."""

from __future__ import annotations

from clickmart.functions.archive_keys import archive_date_sql
from clickmart.functions.timeparse import event_time_sql
from clickmart.plans.marts_sql import KEPT_DEVICE_CTE

DUPLICATE_EVENTS_SQL = """
SELECT 'browser' AS feed, event_id, count(*) AS rows, count(DISTINCT input_file_name) AS archives,
       count(DISTINCT {'c': click_id, 't': event_timestamp, 'e': event_type, 'b': browser_name,
                       'l': browser_language, 'u': browser_user_agent}) = 1 AS identical
FROM raw_browser_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'location', event_id, count(*), count(DISTINCT input_file_name),
       count(DISTINCT {'u': page_url, 'p': page_url_path, 'r': referer_url, 'rm': referer_medium,
                       'm': utm_medium, 's': utm_source, 'c': utm_content, 'g': utm_campaign}) = 1
FROM raw_location_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

JOIN_COVERAGE_SQL = """
SELECT b.input_file_name, count(*) AS browser_rows,
  count(*) FILTER (WHERE NOT EXISTS (
      SELECT 1 FROM raw_location_events l WHERE l.event_id = b.event_id)) AS without_location,
  count(*) FILTER (WHERE NOT EXISTS (
      SELECT 1 FROM raw_device_events d WHERE d.click_id = b.click_id)) AS without_device,
  count(*) FILTER (WHERE NOT EXISTS (
      SELECT 1 FROM raw_geo_events g WHERE g.click_id = b.click_id)) AS without_geo
FROM raw_browser_events b GROUP BY b.input_file_name"""

DEVICE_CONFLICTS_SQL = f"""
WITH {KEPT_DEVICE_CTE},
v AS (SELECT click_id, count(*) AS rows,
             count(DISTINCT {{'t': device_type, 'u': user_custom_id}}) AS variants
      FROM raw_device_events WHERE click_id IS NOT NULL GROUP BY click_id HAVING variants > 1)
SELECT v.click_id, v.rows, v.variants, k.device_type AS kept_device_type,
       k.user_custom_id AS kept_user
FROM v JOIN kept_device k ON v.click_id = k.click_id"""

LATE_EVENTS_SQL = f"""
WITH r AS (
  SELECT input_file_name, {archive_date_sql('input_file_name')} AS archive_date,
         CAST({event_time_sql('event_timestamp')} AS DATE) AS event_date
  FROM raw_browser_events)
SELECT input_file_name, archive_date, count(*) AS rows,
       count(*) FILTER (WHERE event_date IS NULL) AS unreadable,
       count(*) FILTER (WHERE event_date < archive_date) AS late,
       count(*) FILTER (WHERE event_date > archive_date) AS early,
       max(date_diff('day', event_date, archive_date)) FILTER (WHERE event_date < archive_date)
         AS max_lag_days
FROM r GROUP BY input_file_name, archive_date"""

CLICK_SKEW_SQL = f"""
WITH {KEPT_DEVICE_CTE},
rows AS (
  SELECT b.click_id, d.user_custom_id
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id
  JOIN kept_device d ON b.click_id = d.click_id),
counts AS (
  SELECT 'click' AS kind, click_id AS id, count(*) AS rows FROM rows GROUP BY ALL
  UNION ALL SELECT 'user', user_custom_id, count(*) FROM rows GROUP BY ALL)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY rows DESC, id NULLS LAST) AS rank, id, rows,
       rows / (SELECT count(*) FROM rows) AS share
FROM counts QUALIFY rank <= 10"""

LABEL_SPELLINGS_SQL = """
WITH rows AS (
  SELECT b.browser_name, l.utm_source, l.utm_campaign, l.page_url_path
  FROM raw_browser_events b JOIN raw_location_events l ON b.event_id = l.event_id),
counts AS (
  SELECT field, spelling, count(*) AS rows,
         lower(trim(spelling, E' \\t\\r\\n')) AS plain
  FROM (UNPIVOT rows ON browser_name, utm_source, utm_campaign, page_url_path INTO NAME field VALUE spelling)
  GROUP BY ALL),
keyed AS (SELECT *, CASE WHEN field = 'page_url_path' THEN rtrim(plain, '/') ELSE plain END AS key FROM counts)
SELECT field, first_value(spelling) OVER (PARTITION BY field, key ORDER BY rows DESC, spelling) AS label, spelling, rows
FROM keyed QUALIFY count(*) OVER (PARTITION BY field, key) > 1"""
