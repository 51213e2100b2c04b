"""DuckDB SQL stating what the archive listing and range selection return (whole range)."""

from __future__ import annotations

from clickmart.functions.archive_keys import archive_date_sql, archive_status_sql

ARCHIVE_LISTING_SQL = f"""
SELECT object_key, {archive_date_sql('object_key')} AS archive_date,
       {archive_status_sql('object_key')} AS status, size_bytes
FROM archive_objects"""

ARCHIVES_IN_RANGE_SQL = f"""
SELECT object_key, archive_date, size_bytes FROM ({ARCHIVE_LISTING_SQL}) l
WHERE status = 'dated'"""
