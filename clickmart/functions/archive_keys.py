"""Reading the archive date from an object key.

A key such as ``exports/clickstream/year=2026/month=4/day=21/x.zip`` is split at ``/``. A segment that
starts with ``year=``, ``month=`` or ``day=`` gives that part as the text after its first ``=``; when a
part occurs more than once the last occurrence wins, segments may come in any order, and other segments
are ignored. The year has four digits, month and day one or two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATED = "dated"
NO_DATE = "no_date"
BAD_DATE = "bad_date"


def key_part(key: Column, name: str) -> Column:
    """Text after the first '=' of the last ``name=`` segment of the key, or null.

    A segment starts at the beginning of the key or after a '/'. Every row of a raw table has its key read when
    the table is stored, so this uses plain text functions, which take a tenth of a regular expression's time.
    """
    segments, start = F.concat(F.lit("/"), key), f"/{name}="
    return F.when(segments.contains(start), F.substring_index(F.substring_index(segments, start, -1), "/", 1))


def archive_date_and_status(key: Column | str) -> tuple[Column, Column]:
    """(archive_date, status) for an object key: status is dated, no_date or bad_date."""
    k = F.col(key) if isinstance(key, str) else key
    year, month, day = key_part(k, "year"), key_part(k, "month"), key_part(k, "day")
    # A cast reads a date much faster than a date pattern does, but takes other forms, and the year 0, as well.
    text = F.concat(year, F.lit("-"), month, F.lit("-"), day)
    parsed = F.regexp_substr(text, F.lit(r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z")).try_cast("date")
    missing = year.isNull() | month.isNull() | day.isNull()
    status = (
        F.when(missing, F.lit(NO_DATE))
        .when(parsed.isNull(), F.lit(BAD_DATE))
        .otherwise(F.lit(DATED))
    )
    return parsed, status


def archive_date(key: Column | str) -> Column:
    """The archive date a key names, or null when it has none or an invalid one."""
    return archive_date_and_status(key)[0]


# The same reading of an object key as DuckDB SQL, for checking the Spark form; @K@ is the key.
_SQL_PART = "substr(list_filter(string_split(@K@, '/'), lambda s: starts_with(s, '{p}='))[-1], {n})"
_SQL_Y, _SQL_M, _SQL_D = (
    _SQL_PART.format(p="year", n=6),
    _SQL_PART.format(p="month", n=7),
    _SQL_PART.format(p="day", n=5),
)
ARCHIVE_DATE_SQL_TEMPLATE = f"""(CASE
  WHEN {_SQL_Y} IS NULL OR {_SQL_M} IS NULL OR {_SQL_D} IS NULL THEN NULL
  WHEN regexp_full_match({_SQL_Y}, '\\d{{4}}') AND regexp_full_match({_SQL_M}, '\\d{{1,2}}')
       AND regexp_full_match({_SQL_D}, '\\d{{1,2}}')
    THEN CAST(try_strptime({_SQL_Y} || '-' || lpad({_SQL_M}, 2, '0') || '-' || lpad({_SQL_D}, 2, '0'),
                           '%Y-%m-%d') AS DATE)
END)"""
ARCHIVE_STATUS_SQL_TEMPLATE = f"""(CASE
  WHEN {_SQL_Y} IS NULL OR {_SQL_M} IS NULL OR {_SQL_D} IS NULL THEN 'no_date'
  WHEN @DATE@ IS NULL THEN 'bad_date' ELSE 'dated' END)"""


def archive_date_sql(key: str) -> str:
    """DuckDB SQL for the archive date of a key column."""
    return ARCHIVE_DATE_SQL_TEMPLATE.replace("@K@", key)


def archive_status_sql(key: str) -> str:
    """DuckDB SQL for the dated / no_date / bad_date status of a key column."""
    return ARCHIVE_STATUS_SQL_TEMPLATE.replace("@DATE@", archive_date_sql(key)).replace("@K@", key)
