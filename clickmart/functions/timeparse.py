"""Reading the tracker's event_timestamp text as a UTC instant.

The tracker sends times in several text forms. Each accepted form is recognised by an anchored regular
expression and converted with built-in functions only, so parsing stays inside whole-stage code
generation. A text that matches no form, or that names an impossible date or time, gives null.

Accepted forms, after stripping surrounding white space:

* ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``, with an optional fraction of 1 to 9 digits
  (cut to microseconds) and an optional ``Z`` or ``+HH:mm`` / ``-HH:mm`` offset; no offset means UTC
* ``yyyy-MM-dd`` alone, meaning midnight UTC
* 9 or 10 digits: seconds since 1970-01-01 UTC
* ``yyyyMMddHHmmss``
* ``dd/MM/yyyy HH:mm:ss``
* ``EEE, dd MMM yyyy HH:mm:ss GMT`` with English month abbreviations; the weekday is not checked
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORM = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$"
)
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"
EPOCH_FORM = r"^\d{9,10}$"
COMPACT_FORM = r"^\d{14}$"
DAY_FIRST_FORM = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
HTTP_FORM = (
    r"^[A-Za-z]{3}, (\d{2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) "
    r"(\d{2}:\d{2}:\d{2}) GMT$"
)

# English month abbreviations of the HTTP date form and their month numbers.
MONTH_NUMBERS = {
    "Jan": "01",
    "Feb": "02",
    "Mar": "03",
    "Apr": "04",
    "May": "05",
    "Jun": "06",
    "Jul": "07",
    "Aug": "08",
    "Sep": "09",
    "Oct": "10",
    "Nov": "11",
    "Dec": "12",
}

_SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _iso(t: Column) -> Column:
    base = F.try_to_timestamp(
        F.concat(
            F.regexp_extract(t, ISO_FORM, 1), F.lit(" "), F.regexp_extract(t, ISO_FORM, 2)
        ),
        F.lit(_SECOND_PATTERN),
    )
    fraction = F.regexp_extract(t, ISO_FORM, 3)
    micros = F.when(fraction == "", F.lit(0)).otherwise(
        F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("int")
    )
    offset = F.regexp_extract(t, ISO_FORM, 4)
    offset_seconds = (
        F.when((offset == "") | (offset == "Z"), F.lit(0))
        .otherwise(
            F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
            * (
                F.substring(offset, 2, 2).cast("int") * 3600
                + F.substring(offset, 5, 2).cast("int") * 60
            )
        )
        .cast("long")
    )
    return F.timestamp_micros(
        F.unix_micros(base) + micros.cast("long") - offset_seconds * F.lit(1_000_000)
    )


def _http(t: Column) -> Column:
    months = F.create_map(*[F.lit(x) for pair in MONTH_NUMBERS.items() for x in pair])
    text = F.concat(
        F.regexp_extract(t, HTTP_FORM, 3),
        F.lit("-"),
        months[F.regexp_extract(t, HTTP_FORM, 2)],
        F.lit("-"),
        F.regexp_extract(t, HTTP_FORM, 1),
        F.lit(" "),
        F.regexp_extract(t, HTTP_FORM, 4),
    )
    return F.try_to_timestamp(text, F.lit(_SECOND_PATTERN))


def _plain_shape(raw: Column) -> Column:
    """True for texts shaped exactly like ``yyyy-MM-dd HH:mm:ss`` (19 characters, separators in
    place); no regular expression is needed to recognise the tracker's usual form."""
    return (
        (F.length(raw) == 19)
        & (F.substring(raw, 5, 1) == "-")
        & (F.substring(raw, 8, 1) == "-")
        & (F.substring(raw, 11, 1) == " ")
        & (F.substring(raw, 14, 1) == ":")
        & (F.substring(raw, 17, 1) == ":")
    )


def parse_event_time(text: Column | str) -> Column:
    """The instant that an event_timestamp text names, as a TIMESTAMP, or null.

    The usual ``yyyy-MM-dd HH:mm:ss`` shape is parsed directly (a strict parse that rejects any
    non-digit); every other text goes through the anchored patterns of the accepted forms.
    """
    raw = F.col(text) if isinstance(text, str) else text
    t = _strip(raw)
    return (
        F.when(_plain_shape(raw), F.try_to_timestamp(raw, F.lit(_SECOND_PATTERN)))
        .when(t.rlike(ISO_FORM), _iso(t))
        .when(t.rlike(DATE_FORM), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
        .when(t.rlike(EPOCH_FORM), F.timestamp_seconds(t.cast("long")))
        .when(t.rlike(COMPACT_FORM), F.try_to_timestamp(t, F.lit("yyyyMMddHHmmss")))
        .when(t.rlike(DAY_FIRST_FORM), F.try_to_timestamp(t, F.lit("dd/MM/yyyy HH:mm:ss")))
        .when(t.rlike(HTTP_FORM), _http(t))
    )


def hour_bucket(ts: Column | str) -> Column:
    """Floor an instant to the start of its UTC hour (the session zone is UTC)."""
    value = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", value)


def event_hour(text: Column | str) -> Column:
    """The UTC hour of an event_timestamp text, null when the text is unreadable."""
    return hour_bucket(parse_event_time(text))


# The same reading of event_timestamp as a DuckDB SQL expression, for checking the Spark form against
# an independent engine. @S@ stands for the stripped text and @ISO@ for the ISO pattern.
EVENT_TIME_SQL_TEMPLATE = r"""(CASE
  WHEN regexp_full_match(@S@, '@ISO@') THEN make_timestamp(
      epoch_us(try_strptime(regexp_extract(@S@, '@ISO@', 1) || ' ' || regexp_extract(@S@, '@ISO@', 2),
                            '%Y-%m-%d %H:%M:%S'))
      + CASE WHEN regexp_extract(@S@, '@ISO@', 3) = '' THEN 0
             ELSE CAST(rpad(substr(regexp_extract(@S@, '@ISO@', 3), 1, 6), 6, '0') AS BIGINT) END
      - CASE WHEN regexp_extract(@S@, '@ISO@', 4) IN ('', 'Z') THEN 0
             ELSE (CASE WHEN substr(regexp_extract(@S@, '@ISO@', 4), 1, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(regexp_extract(@S@, '@ISO@', 4), 2, 2) AS BIGINT) * 3600
                     + CAST(substr(regexp_extract(@S@, '@ISO@', 4), 5, 2) AS BIGINT) * 60)
                  * 1000000 END)
  WHEN regexp_full_match(@S@, '\d{4}-\d{2}-\d{2}') THEN try_strptime(@S@, '%Y-%m-%d')
  WHEN regexp_full_match(@S@, '\d{9,10}') THEN make_timestamp(CAST(@S@ AS BIGINT) * 1000000)
  WHEN regexp_full_match(@S@, '\d{14}') THEN try_strptime(@S@, '%Y%m%d%H%M%S')
  WHEN regexp_full_match(@S@, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(@S@, '%d/%m/%Y %H:%M:%S')
  WHEN regexp_full_match(@S@,
      '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
    THEN try_strptime(substr(@S@, 6, 20), '%d %b %Y %H:%M:%S')
END)"""


def event_time_sql(column: str) -> str:
    """DuckDB SQL for the instant of an event_timestamp column."""
    stripped = rf"regexp_replace({column}, '^\s+|\s+$', '', 'g')"
    iso = ISO_FORM[1:-1]
    return EVENT_TIME_SQL_TEMPLATE.replace("@ISO@", iso).replace("@S@", stripped)


def event_hour_sql(column: str) -> str:
    """DuckDB SQL for the UTC hour of an event_timestamp column."""
    return f"date_trunc('hour', {event_time_sql(column)})"
