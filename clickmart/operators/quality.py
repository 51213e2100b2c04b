"""Data-quality checks on the raw feeds: repeats, missing partners, conflicts and late rows.

Each check is a grouped aggregate with partial aggregation. Checks that look up partners in another
feed first reduce both sides to distinct ids or to per-(archive, id) counts, so a click that holds a
tenth of the rows is one row per archive by the time it is shuffled to its partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.archive_keys import archive_date
from clickmart.functions.timeparse import parse_event_time
from clickmart.operators.dedup import device_per_click
from clickmart.operators.enrich import events_with_page
from clickmart.session import store_rows


def _repeated_ids(df: DataFrame, feed: str) -> DataFrame:
    others = [c for c in df.columns if c not in ("event_id", "input_file_name")]
    payload = F.struct(*[F.col(c) for c in others])
    return (
        df.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("input_file_name").alias("archives"),
            F.min(payload).alias("lo"),
            F.max(payload).alias("hi"),
        )
        .where(F.col("rows") > 1)
        .select(
            F.lit(feed).alias("feed"),
            "event_id",
            "rows",
            "archives",
            # Struct equality is null-safe field by field, so equal extremes mean equal rows.
            F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
        )
    )


def duplicate_events(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Event ids present in more than one row of the browser or of the location feed."""
    return _repeated_ids(browser, "browser").unionByName(_repeated_ids(location, "location"))


def join_coverage(
    browser: DataFrame, location: DataFrame, device: DataFrame, geo: DataFrame
) -> DataFrame:
    """Per browser archive: rows, and rows lacking a location, device or geo partner anywhere."""
    loc_ids = location.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    dev_ids = device.select("click_id").where(F.col("click_id").isNotNull()).distinct()
    geo_ids = geo.select("click_id").where(F.col("click_id").isNotNull()).distinct()

    by_click = browser.groupBy("input_file_name", "click_id").agg(F.count(F.lit(1)).alias("n"))
    click_side = (
        by_click.join(dev_ids.withColumn("has_device", F.lit(True)), "click_id", "left")
        .join(geo_ids.withColumn("has_geo", F.lit(True)), "click_id", "left")
        .groupBy("input_file_name")
        .agg(
            F.sum("n").alias("browser_rows"),
            F.sum(F.when(F.col("has_device").isNull(), F.col("n")).otherwise(0)).alias(
                "without_device"
            ),
            F.sum(F.when(F.col("has_geo").isNull(), F.col("n")).otherwise(0)).alias(
                "without_geo"
            ),
        )
    )
    by_event = browser.groupBy("input_file_name", "event_id").agg(F.count(F.lit(1)).alias("n"))
    event_side = (
        by_event.join(loc_ids.withColumn("has_location", F.lit(True)), "event_id", "left")
        .groupBy("input_file_name")
        .agg(
            F.sum(F.when(F.col("has_location").isNull(), F.col("n")).otherwise(0)).alias(
                "without_location"
            )
        )
    )
    return click_side.join(event_side, "input_file_name").select(
        "input_file_name",
        F.col("browser_rows").cast("long"),
        F.col("without_location").cast("long"),
        F.col("without_device").cast("long"),
        F.col("without_geo").cast("long"),
    )


def device_conflicts(device: DataFrame) -> DataFrame:
    """Clicks whose device rows disagree on (device_type, user), with the row the marts keep."""
    variants = (
        device.where(F.col("click_id").isNotNull())
        .groupBy("click_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("device_type", "user_custom_id")).alias("variants"),
        )
        .where(F.col("variants") > 1)
    )
    kept = device_per_click(device).select(
        "click_id",
        F.col("device_type").alias("kept_device_type"),
        F.col("user_custom_id").alias("kept_user"),
    )
    return variants.join(kept, "click_id").select(
        "click_id", "rows", "variants", "kept_device_type", "kept_user"
    )


def late_events(browser: DataFrame) -> DataFrame:
    """Per browser archive: rows, unreadable times, rows dated before or after the archive's day.

    Rows are first counted per (archive, event date), so the archive date is read once per group.
    """
    per_day = browser.groupBy(
        "input_file_name", F.to_date(parse_event_time("event_timestamp")).alias("event_date")
    ).agg(F.count(F.lit(1)).alias("n"))
    dated = per_day.withColumn("archive_date", archive_date("input_file_name"))
    lag = F.datediff("archive_date", "event_date")
    late = F.col("event_date") < F.col("archive_date")
    early = F.col("event_date") > F.col("archive_date")
    return dated.groupBy("input_file_name", "archive_date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("event_date").isNull(), F.col("n")).otherwise(0))
        .cast("long")
        .alias("unreadable"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("long").alias("late"),
        F.sum(F.when(early, F.col("n")).otherwise(0)).cast("long").alias("early"),
        F.max(F.when(late, lag)).cast("long").alias("max_lag_days"),
    )


def click_skew(browser: DataFrame, location: DataFrame, device: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clicks and the ``k`` users with the most event rows, and their share of all rows.

    Rows are counted per click before they meet the click's user, so a crawler's click costs no more than
    any other. Rows without a user id form one user. Ties go to the smaller id, nulls last.
    """
    per_click = events_with_page(browser, location).groupBy("click_id").agg(F.count(F.lit(1)).alias("rows"))
    users = device_per_click(device).select("click_id", "user_custom_id")
    clicks = store_rows(per_click.join(users, "click_id"), "rows-per-click")
    total = clicks.agg(F.sum("rows")).scalar()
    per_user = clicks.groupBy("user_custom_id").agg(F.sum("rows").alias("rows"))
    found = None
    for kind, counts, name in (("click", clicks, "click_id"), ("user", per_user, "user_custom_id")):
        order = [F.desc("rows"), F.asc_nulls_last("id")]
        top = counts.select(F.col(name).alias("id"), "rows").orderBy(*order).limit(k)
        rank = F.row_number().over(Window.orderBy(*order)).cast("long")
        part = top.select(F.lit(kind).alias("kind"), rank.alias("rank"), "id", "rows", (F.col("rows") / total).alias("share"))
        found = part if found is None else found.unionByName(part)
    return found


def label_spellings(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Spellings of one label that split dashboard figures: ``field, label, spelling, rows``.

    Values are one label if they differ only in case, in white space around them or, for pages, in trailing
    slashes. Only labels with several spellings are listed, under the most frequent of them. Rows are counted per
    combination of values first, so each is read once for all four fields.
    """
    fields = ["browser_name", "utm_source", "utm_campaign", "page_url_path"]
    counts = events_with_page(browser, location).groupBy(*fields).agg(F.count(F.lit(1)).alias("rows"))
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("spelling")) for f in fields]))
    spellings = counts.select(values, "rows").where("spelling IS NOT NULL").groupBy("field", "spelling").agg(F.sum("rows").alias("rows"))
    plain = F.lower(F.btrim("spelling", F.lit(" \t\r\n")))
    key = F.when(F.col("field") == "page_url_path", F.rtrim(plain, F.lit("/"))).otherwise(plain)
    keyed = spellings.withColumn("_key", key)
    labels = keyed.groupBy("field", "_key").agg(
        F.count(F.lit(1)).alias("_spellings"), F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias("label")
    )
    return keyed.join(labels.where("_spellings > 1"), ["field", "_key"]).select("field", "label", "spelling", "rows")
