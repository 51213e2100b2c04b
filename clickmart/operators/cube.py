"""Figures for every combination of the dashboard's filters, so that no filter needs the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.pages import is_purchase
from clickmart.functions.timeparse import parse_event_time
from clickmart.operators.dedup import device_per_click
from clickmart.operators.enrich import events_with_page
from clickmart.session import store_rows

DIMENSIONS = ("day", "browser_name", "device_type", "utm_source", "utm_campaign")

# Anonymous rows carry no user to count, so they are spread over this many groups.
ANONYMOUS_GROUPS = 1_000


def dashboard_cube(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """Events, purchases and distinct users for each of the 32 subsets of ``DIMENSIONS``.

    ``grouped_by`` names the subset; dimensions outside it are null. Rows are first counted per visit, then per
    user and combination of dimensions. These counts are sent to their user's task, where the subsets are
    formed: a user's rows for one group then lie together, so users are counted exactly without another shuffle
    of the 32-fold rows.
    """
    day = parse_event_time("event_timestamp").cast("date").alias("day")
    per_visit = events_with_page(browser, location).groupBy("click_id", day, "browser_name", "utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_purchase("page_url_path")).alias("purchases")
    )
    totals = [F.sum("events").alias("events"), F.sum("purchases").alias("purchases")]
    devices = device_per_click(device).select("click_id", "device_type", "user_custom_id")
    per_user = store_rows(per_visit.join(devices, "click_id").groupBy(*DIMENSIONS, "user_custom_id").agg(*totals), "user-counts")

    anonymous = F.when(F.col("user_custom_id").isNull(), F.pmod(F.xxhash64(*DIMENSIONS), F.lit(ANONYMOUS_GROUPS)))
    spread = per_user.withColumn("spread", anonymous).repartition("user_custom_id", "spread")
    subsets = spread.withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))))
    inside = {name: F.col("subset").bitwiseAND(1 << i) != 0 for i, name in enumerate(DIMENSIONS)}
    masked = subsets.select(
        "subset", "user_custom_id", "spread", "events", "purchases", *[F.when(inside[n], F.col(n)).alias(n) for n in DIMENSIONS]
    )
    users = masked.groupBy("subset", *DIMENSIONS, "user_custom_id", "spread").agg(*totals)
    groups = users.groupBy("subset", *DIMENSIONS).agg(*totals, F.count("user_custom_id").alias("users"))
    names = F.concat_ws(",", *[F.when(inside[n], F.lit(n)) for n in DIMENSIONS])
    return groups.select(names.alias("grouped_by"), *DIMENSIONS, "events", "purchases", "users")
