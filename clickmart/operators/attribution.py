"""Purchase attribution: which product views a user later followed with a purchase.

A user's joined events (browser, location and the click's device row) are ordered by the raw
timestamp text (nulls last), then non-purchase before purchase, then event_id (nulls last). All
events without a user id form one user. A product view "leads to a purchase" when some purchase of the
same user comes after it in that order. Because a view and a purchase never tie on the whole key, that
holds exactly when the view's key is below the key of the user's last purchase, so leading views need
no per-user window at all: one grouped maximum per user and a join.

Segment numbers (``confirmation_group``, the number of the user's purchases at or after a row) do need
a running count. A plain window per user would sort a heavy user's whole history in one task, and one
account can hold a tenth of all rows. The rows are range-partitioned instead by user and descending event
order, so a user's history is cut into parts wherever the row counts ask for it, whatever its timestamp
texts look like; rows equal in the whole order stay together. Each row's count is its running count inside
its part plus the purchases of the user's later parts, which come from one sum per user and part. A user has
no more of these sums than there are partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.pages import (
    event_order_key,
    is_product_view,
    is_purchase,
    product_condition,
    purchase_condition,
)
from clickmart.functions.timeparse import event_hour
from clickmart.operators.dedup import device_per_click
from clickmart.operators.enrich import events_with_device, events_with_page
from clickmart.operators.skew import hot_keys, salted_join
from clickmart.session import materialize

USER = "user_custom_id"
PART = "_part"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys where null equals null; the right side's key columns are dropped."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _attach_user_value(
    rows: DataFrame,
    per_user: DataFrame,
    value: str,
    salt_columns: tuple[str, ...],
    user: str = USER,
) -> DataFrame:
    """Add a per-user value; signed-in users join on id, the anonymous user takes a scalar.

    All rows without a user id belong to one user. Joining them by a null-safe key would send every
    anonymous row to one reducer, so the anonymous user's value is a one-row scalar subquery instead.
    Signed-in users with very many rows are spread over several tasks (``operators.skew``).
    """
    known = per_user.where(F.col(user).isNotNull())
    anonymous = per_user.where(F.col(user).isNull()).select(F.max(value)).scalar()
    named = rows.where(F.col(user).isNotNull())
    signed_in = salted_join(named, known, user, hot_keys(named, user), salt_columns, "left")
    unknown = rows.where(F.col(user).isNull()).withColumn(value, anonymous)
    return signed_in.unionByName(unknown)


def with_users(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """Joined events with is_purchase and the order key of the user's event order."""
    rows = events_with_device(browser, location, device)
    return rows.withColumn("is_purchase", is_purchase("page_url_path")).withColumn(
        "order_key", event_order_key("event_timestamp", "is_purchase", "event_id")
    )


def last_purchase_keys(rows: DataFrame) -> DataFrame:
    """Per user (null as one user), the order key of the last purchase."""
    return (
        rows.where(F.col("is_purchase"))
        .groupBy(USER)
        .agg(F.max("order_key").alias("last_purchase"))
    )


def attributed_views(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """Each product-view row whose user purchases after it, with the view's hour and dimensions."""
    rows = materialize(
        with_users(browser, location, device)
        .where(F.col("is_purchase") | is_product_view("page_url_path"))
        .select(USER, "event_id", "event_timestamp", "page_url_path", "browser_name",
                "device_type", "is_purchase", "order_key")
    )
    views = rows.where(is_product_view("page_url_path"))
    keyed = _attach_user_value(
        views, last_purchase_keys(rows), "last_purchase", ("event_id", "event_timestamp")
    )
    return keyed.where(F.col("order_key") < F.col("last_purchase")).select(
        USER,
        "event_id",
        "event_timestamp",
        event_hour("event_timestamp").alias("hour"),
        "page_url_path",
        "browser_name",
        "device_type",
    )


def _timestamp_key(ts: Column) -> Column:
    return F.struct(ts.isNull().alias("ts_missing"), F.coalesce(ts, F.lit("")).alias("ts"))


def leading_page_counts_from(
    pairs: DataFrame, devices: DataFrame, view_hours: DataFrame | None = None
) -> DataFrame:
    """Counted product views per (hour, page_url, browser_name, device_type): the leading-pages mart.

    ``pairs`` are event-page pairs and ``devices`` the kept device row per click. Only purchase and
    product rows matter, so the pairs are filtered to them first (the filter reaches the location
    scan). Purchases are reduced to one key per click, then per user, then handed back to each click:
    a click's views count when their timestamp key is at most the user's last purchase timestamp key
    (a view tied in time with a purchase comes first). Views are pre-aggregated per click and
    timestamp before they meet their click. With ``view_hours`` (column ``hour``) only views of those
    hours are counted, while purchases still come from all pairs.
    """
    relevant = pairs.where(
        (purchase_condition("page_url_path") | product_condition("page_url_path"))
        & F.col("click_id").isNotNull()
    )
    clicks = devices.select("click_id", "device_type", USER)

    purchases_per_click = (
        relevant.where(purchase_condition("page_url_path"))
        .groupBy("click_id")
        .agg(F.max(_timestamp_key(F.col("event_timestamp"))).alias("last_ts"))
    )
    last_per_user = (
        purchases_per_click.join(clicks, "click_id")
        .groupBy(USER)
        .agg(F.max("last_ts").alias("last_ts"))
    )
    click_last = _attach_user_value(clicks, last_per_user, "last_ts", ("click_id",)).where(
        F.col("last_ts").isNotNull()
    )

    view_rows = relevant.where(product_condition("page_url_path"))
    if view_hours is not None:
        picked = view_hours.select(F.col("hour").alias("_view_hour"))
        view_rows = view_rows.join(
            picked, event_hour("event_timestamp").eqNullSafe(F.col("_view_hour")), "left_semi"
        )
    views = (
        view_rows.groupBy("click_id", "event_timestamp", "page_url_path", "browser_name")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    counted = salted_join(
        views,
        click_last.select("click_id", "device_type", "last_ts"),
        "click_id",
        hot_keys(views, "click_id"),
        ("event_timestamp", "page_url_path", "browser_name"),
    ).where(_timestamp_key(F.col("event_timestamp")) <= F.col("last_ts"))
    return (
        counted.groupBy(
            event_hour("event_timestamp").alias("hour"),
            F.col("page_url_path").alias("page_url"),
            "browser_name",
            "device_type",
        )
        .agg(F.sum("views").cast("long").alias("cnt"))
        .select("hour", "page_url", "browser_name", "device_type", "cnt")
    )


def leading_page_counts(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    return leading_page_counts_from(events_with_page(browser, location), device_per_click(device))


def with_parts(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number the range partition of each row; a user's later events have lower numbers."""
    order = [F.col(USER), F.col("order_key").desc()]
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    return materialize(ranged.withColumn(PART, F.spark_partition_id()))


def purchase_segments(
    browser: DataFrame,
    location: DataFrame,
    device: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Each joined row with confirmation_group: the user's purchases not before it in event order.

    ``partitions`` is the number of range partitions; by default the session's shuffle settings decide.
    """
    rows = with_parts(
        with_users(browser, location, device).select(
            USER, "event_id", "event_timestamp", "page_url_path", "is_purchase", "order_key"
        ),
        partitions,
    )
    group_keys = [USER, PART]

    per_part = rows.groupBy(*group_keys).agg(
        F.sum(F.col("is_purchase").cast("long")).alias("part_purchases")
    )
    later_parts = Window.partitionBy(USER).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    later = per_part.select(
        *group_keys,
        F.coalesce(F.sum("part_purchases").over(later_parts), F.lit(0)).alias("later_purchases"),
    )

    joined = _null_safe_join(rows, later, group_keys, "inner")
    # Default frame with an ORDER BY is RANGE from the start to the current row: peers (rows equal
    # in the whole key) are counted together, so equal rows are never "before" each other.
    within = Window.partitionBy(*group_keys).orderBy(F.col("order_key").desc())
    local = F.sum(F.col("is_purchase").cast("long")).over(within)
    return joined.select(
        USER,
        "event_id",
        "event_timestamp",
        "page_url_path",
        "is_purchase",
        (local + F.col("later_purchases")).alias("confirmation_group"),
    )


def converted_segments(segments: DataFrame) -> DataFrame:
    """One row per purchase segment (confirmation_group >= 1) with the product paths viewed in it.

    Paths are first counted per (user, segment, path), so the array is assembled from distinct
    paths and expanded to repeats only at the end.
    """
    seg = segments.where(F.col("confirmation_group") >= 1)
    keys = [USER, "confirmation_group"]
    stats = seg.groupBy(*keys).agg(
        F.count_if(F.col("is_purchase")).alias("purchase_rows"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
    )
    path_counts = (
        seg.where(is_product_view("page_url_path"))
        .groupBy(*keys, "page_url_path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    paths = path_counts.groupBy(*keys).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("page_url_path", "n"))),
                lambda x: F.array_repeat(x["page_url_path"], x["n"].cast("int")),
            )
        ).alias("product_paths")
    )
    joined = _null_safe_join(stats, paths, keys, "left")
    return joined.select(
        USER,
        "confirmation_group",
        "purchase_rows",
        F.coalesce("product_paths", F.array().cast("array<string>")).alias("product_paths"),
        "first_timestamp",
        "last_timestamp",
    )
