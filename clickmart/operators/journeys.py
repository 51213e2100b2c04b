"""What visitors do: the campaign behind a purchase, the next page, products seen together, whole visits.

All of them work on event-page pairs (``operators.enrich``). A crawler's visit or a busy account can hold a
tenth of all events, so nothing here sorts or expands a whole visit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.pages import is_product_view, is_purchase, product_condition, purchase_condition
from clickmart.functions.timeparse import parse_event_time
from clickmart.operators.dedup import device_per_click, geo_per_click, nulls_last_struct
from clickmart.operators.enrich import events_with_device, events_with_page
from clickmart.operators.identities import stitch_identities
from clickmart.operators.ranges import PART, in_ranges
from clickmart.operators.skew import hot_keys, salted_join
from clickmart.session import store_rows

# Products of one visit that are paired in one task; a larger visit is split into blocks of about this size.
PAIRED_PRODUCTS = 1_000

# What a step of a visit is, in the order of steps.
STEP_ORDER = ["click_id", "event_time", "event_id", "page_url_path"]


def last_touch_purchases(
    browser: DataFrame, location: DataFrame, device: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Purchases per ``hour, utm_source, utm_campaign`` of the visitor's latest tagged event.

    The visitor is the account, or else the single visit. An event with a source is a touch; a purchase is
    credited to the latest touch at or before it, however old. Touches of the same instant tie, and the
    smallest source and campaign win. A purchase with an unreadable time keeps the tags of its own page.
    ``partitions`` is the number of ranges that histories are cut into.
    """
    pages = location.where(purchase_condition("page_url_path") | F.col("utm_source").isNotNull())
    account, visit = F.concat(F.lit("u"), "user_custom_id"), F.concat(F.lit("v"), "click_id")
    tagged = store_rows(
        events_with_device(browser, pages, device)
        .groupBy(
            F.coalesce(account, visit).alias("visitor"),
            parse_event_time("event_timestamp").alias("event_time"),
            "utm_source",
            "utm_campaign",
        )
        .agg(F.count_if(is_purchase("page_url_path")).alias("purchases")),
        "touches",
    )
    tags = nulls_last_struct(("utm_source", "utm_campaign"))
    moments = tagged.where("event_time IS NOT NULL").groupBy("visitor", "event_time").agg(
        F.min(F.when(F.col("utm_source").isNotNull(), tags)).alias("touch"), F.sum("purchases").alias("purchases")
    )
    rows = in_ranges(moments, ["visitor", "event_time"], partitions)

    touched_at = F.when(F.col("touch").isNotNull(), F.col("event_time"))
    ends = rows.groupBy("visitor", PART).agg(F.max_by("touch", touched_at).alias("last_touch"))
    earlier = Window.partitionBy("visitor").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("visitor", PART, F.last("last_touch", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("visitor", PART).orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("touch", ignorenulls=True).over(so_far)
    credited = (
        rows.withColumn("latest", latest)
        .where("purchases > 0")
        .join(carried, ["visitor", PART])
        .withColumn("touch", F.coalesce("latest", "carried"))
        .select("event_time", "touch.utm_source", "touch.utm_campaign", "purchases")
    )
    untimed = tagged.where("event_time IS NULL AND purchases > 0").select(*credited.columns)
    hour = F.date_trunc("hour", "event_time").alias("hour")
    return credited.unionByName(untimed).groupBy(hour, "utm_source", "utm_campaign").agg(F.sum("purchases").alias("purchases"))


def visit_steps(browser: DataFrame, location: DataFrame) -> DataFrame:
    """The distinct events and pages of each visit that have a readable time."""
    pairs = events_with_page(
        browser.where(F.col("click_id").isNotNull()), location.where(F.col("page_url_path").isNotNull())
    )
    steps = pairs.withColumn("event_time", parse_event_time("event_timestamp")).select(*STEP_ORDER)
    return steps.where("event_time IS NOT NULL").distinct()


def page_transitions(browser: DataFrame, location: DataFrame, partitions: int | None = None) -> DataFrame:
    """How often one page follows another in a visit: ``from_page, to_page, transitions, visits``.

    A visit's steps are its distinct events and pages with a readable time, in order of time, event id and
    page. The last step of a visit leads to null.
    """
    order = STEP_ORDER
    rows = in_ranges(visit_steps(browser, location), order, partitions)

    first = F.min(F.struct(*order[1:]))["page_url_path"]
    starts = rows.groupBy("click_id", PART).agg(first.alias("first_page"))
    next_start = F.lead("first_page").over(Window.partitionBy("click_id").orderBy(PART))
    starts = starts.select("click_id", PART, next_start.alias("after_part"))
    following = F.lead("page_url_path").over(Window.partitionBy("click_id", PART).orderBy(*order[1:]))
    moves = rows.withColumn("following", following).join(starts, ["click_id", PART]).select(
        "click_id", F.col("page_url_path").alias("from_page"), F.coalesce("following", "after_part").alias("to_page")
    )
    per_visit = moves.groupBy("from_page", "to_page", "click_id").agg(F.count(F.lit(1)).alias("transitions"))
    return per_visit.groupBy("from_page", "to_page").agg(
        F.sum("transitions").alias("transitions"), F.count(F.lit(1)).alias("visits")
    )


def related_products(
    browser: DataFrame, location: DataFrame, k: int = 10, paired: int = PAIRED_PRODUCTS
) -> DataFrame:
    """The ``k`` products most often viewed in the same visits: ``page_url, rank, related_page, ...``.

    ``shared_visits`` counts visits that hold both pages, ``related_visits`` those that hold the other one;
    of equally frequent pages the rarer comes first, then the smaller. A visit with very many products is
    split into blocks of about ``paired``, and every pair of blocks is a unit of work of its own.
    """
    views = events_with_page(browser, location.where(product_condition("page_url_path")))
    seen = store_rows(
        views.where(F.col("click_id").isNotNull()).select("click_id", F.col("page_url_path").alias("page")).distinct(),
        "products-seen",
    )
    sizes = seen.groupBy("click_id").agg(F.count(F.lit(1)).alias("pages")).where("pages > 1")
    blocks = F.ceil(F.col("pages") / F.lit(paired)).cast("int")
    rows = seen.join(sizes, "click_id").select(
        "click_id", "page", F.pmod(F.xxhash64("page"), blocks).cast("int").alias("own"), F.sequence(F.lit(0), blocks - 1).alias("every")
    )
    left = rows.select("click_id", F.col("page").alias("page_url"), F.col("own").alias("i"), F.explode("every").alias("j"))
    right = rows.select("click_id", F.col("page").alias("related_page"), F.explode("every").alias("i"), F.col("own").alias("j"))
    pairs = (
        left.join(right, ["click_id", "i", "j"])
        .where("page_url < related_page")
        .groupBy("page_url", "related_page")
        .agg(F.count(F.lit(1)).alias("shared_visits"))
    )
    pairs = store_rows(pairs, "product-pairs")
    both_ways = pairs.unionByName(
        pairs.select(F.col("related_page").alias("page_url"), F.col("page_url").alias("related_page"), "shared_visits")
    )
    visits = seen.groupBy(F.col("page").alias("related_page")).agg(F.count(F.lit(1)).alias("related_visits"))
    best = Window.partitionBy("page_url").orderBy(F.desc("shared_visits"), "related_visits", "related_page")
    ranked = both_ways.join(visits, "related_page").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("page_url", F.col("rank").cast("long").alias("rank"), "related_page", "shared_visits", "related_visits")


def visit_summary(browser: DataFrame, location: DataFrame, device: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per visit: its times, counts of distinct events, first and last page, campaign, device, region.

    Events with readable times are ordered by time, event id, page and tags (nulls last). The campaign is that
    of the first event with a source. A visit without a device or geo row stays, with nulls. Rows are reduced
    per event before they meet in their visit.
    """
    order = nulls_last_struct(("event_time", "event_id", "page_url_path", "utm_source", "utm_campaign"))
    pairs = events_with_page(browser.where(F.col("click_id").isNotNull()), location)
    rows = pairs.withColumn("event_time", parse_event_time("event_timestamp"))
    timed = F.when(F.col("event_time").isNotNull(), order)
    per_event = rows.groupBy("click_id", "event_id").agg(
        F.max(is_product_view("page_url_path")).alias("product"),
        F.max(is_purchase("page_url_path")).alias("purchase"),
        F.min(timed).alias("first"),
        F.max(timed).alias("last"),
        F.min(F.when(F.col("utm_source").isNotNull(), timed)).alias("tagged"),
    )
    visits = per_event.groupBy("click_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("product").alias("product_views"),
        F.count_if("purchase").alias("purchases"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("tagged").alias("tagged"),
    )
    devices = device_per_click(device).select("click_id", "device_type", "user_custom_id")
    geos = geo_per_click(geo).select("click_id", "geo_country", "geo_region_name")
    return visits.join(devices, "click_id", "left").join(geos, "click_id", "left").select(
        "click_id",
        F.col("first.event_time").alias("started_at"),
        F.col("last.event_time").alias("ended_at"),
        "events",
        "product_views",
        "purchases",
        F.col("first.page_url_path").alias("entry_page"),
        F.col("last.page_url_path").alias("exit_page"),
        "tagged.utm_source",
        "tagged.utm_campaign",
        "device_type",
        "user_custom_id",
        "geo_country",
        "geo_region_name",
    )


def customer_profiles(browser: DataFrame, location: DataFrame, device: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per person over all visits, accounts and cookies: activity, purchases and first campaign.

    People come from ``identities.stitch_identities``; a visit without device rows is a person of its own.
    ``first_source`` and ``first_campaign`` are those of the earliest visit that has a source.
    """
    visits = visit_summary(browser, location, device, geo)
    people = stitch_identities(device).select("click_id", "person_id")
    bought = events_with_page(browser, location.where(purchase_condition("page_url_path"))).groupBy("click_id").agg(
        F.max(parse_event_time("event_timestamp")).alias("bought_at")
    )
    rows = visits.join(people, "click_id", "left").join(bought, "click_id", "left")
    campaign = F.struct("utm_source", "utm_campaign")
    tagged = F.when(F.col("utm_source").isNotNull(), F.struct("started_at", "click_id"))
    return (
        rows.groupBy(F.coalesce("person_id", "click_id").alias("person_id"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("purchases") > 0).alias("buying_visits"),
            F.sum("product_views").alias("product_views"),
            F.sum("purchases").alias("purchases"),
            F.min("started_at").alias("first_seen"),
            F.max("ended_at").alias("last_seen"),
            F.max("bought_at").alias("last_purchase_at"),
            F.min_by(campaign, tagged).alias("first"),
        )
        .select("*", F.col("first.utm_source").alias("first_source"), F.col("first.utm_campaign").alias("first_campaign"))
        .drop("first")
    )


def checkout_funnel(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """Visits per device type that reach a product page, then the cart, the checkout and a purchase.

    ``device_type, stage, visits, share``: a visit reaches a stage with a page of it after it reached the stage
    before, whatever lies between. ``share`` is relative to the first stage. Each stage keeps one row per visit,
    the first place where it was reached; the steps of busy visits are spread over several tasks.
    """
    page = F.col("page_url_path")
    stage = F.when(is_product_view(page), 1).when(page == "/cart", 2).when(page == "/checkout", 3).when(is_purchase(page), 4)
    steps = store_rows(visit_steps(browser, location).withColumn("stage", stage), "visit-steps")
    place = F.struct(*STEP_ORDER[1:])
    reached = steps.where("stage = 1").groupBy("click_id").agg(F.min(place).alias("reached"))
    stages = reached.select("click_id", F.lit(1).alias("stage"))
    for number in (2, 3, 4):
        pages = steps.where(F.col("stage") == number)
        after = salted_join(pages, reached, "click_id", hot_keys(pages, "click_id"), ["event_id"]).where(place > F.col("reached"))
        reached = store_rows(after.groupBy("click_id").agg(F.min(place).alias("reached")), "funnel-stage")
        stages = stages.unionByName(reached.select("click_id", F.lit(number).alias("stage")))

    # Every visit counts once with stage 0, so that device types without a product view have rows too.
    visits = steps.select("click_id", F.lit(0).alias("stage")).distinct().unionByName(stages)
    types = visits.join(device_per_click(device).select("click_id", "device_type"), "click_id", "left").groupBy("device_type")
    counts = types.agg(F.array(*[F.count_if(F.col("stage") == n) for n in (1, 2, 3, 4)]).alias("visits"))
    rows = counts.select("device_type", F.col("visits")[0].alias("first"), F.posexplode("visits").alias("stage", "visits"))
    return rows.select(
        "device_type", (F.col("stage") + 1).cast("long").alias("stage"), "visits", F.try_divide("visits", "first").alias("share")
    )


def weekly_retention(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """How many users of each first week come back and buy in later weeks.

    ``cohort_week, weeks_later, cohort_users, active_users, buyers, retention``. Weeks start on Monday, UTC.
    A user has one row per active week before anything is sorted or joined.
    """
    rows = events_with_device(browser, location, device).where(F.col("user_custom_id").isNotNull())
    week = F.date_trunc("week", parse_event_time("event_timestamp")).cast("date")
    active = rows.groupBy("user_custom_id", week.alias("week")).agg(F.max(is_purchase("page_url_path")).alias("bought"))
    first = F.min("week").over(Window.partitionBy("user_custom_id"))
    cohorts = active.where("week IS NOT NULL").withColumn("cohort_week", first).groupBy(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("long").alias("weeks_later")
    )
    counts = cohorts.agg(F.count(F.lit(1)).alias("active_users"), F.count_if("bought").alias("buyers"))
    users = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", users).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users", "buyers",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )
