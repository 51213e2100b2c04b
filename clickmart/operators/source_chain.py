"""Credit for purchases shared among all traffic sources on the way to them.

The paths of all visitors form a Markov chain from source to source that ends with a purchase or without one.
A source is worth what would be lost without it: the share of purchases that the chain no longer reaches
if every step into the source ends the journey.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.pages import is_purchase, purchase_condition
from clickmart.functions.timeparse import parse_event_time
from clickmart.operators.enrich import events_with_device
from clickmart.operators.ranges import PART, in_ranges
from clickmart.session import store_rows

_ORDER = ["event_time", "event_id", "page_url_path", "utm_source"]


def source_steps(browser: DataFrame, location: DataFrame, device: DataFrame, partitions: int | None = None) -> DataFrame:
    """The steps of all journeys: ``visitor, journey, from_source, to_source, purchase``, one row each.

    The visitor is the account, or else the single visit. A journey ends with a purchase or with the visitor's last
    row, and only journeys with a source count. A step from null starts a journey; one to null ends it, and
    ``purchase`` tells how. Neighbouring events of one source are a single stop. Busy visitors' histories are
    cut into ranges (as many as ``partitions``), as each row needs only the row before it.
    """
    pages = location.where(purchase_condition("page_url_path") | F.col("utm_source").isNotNull())
    visitor = F.coalesce(F.concat(F.lit("u"), "user_custom_id"), F.concat(F.lit("v"), "click_id")).alias("visitor")
    timed = events_with_device(browser, pages, device).withColumn("event_time", parse_event_time("event_timestamp"))
    events = timed.where("event_time IS NOT NULL").select(visitor, *_ORDER).distinct()
    order = [F.col(name).asc_nulls_last() for name in _ORDER]
    rows = in_ranges(events, [F.col("visitor"), *order], partitions).withColumn("purchase", is_purchase("page_url_path"))

    within = Window.partitionBy("visitor", PART).orderBy(*order)
    # A purchase ends its journey, so the row after it comes from no source.
    left_at = F.when(~F.col("purchase"), F.col("utm_source"))
    rows = rows.select(
        "*",
        left_at.alias("left_at"),
        F.lag(left_at).over(within).alias("came_from"),
        F.row_number().over(within).alias("nth"),
        F.lead(F.lit(True), 1, False).over(within).alias("followed"),
        F.sum(F.col("purchase").cast("long")).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("bought"),
    )
    by_part = Window.partitionBy("visitor").orderBy(PART)
    ends = rows.where("NOT followed").select(
        "visitor",
        PART,
        F.lag("left_at").over(by_part).alias("carried_from"),
        F.lead(F.lit(True), 1, False).over(by_part).alias("continued"),
        F.coalesce(F.sum("bought").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("bought_before"),
    )
    source, purchase = F.col("utm_source"), F.col("purchase")
    before = F.when(F.col("nth") == 1, F.col("carried_from")).otherwise(F.col("came_from"))
    last_stop = F.coalesce(source, before)
    step = lambda start, end, bought: F.struct(start.alias("from_source"), end.alias("to_source"), bought.alias("purchase"))
    nothing = F.lit(None)
    moved = F.when(source.isNotNull() & ~source.eqNullSafe(before), step(before, source, F.lit(False)))
    ended = purchase | ~(F.col("followed") | F.col("continued"))
    end = F.when(ended & last_stop.isNotNull(), step(last_stop, nothing.cast("string"), purchase))
    journey = F.col("bought") - purchase.cast("long") + F.col("bought_before")
    steps = rows.join(ends, ["visitor", PART]).select("visitor", journey.alias("journey"), F.explode(F.array_compact(F.array(moved, end))).alias("step"))
    return steps.select("visitor", "journey", "step.*")


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """What removing each source costs, from counted steps (``from_source, to_source, purchase, steps``).

    With N = (1 - Q)^-1 for the steps Q between sources, N[start, s] / N[s, s] is the chance of ever reaching s.
    Times the chance of a purchase from s, that is the chance of a purchase by way of s.
    """
    names = sorted(steps["to_source"].dropna().unique())
    number = {name: i + 1 for i, name in enumerate(names)}  # 0 is the start
    start = steps["from_source"].map(number).fillna(0).astype(int).to_numpy()
    end = steps["to_source"].map(number).fillna(0).astype(int).to_numpy()
    counts = steps["steps"].to_numpy(dtype=float)
    share = counts / np.bincount(start, counts)[start]
    between, bought = end > 0, steps["purchase"].to_numpy(dtype=bool)
    chain = np.eye(len(names) + 1)
    np.subtract.at(chain, (start[between], end[between]), share[between])
    reached = np.linalg.inv(chain)
    wins = reached @ np.bincount(start[bought], share[bought], minlength=len(chain))
    effect = np.zeros(len(names))
    if bought.any():
        effect = reached[0, 1:] / np.diag(reached)[1:] * wins[1:] / wins[0]
    credit = counts[bought].sum() * effect / (effect.sum() or 1)
    return pd.DataFrame({"utm_source": names, "removal_effect": effect, "credited_purchases": credit})


def source_attribution(browser: DataFrame, location: DataFrame, device: DataFrame, partitions: int | None = None) -> DataFrame:
    """``utm_source, journeys, removal_effect, credited_purchases``, one row for each source on a path.

    Spark counts the steps between sources; the chain of these counts is then solved in one task, whose size
    depends on the number of different sources (8 bytes for each pair) and not on the number of events.
    """
    steps = store_rows(source_steps(browser, location, device, partitions), "source-steps")
    counted = steps.groupBy("from_source", "to_source", "purchase").agg(F.count(F.lit(1)).alias("steps"))
    effects = counted.groupBy().applyInPandas(removal_effects, "utm_source string, removal_effect double, credited_purchases double")
    stops = steps.where("to_source IS NOT NULL").select("visitor", "journey", F.col("to_source").alias("utm_source")).distinct()
    journeys = stops.groupBy("utm_source").agg(F.count(F.lit(1)).alias("journeys"))
    return journeys.join(effects, "utm_source").select("utm_source", "journeys", "removal_effect", "credited_purchases")
