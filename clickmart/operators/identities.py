"""Linking the visits, accounts and cookies that belong to one person.

A device row ties its visit (click id) to an account and a cookie. Chains of such ties, however long, make one
person. Ids of the three kinds are nodes of one graph, told apart by a letter in front that sorts visits first,
so that a person is named by the smallest click id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.components import connected_components
from clickmart.operators.skew import ROWS_PER_TASK, hot_counted_keys, salted_join
from clickmart.session import store_rows

VISIT, ACCOUNT, COOKIE = "a", "b", "c"


def stitch_identities(device: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``click_id, person_id, visits, accounts, cookies``: one row per visit, with the size of its person.

    Ids compare as exact text within their own column. Null ids link nothing, nor do empty accounts and
    cookies; a row without a click id still links its account and cookie. ``person_id`` is the smallest
    click id of the person.
    """
    visit = F.concat(F.lit(VISIT), "click_id")
    account = F.when(F.col("user_custom_id") != "", F.concat(F.lit(ACCOUNT), "user_custom_id"))
    cookie = F.when(F.col("user_domain_id") != "", F.concat(F.lit(COOKIE), "user_domain_id"))
    rows = device.select(visit.alias("visit"), account.alias("account"), cookie.alias("cookie")).distinct()
    pairs = F.array(
        F.struct(F.col("visit").alias("a"), F.col("visit").alias("b")),
        F.struct(F.col("visit").alias("a"), F.col("account").alias("b")),
        F.struct(F.coalesce("visit", "account").alias("a"), F.col("cookie").alias("b")),
    )
    nodes = store_rows(connected_components(rows.select(F.inline(pairs)), rows_per_task), "identities")

    kind = F.substring("node", 1, 1)
    people = store_rows(
        nodes.groupBy("component").agg(
            F.count_if(kind == VISIT).alias("visits"),
            F.count_if(kind == ACCOUNT).alias("accounts"),
            F.count_if(kind == COOKIE).alias("cookies"),
        ).where("visits > 0"),
        "people",
    )
    hot = hot_counted_keys(people, "component", "visits", rows_per_task)
    visits = salted_join(nodes.where(kind == VISIT), people, "component", hot, ["node"])
    return visits.select(
        F.substr("node", F.lit(2)).alias("click_id"),
        F.substr("component", F.lit(2)).alias("person_id"),
        "visits",
        "accounts",
        "cookies",
    )
