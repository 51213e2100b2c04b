"""Connected components of a graph of any size, also when single nodes have very many links.

Every round hangs each node on the smallest node next to it, until only stars are left: first the larger
neighbours of a node move to its smallest neighbour, then all smaller neighbours of a node do. The number of
rounds grows with the logarithm of the longest chain. Both steps join the links to one row per node; the links
of a hub (a cookie shared by very many visits) are spread over several tasks (``operators.skew``). Links are
written anew each round, so no plan grows, and only a count and a checksum per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.skew import ROWS_PER_TASK, hot_keys, salted_join
from clickmart.session import store_rows


def connected_components(edges: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, in any direction).

    A component is named by its smallest node. A link from a node to itself keeps a node that may have no
    other; rows with a null are ignored, and repeated rows change nothing.
    """
    nodes = store_rows(
        edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(),
        "links",
    )
    links, before = nodes.where("low <> high"), None
    while (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high") % (1 << 31))).first()) != before:
        before = state
        least = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        moved = salted_join(links, least, "low", hot_keys(links, "low", rows_per_task), ["high"], "left")
        links = store_rows(moved.select(F.coalesce("least", "low").alias("low"), "high").distinct(), "links")

        least = links.groupBy("high").agg(F.min("low").alias("least"))
        others = salted_join(links, least, "high", hot_keys(links, "high", rows_per_task), ["low"]).where("low <> least")
        links = store_rows(
            least.select(F.col("least").alias("low"), "high")
            .unionByName(others.select(F.col("least").alias("low"), F.col("low").alias("high")))
            .distinct(),
            "links",
        )
    hung = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select("low").distinct()
    alone = nodes.where("low = high").select(F.col("low").alias("node")).join(hung, "node", "left_anti").join(
        roots, F.col("node") == roots["low"], "left_anti"
    )
    top = roots.select("low").unionByName(alone.select(F.col("node").alias("low")))
    return hung.unionByName(top.select(F.col("low").alias("node"), F.col("low").alias("component")))
