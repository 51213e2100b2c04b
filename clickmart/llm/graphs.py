"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.session import store_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, in any direction).

    A component is named by its smallest node. Each round hangs every node's larger neighbours, then its
    smaller ones, on the smallest node seen around it, until only stars are left; the number of rounds grows
    with the logarithm of the longest path. Edges are rewritten to storage each round, so no plan or lineage
    grows, and nothing but a count and a checksum per round reaches the driver.
    """
    ordered = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges, before = store_rows(ordered.distinct(), "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before or not state[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        hung = store_rows(hung, "edges")
        least = hung.groupBy("b").agg(F.min("a").alias("least"))
        rest = hung.join(least, "b").where("a <> least").select(F.col("least").alias("a"), F.col("a").alias("b"))
        edges = store_rows(least.select(F.col("least").alias("a"), "b").unionByName(rest).distinct(), "edges")
