"""How quality filters act together: what each one removes, alone and in every order.

Each document fails some of the filters, and only that set matters to the audit. Documents are therefore
counted per part of the corpus and set of failed filters, which is all that is shuffled. From those few
counts, one walk over all subsets of filters switches a single filter on or off at a time (a Gray code): it
keeps, per set of failed filters, how many of the active filters it holds, and updates the number of
survivors from the sets that gain their first active filter or lose their last. The stored survivors of every
subset then answer any order of filters by subtraction.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.session import store_rows

WORD = r"[^\x20\x09-\x0D]+"


def quality_failures(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source"
) -> DataFrame:
    """Which of five quality filters each document fails: ``doc_id, part`` and a flag for each filter.

    * ``short``: under 50 words
    * ``repetitive``: under 65 distinct words in 100
    * ``capitals``: over 5 letters A to Z in 100 characters
    * ``symbols``: any of ``# $ % & * |``
    * ``copy``: the text of a row with a smaller id anywhere in the table

    A null text or part counts as empty. A row without an id is no copy and makes none. Rows may repeat;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    read = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(part_column), F.lit("")).alias("part"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
    )
    n_words, n_distinct = F.size("words"), F.size(F.array_distinct("words"))
    checked = store_rows(
        read.select(
            "doc_id",
            "part",
            (n_words < 50).alias("short"),
            (100 * n_distinct < 65 * n_words).alias("repetitive"),
            (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("capitals"),
            F.rlike("text", F.lit("[#$%&*|]")).alias("symbols"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        ),
        "filter-flags",
    )
    # Each text's first row is found by id and text together, so rows of one frequent text stay spread out.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return checked.join(first, ["digest", "doc_id"], "left").withColumn("copy", copy).drop("digest", "first")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of filters, by the subset's bits.

    ``cells[s]`` holds counts of the documents that fail exactly the filters in ``s``.
    """
    failed = np.arange(len(cells))
    active = np.zeros(len(cells), dtype=np.int64)  # How many active filters each cell fails.
    kept, subset = cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = kept
    for step in range(1, len(cells)):
        toggled = step & -step
        subset ^= toggled
        touched = (failed & toggled) > 0
        if subset & toggled:
            kept = kept - cells[touched & (active == 0)].sum(axis=0)
            active[touched] += 1
        else:
            active[touched] -= 1
            kept = kept + cells[touched & (active == 0)].sum(axis=0)
        states[subset] = kept
    return states


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: str, measures: dict[str, Column]) -> DataFrame:
    """What every filter removes at every step of every order, per part of the table.

    ``filters`` gives a one-letter name to each condition under which a row fails (null: it does not); there
    is one row per part, order and step, so use few. ``measures`` are conditions whose rows are counted too.
    Columns: ``part``, ``filter_order``, ``step`` (its filter is that letter of the order), and numbers of
    rows: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing its filter only), ``<measure>_lost`` for the removed ones of each measure, and
    ``shapley``: what the filter removes, summed over all orders. An empty table gives an empty result.
    """
    names, measured = list(filters), list(measures)
    bits = [F.when(condition, F.lit(1 << i)).otherwise(0) for i, condition in enumerate(filters.values())]
    failed = sum(bits[1:], bits[0])
    counted = [F.count(F.lit(1)).alias("_rows"), *(F.count_if(m).alias(f"_{name}") for name, m in measures.items())]
    cells = rows.groupBy(F.col(part).alias("part"), failed.alias("_failed")).agg(*counted)

    def walk(found: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(names), 1 + len(measured)), dtype=np.int64)
        counts[found["_failed"]] = found[["_rows", *(f"_{name}" for name in measured)]]
        states = survivors(counts)
        orders = np.array(list(permutations(range(len(names)))))
        own = 1 << orders
        after = np.bitwise_or.accumulate(own, axis=1)
        removed = states[after ^ own] - states[after]
        every = len(states) - 1
        of_filter = np.array([removed[orders == i, 0].sum() for i in range(len(names))])
        out = {
            "part": found["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": states[after][..., 0].ravel(),
            "removed": removed[..., 0].ravel(),
            "redundant": (states[0] - states[own] - removed)[..., 0].ravel(),
            "unique_fails": (states[every ^ own] - states[every])[..., 0].ravel(),
        }
        for i, name in enumerate(measured, 1):
            out[f"{name}_lost"] = removed[..., i].ravel()
        return pd.DataFrame({**out, "shapley": of_filter[orders].ravel()})

    lost = "".join(f"`{name}_lost` long, " for name in measured)
    numbers = f"kept long, removed long, redundant long, unique_fails long, {lost}shapley long"
    return cells.groupBy("part").applyInPandas(walk, f"part string, filter_order string, step int, {numbers}")
