"""Mixing sources to target weights by fitting each source's word budget exactly.

Every source gets a target number of words. Its documents are taken whole as often as the target allows;
the rest of the budget is filled with single documents, chosen so that their lengths add up to it:

1. count the documents of each exact length,
2. take the same share of every length, then fill up with the longest that fit,
3. fit the last stretch of the budget by bounded-knapsack dynamic programming over the lengths left,
4. of each length, take as many documents as the fit says, in an order drawn from the seed.

Only (source, length, count) rows go through the fit, one source per task. Documents are numbered by a
distributed sort, so no task holds all documents of a source or of a length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.rows import numbered
from clickmart.session import store_rows

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# The stretch of a budget, in words, that dynamic programming fits.
FIT_WORDS = 1 << 16


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, fit_words: int = FIT_WORDS) -> np.ndarray:
    """How many documents of each length to take so that the lengths add up closest to ``budget``.

    ``lengths`` are distinct and positive; no length is taken more often than its count.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts.tolist()], dtype=np.int64)
    left = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths, kind="stable").tolist()
    for i in order:
        if left <= fit_words:
            break
        more = min(int(counts[i] - taken[i]), (left - fit_words) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])

    # Sums up to twice the rest are reachable or not, one bit each; ``step`` tells the item that
    # first reached a sum. A length that is free k times enters as items of 1, 2, 4, ... documents.
    limit = 2 * left + 1
    keep = (1 << (limit + 1)) - 1
    reached, step, items = 1, np.full(limit + 1, -1, dtype=np.int64), []
    for i in order:
        free, size, many = int(counts[i] - taken[i]), int(lengths[i]), 1
        while free > 0 and not reached >> left & 1:
            many = min(many, free)
            if many * size > limit:
                break
            new = (reached << many * size) & keep & ~reached
            if new:
                bits = np.frombuffer(new.to_bytes(limit // 8 + 1, "little"), dtype=np.uint8)
                step[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(items)
                reached |= new
            items.append((i, many))
            free -= many
            many *= 2
    sums = np.flatnonzero(np.append(True, step[1:] >= 0))
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        i, many = items[step[at]]
        taken[i] += many
        at -= many * int(lengths[i])
    return taken


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size): the words that each source gives to the mix.

    Sources in code-point order, null last, have the weights in turn and share ``share`` times all
    words. A target stops at ``most`` times its source; the others share what is over by weight.
    """
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int")
    )
    rated = numbered(sizes, [F.col("source").asc_nulls_last()], "_place").select(
        "source", "source_size", weight.alias("_weight"), (F.col("source_size") * most).alias("_most")
    )
    total = rated.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        over = F.col("_weight") * level > F.col("_most")
        full, free = rated.agg(
            F.sum(F.when(over, F.col("_most")).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("_weight")))
        ).first()
        raised = (total * share - full) / free if free else level
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("_weight") * level, F.col("_most"))
    return rated.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, size, source_size, target, taken``.

    ``size`` counts the document's words; a null or empty text has none and is never taken. ``taken``
    is ``size`` times the number of times the document is repeated. A null source is a source of
    its own. Documents of equal length are drawn in an order that depends on ``seed`` and the id alone.
    An empty table gives an empty result. Other columns are ignored.
    """
    sized = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("_draw", F.xxhash64("doc_id", F.lit(seed)))
    placed = store_rows(
        numbered(sized, [F.col("source"), F.col("size"), F.col("_draw"), F.col("doc_id")], "_place"), "sizes"
    )
    lengths = store_rows(
        placed.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"), F.min("_place").alias("_first")),
        "lengths",
    )
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = store_rows(source_targets(sizes, weights, share, most), "targets")

    def fit(rows):
        rows = rows.sort_values("size", ignore_index=True)
        total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        whole = int(target // total) if total else 0
        rows["whole"], rows["extra"] = whole, 0
        some = rows["size"] > 0
        if some.any():
            rest = round(target - whole * total)
            rows.loc[some, "extra"] = fit_counts(
                rows.loc[some, "size"].to_numpy(), rows.loc[some, "docs"].to_numpy(), rest
            )
        return rows.drop(columns="docs")

    def same(left, right, columns):
        return [left[c].eqNullSafe(right[c]) for c in columns]

    plan = lengths.join(targets, same(lengths, targets, ["source"])).select(lengths["*"], "source_size", "target")
    plan = store_rows(
        plan.groupBy("source").applyInPandas(
            fit,
            "source string, size long, _first long, source_size long, target double, whole long, extra long",
        ),
        "mix-plan",
    )
    times = F.col("whole") + (F.col("_place") - F.col("_first") < F.col("extra")).cast("long")
    return placed.join(plan, same(placed, plan, ["source", "size"])).select(
        "doc_id", placed["size"], "source_size", "target", (placed["size"] * times).alias("taken")
    )


def apply_mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it."""
    taken = mix_sources(docs, id_column, **options).where("taken > 0").select(
        F.col("doc_id").alias("_mixed_id"), (F.col("taken") / F.col("size")).cast("int").alias("_times")
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy")
    return docs.join(taken.distinct(), docs[id_column] == F.col("_mixed_id")).select(docs["*"], copies).drop("_copy")
