"""Joining many rows to one row per key when a few keys hold a large share of the rows.

One crawler click, or one busy account, can hold a tenth of all events. Joining events to one device
row per click on the click id would send all of that click's events to one task. Adaptive execution
cannot split that partition when the one-row side comes straight out of an aggregation on the same
key, so the split is explicit:

* ``hot_keys`` counts rows per key (a partial aggregate on one column) and keeps the keys with more
  rows than one task should take, each with the number of salts that spreads its rows at that many per
  task.
* ``salted_join`` gives every row of a hot key a salt from a hash of its own columns and repeats the
  key's single dimension row once per salt; the join then runs on (key, salt). Keys that are not hot
  keep salt 0 and join exactly as before.

The hot keys are broadcast. Their number is bounded: a hot key holds more than ``rows_per_task`` rows
and more than one in ``MAX_HOT_KEYS`` of all rows, so there are fewer than ``MAX_HOT_KEYS`` of them at
any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that one join task should take at most, and the bound on the number of hot keys.
ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 100_000
SALT = "_salt"
SALTS = "_salts"


def hot_counted_keys(
    counts: DataFrame, key: str, rows: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """(key, number of salts) for the hot keys of a table that has one row and a row count per key."""
    least = F.greatest(F.lit(rows_per_task), F.ceil(F.sum(rows) / F.lit(MAX_HOT_KEYS)))
    limit = counts.agg(least).scalar()
    salts = F.ceil(F.col(rows) / F.lit(rows_per_task)).cast("int")
    return counts.where((F.col(rows) > rows_per_task) & (F.col(rows) > limit)).select(key, salts.alias(SALTS))


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """(key, number of salts) for the keys of ``df`` that hold more rows than one task should take."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return hot_counted_keys(counts, key, "_n", rows_per_task)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot: DataFrame,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to ``dimension`` (one row per key) with the rows of hot keys spread out.

    ``hot`` comes from ``hot_keys``; its size is bounded as described there, so it is broadcast.
    ``salt_columns`` are fact columns hashed to pick a row's salt.
    """
    flags = F.broadcast(hot)
    salted_facts = facts.join(flags, key, "left").withColumn(
        SALT,
        F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.col(SALTS)).cast("int")
        ),
    ).drop(SALTS)
    copies = F.when(F.col(SALTS).isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col(SALTS) - 1)
    )
    salted_dimension = (
        dimension.join(flags, key, "left").withColumn(SALT, F.explode(copies)).drop(SALTS)
    )
    return salted_facts.join(salted_dimension, [key, SALT], how).drop(SALT)
