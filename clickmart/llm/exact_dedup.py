"""Exact deduplication of documents with two passes over a Bloom filter.

The first pass marks bits for every text's hash and keeps the bits that at least two rows marked. The
second pass looks every row up in that filter. A row without a twin almost never finds all its bits
marked and passes straight through; only the other rows are shuffled by their full SHA-256 hash, which
decides. The filter has a fixed number of bits, so its broadcast is bounded (16 MB by default). More rows than
it is made for let more single rows through to the exact step, and change no result.

Everything runs as DataFrame expressions inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.operators.skew import ROWS_PER_TASK, hot_counted_keys, salted_join
from clickmart.session import store_rows

FILTER_BITS = 1 << 27
HASHES = 2


def _positions(filter_bits: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64("text_sha256", F.lit(i)), F.lit(filter_bits)) + 1 for i in range(HASHES)
    ]


def _marked(bitmap: Column, position: Column) -> Column:
    """Whether a position's bit is set in its bitmap; false where the filter has no such bitmap."""
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("long"), F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))


def find_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    filter_bits: int = FILTER_BITS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical byte for byte; a null text counts as empty. Of equal texts
    the row with the largest id stays, and ``keep_id`` names it. Rows that repeat an id are
    counted like any others and share its verdict. An empty table gives an empty result. Other columns
    are ignored.
    """
    hashed = store_rows(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("text_sha256"),
        ),
        "text-hashes",
    )
    repeated_bits = (
        hashed.select(F.explode(F.array(*_positions(filter_bits))).alias("position"))
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
    )
    bloom = (
        repeated_bits.groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap"))
    )
    bloom = store_rows(bloom, "repeated-bits")
    looked_up = hashed
    for i, position in enumerate(_positions(filter_bits)):
        part = F.broadcast(bloom.select(F.col("bucket").alias(f"bucket{i}"), F.col("bitmap").alias(f"bitmap{i}")))
        looked_up = looked_up.withColumn(f"bucket{i}", F.bitmap_bucket_number(position)).join(
            part, f"bucket{i}", "left"
        )
    marked = [_marked(F.col(f"bitmap{i}"), p) for i, p in enumerate(_positions(filter_bits))]
    maybe_repeated = marked[0]
    for other in marked[1:]:
        maybe_repeated = maybe_repeated & other
    looked_up = looked_up.select("doc_id", "text_sha256", maybe_repeated.alias("maybe_repeated"))

    single = looked_up.where(~F.col("maybe_repeated")).select(
        "doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    suspects = looked_up.where("maybe_repeated").select("doc_id", "text_sha256")
    groups = store_rows(
        suspects.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        ),
        "text-groups",
    )
    hot = hot_counted_keys(groups, "text_sha256", "group_size", rows_per_task)
    decided = salted_join(suspects, groups, "text_sha256", hot, ["doc_id"])
    return single.unionByName(decided).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the largest id stays."""
    dropped = find_copies(docs, id_column, text_column).where("not kept").select(
        F.col("doc_id").alias("_dropped_id")
    )
    return docs.join(dropped, docs[id_column] == F.col("_dropped_id"), "left_anti")
