"""Token ids written as binary shards in training order.

Documents are packed into sequences of fixed length. A keyed Feistel permutation gives each sequence its slot
in the training order: the sequence's number is split in two halves that are mixed in turn, and numbers
that leave the range are mixed again until they are back inside ("cycle-walking"), so every slot is used
exactly once and no random order has to be stored or sorted. Range partitions then write the sequences to
shards of fixed stride: record ``i`` of a shard begins at byte ``i * stride``. A training job reads
shards front to back and can resume at any step from the step number alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.rows import placed
from clickmart.llm.words import mix
from clickmart.session import store_rows

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
ROUNDS = 6


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` under a permutation of 0 to ``size`` - 1 that ``key`` selects."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % (1 << 64)))
    slots, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & low
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & low)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= size]
    return slots.astype(np.int64)


def pack_sequences(encoded: DataFrame, end_token: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``tokens, doc_ids``: the documents of each partition one after the other, cut into sequences.

    An end token follows every document and fills the last sequence of a partition. ``tokens`` holds ``length``
    little-endian 16-bit ids. ``doc_ids`` lists the documents that a sequence holds tokens of.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, docs = np.zeros(0, dtype="<u2"), np.zeros(0, dtype=np.int64)

        def cut(whole: int) -> pa.RecordBatch:
            rows, own = tokens[: whole * length].reshape(whole, length), docs[: whole * length].reshape(whole, length)
            held = pa.array([own[i][np.flatnonzero(np.diff(own[i], prepend=own[i][0] - 1))] for i in range(whole)], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), held], ["tokens", "doc_ids"])

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                ids, lists = batch.column(0).slice(start, 1000), batch.column(1).slice(start, 1000)
                counts = np.diff(np.array(lists.offsets))
                ends = np.cumsum(counts + 1)
                new = np.full(ends[-1], end_token, dtype="<u2")
                is_text = np.ones(len(new), dtype=bool)
                is_text[ends - 1] = False
                new[is_text] = np.array(lists.flatten())
                tokens = np.concatenate([tokens, new])
                docs = np.concatenate([docs, np.repeat(np.array(ids, dtype=np.int64), counts + 1)])
                if whole := len(tokens) // length:
                    yield cut(whole)
                    tokens, docs = tokens[whole * length :], docs[whole * length :]
        if len(tokens):
            fill = length - len(tokens)
            tokens = np.append(tokens, np.full(fill, end_token, dtype="<u2"))
            docs = np.append(docs, np.full(fill, docs[-1]))
            yield cut(1)

    return encoded.select("doc_id", F.coalesce("token_ids", F.array().cast("array<int>"))).mapInArrow(
        pack, "tokens binary, doc_ids array<long>"
    )


def write_training_order(
    encoded: DataFrame,
    folder: str,
    key: int,
    end_token: int,
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write ``encoded`` (doc_id, token_ids) as shards below ``folder``; returns one row per sequence.

    The rows hold ``slot, shard, record, doc_ids, tokens_sha256``. ``folder`` is a path or URI that all
    executors reach. A shard appears under its name only when it is complete, and a task that runs again writes the
    same bytes, so lost executors leave no partial shard. ``index.json`` holds the sizes that a reader needs. Ids
    must be below 65,536. Empty documents are an end token; an empty table writes the index alone.
    """
    packed = pack_sequences(encoded, end_token, length).withColumn("_row_id", F.monotonically_increasing_id())
    packed = placed(store_rows(packed, "sequences", compression="zstd"), "number")
    total = packed.count()

    @F.pandas_udf("long")
    def slot_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    folder = qualified(encoded.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        shard, out, partial = None, None, None

        def finish() -> None:
            out.close()
            files.move(partial, f"{root}/shard-{shard:06d}.bin")

        for batch in batches:
            slots, tokens = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for slot, record in zip(slots.tolist(), tokens):
                if slot // shard_sequences != shard:
                    if out:
                        finish()
                    shard = slot // shard_sequences
                    partial = f"{root}/_partial-{shard:06d}-{uuid4().hex}"
                    out = files.open_output_stream(partial)
                out.write(record)
            digests = pa.array([sha256(record).hexdigest() for record in tokens])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(slots // shard_sequences), pa.array(slots % shard_sequences), batch.column(2), digests],
                ["slot", "shard", "record", "doc_ids", "tokens_sha256"],
            )
        if out:
            finish()

    files, root = _files(folder)
    files.create_dir(root, recursive=True)
    ordered = packed.select(slot_of("number").alias("slot"), "tokens", "doc_ids")
    ordered = ordered.repartitionByRange(F.floor(F.col("slot") / shard_sequences)).sortWithinPartitions("slot")
    written = store_rows(
        ordered.mapInArrow(write, "slot long, shard long, record long, doc_ids array<long>, tokens_sha256 string"), "shards"
    )
    index = {"sequences": total, "sequence_tokens": length, "stride": 2 * length, "shard_sequences": shard_sequences, "key": key}
    with files.open_output_stream(f"{root}/index.json") as out:
        out.write(json.dumps(index).encode())
    return written


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme and host that Spark itself would use for it.

    On a cluster a path without a scheme lies in the default file system, not on each executor's own disk.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def arrow_uri(folder: str) -> str:
    """The address by which Arrow knows a folder: ``s3a`` and ``s3n`` are Hadoop's names for S3."""
    scheme, colon, path = folder.partition(":")
    return f"s3:{path}" if colon and scheme in ("s3a", "s3n") else folder


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """A folder's file system and its path there.

    The environment gives access to object stores (such as ``AWS_ENDPOINT_URL``), not Spark's settings.
    """
    scheme, colon, path = folder.partition(":")
    if not colon:
        return fs.LocalFileSystem(), folder
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(arrow_uri(folder))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences in training order from ``first_slot`` on, read record by record."""
    files, root = _files(folder)
    with files.open_input_stream(f"{root}/index.json") as source:
        index = json.loads(source.read())
    slot = first_slot
    while slot < index["sequences"]:
        shard, record = divmod(slot, index["shard_sequences"])
        with files.open_input_file(f"{root}/shard-{shard:06d}.bin") as source:
            source.seek(record * index["stride"])
            while data := source.read(index["stride"]):
                yield np.frombuffer(data, dtype="<u2")
                slot += 1
