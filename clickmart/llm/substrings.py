"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that starts at two or more places is found, and all bytes it covers are
removed. The work is dealt out by content, so no task needs an index of the whole corpus:

1. The least hash among the 128-byte windows of a string names its group. Equal strings have equal
   groups, and neighbouring strings mostly share theirs, so a text falls into a few segments per 400 bytes.
2. Segments are counted; equal ones are one text with a count. A group with a single text needs no index,
   unless its least hash comes up twice in that text, which may then repeat itself.
3. The different segments of a group meet in one task. Their Burrows-Wheeler transform gives the common prefixes of
   neighbouring suffixes by breadth-first backward extension: prefixes of value 0 first, then 1, and so
   on. It stops at ``length``; what is still undivided then are the strings that repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.words import Keys, Slice, text_slices
from clickmart.session import store_rows

LENGTH = 400
WINDOW = 128
# Text bytes of whole groups that one index takes.
INDEX_BYTES = 1 << 20


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width`` - 1 after it."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments(piece: Slice, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Row, group, content key, first start, number of starts and places of the group's hash of each segment."""
    table = Keys(piece.data)
    window = min(WINDOW, length)
    hashes = table.windows(window)
    group = _least_of_next(hashes, length - window + 1)
    starts = np.maximum(np.diff(piece.offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(starts)), starts)
    at = np.arange(len(row)) + np.repeat(piece.offsets[:-1] - (np.cumsum(starts) - starts), starts)
    group = group[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (group[1:] != group[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    begin = at[first]
    held = np.add.reduceat(hashes[at] == group, first) if len(first) else first
    after = np.arange(length - window)
    for some in range(0, len(first), 4096):
        part = slice(some, some + 4096)
        held[part] += (hashes[(begin + count)[part, None] + after] == group[first[part], None]).sum(axis=1)
    content = table.of(begin, begin + count + length - 1)
    return row[first], group[first], content, begin - piece.offsets[row[first]], count, held


def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` in the order of their first ``depth`` bytes at least."""
    n, known = len(text), 7
    rank = np.zeros(n, dtype=np.int64)
    padded = np.append(text.astype(np.int64), np.zeros(known, dtype=np.int64))
    for i in range(known):
        rank = rank << 8 | padded[i : i + n]
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        rank[order] = np.append(1, 1 + np.cumsum(ordered[1:] != ordered[:-1]))
        if known >= depth or rank.max() == n:
            return order
        rank *= n + 1
        rank[: max(0, n - known)] += rank[known:] // (n + 1)
        known *= 2


def equal_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and the class of each; classes share their first ``length`` bytes.

    ``apart`` marks where a suffix and the one before it in order share fewer bytes. Such a place with a
    common prefix of ``value`` bytes lies between two suffixes; putting the same byte before both gives a
    place of ``value`` + 1. Each round takes all places of one value and extends them backwards, so every place
    is found once, in the order of its value.
    """
    order = _sorted_suffixes(text, length)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    extended = np.empty(len(order), dtype=np.int64)
    extended[by_byte] = np.arange(len(order))
    previous = np.full(len(order), -1)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous[by_byte[1:][same]] = by_byte[:-1][same]

    first = text[order]
    apart = np.append(True, first[1:] != first[:-1])
    places = np.flatnonzero(apart)
    for _ in range(1, length):
        if not len(places):
            break
        every = np.append(np.flatnonzero(apart), len(order))
        widths = every[np.searchsorted(every, places) + 1] - places
        place = np.repeat(places, widths)
        inside = place + np.arange(len(place)) - np.repeat(np.cumsum(widths) - widths, widths)
        found = extended[inside[previous[inside] < place]]
        places = np.unique(found[~apart[found]])
        apart[places] = True
    return order, np.cumsum(apart) - 1


def repeated_starts(texts: list[bytes], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes start anywhere else.

    ``counts`` says how often each text occurs; each is at least ``length`` bytes long.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    # Bytes from 1 up; a 0 ends each text. UTF-8 has no byte 255, so nothing overflows.
    data = np.frombuffer(b"\xff".join([*texts, b""]), dtype=np.uint8) + np.uint8(1)
    ends = np.cumsum(sizes)
    order, group = equal_prefixes(data, length)
    owner = np.repeat(np.arange(len(texts)), sizes)
    weight = np.where(np.arange(len(data)) + length < ends[owner], counts[owner], 0)
    often = np.bincount(group, weights=weight[order]) > 1
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order] = often[group]
    repeated &= weight > 0
    return [own[: size - length] for own, size in zip(np.split(repeated, ends[:-1]), sizes.tolist())]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end (exclusive) of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def remove_repeated(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH
) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: each text as UTF-8 without the bytes that repeated strings cover.

    A byte goes when it lies in a string of ``length`` bytes that also starts at another place, in the same text or
    another; overlaps count, and all strings are judged on the input. ``spans`` lists the maximal removed runs
    (first byte, end) in order. A null text counts as empty. A text shorter than ``length`` stays whole.
    Rows that repeat an id must repeat its text; then both texts go. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                row, group, content, first, starts, held = segments(piece, length)
                columns = [batch.column(0).take(pa.array(row + piece.first))]
                columns += [pa.array(c) for c in (group.view(np.int64), content.view(np.int64), first, starts, held)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "group", "content", "first", "starts", "held"])

    places = store_rows(
        docs.mapInArrow(cut, f"doc_id {kind}, group long, content long, first long, starts long, held long"), "segments"
    )
    contents = places.groupBy("group", "content").agg(
        F.count(F.lit(1)).alias("times"), F.max("held").alias("held"), F.min(F.struct("doc_id", "first", "starts")).alias("sample")
    )
    groups = contents.groupBy("group").agg(
        F.sum("times").alias("all"), ((F.count(F.lit(1)) > 1) | (F.max("held") > 1)).alias("indexed")
    )
    contents = contents.join(groups.where("all > 1 or indexed"), "group")
    contents = contents.select("group", "content", "times", "indexed", "sample.*")
    contents = store_rows(contents, "repeated-groups")

    wanted = contents.where("indexed").groupBy("doc_id").agg(
        F.collect_list(F.struct("group", "content", "times", "first", "starts")).alias("parts")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column(0), batch.column(1)):
                data = text.as_py().encode()
                for p in parts.as_py():
                    rows.append((p["group"], p["content"], p["times"], data[p["first"] : p["first"] + p["starts"] + length - 1]))
            yield pa.RecordBatch.from_pylist([dict(zip(part_schema.names, r)) for r in rows], part_schema)

    part_schema = pa.schema([("group", pa.int64()), ("content", pa.int64()), ("times", pa.int64()), ("data", pa.binary())])
    one_row = docs.where("text is not null").join(wanted, "doc_id").dropDuplicates(["doc_id"])
    parts = one_row.select("text", "parts").mapInArrow(extract, "group long, content long, times long, data binary")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(rows: list[tuple]) -> pa.RecordBatch:
            found = repeated_starts([r[3] for r in rows], np.array([r[2] for r in rows]), length)
            out = [(r[0], r[1], b, e) for r, own in zip(rows, found) for b, e in zip(*(x.tolist() for x in _runs(own)))]
            columns = list(zip(*out)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["group", "content", "begin", "end"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > INDEX_BYTES and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield search(rows)

    found = parts.repartition("group").sortWithinPartitions("group").mapInArrow(
        index, "group long, content long, begin long, end long"
    )
    alone = contents.where("not indexed").select("group", "content", F.lit(0).cast("long").alias("begin"), F.col("starts").alias("end"))
    found = store_rows(found.unionByName(alone), "repeated-strings")
    spans = places.join(found, ["group", "content"]).groupBy("doc_id").agg(
        F.collect_set(F.struct((F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end") + length - 1).alias("end"))).alias("covered")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                sizes, removed, kept = np.diff(piece.offsets), [], []
                for row, covered in enumerate(batch.column(2).slice(piece.first, piece.last - piece.first)):
                    data = piece.data[piece.offsets[row] : piece.offsets[row + 1]]
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    for span in covered.as_py() or []:
                        change[span["begin"]] += 1
                        change[span["end"]] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    removed.append([{"begin": b, "end": e} for b, e in zip(*(x.tolist() for x in _runs(gone)))])
                    kept.append(data[~gone].tobytes())
                ids = batch.column(0).slice(piece.first, len(kept))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(removed, span_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    span_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, spans array<struct<begin:bigint, end:bigint>>, kept binary"
    )
