"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least 0.75. The
join is size-aware. Large sets enter inverted lists by their rarest shingles; any two similar sets meet
in at least one list. Small sets enter lists by every pair of their rarest shingles, which are more
selective but grow with the square of the set; the size where one way gives over to the other is the one
with the lowest estimated cost for the sizes at hand.

No list is expanded into all its pairs:

1. Identical sets are one set from the start.
2. Each set of a list is compared with the list's most central set, the one that shares most with all
   others. Edited copies of one text fall into one component here.
3. Only sets of a list that are still in different components are compared with each other, in blocks:
   a row holds two blocks of sets, and a task returns the pairs that pass the bitmap test.

This finds the groups without most of the links inside them. All links of a document lie in its group, so they
are counted afterwards: the sets of a group are compared in blocks, each pair once, and a task returns sums per
document instead of pairs.

Candidates pass a bitmap test that never loses a link, and then an exact comparison of their whole texts.
Shingles that repeat within single batches of documents count as common and are used last, so a line or
passage that many documents share opens no long lists; which shingles those are affects speed alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.graphs import connected_components
from clickmart.llm.words import WHITE_SPACE, mix, shingle_sets, text_slices, words
from clickmart.operators.skew import hot_counted_keys, salted_join
from clickmart.session import store_rows

SHINGLE_WORDS = 5
# Bound on the common shingles that every task gets (8 bytes each).
COMMON_SHINGLES = 500_000
# Sets of a batch that a shingle must be in to be common.
COMMON_SETS = 3
# What a single-shingle list entry costs against a pair entry, as its lists are longer.
LIST_COST = 4
LARGEST_SMALL = 64
# Sets that are compared at once with as many others.
BLOCK_SETS = 512
# Shingles of a block whose whole sets are compared, and how many of them at once.
BLOCK_SHINGLES = 1 << 18
SHINGLE_COLUMNS = 4096


def _least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set it links with."""
    return -(-3 * n // 4)


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for piece in text_slices(column):
        yield from shingle_sets(words(piece, WHITE_SPACE), SHINGLE_WORDS)


def _survey(docs: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Common shingles, and the number of sets of each small size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = list(_sets(batch.column(0)))
            sizes = np.bincount([len(s) for s in held if len(s) <= 2 * LARGEST_SMALL], minlength=1)
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            shingles, n = shingles[n >= COMMON_SETS].view(np.int64), n[n >= COMMON_SETS]
            is_size = np.arange(len(shingles) + len(sizes)) >= len(shingles)
            columns = [is_size, np.append(shingles, np.arange(len(sizes))), np.append(n, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["is_size", "key", "sets"])

    found = docs.select("text").mapInArrow(count, "is_size boolean, key long, sets long")
    found = store_rows(found.groupBy("is_size", "key").agg(F.sum("sets").alias("sets")), "common-shingles")
    common = found.where("not is_size").orderBy(F.desc("sets"), "key").limit(COMMON_SHINGLES).select("key").toPandas()
    common = np.sort(common["key"].to_numpy(dtype=np.int64).view(np.uint64))
    return common, {key: n for key, n in found.where("is_size").select("key", "sets").collect()}


def cheapest_boundary(sizes: dict[int, int]) -> int:
    """The largest set that is joined by pairs of shingles, given the number of sets of each size."""

    def cost(boundary: int) -> int:
        total = 0
        for n, sets in sizes.items():
            prefix = n - _least_overlap(n) + 1
            total += sets * (n <= boundary * 4 // 3) * prefix * (prefix + 1) // 2
            total += sets * (n > boundary) * prefix * LIST_COST
        return total

    return min(range(LARGEST_SMALL + 1), key=cost)


@lru_cache(maxsize=256)
def _pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def signatures(shingles: np.ndarray, common: np.ndarray, boundary: int) -> np.ndarray:
    """Keys of the lists that a set enters; two sets that link share at least one.

    Shingles have one order for all sets: common ones last, then by key. Two sets that share ``o`` shingles
    share one among the first ``n - o + 1`` of each, and two among the first ``n - o + 2``.
    """
    n = len(shingles)
    if n < 2:
        return shingles[:0]
    if len(common):
        is_common = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
        shingles = np.concatenate([shingles[~is_common], shingles[is_common]])
    prefix, out = n - _least_overlap(n) + 1, []
    if n > boundary:
        out.append(shingles[:prefix])
    if n <= boundary * 4 // 3:
        first, second = _pairs(min(n, prefix + 1))
        out.append(mix(shingles[first] * np.uint64(0x9E3779B97F4A7C15) + shingles[second]))
    return np.concatenate(out)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """One bit per hash place, set where an odd number of shingles falls; about one to two bits a shingle."""
    bits = 64
    while bits < len(shingles):
        bits *= 2
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _fold(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of half the size; parity survives folding."""
    half = bits.shape[-1] // 2
    return bits[..., :half] ^ bits[..., half:]


def may_link(size: int, bits: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether a set may link with others; false only if it can't.

    Bitmaps (as 64-bit words) differ in no more places than their sets do. Sets whose bitmaps differ
    more than twofold in size are too unlike in size to link.
    """
    if len(bits) > 2 * others.shape[1] or others.shape[1] > 2 * len(bits):
        return np.zeros(len(sizes), dtype=bool)
    if len(bits) > others.shape[1]:
        bits = _fold(bits)
    elif len(bits) < others.shape[1]:
        others = _fold(others)
    differ = np.bitwise_count(bits ^ others).sum(axis=1, dtype=np.int64)
    return (7 * differ <= size + sizes) & (4 * np.minimum(size, sizes) >= 3 * np.maximum(size, sizes))


def _passing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that pass the bitmap test."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n_a, bits_a, n_b, bits_b in zip(*(c.to_pylist() for c in batch.columns[2:])):
                a, b = np.frombuffer(bits_a, dtype=np.uint64), np.frombuffer(bits_b, dtype=np.uint64)
                kept.append(bool(may_link(n_a, a, np.array([n_b]), b[None, :])[0]))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    tested = pairs.join(_side("a", sets, "n", "bits"), "a").join(_side("b", sets, "n", "bits"), "b")
    tested = tested.select("a", "b", "n_a", "bits_a", "n_b", "bits_b")
    return tested.mapInArrow(test, f"a {kind}, b {kind}")


def _passing_across(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that share a list but no component and pass the bitmap test.

    ``lists`` has a row (key, id, component) for each entry. Lists that mostly hold one component are taken
    together, so its sets are compared with the others once and not once per list.
    """
    held = lists.groupBy("key", "component").agg(F.count(F.lit(1)).alias("sets"))
    kinds = held.groupBy("key").agg(
        F.max_by("component", F.struct("sets", "component")).alias("main"),
        (2 * F.max("sets") >= F.sum("sets")).alias("mostly_main"),
        F.count(F.lit(1)).alias("groups"),
    )
    mixed = lists.join(kinds.where("groups > 1"), "key")
    place = F.struct("mostly_main", F.when(F.col("mostly_main"), F.col("main")).otherwise(F.col("key")).alias("name"))
    members = mixed.select(place.alias("place"), "id", "component")
    members = store_rows(members.distinct(), "mixed-lists")
    blocks = members.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    member = F.struct("id", "component", "n", "bits")
    blocks = (
        members.join(blocks, "place")
        .join(sets, "id")
        .groupBy("place", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
        .agg(F.collect_list(member).alias("members"))
    )
    blocks = store_rows(blocks, "blocks")
    other = blocks.select("place", F.col("block").alias("block_b"), F.col("members").alias("members_b"))
    paired = blocks.join(other, "place").where("block <= block_b").select("members", "members_b")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for left, right in zip(batch.column(0), batch.column(1)):
                by_size = defaultdict(list)
                for y in right.as_py():
                    by_size[len(y["bits"])].append(y)
                tables = [
                    (
                        [y["id"] for y in ys],
                        np.array([y["component"] for y in ys]),
                        np.array([y["n"] for y in ys]),
                        np.frombuffer(b"".join(y["bits"] for y in ys), dtype=np.uint64).reshape(len(ys), -1),
                    )
                    for ys in by_size.values()
                ]
                for x in left.as_py():
                    own = np.frombuffer(x["bits"], dtype=np.uint64)
                    for ids, components, sizes, bits in tables:
                        near = may_link(x["n"], own, sizes, bits) & (components != x["component"])
                        for i in np.flatnonzero(near).tolist():
                            found.add((min(x["id"], ids[i]), max(x["id"], ids[i])))
            a, b = zip(*sorted(found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return paired.mapInArrow(test, "a long, b long").distinct()


def _side(name: str, table: DataFrame, *columns: str) -> DataFrame:
    return table.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared by their whole texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(_sets(batch.column(2)), _sets(batch.column(3))):
                shared = len(a) + len(b) - len(np.union1d(a, b))
                kept.append(100 * shared >= 75 * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    pairs = store_rows(pairs, "candidates")
    texts = pairs.join(_side("a", docs, "text"), "a").join(_side("b", docs, "text"), "b")
    return store_rows(texts.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}"), "links")


def shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets numbered ``left`` shares with each of those numbered ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one set alone only counts towards what the set shares with itself.
    several = held[column] > 1
    owner, column = owner[several], (np.cumsum(held > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), dtype=np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLE_COLUMNS):
        begin, end = np.searchsorted(column, [first, first + SHINGLE_COLUMNS])
        holds = np.zeros((len(sets), int(column[end - 1]) + 1 - first), dtype=np.float32)
        holds[owner[begin:end], column[begin:end] - first] = 1
        shared += (holds[left] @ holds[right].T).astype(np.int64)
    return shared


def _block_links(sets: list[np.ndarray], documents: np.ndarray, blocks: np.ndarray, one_block: bool) -> np.ndarray:
    """For each set, the documents it links with: inside its block, or in the other of two blocks."""
    links = np.zeros(len(sets), dtype=np.int64)
    left = np.flatnonzero(blocks == blocks.min())
    right = left if one_block else np.flatnonzero(blocks != blocks.min())
    if not len(right):
        return links
    sizes, shared = np.array([len(s) for s in sets]), shared_shingles(sets, left, right)
    linked = 100 * shared >= 75 * (sizes[left][:, None] + sizes[right] - shared)
    if one_block:
        np.fill_diagonal(linked, False)
    else:
        links[right] = documents[left] @ linked
    links[left] = linked @ documents[right]
    return links


def _with_links(named: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``links`` to the rows (same, rows, component_id) of all distinct sets: the links of a document that
    has the set, to others with the same set and to those with similar ones."""
    held = profiles.where("same is not null").groupBy("same")
    held = held.agg(F.min("id").alias("id"), F.count_distinct("id").alias("documents"), F.max("n").alias("n"))
    held = store_rows(named.join(held, "same"), "sets-in-groups")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    groups = held.groupBy("component_id").agg(F.count(F.lit(1)).alias("sets"), blocks.alias("blocks")).where("sets > 1")
    hot = hot_counted_keys(groups, "component_id", "sets")
    members = salted_join(
        held.select("component_id", "id", "documents"), groups.select("component_id", "blocks"), "component_id", hot, ["id"]
    )
    members = store_rows(members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")), "sets-to-compare")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    compared = (
        members.join(docs, "id")
        .select("component_id", "block", F.struct("id", "documents", "block", "text").alias("member"), other)
        .groupBy("component_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_set("member").alias("members"))
        .select("members", F.expr("low = high").alias("one_block"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, documents, blocks, texts = batch.column(0).flatten().flatten()
            documents, blocks = documents.to_numpy(), blocks.to_numpy()
            sets, links, first = _sets(texts), np.zeros(len(ids), dtype=np.int64), 0
            for size, one_block in zip(batch.column(0).value_lengths().to_pylist(), batch.column(1).to_pylist()):
                own = slice(first, first + size)
                links[own] = _block_links(list(islice(sets, size)), documents[own], blocks[own], one_block)
                first += size
            yield pa.RecordBatch.from_arrays([ids, pa.array(links)], ["id", "others"])

    kind = docs.schema["id"].dataType.simpleString()
    others = compared.mapInArrow(count, f"id {kind}, others long").groupBy("id").agg(F.sum("others").alias("others"))
    links = F.coalesce("others", F.lit(0)) + F.col("documents") - 1
    return store_rows(held.join(others, "id", "left").select("same", "rows", "component_id", links.alias("links")), "link-counts")


def find_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", count_links: bool = True
) -> DataFrame:
    """``doc_id, n_shingles, component_id, links``: each document's set size, its group of near-duplicates and
    the number of other documents that it links with. Without ``count_links`` the last column is left out.

    Words are separated by white space, with A to Z in lower case. A text of fewer than five words is one
    shingle. A text without words, or a null text, has none and is alone in its group. A group holds all
    documents that links lead to, and is named by its smallest id. Rows that repeat an id are one
    document if their texts are equal. Ids are integers. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    common, sizes = _survey(docs)
    boundary = cheapest_boundary(sizes)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, same, bits, keys = [], [], [], []
            for shingles in _sets(batch.column(1)):
                n.append(len(shingles))
                same.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bits.append(parity_bitmap(shingles))
                keys.append(signatures(shingles, common, boundary).view(np.int64))
            ends = pa.array(np.append(0, np.cumsum([len(k) for k in keys])), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys)))
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(bits, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "same", "bits", "keys"])

    profiles = store_rows(
        docs.mapInArrow(profile, f"id {kind}, n long, same binary, bits binary, keys array<long>"), "shingle-sets"
    )
    classes = store_rows(
        profiles.where("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("rows")),
        "equal-sets",
    )
    distinct = profiles.join(classes.select("same", "id"), ["same", "id"], "left_semi").dropDuplicates(["id"])
    sets = store_rows(distinct.select("id", "n", "bits"), "distinct-sets")

    keys = profiles.select("same", "id", "keys").join(classes.select("same", "id"), ["same", "id"], "left_semi")
    entries = keys.select("id", F.explode("keys").alias("key"))
    lists = entries.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    entries = store_rows(entries.join(lists, "key"), "inverted-lists")
    central = entries.groupBy("id").agg(F.sum("sets").alias("shared"))
    centres = entries.join(central, "id").groupBy("key").agg(F.max_by("id", F.struct("shared", "id")).alias("centre"))
    stars = entries.join(centres, "key").where("id <> centre")
    stars = stars.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    links = _linked(_passing(stars, sets), docs)

    groups = connected_components(links)
    grouped = entries.join(groups, entries["id"] == groups["node"], "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    groups = connected_components(links.unionByName(_linked(_passing_across(grouped, sets), docs)))

    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "same", "rows", F.coalesce("component", "id").alias("component_id")
    )
    named = store_rows(named, "set-groups")
    found = ["component_id"]
    if count_links:
        named, found = _with_links(named, profiles, docs), ["component_id", "links"]
    hot = hot_counted_keys(named, "same", "rows")
    members = salted_join(profiles.where("same is not null").select("id", "n", "same"), named, "same", hot, ["id"])
    alone = profiles.where("same is null").select("id", "n", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("links"))
    return members.select("id", "n", *found).unionByName(alone.select("id", "n", *found)).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), *found
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays."""
    found = find_near_duplicates(docs, id_column, text_column, count_links=False)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs[id_column] == F.col("_dropped_id"), "left_anti")
