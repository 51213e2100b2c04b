"""Approximate nearest neighbours by cosine with robust-pruned graphs.

Distinct vectors are dealt to shards by hash. Each shard becomes a directed graph: vectors are inserted in
growing batches, a greedy search over the graph so far proposes neighbours, and pruning keeps an edge
only if no kept neighbour is clearly closer to its end than the vector itself. That leaves a few diverse edges
per vector. A query runs a beam search in every shard, and the best of all shards are its neighbours. Vectors
that point the same way share a place in the graph, as they would prune each other away; a search that finds the place
scores all of them.

Shards and blocks of queries have fixed sizes, so no task grows with the table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import store_rows

SHARD_VECTORS = 16_384
QUERY_BLOCK = 4_096
EDGES = 32
BEAM = 64
# Edges may be longer than the shortest way by this factor; larger values keep more of them.
RELAXED = 1.2
# Unit vectors closer than this point the same way but for rounding.
SAME_DIRECTION = 1e-6
_CHUNK = 512
_SCORED = 1 << 16


class Graph(NamedTuple):
    """Unit vectors, up to ``EDGES`` neighbours of each (-1 where there are fewer), and where to start."""

    unit: np.ndarray
    edges: np.ndarray
    entry: int


def beam_search(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors closest to each query that a greedy search finds, nearest first, and their cosines."""
    n, lines = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, width), -1)
    near = np.full((n, width), -np.inf, dtype=np.float32)
    seen = np.ones((n, width), dtype=bool)
    ids[:, 0], near[:, 0], seen[:, 0] = graph.entry, queries @ graph.unit[graph.entry], False
    active = np.arange(n)
    while len(active):
        own, rows = ids[active], np.arange(len(active))
        at = np.argmin(seen[active], axis=1)
        seen[active, at] = True
        found = graph.edges[own[rows, at]]
        fresh = (found >= 0) & ~(found[:, :, None] == own[:, None, :]).any(axis=2)
        cosine = np.einsum("qed,qd->qe", graph.unit[found], queries[active])
        cosine[~fresh] = -np.inf
        all_near = np.concatenate([near[active], cosine], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        take = lambda old, new: np.take_along_axis(np.concatenate([old, new], axis=1), best, axis=1)
        near[active], ids[active] = take(near[active], cosine), take(own, np.where(fresh, found, -1))
        seen[active] = take(seen[active], ~fresh)
        active = active[~seen[active].all(axis=1)]
    return ids, near


def prune(unit: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``EDGES`` diverse neighbours for each point from its row of candidates (-1: none)."""
    out = np.full((len(points), EDGES), -1)
    for start in range(0, len(points), _CHUNK):
        own, some = points[start : start + _CHUNK], candidates[start : start + _CHUNK]
        vectors = unit[some]
        away = np.maximum(0, 2 - 2 * np.einsum("pcd,pd->pc", vectors, unit[own]))
        away[(some < 0) | (some == own[:, None])] = np.inf
        between = np.maximum(0, 2 - 2 * np.einsum("pcd,ped->pce", vectors, vectors))
        rows = np.arange(len(own))
        for edge in range(EDGES):
            best = np.argmin(away, axis=1)
            left = np.isfinite(away[rows, best])
            if not left.any():
                break
            out[start + rows[left], edge] = some[rows[left], best[left]]
            covered = RELAXED**2 * between[rows, best] <= away
            covered[rows, best] = True
            away[covered & left[:, None]] = np.inf
    return out


def build_graph(unit: np.ndarray, seed: int = 0) -> Graph:
    """Insert unit vectors in random order, each batch as large as the graph so far (at most 2,048)."""
    n = len(unit)
    entry = int(np.argmax(unit @ unit.mean(axis=0)))
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    graph, done = Graph(unit, np.full((n, EDGES), -1), entry), 1
    while done < n:
        new = order[done : done + min(done, 2048)]
        found = np.concatenate([beam_search(graph, unit[new[i : i + _CHUNK]], BEAM)[0] for i in range(0, len(new), _CHUNK)])
        if done < BEAM:
            found = np.tile(order[: done + len(new)], (len(new), 1))
        graph.edges[new] = prune(unit, new, found)
        # Edges lead back as well; a vector with too many is pruned again.
        start, end = np.repeat(new, EDGES), graph.edges[new].ravel()
        start, end = start[end >= 0], end[end >= 0]
        ends, begin, counts = np.unique(np.sort(end), return_index=True, return_counts=True)
        back = np.full((len(ends), counts.max()), -1)
        by_end = np.argsort(end, kind="stable")
        row = np.repeat(np.arange(len(ends)), counts)
        back[row, np.arange(len(end)) - begin[row]] = start[by_end]
        for width in range(0, back.shape[1], BEAM):
            some = back[:, width : width + BEAM]
            held = np.flatnonzero((some >= 0).any(axis=1))
            graph.edges[ends[held]] = prune(unit, ends[held], np.concatenate([graph.edges[ends[held]], some[held]], axis=1))
        done += len(new)
    return graph


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def by_direction(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which vectors of one direction are neighbours, and where each direction starts in it.

    Equal directions have almost equal products with any fixed vector. A direction may still be split where
    another one has the same product; its parts are then places of their own.
    """
    order = np.argsort(unit @ np.random.default_rng(1).normal(size=unit.shape[1]), kind="stable")
    apart = np.linalg.norm(np.diff(unit[order], axis=0), axis=1) > SAME_DIRECTION
    return order, np.flatnonzero(np.concatenate([[True], apart]))


def _repeated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the running number within it."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, nearest first.

    ``score`` is the cosine in double precision, ties go to the smaller id, and a row is no neighbour of
    its own id. Vectors that are null, all zero, or hold null or non-finite numbers take no part. Vectors
    only meet vectors of their own length. Rows that repeat an id with the same vector count once. Other columns
    are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(finite & F.exists("vector", lambda x: x != 0)).distinct()
        return rows.withColumn("length", F.size("vector"))

    # Copies of a vector are one vector with its k + 1 smallest ids; no query needs more.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = usable(vectors).withColumn("_n", smallest).where(F.col("_n") <= k + 1)
    distinct = distinct.groupBy("length", "vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = store_rows(distinct, "distinct-vectors")
    counts = distinct.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).cast("int").alias("shards"))
    counts = store_rows(counts, "shard-counts")
    dealt = distinct.join(F.broadcast(counts), "length").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(_matrix(rows["vector"]))
        order, first = by_direction(unit)
        rows = rows.iloc[order]
        graph = build_graph(unit[order[first]].astype(np.float32))
        ids = rows["ids"].map(list)
        copies = np.full((len(rows), k + 1), -1, dtype=np.int64)
        for i, own in enumerate(ids):
            copies[i, : len(own)] = own
        held = np.array([len(own) for own in ids], dtype=np.int32)
        parts = [_matrix(rows["vector"]), first, graph.edges.astype(np.int32), copies, held]
        return pd.DataFrame(
            [[rows["length"].iloc[0], rows["shard"].iloc[0], graph.entry, *[p.tobytes() for p in parts]]],
            columns=["length", "shard", "entry", "vectors", "first", "edges", "copies", "held"],
        )

    graphs = dealt.groupBy("length", "shard").applyInPandas(
        build, "length int, shard int, entry int, vectors binary, first binary, edges binary, copies binary, held binary"
    )
    graphs = store_rows(graphs, "vector-graphs")

    asked = usable(queries)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        packed = [rows["length"].iloc[0], rows["id"].to_numpy(dtype=np.int64).tobytes(), _matrix(rows["vector"]).tobytes()]
        return pd.DataFrame([packed], columns=["length", "query_ids", "query_vectors"])

    packed = (
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("length", "block")
        .applyInPandas(pack, "length int, query_ids binary, query_vectors binary")
        .join(F.broadcast(counts), "length")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )

    def best_of(own: np.ndarray, a: np.ndarray, b: np.ndarray, copies: np.ndarray, held: np.ndarray) -> pd.DataFrame:
        """The best ``k`` per query of pairs of a query and a vector, the vector standing for all its copies."""
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        at, nth = _repeated(held)
        out = pd.DataFrame({"query_id": own[at], "vec_id": copies[at, nth], "score": score[at]})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)

    def search(batches):
        for batch in batches:
            for row in batch.itertuples():
                original = np.frombuffer(row.vectors, dtype=np.float32).reshape(-1, row.length)
                first = np.frombuffer(row.first, dtype=np.int64)
                members = np.diff(first, append=len(original))
                edges = np.frombuffer(row.edges, dtype=np.int32).reshape(len(first), -1)
                copies = np.frombuffer(row.copies, dtype=np.int64).reshape(len(original), -1)
                held = np.frombuffer(row.held, dtype=np.int32)
                graph = Graph(_unit(original[first]).astype(np.float32), edges, row.entry)
                ids = np.frombuffer(row.query_ids, dtype=np.int64)
                asked = np.frombuffer(row.query_vectors, dtype=np.float32).reshape(-1, row.length)
                for start in range(0, len(ids), _CHUNK):
                    own, wanted = ids[start : start + _CHUNK], asked[start : start + _CHUNK]
                    found, _ = beam_search(graph, _unit(wanted).astype(np.float32), BEAM)
                    line, column = np.nonzero(found >= 0)
                    place = found[line, column]
                    # Places are scored in pieces of about equal size, however many vectors share one.
                    ends = np.cumsum(members[place])
                    for piece in np.split(np.arange(len(place)), np.flatnonzero(np.diff(ends // _SCORED)) + 1):
                        at, nth = _repeated(members[place[piece]])
                        query, hit = line[piece][at], first[place[piece]][at] + nth
                        a, b = wanted[query].astype(np.float64), original[hit].astype(np.float64)
                        yield best_of(own[query], a, b, copies[hit], held[hit])

    searched = packed.join(graphs, ["length", "shard"]).repartition(F.col("shard"), F.xxhash64("query_ids"))
    found = searched.mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
