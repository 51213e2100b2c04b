"""Language identification by the nearest centroid.

A text becomes a vector of byte n-gram counts, dampened, weighted by inverse document frequency and scaled to
length 1. Each language has several centroids, found by spherical k-means among its own sample texts, so
that prose, lists and headlines need not share one. A text gets the language of the centroid with the
largest cosine. It is rejected when it lies farther from that centroid than nearly all texts the
centroid was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.rows import drawn_share
from clickmart.llm.words import lower, text_slices

DIMENSIONS = 4096
UNDETERMINED = "und"
# Bound on the texts per language that the centroids are made from.
SAMPLE_PER_LANGUAGE = 500
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[ord("a") : ord("z") + 1] = True
_BLANK = ord(" ")
_PLAIN = lower(np.arange(256, dtype=np.uint8))
_PLAIN[:128][~_LETTERS[_PLAIN[:128]]] = _BLANK


class LanguageModel(NamedTuple):
    languages: np.ndarray
    weights: np.ndarray
    centroids: np.ndarray
    least_cosine: np.ndarray


def ngram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the counts of its two- and three-byte strings by hash.

    Texts are lower-cased (A-Z), and every run of ASCII characters that are no letters is one blank.
    """
    for piece in text_slices(column):
        data = _PLAIN[piece.data]
        blank = data == _BLANK
        kept = np.append(True, ~(blank[1:] & blank[:-1])) if len(data) else blank
        starts = piece.offsets[:-1]
        kept[starts[starts < len(data)]] = True  # Whatever the text before it ends with.
        offsets = np.append(0, np.cumsum(kept))[piece.offsets]
        data = data[kept].astype(np.uint32)
        pairs = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] + data[2:] * np.uint32(0xC2B2AE35)
        pairs, triples = ((x ^ x >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(20) for x in (pairs, triples))
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            grams = np.concatenate([pairs[start : max(start, end - 1)], triples[start : max(start, end - 2)]])
            yield np.bincount(grams, minlength=DIMENSIONS)


def has_letter(column: pa.Array) -> Iterator[bool]:
    for piece in text_slices(column):
        letters = np.append(0, np.cumsum(_LETTERS[lower(piece.data)]))
        for row, found in enumerate((np.diff(letters[piece.offsets]) > 0).tolist()):
            yield found or bool(regex.search(r"\p{L}", piece.text(row).decode("utf-8", "replace")))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by spherical k-means, and the centroid of each vector."""
    centres = vectors[rng.choice(len(vectors), size=min(k, len(vectors)), replace=False)]
    for _ in range(20):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        held = np.unique(nearest)
        centres = _scaled(np.stack([vectors[nearest == c].sum(axis=0) for c in held]))
    return centres, np.argmax(vectors @ centres.T, axis=1)


def train_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    clusters: int = 4,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    rejected_share: float = 0.005,
    seed: int = 0,
) -> LanguageModel:
    """Centroids from the labelled rows of ``docs``; rows without a text or language are left out.

    About ``sample_per_language`` texts of each language, drawn by a hash of their ids, are turned into
    vectors by Spark tasks and gathered; that bounds what training holds at any corpus size. Without labelled
    texts every text is ``und``.
    """
    labelled = docs.select(
        F.col(language_column).alias("lang"), drawn_share(F.col(id_column), seed).alias("draw"), F.col(text_column).alias("text")
    ).where("lang is not null and length(text) > 0")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return LanguageModel(np.array([UNDETERMINED]), np.zeros(DIMENSIONS), np.zeros((1, DIMENSIONS)), np.ones(1))
    limits = {r.lang: min(1.0, sample_per_language / r.n) for r in counts}
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("lang"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [c.astype(np.int32).tobytes() for c in ngram_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], ["lang", "counts"])

    drawn = labelled.where(F.col("draw") < limit).select("lang", "text")
    rows = sorted(drawn.mapInArrow(vectors, "lang string, counts binary").collect())
    languages = np.array([r.lang for r in rows])
    counts = np.stack([np.frombuffer(r.counts, dtype=np.int32) for r in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    vectors_ = _scaled(np.log1p(counts) * weights)
    rng, out = np.random.default_rng(seed), []
    for language in sorted(limits):
        own = vectors_[languages == language]
        if not len(own):
            continue
        centres, nearest = _clusters(own, clusters, rng)
        for c, centre in enumerate(centres):
            near = own[nearest == c] @ centre
            out.append((language, centre, np.quantile(near, rejected_share) if len(near) else 0.0))
    return LanguageModel(np.array([o[0] for o in out]), weights, np.stack([o[1] for o in out]), np.array([o[2] for o in out]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` from each whole text and nothing else.

    ``score`` is the cosine to the nearest centroid; ``accepted`` is false where that is too far for the
    language to be trusted. A text that is null or has no letter is ``und``, with score 0. Ties go to the
    language that sorts first. Rows may repeat; other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = np.zeros((batch.num_rows, len(model.languages)))
            for row, counts in enumerate(ngram_counts(batch.column(1))):
                vector = np.log1p(counts) * model.weights
                cosines[row] = model.centroids @ vector / max(np.linalg.norm(vector), 1e-12)
            best = np.argmax(cosines, axis=1)
            score = np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0)
            known = np.fromiter(has_letter(batch.column(1)), dtype=bool, count=batch.num_rows)
            columns = [
                batch.column(0),
                pa.array(np.where(known, model.languages[best], UNDETERMINED), pa.string()),
                pa.array(np.where(known, score, 0.0)),
                pa.array(known & (score >= model.least_cosine[best])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, accepted boolean")
