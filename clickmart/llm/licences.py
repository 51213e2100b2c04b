"""Scanning documents for licence notices with a positional index of rare words.

Notices are short templates, each with a mandatory key phrase. Only the rarest word of that phrase (highest
inverse document frequency over the whole corpus) is looked up: each of its places proposes where the
template would begin. The other words of the template are then compared at their places relative to that
beginning, and a notice counts only if its key phrase stands there word for word.

A key phrase can't occur without its rarest word, so every notice is found, however it is reworded around
the phrase and whatever else the text holds. Words are compared by 64-bit keys (see ``clickmart.llm.words``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.words import NOT_ALPHANUMERIC, Slice, text_slices, words


class Template(NamedTuple):
    """A notice, the phrase in it that must occur, and the label it gives. ``plain``: a bare phrase."""

    label: str
    notice: str
    key_phrase: str
    plain: bool = False


PHRASES = [
    Template("cc-by", "cc by", "cc by", True),
    Template("gpl", "general public license", "general public license", True),
    Template("reserved", "all rights reserved", "all rights reserved", True),
]
NOTICES = [
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
MATCH_SCHEMA = "array<struct<label:string, plain:boolean, first_word:bigint, n_words:int, score:double>>"
_MATCH = pa.struct(
    [("label", pa.string()), ("plain", pa.bool_()), ("first_word", pa.int64()), ("n_words", pa.int32()), ("score", pa.float64())]
)


def _keys(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return words(Slice(0, 1, data, np.array([0, len(data)])), NOT_ALPHANUMERIC).keys


def _places(piece: Slice, vocabulary: np.ndarray):
    """The words of a slice, and the place and vocabulary number of those in the vocabulary."""
    found = words(piece, NOT_ALPHANUMERIC)
    number = np.minimum(np.searchsorted(vocabulary, found.keys), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[number] == found.keys)
    return found, at, number[at]


def word_rarity(docs: DataFrame, vocabulary: np.ndarray, text_column: str) -> np.ndarray:
    """Inverse document frequency of each vocabulary word over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            for piece in text_slices(batch.column(0)):
                found, at, number = _places(piece, vocabulary)
                text = np.searchsorted(found.first, at, side="right")
                held += np.bincount(np.unique(text * len(vocabulary) + number) % len(vocabulary), minlength=len(held))
                n += piece.last - piece.first
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(held))), pa.array([n, *held.tolist()])], ["word", "docs"])

    rows = docs.select(text_column).mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs")).collect()
    counts = {word: n for word, n in rows}
    return np.log((1 + counts.get(-1, 0)) / (1 + np.array([counts.get(i, 0) for i in range(len(vocabulary))]))) + 0.01


def find_notices(
    docs: DataFrame,
    templates: list[Template] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_score: float = 0.5,
) -> DataFrame:
    """``doc_id, n_words, matches``: every licence notice and phrase in each whole text.

    A match names its label, its first word (counted from 0), its length and the share of the template's
    rarity that was found there. Plain phrases match in full. Other notices need their key phrase and a
    share of ``least_score``. Words are runs of letters and digits, A to Z in lower case; every character
    beyond ASCII belongs to a word. A null text counts as empty: no words, no matches. Rows may repeat;
    other columns are ignored.
    """
    templates = templates or [*PHRASES, *NOTICES]
    notices = [_keys(t.notice) for t in templates]
    phrases = [_keys(t.key_phrase) for t in templates]
    vocabulary = np.unique(np.concatenate(notices))
    rarity = word_rarity(docs, vocabulary, text_column)
    numbers = [np.searchsorted(vocabulary, n) for n in notices]
    needed = []
    for notice, phrase in zip(notices, phrases):
        at = next(i for i in range(len(notice)) if np.array_equal(notice[i : i + len(phrase)], phrase))
        needed.append(np.arange(at, at + len(phrase)))

    def scan(piece: Slice) -> pa.RecordBatch:
        found, at, number = _places(piece, vocabulary)
        n = piece.last - piece.first
        text = np.searchsorted(found.first, at, side="right") - 1
        matches = []
        for t, own in enumerate(numbers):
            rarest = needed[t][np.argmax(rarity[own[needed[t]]])]
            looked_up = np.flatnonzero(number == own[rarest])
            start, where = at[looked_up] - rarest, text[looked_up]
            places = start[:, None] + np.arange(len(own))
            inside = (places >= found.first[where][:, None]) & (places < found.first[where + 1][:, None])
            same = inside & (found.keys[np.clip(places, 0, max(0, len(found.keys) - 1))] == vocabulary[own]) if len(start) else inside
            score = np.minimum(1.0, same @ rarity[own] / rarity[own].sum())
            for i in np.flatnonzero(same[:, needed[t]].all(axis=1) & (score >= least_score)).tolist():
                row, label = int(where[i]), templates[t]
                first = int(start[i] - found.first[row])
                matches.append((row, {"label": label.label, "plain": label.plain, "first_word": first, "n_words": len(own), "score": float(score[i])}))
        matches.sort(key=lambda m: (m[0], m[1]["first_word"], m[1]["label"]))
        ends = np.searchsorted([m[0] for m in matches], np.arange(n + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([m[1] for m in matches], _MATCH))
        return pa.array(np.diff(found.first)), lists

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                ids = batch.column(0).slice(piece.first, piece.last - piece.first)
                yield pa.RecordBatch.from_arrays([ids, *scan(piece)], ["doc_id", "n_words", "matches"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, n_words bigint, matches {MATCH_SCHEMA}")
