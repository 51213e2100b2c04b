"""Toxicity scores by weak supervision.

Many simple voters look at a text: one per word or word beginning of a lexicon, and a few for patterns such
as shouting. Neither the voters nor the given labels are fully trusted. A generative label model estimates how often each fires on toxic and on clean texts, and
how much voters repeat each other, and turns the votes into a probability per text. A linear classifier
over words and word beginnings is then trained on those probabilities, so it also learns words that no voter knows.

Training uses a bounded sample of labelled rows; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.rows import drawn_share
from clickmart.llm.words import NOT_ALPHANUMERIC, Slice, mix, text_slices, words

# Insults that the first lexicon voters look for; further words come from the labelled texts.
INSULTS = "idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown filth pig liar fool".split()
# Inflected insults share a beginning of so many bytes.
BEGINNINGS = (4, 5, 6, 7)
# Bounds on the labelled rows, the learned lexicon and the classifier's words.
SAMPLE_ROWS = 6_000
LEXICON_WORDS = 300
CLASSIFIER_WORDS = 4000
# A lexicon word's log odds of being toxic are at least so many standard errors above zero.
LEAST_SURE = 4.0
# A telling word is at least so many times commoner in one class. Weak words add up in long texts.
LEAST_RATIO = 6.0
LABEL_TRUST = 0.98
# Texts of a sample are taken for copies when a band of so many of their least hashes agrees.
BANDS, BAND_HASHES = 16, 8
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_PATTERNS = 3


class ToxicityModel(NamedTuple):
    words: np.ndarray
    weights: np.ndarray
    bias: float


def _word_key(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return words(Slice(0, 1, data, np.array([0, len(data)])), NOT_ALPHANUMERIC).keys[0]


def _terms(piece: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the words of a slice and of the beginnings of longer words, each with its text's row."""
    found = words(piece, NOT_ALPHANUMERIC)
    row = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    yield found.keys, row
    for length in BEGINNINGS:
        longer = np.flatnonzero(found.end - found.start > length)
        start = found.start[longer]
        yield found.table.of(start, start + length) ^ np.uint64(length), row[longer]


def _patterns(piece: Slice) -> np.ndarray:
    """Pattern votes of each text: shouting in capitals, many exclamation marks, runs of symbols."""
    size = np.maximum(np.diff(piece.offsets), 1)
    share = lambda flags: np.diff(np.append(0, np.cumsum(flags))[piece.offsets]) / size
    data = piece.data
    symbols = np.isin(data, np.frombuffer(b"#$%&*", dtype=np.uint8))
    return np.stack([share(_UPPER[data]) > 0.3, share(data == ord("!")) > 0.01, share(symbols) > 0.02], axis=1)


def _label_model(votes: np.ndarray, label: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability that each text is toxic, from binary votes and given labels.

    Expectation-maximisation over the rates at which voters fire on either class. A voter that doesn't
    fire abstains. A label is right with a chance of ``LABEL_TRUST``. Voters that fire together more often
    than their class explains share one voice: each counts by one over the sum of its correlations.
    """
    given = np.where(label > 0, 1, -1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    toxic = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        rates = [(w @ votes + 0.5) / (w.sum() + 1.0) for w in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = np.maximum(np.sqrt((rest**2).mean(axis=0)), 1e-6)
        alike = np.abs(rest.T @ rest / len(rest) / np.outer(spread, spread))
        voice = 1 / np.where(alike > 0.2, alike, 0).sum(axis=1).clip(1)
        toxic = 1 / (1 + np.exp(-np.clip(given + votes @ (voice * np.log(rates[0] / rates[1])), -30, 30)))
    return toxic


def _classifier(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features with soft targets."""
    weights, bias = np.zeros(shape[1]), 0.0
    first, second, steps = np.zeros(shape[1] + 1), np.zeros(shape[1] + 1), 300
    for step in range(1, steps + 1):
        odds = np.bincount(rows, weights=weights[columns], minlength=shape[0]) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target) / shape[0]
        slope = np.append(np.bincount(columns, weights=error[rows], minlength=shape[1]) + 2e-4 * weights, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        change = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def _without_copies(sample: list) -> list:
    """One text of each group of near copies; if all counted, the words of a much copied text would look telling."""
    factors = mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    seen, kept = set(), []
    for row in sample:
        keys = np.frombuffer(row.words, dtype=np.uint64)
        if len(keys):
            least = np.min(keys[:, None] * factors, axis=0).reshape(BANDS, BAND_HASHES)
            bands = {(i, band.tobytes()) for i, band in enumerate(least)}
            if seen.isdisjoint(bands):
                kept.append(row)
            seen |= bands
    return kept


def train_toxicity(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> ToxicityModel:
    """Fit voters, label model and classifier on about ``sample_rows`` rows drawn by a hash of their ids.

    Labels (1 toxic, 0 clean) choose the lexicon and start the label model. Rows without a label are left
    out. Without any labelled row the model is the plain insult list.
    """
    rows = labelled.where(F.col(label_column).isNotNull())
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = rows.where(drawn_share(F.col(id_column), seed) < share)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                keys, row = (np.concatenate(x) for x in zip(*_terms(piece)))
                keys = keys[np.argsort(row, kind="stable")]
                ends = np.cumsum(np.bincount(row, minlength=piece.last - piece.first))
                keys = [np.unique(own).tobytes() for own in np.split(keys, ends[:-1])]
                patterns = _patterns(piece)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(keys)), pa.array(keys, pa.binary()), pa.array([p.tobytes() for p in patterns], pa.binary())],
                    ["toxic", "words", "patterns"],
                )

    sample = drawn.select(F.col(label_column).cast("int").alias("toxic"), F.col(text_column).alias("text"))
    sample = sorted(sample.mapInArrow(features, "toxic int, words binary, patterns binary").collect())
    sample = _without_copies(sample)
    insults = np.array([_word_key(w) for w in INSULTS])
    label = np.array([r.toxic for r in sample], dtype=float)
    if not len(label) or label.min() == label.max():
        order = np.argsort(insults)
        return ToxicityModel(insults[order], np.full(len(insults), 4.0), -3.0)
    held = [np.frombuffer(r.words, dtype=np.uint64) for r in sample]
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    vocabulary, column = np.unique(np.concatenate(held), return_inverse=True)
    n_toxic = np.bincount(column, weights=label[row])
    n_clean = np.bincount(column) - n_toxic

    # How surely a word is commoner in toxic texts: log odds of its shares over their standard error.
    a, b = n_toxic + 0.5, n_clean + 0.5
    odds = np.log(a / (label.sum() + 1)) - np.log(b / ((1 - label).sum() + 1))
    surely = np.where(np.abs(odds) >= np.log(LEAST_RATIO), odds / np.sqrt(1 / a + 1 / b), 0)
    lexicon = np.argsort(-surely)[:LEXICON_WORDS]
    lexicon = np.union1d(lexicon[surely[lexicon] > LEAST_SURE], np.flatnonzero(np.isin(vocabulary, insults)))
    votes = np.zeros((len(held), len(lexicon) + _PATTERNS))
    place = np.full(len(vocabulary), -1)
    place[lexicon] = np.arange(len(lexicon))
    fired = place[column] >= 0
    votes[row[fired], place[column[fired]]] = 1
    votes[:, len(lexicon) :] = np.stack([np.frombuffer(r.patterns, dtype=bool) for r in sample])
    target = _label_model(votes, label)

    chosen = np.argsort(-np.abs(surely))[:CLASSIFIER_WORDS]
    chosen = np.union1d(chosen[np.abs(surely[chosen]) > 0.75 * LEAST_SURE], lexicon)
    place[:] = -1
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    weights, bias = _classifier(row[used], place[column[used]], (len(held), len(chosen)), target)
    return ToxicityModel(vocabulary[chosen], weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` for every whole text: 0 to 1, higher where toxicity is likelier.

    A word counts once per text. A null text counts as empty and gets the score of a text without known
    words. Rows may repeat; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                n, held = piece.last - piece.first, []
                for keys, row in _terms(piece):
                    place = np.minimum(np.searchsorted(model.words, keys), len(model.words) - 1)
                    known = model.words[place] == keys
                    held.append(row[known] * len(model.words) + place[known])
                text, word = np.divmod(np.unique(np.concatenate(held)), len(model.words))
                odds = np.bincount(text, weights=model.weights[word], minlength=n) + model.bias
                scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, n), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema[0].dataType.simpleString()}, score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, least: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents that score below ``least``, with all their columns."""
    toxic = score_toxicity(docs, model, id_column, text_column).where(F.col("score") >= least)
    toxic = toxic.select(F.col("doc_id").alias("_toxic_id")).distinct()
    return docs.join(toxic, docs[id_column] == F.col("_toxic_id"), "left_anti")
