"""Aligning the token ids that two tokenizers give the same text.

The bytes of both id lists spell the same text, so their tokens have ends in common. The bytes where tokens of
both end cut the lists into groups that cover the same bytes, and the last tokens of a group, which end together,
are linked. These places are found for many texts at once.

Both tokenizers end a token before a blank that follows a word, so very long texts are encoded in parts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.sentence_pieces import load_model, piece_text, read_model, text_blocks

# How a byte-level vocabulary cuts texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 characters stand
    for themselves, the characters from U+0100 on for all other bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_encoding(model: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE in JSON whose ids are in the order of its merges."""
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in json.loads(model)["model"]["vocab"].items()}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


# What follows an id in the text of the groups: another id, the right ids, the next group, or nothing.
MARKS = (",", "|", ";", "")

NO_IDS = np.zeros(0, np.int32)

# Texts that are aligned, or whose links are counted and rated, at once. It bounds memory and changes no result.
ROWS = 250


class Aligner:
    """Aligns texts under a byte-level BPE and a SentencePiece model."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self._left, self._right = byte_level_encoding(byte_model), load_model(piece_model)
        self._left_sizes = np.array([len(self._left.decode_single_token_bytes(i)) for i in range(self._left.n_vocab)])
        pieces = range(self._right.vocab_size())
        self._right_sizes = np.array([1 if self._right.is_byte(i) else len(piece_text(self._right, i).encode()) for i in pieces])
        # Every id as text, with each of the marks that can follow it.
        n_ids = max(self._left.n_vocab, len(pieces))
        names = pa.array(np.repeat(np.arange(n_ids), len(MARKS))).cast(pa.string())
        self._names = pc.binary_join_element_wise(names, pa.array(MARKS * n_ids), "")

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The left and the right ids of a whole text with a blank before it, which the SentencePiece model adds itself."""
        if not text or "\u2581" in text or self._right.normalize(text).replace("\u2581", " ") != " " + text:
            return NO_IDS, NO_IDS
        blocks = [*text_blocks(" " + text)]
        left = [np.array(self._left.encode_ordinary(block), np.int32) for block in blocks]
        right = [np.array(self._right.encode(block[1:]), np.int32) for block in blocks]
        return np.concatenate(left), np.concatenate(right)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text: numbers of left and right tokens, the groups as text, and the linked left and right ids.

        The texts are aligned as one, since the bytes of a text end at the same place under both models.
        """
        sides = [*zip(*map(self._ids, texts))]
        n_left, n_right = ([*map(len, side)] for side in sides)
        left, right = map(np.concatenate, sides)
        left_ends, right_ends = np.cumsum(self._left_sizes[left]), np.cumsum(self._right_sizes[right])
        places = np.searchsorted(right_ends, left_ends)
        left_last = np.flatnonzero(right_ends[places] == left_ends)
        right_last = places[left_last]
        text_ends = np.cumsum([0, *n_left]), np.cumsum([0, *n_right])
        group_ends = np.searchsorted(left_last, text_ends[0]).astype(np.int32)
        links = [pa.ListArray.from_arrays(pa.array(group_ends), pa.array(ids)) for ids in (left[left_last], right[right_last])]

        # Each group's left ids stand before its right ids, and after the right ids of the groups before.
        left_places = np.arange(len(left)) + np.repeat(np.append(0, right_last + 1)[:-1], np.diff(left_last, prepend=-1))
        right_places = np.arange(len(right)) + np.repeat(left_last + 1, np.diff(right_last, prepend=-1))
        names = np.empty(len(left) + len(right), np.int64)
        names[left_places], names[right_places] = left * len(MARKS), right * len(MARKS)
        names[left_places[left_last]] += MARKS.index("|")
        names[right_places[right_last]] += MARKS.index(";")
        ends = (text_ends[0] + text_ends[1]).astype(np.int32)
        names[ends[1:][np.diff(ends) > 0] - 1] += MARKS.index("") - MARKS.index(";")
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self._names.take(pa.array(names))), "")
        return [pa.array(n_left, pa.int64()), pa.array(n_right, pa.int64()), groups, *links]


@lru_cache(maxsize=1)
def load_aligner(byte_model: str, piece_model: bytes) -> Aligner:
    """The aligner of two models, kept for the tasks that follow in the same process."""
    return Aligner(byte_model, piece_model)


def short_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``."""
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            yield batch.slice(first, ROWS)


def align_tokens(
    docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the ids of two tokenizers fit together in each text, with a blank before it.

    The left ids come from ``byte_file``, a byte-level BPE in JSON whose ids are in the order of its merges, the right
    ones from ``piece_file``, a SentencePiece model that adds that blank itself. Strings of special tokens are
    ordinary text. Both files are read where this is called. Columns:

    * ``doc_id``, ``n_left``, ``n_right``: numbers of tokens
    * ``groups``: the groups in order, such as ``12,7|3;5|9,10``: left ids, then right ids
    * ``left_links``, ``right_links``: per group, the last left and the last right id, which end together

    A null or empty text, and one that the SentencePiece model cannot spell (it holds U+2581, say), has no
    tokens. Rows may repeat; other columns are ignored.
    """
    with open(byte_file, encoding="utf-8") as file:
        byte_model = file.read()
    piece_model = read_model(piece_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_model, piece_model)
        for batch in short_batches(batches):
            columns = aligner.align([text.as_py() or "" for text in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_left", "n_right", "groups", "left_links", "right_links"]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        align, f"doc_id {kind}, n_left long, n_right long, groups string, left_links array<int>, right_links array<int>"
    )


def _link_keys(batch: pa.RecordBatch, at: int) -> np.ndarray:
    left, right = (batch.column(i).flatten().to_numpy() for i in (at, at + 1))
    return left.astype(np.int64) << 32 | right


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, count``: how often each pair of ids (left id * 2**32 + right id) is linked in all texts.

    Of two tokens that end together the shorter is the end of the longer, so there are never more pairs than
    the tokens of both vocabularies have bytes: about half a million, however many texts there are.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            links, counts = np.unique(_link_keys(batch, 0), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])

    partial = aligned.select("left_links", "right_links").mapInArrow(counted, "link long, count long")
    return partial.groupBy("link").agg(F.sum("count").alias("count"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with two columns more, from the counts of all texts' links.

    ``n_best`` counts a text's links that no other left id beats for their right id, ties included;
    ``count_sum`` adds up the counts of its links. The counts are sent to every task; ``count_links`` bounds
    their number.
    """
    found = counts.orderBy("link").toArrow()
    links, uses = (found[name].to_numpy() for name in ("link", "count"))
    right, of_pair = np.unique(links & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(right), dtype=np.int64)
    np.maximum.at(highest, of_pair, uses)
    best = uses == highest[of_pair]
    names = [*aligned.columns, "n_best", "count_sum"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            place = np.searchsorted(links, _link_keys(batch, len(names) - 4))
            ends = np.cumsum([0, *batch.column(len(names) - 4).value_lengths().to_pylist()])
            sums = []
            for values in (best, uses):
                total = np.zeros(len(place) + 1, dtype=np.int64)
                np.cumsum(values[place], out=total[1:])
                sums.append(pa.array(np.diff(total[ends])))
            yield pa.RecordBatch.from_arrays([*batch.columns, *sums], names)

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in aligned.schema)
    return aligned.mapInArrow(rate, f"{schema}, n_best long, count_sum long")
