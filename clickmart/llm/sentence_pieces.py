"""SentencePiece encoding and decoding of byte-pair models, exactly as the library does it.

A token sequence is the one that merging gives precisely when every two neighbours in it are what merging
gives for their own stretch of text. Encoding therefore walks a text from left to right: at each place it
tries the longest piece that begins there (found for all places by one Aho-Corasick pass), then the shorter
ones, and takes the first that is compatible with the piece before it. If none is, the place is marked as
failed and the walk steps back, so no place is tried twice.

Merges never cross from a word into the blank after it (checked when a model is loaded), so texts are
encoded word by word and each task remembers the words it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER_SPACES = r"\t\v-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_SPACE = r" \n" + OTHER_SPACES
# A word with the white space before it. It ends before a blank or a line end, and at no other white space.
WORDS = re.compile(f"[{WHITE_SPACE}]*(?:[^{WHITE_SPACE}]+(?:[{OTHER_SPACES}][{WHITE_SPACE}]*)?)+|[{WHITE_SPACE}]+")
WORD_END = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[ \\n])")
BLANK_AFTER_WORD = re.compile(f"(?<=[^{WHITE_SPACE}])(?= )")

# Bounds on memory that change no result: characters cut into words at once, texts in one Arrow batch, words
# that a task remembers, and the length from which a word is not remembered.
BLOCK = 1 << 20
ROWS = 500
KNOWN_WORDS = 700_000
LONG_WORD = 200


def text_blocks(text: str) -> Iterator[str]:
    """A text in parts of about ``BLOCK`` characters; each but the first begins with the blank after a word."""
    start = 0
    while len(text) - start > BLOCK:
        found = BLANK_AFTER_WORD.search(text, start + BLOCK)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Join the neighbours whose piece has the highest score, the leftmost of equals, until none has one."""
    none = float("-inf")
    parts = list(text)
    pairs = [scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (best := max(pairs)) > none:
        at = pairs.index(best)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at:
            pairs[at - 1] = scores.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = scores.get(parts[at] + parts[at + 1], none)
    return parts


class Fitting(dict):
    """For a piece and the longest one that could follow it: the longest one that is compatible with it.

    Two neighbours are compatible if merging the text under both from its characters gives them again. If
    the longest does not fit, the shorter pieces that begin alike are tried; the answer is None if none fits.
    """

    def __init__(self, scores: dict[str, float], shorter: dict[str, str | None]):
        super().__init__()
        self._scores, self._shorter = scores, shorter

    def __missing__(self, pair: tuple[str, str | None]) -> str | None:
        before, piece = pair
        if before and piece and merge(before + piece, self._scores) != [before, piece]:
            piece = self[before, self._shorter.get(piece)]
        self[pair] = piece
        return piece


@lru_cache(maxsize=1)
def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def piece_text(library: sentencepiece.SentencePieceProcessor, number: int) -> str:
    """A piece with plain blanks, which the library writes as U+2581."""
    return library.id_to_piece(number).replace("\u2581", " ")


class PieceIds(dict):
    """The id of each piece, as the bytes of a 32-bit number; a character that is no piece is spelt in bytes."""

    def __init__(self, spelling: list[int], numbers: dict[str, int]):
        super().__init__({piece: array("i", [i]).tobytes() for piece, i in numbers.items()})
        self._spelling = spelling

    def __missing__(self, character: str) -> bytes:
        return array("i", [self._spelling[b] for b in character.encode()]).tobytes()


class PieceEncoder(dict):
    """The token ids of words, as the bytes of 32-bit numbers; words are encoded when first asked for.

    Words are parts of ``spell()``. The model must be a byte-pair model with byte fallback and without unused
    pieces.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._library = library = load_model(model)
        every = range(library.vocab_size())
        spelling = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, spelling)) or any(map(library.is_unused, every)):
            raise ValueError("the model needs byte fallback and may hold no unused pieces")
        special = (library.is_control, library.is_unknown, library.is_byte)
        numbers = {piece_text(library, i): i for i in every if not any(test(i) for test in special)}
        if any(WORD_END.search(piece) for piece in numbers):
            raise ValueError("the model has pieces that go on from a word to the blank after it")
        self._ids = PieceIds(spelling, numbers)
        scores = {piece: library.get_score(i) for piece, i in numbers.items()}
        # Characters that only occur inside longer pieces can still be left over by merging.
        reachable = {piece for piece in numbers if merge(piece, scores) == [piece]}
        reachable.update(*reachable)
        self._whole = reachable & numbers.keys()
        self._shorter = {}
        self._ending = ahocorasick.Automaton()
        for piece in reachable:
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self._shorter[piece] = next((s for s in starts if s in reachable), None)
            self._ending.add_word(piece[::-1], piece)
        self._ending.make_automaton()
        self._fitting = Fitting(scores, self._shorter)

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, found by backtracking."""
        fitting, shorter, size = self._fitting, self._shorter, len(text)
        # The longest piece that begins at each place, counted from the end of the text. The automaton reads
        # backwards and gives the longest match at a place first.
        longest = dict([*self._ending.iter(text[::-1])][::-1])
        failed = bytearray(size + 1)
        found, before, at = [], "", 0
        piece = longest.get(size - 1) or text[:1]
        while at < size:
            piece = fitting[before, piece]
            if not piece:
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
                before = found[-1] if found else ""
                piece = shorter.get(piece)
            elif failed[at + len(piece)]:
                piece = shorter.get(piece)
            else:
                found.append(piece)
                before = piece
                at += len(piece)
                piece = longest.get(size - 1 - at) or text[at : at + 1]
        return found

    def encode_word(self, word: str) -> bytes:
        return b"".join(map(self._ids.__getitem__, [word] if word in self._whole else self.pieces(word)))

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        if len(word) < LONG_WORD:
            self[word] = ids
        return ids

    def forget(self) -> None:
        """Drop remembered words and pairs when there are many."""
        for known in (self, self._fitting):
            if len(known) > KNOWN_WORDS:
                known.clear()

    def spell(self, text: str) -> str:
        """A text as the model normalises it, with plain blanks."""
        return self._library.normalize(text).replace("\u2581", " ")

    def encode(self, text: str) -> bytes:
        """The token ids of a whole text, as the bytes of 32-bit numbers."""
        out = []
        for block in text_blocks(self.spell(text)):
            out.append(b"".join(map(self.__getitem__, WORDS.findall(block))))
            self.forget()
        return b"".join(out)


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept for the tasks that follow in the same process."""
    return PieceEncoder(model)


def id_lists(ids: Sequence[bytes]) -> pa.Array:
    """Lists of 32-bit numbers from their bytes."""
    ends = np.zeros(len(ids) + 1, dtype=np.int32)
    np.cumsum([len(found) // 4 for found in ids], out=ends[1:])
    numbers = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(ends), numbers)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids``: the ids that each whole text has under a SentencePiece model.

    No begin or end ids are added and nothing is sampled. A null or empty text gives an empty list. Rows may
    repeat; other columns are ignored. ``model_file`` is read where this is called.
    """
    model = read_model(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), id_lists(ids)], ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema[0].dataType.simpleString()}, token_ids array<int>")


def decode_pieces(rows: DataFrame, model_file: str, ids_column: str = "token_ids") -> DataFrame:
    """The rows with the text that the library decodes from their token ids, as ``decoded``, in place of the ids.

    A null or empty list gives an empty text. Ids outside the vocabulary raise an error.
    """
    model = read_model(model_file)
    kept = [c for c in rows.columns if c != ids_column]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_model(model)
        for batch in batches:
            lists = (ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in batch.column(len(kept)))
            decoded = pa.array([library.decode(ids) for ids in lists], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], decoded], [*kept, "decoded"])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept, ids_column).mapInArrow(decode, f"{schema + ', ' if kept else ''}decoded string")
