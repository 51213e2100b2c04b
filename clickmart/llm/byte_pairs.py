"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text is split into words by the usual byte-level pattern. Each distinct word that a task meets is
encoded once, by a recursive DuckDB query over (word, position, token) rows: neighbouring tokens join the
merge table, and every round contracts each word's leftmost pair of lowest rank until no pair is left.
Decoding joins token rows to the vocabulary and puts the pieces together by an ordered aggregation.

Tasks hold one slice of texts and a bounded table of words seen before; texts are never cut.
"""

from __future__ import annotations

import base64
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.words import Keys, Slice, text_slices

# Words are the matches of
#   's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
# which word_bounds() finds for all texts of a slice at once, from the class of each character.
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

MEMORY_LIMIT = "120MB"
# Bounds on memory that change no result: text bytes encoded at once, words a task remembers, tokens
# decoded at once, and the length from which a word counts as long.
ENCODED_BYTES = 1 << 20
KNOWN_WORDS = 600_000
DECODED_TOKENS = 150_000
LONG_WORD = 64
# Words from this length on are known by a cryptographic hash.
PATTERNED_WORD = 512
LONG_ROWS = 4_000_000

ENCODE_SQL = """
WITH RECURSIVE state(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM start_tokens
    UNION ALL
    (WITH pairs AS (
        SELECT word, pos, token, lead(pos) OVER w AS next_pos,
               CASE WHEN lead(word) OVER w = word THEN lead(token) OVER w END AS next_token
        FROM state WHERE NOT done WINDOW w AS (ORDER BY pos)
    ), best AS (
        SELECT word, min(merged::BIGINT << 32 | pos) AS merged_at,
               arg_min(next_pos, merged::BIGINT << 32 | pos) AS gone
        FROM pairs JOIN merges ON token = left_token AND pairs.next_token = right_token
        GROUP BY word
    )
    SELECT p.word, p.pos,
           CASE WHEN p.pos = merged_at & 4294967295 THEN (merged_at >> 32)::USMALLINT ELSE p.token END,
           merged_at IS NULL
    FROM pairs p LEFT JOIN best USING (word) WHERE gone IS NULL OR p.pos <> gone)
)
SELECT word, pos, token, done FROM state WHERE done ORDER BY pos
"""

# The same for long words. Where a merged token makes no lower-ranked pair with any neighbour
# ("everywhere"), all places of the lowest pair are contracted in one round, every second one where they
# overlap; that gives the same tokens in far fewer rounds. After ``rounds`` rounds the query hands back
# unfinished words, so its rows stay bounded.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(word, pos, token, round, done) AS (
    SELECT word, pos, token, 0, false FROM start_tokens
    UNION ALL
    (WITH pairs AS (
        SELECT word, pos, token, round, lead(pos) OVER w AS next_pos, row_number() OVER w AS place,
               CASE WHEN lead(word) OVER w = word THEN lead(token) OVER w END AS next_token
        FROM state WHERE NOT done AND round < $rounds WINDOW w AS (ORDER BY pos)
    ), found AS (
        SELECT word, pos, next_pos, place, merged, everywhere
        FROM pairs JOIN merges ON token = left_token AND pairs.next_token = right_token
    ), best AS (
        SELECT word, min(merged) AS merged FROM found GROUP BY word
    ), places AS (
        SELECT *, place - row_number() OVER (ORDER BY pos) AS stretch FROM found JOIN best USING (word, merged)
    ), chosen AS (
        SELECT pos, next_pos, merged FROM places
        QUALIFY CASE WHEN everywhere THEN row_number() OVER (PARTITION BY word, stretch ORDER BY pos) % 2 = 1
                     ELSE pos = min(pos) OVER (PARTITION BY word) END
    )
    SELECT p.word, p.pos, coalesce(chosen.merged, p.token)::USMALLINT, round + 1, best.word IS NULL
    FROM pairs p LEFT JOIN best USING (word) LEFT JOIN chosen USING (pos)
    WHERE p.pos NOT IN (SELECT next_pos FROM chosen))
)
SELECT word, pos, token, done FROM state WHERE done OR round = $rounds ORDER BY pos
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(piece, '' ORDER BY pos)) AS bytes
FROM token_rows JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line. Ranks must be below 65,536."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    classes = np.zeros(0x110000, dtype=np.uint8)
    for start, end in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(start, end)))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for found in regex.finditer(pattern, characters):
                classes[start + found.start() : start + found.end()] = kind
    classes[_SPACES] = _SPACE
    return classes


def word_bounds(piece: Slice) -> np.ndarray:
    """Byte positions where the words of a slice begin, and the end of the slice."""
    characters = np.frombuffer(piece.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    n = len(characters)
    width = 1 + (characters >= 0x80).astype(np.int8) + (characters >= 0x800) + (characters >= 0x10000)
    at = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(width, out=at[1:])
    kind = _character_classes()[characters]
    edge = np.zeros(n + 1, dtype=bool)
    edge[np.searchsorted(at, piece.offsets)] = True
    begins = edge.copy()
    begins[1:-1] |= kind[1:] != kind[:-1]

    # The last white space before a word stands alone; a blank joins the word that follows.
    last_space = np.flatnonzero((kind == _SPACE) & begins[1:] & ~edge[1:])
    begins[last_space] = True
    begins[last_space[characters[last_space] == ord(" ")] + 1] = False

    # 's 't 'm 'd 're 've 'll, where the apostrophe begins a word.
    quote = np.flatnonzero((characters == ord("'")) & begins[:-1])
    quote = quote[~edge[quote + 1]]
    after = characters[quote + 1]
    short = quote[np.isin(after, [ord(c) for c in "stmd"])]
    begins[short + 1], begins[short + 2] = False, True
    longer = quote[np.isin(after, [ord(c) for c in "rvl"])]
    longer = longer[~edge[longer + 2]]
    pair = characters[longer + 1].astype(np.int64) * 256 + characters[longer + 2]
    longer = longer[np.isin(pair, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")])]
    begins[longer + 1], begins[longer + 3] = False, True
    begins[n] = True
    return at[begins]


class Codec:
    """A vocabulary in a DuckDB connection of its own, and the words encoded so far; a task has one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.ids = ranks, np.array(list(ranks.values()))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY_LIMIT, "temp_directory": tempfile.gettempdir()})
        self.forget()

    def __enter__(self) -> Codec:
        return self

    def __exit__(self, *error: object) -> None:
        self.db.close()
        self.forget()
        pa.default_memory_pool().release_unused()

    def load_merges(self) -> None:
        ranks = self.ranks
        left, right, merged = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), merged.append(rank)
        left, right, merged = (np.array(x, dtype=np.uint16) for x in (left, right, merged))
        lower_inside = np.concatenate([left[merged < left], right[merged < right]])
        self.byte_tokens = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.uint16)
        self._table(
            "merges", left_token=left, right_token=right, merged=merged, everywhere=~np.isin(merged, lower_inside)
        )

    def load_vocabulary(self) -> None:
        pieces = [token.hex() for token in self.ranks]
        self._table("vocabulary", token=self.ids.astype(np.uint16), piece=pa.array(pieces))

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.known_word = np.zeros(0, dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.tokens = np.zeros(0, dtype=np.uint16)

    def _contract(self, words: list[bytes], long: bool) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and tokens, in order, of words that are no tokens themselves."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pos, tokens = np.arange(len(data)), self.byte_tokens[data]
        done = []
        while len(word):
            self._table("start_tokens", word=word.astype(np.int32), pos=pos.astype(np.int32), token=tokens)
            rounds = {"rounds": max(4, min(64, LONG_ROWS // len(word)))} if long else None
            found = self.db.execute(ENCODE_LONG_SQL if long else ENCODE_SQL, rounds).fetchnumpy()
            ready = found["done"]
            done.append([found[c][ready] for c in ("word", "pos", "token")])
            word, pos, tokens = (found[c][~ready] for c in ("word", "pos", "token"))
        word, pos, tokens = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(pos, kind="stable")
        return word[order], tokens[order]

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Encode new words and remember them by their keys."""
        whole = np.array([self.ranks.get(w, -1) for w in words], dtype=np.int64)
        sizes = np.array([len(w) for w in words])
        at, tokens = [np.flatnonzero(whole >= 0)], [whole[whole >= 0].astype(np.uint16)]
        for long in (False, True):
            part = np.flatnonzero((whole < 0) & ((sizes > LONG_WORD) == long))
            if len(part):
                number, found = self._contract([words[i] for i in part.tolist()], long)
                at.append(part[number]), tokens.append(found)
        at, tokens = np.concatenate(at), np.concatenate(tokens)
        order = np.argsort(at, kind="stable")
        ends = len(self.tokens) + np.cumsum(np.bincount(at, minlength=len(words)))
        numbers = len(self.first) - 1 + np.arange(len(words))
        self.tokens = np.concatenate([self.tokens, tokens[order]])
        self.first = np.concatenate([self.first, ends])
        place = np.searchsorted(self.known, keys)
        self.known, self.known_word = np.insert(self.known, place, keys), np.insert(self.known_word, place, numbers)

    def encode(self, piece: Slice) -> pa.Array:
        """The token ids of each text of a slice."""
        bounds = word_bounds(piece)
        keys = Keys(piece.data).of(bounds[:-1], bounds[1:])
        # The keys of different words with a regular pattern can be equal from 1,024 bytes on.
        for i in np.flatnonzero(np.diff(bounds) >= PATTERNED_WORD).tolist():
            keys[i] = int.from_bytes(blake2b(piece.data[bounds[i] : bounds[i + 1]], digest_size=8).digest(), "little")
        keys, first_seen, word = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        place = np.minimum(np.searchsorted(self.known, keys), max(0, len(self.known) - 1))
        new = self.known[place] != keys if len(self.known) else np.ones(len(keys), dtype=bool)
        if new.any():
            data, at = piece.data.tobytes(), first_seen[new]
            self.learn(keys[new], [data[a:b] for a, b in zip(bounds[at].tolist(), bounds[at + 1].tolist())])
        number = self.known_word[np.searchsorted(self.known, keys)][word]
        counts = self.first[number + 1] - self.first[number]
        ends = np.zeros(len(number) + 1, dtype=np.int64)
        np.cumsum(counts, out=ends[1:])
        tokens = self.tokens[np.repeat(self.first[number] - ends[:-1], counts) + np.arange(ends[-1])]
        texts = ends[np.searchsorted(bounds, piece.offsets)]
        return pa.ListArray.from_arrays(pa.array(texts, pa.int32()), pa.array(tokens.astype(np.int32)))

    def decode(self, lists: pa.Array) -> Iterator[pa.Array]:
        """The bytes of each list of token ids, in arrays of a bounded number of tokens; a null list has none."""
        ends = np.cumsum(np.array(pc.fill_null(pc.list_value_length(lists), 0), dtype=np.int64))
        first = 0
        while first < len(lists):
            start = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, start + DECODED_TOKENS, side="right")))
            tokens = np.array(lists.slice(first, last - first).flatten())
            if not np.isin([tokens.min(), tokens.max()] if len(tokens) else [], self.ids).all():
                raise ValueError("token ids outside the vocabulary")
            text = np.repeat(np.arange(last - first), np.diff(ends[first:last], prepend=start))
            self.db.register("token_rows", pa.table({"text": text, "pos": np.arange(len(text)), "token": tokens.astype(np.uint16)}))
            out = [b""] * (last - first)
            for number, data in self.db.execute(DECODE_SQL).fetchall():
                out[number] = data
            self.db.unregister("token_rows")
            yield pa.array(out, pa.binary())
            first = last


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids``: the ids that each whole text has under a rank file.

    A null text counts as empty and gives an empty list. Strings of special tokens are ordinary text.
    Rows may repeat; other columns are ignored. ``rank_file`` is read where this is called.
    """
    ranks = read_ranks(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(ranks) as codec:
            codec.load_merges()
            for batch in batches:
                for piece in text_slices(batch.column(1), ENCODED_BYTES):
                    ids = batch.column(0).slice(piece.first, piece.last - piece.first)
                    yield pa.RecordBatch.from_arrays([ids, codec.encode(piece)], ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema[0].dataType.simpleString()}, token_ids array<int>")


def decode_tokens(rows: DataFrame, rank_file: str, ids_column: str = "token_ids") -> DataFrame:
    """The rows with the bytes that their token ids stand for, as ``decoded``, in place of the ids.

    A null or empty list gives no bytes. Ids outside the vocabulary raise an error.
    """
    ranks = read_ranks(rank_file)
    kept = [c for c in rows.columns if c != ids_column]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(ranks) as codec:
            codec.load_vocabulary()
            for batch in batches:
                first = 0
                for decoded in codec.decode(batch.column(len(kept))):
                    columns = [batch.column(i).slice(first, len(decoded)) for i in range(len(kept))]
                    yield pa.RecordBatch.from_arrays([*columns, decoded], [*kept, "decoded"])
                    first += len(decoded)

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept, ids_column).mapInArrow(decode, f"{schema + ', ' if kept else ''}decoded binary")
