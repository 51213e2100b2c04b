"""Aligned token ids against a plain version that tokenises whole texts and compares all ends."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import sentencepiece
import tokenizers

from clickmart.llm import alignment, jobs

SCHEMA = "doc_id long, text string, groups string, n_left int, link long"


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    texts = [None, "", " ", "the cat's\n\n  hat ", "▁", "a ▁b", "<|endoftext|></s>", "é漢字 🙂🙂 naïve\0", "x" * 700, "\x1c!\x1c a\x85b"]
    parts = ["token", "iser", " ", " ", "  ", "\n", "\r\n", "'s", "42", "é", "漢", "🙂", ".", "();", "The", "\t", "\xa0", "　"]
    return texts + ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(300)] + ["the cat"] * 3


def plain_groups(text, left_tokenizer, right_tokenizer):
    """Groups of ids, from the bytes of every token of the whole text."""
    letters = {c: b for b, c in byte_alphabet().items()}
    left = left_tokenizer.encode(" " + text, add_special_tokens=False).ids
    right = right_tokenizer.encode(text)
    left_bytes = [bytes(letters[c] for c in left_tokenizer.id_to_token(i)) for i in left]
    pieces = [right_tokenizer.id_to_piece(i) for i in right]
    right_bytes = [bytes([int(p[3:5], 16)]) if right_tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(right, pieces)]
    whole = (" " + text).encode()
    if not text or b"".join(left_bytes) != whole or b"".join(right_bytes) != whole:
        return []
    groups, group, a, b = [], ([], []), 0, 0
    while left or right or a != b:
        if a <= b and left:
            group[0].append(left.pop(0))
            a += len(left_bytes.pop(0))
        else:
            group[1].append(right.pop(0))
            b += len(right_bytes.pop(0))
        if a == b:
            groups.append(group)
            group = ([], [])
    return groups


def byte_alphabet() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def test_alignment_equals_a_plain_version(spark, tmp_path):
    left = tokenizers.Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_FILE))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_FILE))
    texts = made_up_texts()
    groups = {i: plain_groups(t or "", left, right) for i, t in enumerate(texts)}
    count = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = set()
    for i, found in groups.items():
        links = [(a[-1], b[-1]) for a, b in found]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected.add((
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            sum(count[link] == highest[link[1]] for link in links), sum(count[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in jobs.align_tokenizers(spark, str(tmp_path)).collect()} == expected


def test_alignment_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    aligned = alignment.align_tokens(empty, jobs.tokenizer_file(jobs.BYTE_FILE), jobs.tokenizer_file(jobs.PIECE_FILE))
    assert alignment.rate_links(aligned, alignment.count_links(aligned)).count() == 0


def test_texts_aligned_together_stay_apart():
    files = jobs.tokenizer_file(jobs.BYTE_FILE), jobs.tokenizer_file(jobs.PIECE_FILE)
    with open(files[0], encoding="utf-8") as byte_model:
        aligner = alignment.load_aligner(byte_model.read(), alignment.read_model(files[1]))
    texts = ["", *(text or "" for text in made_up_texts()), ""]
    together = [column.to_pylist() for column in aligner.align(texts)]
    alone = [[column.to_pylist()[0] for column in aligner.align([text])] for text in texts]
    assert [list(row) for row in zip(*together)] == alone
