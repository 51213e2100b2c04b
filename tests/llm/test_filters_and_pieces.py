"""The filter audit against a plain loop over all orders, and SentencePiece ids against the library."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import permutations

import pytest
import sentencepiece

from clickmart.llm import filter_audit, jobs, sentence_pieces

SCHEMA = "doc_id long, text string, lang string, source string, first boolean, part int, words string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE)


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    many = " ".join(f"w{i}" for i in range(60))
    few = "again and " * 40
    texts = [many, few, many + " 100%", few.upper(), "", None, " \t", "SHORT", "a|b", many, few, None, many.title()]
    texts += [" ".join(draw.choice(["ab", "c", "D#", "Efg", "hi"]) for _ in range(draw.randrange(90))) for _ in range(40)]
    return texts + texts[5:20]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("filters"))
    sources = ["web", None, "", "books"]
    docs = [(i, t, "en", sources[i % 4], True, 1, "x") for i, t in enumerate(made_up_texts())]
    docs += [docs[3], (None, docs[0][1], "en", "web", None, None, None), (1000, None, None, "empty", None, None, None)]
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 60, 2)] + [(2, 1, 0), (4, None, None)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs, labels


def brute_force_audit(docs, labels):
    first = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, flag in labels if flag == 1}
    parts = {}
    for doc_id, text, _, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > first[text],
        }
        parts.setdefault(source or "", []).append((doc_id, {name for name in failed if failed[name]}))
    rows, shapley = {}, {}
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = sum(name in d[1] for d in members)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(d[1] == {name} for d in members),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                )
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_a_loop_over_all_orders(spark, tables):
    folder, docs, labels = tables
    found = jobs.filter_interactions(spark, folder)
    assert found.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == brute_force_audit(docs, labels)


def test_audit_of_an_empty_table(spark):
    empty = filter_audit.quality_failures(spark.createDataFrame([], SCHEMA))
    assert filter_audit.audit_filters(empty, {"A": empty["short"]}, "part", {}).count() == 0


def odd_texts() -> list[str | None]:
    draw = random.Random(7)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pieces = [library.id_to_piece(i) for i in range(300, 6000)]
    texts = [None, "", " ", "   \n\n x", "▁ literal ▁", "é漢字 🙂\0 it's\r\n", "x" * 3000, " " * 4000, "</s><unk><0x41>"]
    texts.append("".join(draw.choice("abcdefgh") for _ in range(50_000)))
    for _ in range(400):
        texts.append("".join(draw.choice(["ab", "b", " ", "▁", "\n", "e", "　", "漢", "."]) for _ in range(draw.randrange(25))))
        texts.append("".join(draw.choice(pieces) for _ in range(draw.randrange(6))).replace("▁", " "))
    return texts


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "en", None, None, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    encoded = sentence_pieces.encode_pieces(docs, MODEL)
    found = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert found == {i: library.encode(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: r.decoded for r in sentence_pieces.decode_pieces(encoded, MODEL).collect()}
    assert decoded == {i: library.decode(ids) for i, ids in found.items()}


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "BLOCK", 7)
    monkeypatch.setattr(sentence_pieces, "KNOWN_WORDS", 3)
    encoder = sentence_pieces.PieceEncoder(sentence_pieces.read_model(MODEL))
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in ["one two  three\nfour; \r\n five" * 3, "unbroken" * 9, " " * 30, "a b c d e f g h i j k"]:
        assert "".join(sentence_pieces.text_blocks(text)) == text
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode(text))


def test_digests_of_pieces(spark, tables):
    folder, docs, _ = tables
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)

    def expected(text):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        return (len(ids), *digests)

    rows = jobs.encode_and_decode_pieces(spark, folder).collect()
    assert sorted(map(repr, (tuple(r) for r in rows))) == sorted(repr((d[0], *expected(d[1]))) for d in docs)
