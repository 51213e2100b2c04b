"""Operators for training data against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from clickmart.llm import (
    byte_pairs, exact_dedup, graphs, jobs, languages, licences, mixing, near_duplicates, neighbours, substrings, toxicity,
    training_order,
)

SCHEMA = "doc_id long, text string, lang string, source string, id long, size string, key int, n int, kept string"
WORDS = "river stone maple window garden silver engine letter winter market bridge candle".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


def texts() -> list[str | None]:
    long = prose(1, 400)
    words = long.split()
    edited = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in (5, 200, 390)]
    shared = prose(2, 90)
    passages = [f"{prose(s, 60)} {shared} {prose(s + 1, 60)}" for s in (10, 20, 30)]
    small = ["one two three four five six seven", "one two three four five six seven eight", "One two", "one  two"]
    odd = [None, None, "", " \t\n", "ha " * 400, "é漢字 🙂 'll it's\r\n", "x" * 3000, prose(3, 20_000)]
    notices = ["All Rights Reserved. all rights reserved", "under CC BY-NC 4.0", "cc", "by", "GNU General Public License, version 3"]
    return [long, long, long, *edited, *passages, *small, *odd, *notices]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = ["b", "a", None, "c"]
    return [(i * 3, t, "en", sources[i % 4], 7, "big", 1, 2, "no") for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    for bits in (1 << 27, 64):  # A full filter lets every row through and changes nothing.
        assert {tuple(r) for r in exact_dedup.find_copies(docs, filter_bits=bits, rows_per_task=2).collect()} == expected
    assert {r.doc_id for r in exact_dedup.drop_copies(docs).collect()} == {max(ids) for ids in groups.values()}


def test_fit_counts_reaches_the_closest_sum():
    draw = random.Random(0)
    for _ in range(200):
        lengths = np.array(draw.sample(range(1, 40), 5))
        counts = np.array([draw.randrange(1, 4) for _ in lengths])
        budget = draw.randrange(0, int((lengths * counts).sum()) + 1)
        taken = mixing.fit_counts(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert abs(int((taken * lengths).sum()) - budget) <= lengths.max() / 2


def test_mix_meets_targets(docs, rows):
    found = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    assert found == {r.doc_id: r for r in mixing.mix_sources(docs.repartition(5)).collect()}
    source_of, total, taken, target = {r[0]: r[3] for r in rows}, Counter(), Counter(), {}
    for r in found.values():
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", dict((x[0], x[1]) for x in rows)[r.doc_id] or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        total[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.taken
        target[source_of[r.doc_id]] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(total.values())) < 1e-6
    assert all(target[s] <= 2 * total[s] for s in target)
    assert {r.source_size for r in found.values()} == set(total.values())
    copies = Counter(r.doc_id for r in mixing.apply_mix(docs).collect())
    assert copies == Counter({i: r.taken // r.size for i, r in found.items() if r.taken})


def test_tokens_equal_tiktoken_and_decode(docs, rows):
    ranks = byte_pairs.read_ranks(jobs.rank_file())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_texts(docs, jobs.rank_file())
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == {r[0]: library.encode_ordinary(r[1] or "") for r in rows}
    decoded = byte_pairs.decode_tokens(encoded, jobs.rank_file()).collect()
    assert {r.doc_id: bytes(r.decoded) for r in decoded} == {r[0]: (r[1] or "").encode() for r in rows}


@pytest.mark.parametrize("length", [400, 150])
def test_repeated_strings(docs, rows, length):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    starts = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    found = {r.doc_id: r for r in substrings.remove_repeated(docs, length=length).collect()}
    assert found.keys() == data.keys()
    for i, d in data.items():
        gone = np.zeros(len(d), dtype=bool)
        for p in range(len(d) - length + 1):
            if starts[d[p : p + length]] > 1:
                gone[p : p + length] = True
        assert bytes(found[i].kept) == np.frombuffer(d, dtype=np.uint8)[~gone].tobytes()
        assert sum(s.end - s.begin for s in found[i].spans) == gone.sum()


def near_groups(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets[row[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates(docs, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert found == near_groups(rows)


def test_near_duplicates_of_one_text(spark):
    """Many edited copies of one text, of which some only link through others."""
    words, draw = prose(5, 60).split(), random.Random(3)
    made = []
    for i in range(60):
        own = list(words)
        for at in draw.sample(range(60), draw.randrange(1, 4)):
            own[at] = f"edit{i}"
        made.append((i, " ".join(own)))
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == near_groups(made)


@pytest.mark.parametrize("block_sets", [512, 7])
def test_links_of_near_duplicates(spark, monkeypatch, block_sets):
    """Edited copies of one text, some of them twice, a repeated row and texts that link with nothing."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    words, draw = prose(6, 60).split(), random.Random(4)
    texts = []
    for i in range(40):
        own = list(words)
        for at in draw.sample(range(60), draw.randrange(1, 4)):
            own[at] = f"edit{i}"
        texts += [" ".join(own)] * (1 + i % 2)
    texts += [None, "", prose(7, 30), prose(8, 30)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} if t else set() for t in texts]
    expected = {
        i: sum(i != j and bool(a) and 100 * len(a & b) >= 75 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)
    }
    rows = [*enumerate(texts), (0, texts[0])]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.links for r in found} == expected
    assert len(set(expected.values())) > 5


def test_components(spark):
    path = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 35), (7, 7)]
    found = dict(map(tuple, graphs.connected_components(spark.createDataFrame(path, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 35: 30, 40: 30}


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), shard_vectors=600).collect()
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    by_query, hits = defaultdict(list), 0
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query[r.query_id].append(r.vec_id)
        assert r.query_id != r.vec_id and abs(r.score - exact[r.query_id] @ exact[r.vec_id]) < 1e-9
    assert by_query[0] == [700, 701, 702, 703, 704]
    for q in range(0, 1500, 50):
        cosine = exact @ exact[q]
        cosine[q] = -2
        hits += len(set(by_query[q]) & set(np.lexsort((np.arange(1500), -cosine.round(9)))[:5].tolist()))
    assert hits >= 0.9 * 5 * 30


@pytest.mark.parametrize("alike", [8, 300])
def test_vectors_of_one_direction(spark, alike):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.uniform(0.01, 9, size=(alike, 1)) * rng.normal(size=24), rng.normal(size=(900, 24))]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where(f"vec_id < {alike}"), shard_vectors=500).collect():
        found[r.query_id].append(r)
    assert len(found) == alike
    for rows in found.values():
        assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]
        assert all(r.vec_id < alike and r.score > 1 - 1e-9 for r in rows)


def test_licences(docs, rows):
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    for r in licences.find_notices(docs).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), dict((x[0], x[1]) for x in rows)[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        expected = sorted(
            (i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        )
        assert r.n_words == len(words)
        assert sorted((m.first_word, m.label) for m in r.matches if m.plain) == expected
        assert all(0 < m.score <= 1 for m in r.matches)


def test_reworded_notice_beside_its_rarest_word(spark):
    """Made-up notices; "released" is the rarest word of the template and stands only outside the notice."""
    reworded = "It is distributed under the MIT license"
    texts = [reworded, f"{reworded}. First released in May.", f"Released in May. {reworded}", "released in May", *[reworded] * 3]
    rows = list(enumerate(texts + [prose(i, 20) for i in range(20)]))
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labels = {r.doc_id: [(m.label, m.first_word) for m in r.matches] for r in found}
    assert labels == {i: [("mit", t.split().index("under") - 1)] if reworded in t else [] for i, t in rows}


def test_languages(spark):
    """Two invented languages; texts without letters are undetermined."""
    draw = random.Random(1)
    parts = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["schr", "eng", "oft", "bur"]}
    say = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, say(lang), lang) for i in range(200) for lang in [("xa", "xb")[i % 2]]]
    model = languages.train_languages(spark.createDataFrame(rows[:100] + [(900, None, "xa"), (901, "a", None)], "doc_id long, text string, lang string"))
    asked = [(r[0], r[1]) for r in rows[100:]] + [(901, None), (902, ""), (903, "123 !?"), (904, "я")]
    found = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert all(found[r[0]].lang_pred == r[2] for r in rows[100:])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (901, 902, 903))
    assert found[904].lang_pred in ("xa", "xb") and len(found) == len(asked)


def test_toxicity(spark):
    """Made-up texts, some with insults; every tenth label is wrong."""
    draw = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = prose(i, 40).split() + (draw.sample(["idiot", "scum", "grobnak"], 2) if toxic else [])
        rows.append((i, " ".join(words), int(toxic != (i % 10 == 9)), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, truth boolean")
    model = toxicity.train_toxicity(table.where("doc_id < 400"), label_column="label")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table.where("doc_id >= 400"), model).collect()}
    assert np.mean([(scores[r[0]] >= 0.5) == r[3] for r in rows[400:]]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "river")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.drop_toxic(odd, model).count() == 3
    assert len(toxicity.train_toxicity(table.where("false"), label_column="label").words) > 0


def test_training_order(docs, rows, scratch):
    for size in (1, 2, 3, 1000):
        assert sorted(training_order.permute(np.arange(size), size, key=5).tolist()) == list(range(size))
    encoded = byte_pairs.encode_texts(docs, jobs.rank_file())
    written = training_order.write_training_order(encoded, scratch, key=3, end_token=50_256, length=64, shard_sequences=10)
    written = sorted(written.collect())
    stored = list(training_order.read_sequences(scratch))
    assert [r.slot for r in written] == list(range(len(stored)))
    assert [r.tokens_sha256 for r in written] == [hashlib.sha256(s.tobytes()).hexdigest() for s in stored]
    assert np.array_equal(next(training_order.read_sequences(scratch, 17)), stored[17])
    wanted = Counter(t for r in encoded.collect() for t in r.token_ids)
    held = Counter(np.concatenate(stored).tolist())
    assert held.pop(50_256) >= len(rows) and held == wanted
    assert {i for r in written for i in r.doc_ids} == {r[0] for r in rows}


def test_shard_folders_lie_where_spark_would_put_them(spark):
    settings = spark._jsc.hadoopConfiguration()
    usual = settings.get("fs.defaultFS")
    assert training_order.qualified(spark, "/shared/shards") == "file:/shared/shards"
    try:
        settings.set("fs.defaultFS", "viewfs://cluster/")
        settings.set("fs.viewfs.mounttable.cluster.link./shared", "file:///tmp")
        assert training_order.qualified(spark, "/shared/shards") == "viewfs://cluster/shared/shards"
    finally:
        settings.set("fs.defaultFS", usual)
    assert training_order.arrow_uri("s3a://bucket/shards") == "s3://bucket/shards"
    assert training_order.arrow_uri("hdfs://host:8020/shards") == "hdfs://host:8020/shards"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        exact_dedup.find_copies(empty), mixing.mix_sources(empty), byte_pairs.encode_texts(empty, jobs.rank_file()),
        substrings.remove_repeated(empty), near_duplicates.find_near_duplicates(empty), licences.find_notices(empty),
        neighbours.nearest_neighbours(vectors, vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_patterned_long_words_keep_their_tokens(spark):
    word = "a"
    while len(word) < 2048:  # A Thue-Morse word and its opposite have equal polynomial hashes.
        word += word.translate(str.maketrans("ab", "ba"))
    rows = [(0, word), (1, word.translate(str.maketrans("ab", "ba")))]
    encoded = byte_pairs.encode_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), jobs.rank_file())
    decoded = byte_pairs.decode_tokens(encoded, jobs.rank_file())
    assert {(r.doc_id, r.decoded.decode()) for r in decoded.collect()} == set(rows)


def test_a_text_has_one_language_score_wherever_it_stands(spark):
    rows = [(0, "ends with a blank ", "en"), (1, " the river runs", "en"), (2, "", None), (3, " die alte Brücke", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train_languages(docs)
    together = {tuple(r) for r in languages.identify_languages(docs.coalesce(1), model).collect()}
    assert together == {tuple(r) for i in range(4) for r in languages.identify_languages(docs.where(f"doc_id = {i}"), model).collect()}
    unknown = languages.train_languages(docs.where("lang is null"))
    assert {r.lang_pred for r in languages.identify_languages(docs, unknown).collect()} == {"und"}
    assert languages.identify_languages(docs.limit(0), unknown).count() == 0
