"""Operators on training text against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import string
import textwrap
from collections import defaultdict

import numpy as np
import pytest

from courtside.llm.credentials import linked_credentials
from courtside.llm.decontamination import benchmark_hits
from courtside.llm.hilbert_shards import hilbert_index, hilbert_shards
from courtside.llm.license_texts import TEXTS as LICENSE_TEXTS
from courtside.llm.licenses import file_licenses
from courtside.llm.line_dedup import drop_repeated_lines
from courtside.llm.packing import Lengths, best_fit, bin_completion, default_tokenizer, fillings, packed_documents, token_pieces
from courtside.llm.simhash import covering_masks, forest, near_duplicates
from courtside.llm.toxicity import toxicity_scores
from courtside.llm.url_templates import judge_urls
from courtside.llm.vector_search import graph_index, nearest_vectors

SCHEMA = "doc_id long, text string, lang string, score double, n_lines string"
WORDS = [a + b + c for a in "bdfgk" for b in ("ar", "el", "on") for c in ("ta", "mi", "su")]
LOW = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LINE, PASSAGE = sentence(1, 12), sentence(2, 30)
TEXTS = [
    None, "", " \n\t", "One", "É " + LINE, f"{sentence(3, 40)}\n{LINE}\nend", f"  {LINE.upper()} \n{LINE}\nshort",
    f"{LINE}", f"{sentence(4, 300)} {PASSAGE} {sentence(5, 300)}", PASSAGE, sentence(6, 9000),
    sentence(7, 50), sentence(7, 50), sentence(7, 50) + " x",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names clash with those that operators add."""
    rows = [(i * 3, t, "en" if i % 2 else None, 0.5, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_dedup(docs, empty):
    got = {r.doc_id: r for r in drop_repeated_lines(docs, batches=5).collect()}
    held = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOW)
    for i, t in enumerate(TEXTS):
        for line in (t or "").split("\n"):
            held[key(line)].add(i * 3)
    for i, t in enumerate(TEXTS):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i * 3]
        row = got[i * 3]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in got.values()) == 3
    assert drop_repeated_lines(empty).count() == 0


def test_line_dedup_of_texts_that_share_an_id(spark):
    long, own = f"one\ntwo\nthree\n{LINE}", f"{LINE}\n{sentence(8, 12)}\nthree\n{sentence(9, 12)}"
    rows = [(1, long), (1, own), (1, "x"), (1, None), (2, LINE), (3, LINE)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in got) == sorted([
        (1, "one\ntwo\nthree", 1), (1, own.split("\n", 1)[1], 1), (1, "x", 0), (1, "", 0), (2, "", 1), (3, LINE, 0)])


def test_decontamination(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (2, "one"), (3, None), (4, "")], "item_id long, text string")
    # A small block size sends the benchmark in several parts.
    for block in (16_000_000, 100):
        got = {r.doc_id: r for r in benchmark_hits(docs, items, block_bytes=block).collect()}
        assert [tuple(s) for s in got[24].spans] == [(300, 330)] and got[24]["items"] == ["1"]
        assert [tuple(s) for s in got[27].spans] == [(0, 30)] and got[9]["items"] == ["2"]
        assert sum(len(r.spans) > 0 for r in got.values()) == 3 and got[0].n_words == 0 and got[30].n_words == 9000
    assert benchmark_hits(empty, items).count() == 0
    assert benchmark_hits(docs, items.limit(0)).where("size(spans) > 0").count() == 0


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    assert prints[0] == prints[3] == prints[6] == 0
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, bucket_rows=1).collect()} == group
    assert near_duplicates(empty).count() == 0


def test_covering_masks_hide_any_three_bits():
    masks, rng = covering_masks(3), np.random.default_rng(0)
    for _ in range(3000):
        change = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(not change & m for m in masks)


def test_forest_spans_components():
    base = np.random.default_rng(3).integers(0, 2**63, 40).astype(np.uint64)
    points = np.unique(np.concatenate([base, base ^ np.uint64(7), base ^ np.uint64(63)]))
    links = forest(points, points, 3)
    assert len(links) == 80 and all(bin(a ^ b).count("1") <= 3 for a, b in links)


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = packed_documents(docs, default_tokenizer(), room=512).collect()
    lengths, places = defaultdict(int), defaultdict(list)
    for r in rows:
        lengths[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(TEXTS):
        assert lengths[i * 3] == len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 512
    assert packed_documents(empty, default_tokenizer()).count() == 0


def test_tokens_are_those_of_the_tokenizer_file(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = ["<|endoftext|>", "<|startoftext|>", "one<|endoftext|>two <|startoftext|>, three", "<|endoftext|>\n<|endoftext|>.",
             "x \u0958.", "x \u095c, y", "\u0130. \u0130", "É. e\u0301."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_pieces(rows, default_tokenizer()).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == [*ids, 1]


def test_bin_completion_beats_best_fit():
    # Best fit needs one bin more for these lengths.
    bins = bin_completion(np.array([7, 7, 6, 5, 3, 2]), 15)
    assert (len(bins), len(best_fit(np.array([7, 7, 6, 5, 3, 2]), 15))) == (2, 3)
    assert sorted(sum(bins, [])) == [2, 3, 5, 6, 7, 7]
    assert fillings(Lengths(np.array([7, 5, 3, 2]), 10), 10)[0] == (0, [7, 3])


def test_hilbert_shards(docs, empty):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    places = hilbert_index(grid, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(grid[:, np.argsort(places)])).sum(axis=0) == 1).all()
    slots = defaultdict(list)
    for r in hilbert_shards(docs.unionAll(docs), ["lang", "doc_id"], shards=3).collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [9, 9, 10] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards(empty, ["lang", "doc_id"]).count() == 0


def test_credentials(spark, empty):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    near, far = "password: hunter2", "x" * 500
    rows = [(1, f"é {key} token=abcdefghijkl0"), (2, near), (3, f"user=alice {near} {far} passwd=abc12"),
            (4, None), (5, "token=secret=abcdefghijklmnop " + "0123456789abcdef" * 2), (5, "again"),
            (6, "user=alice password=abcdefghijklmn")]
    got = defaultdict(list)
    for r in linked_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r.doc_id].append([(s.kind, s.start, s.end, s.strong) for s in r.spans])
    assert [s for s in got[1][0] if s[3]] == [("access", 2, 22, True), ("assign", 23, 42, True)]
    assert got[2] == [[]] and got[4] == [[]]
    assert got[3] == [[("user", 0, 10, False), ("short", 11, 28, False)]]
    assert sorted(got[5]) == [[], [("assign", 0, 29, True), ("hex", 30, 62, True)]]
    assert got[6] == [[("user", 0, 10, False), ("assign", 11, 34, True)]]  # the password isn't reported again as a weak one
    assert linked_credentials(empty).count() == 0


def test_credentials_of_settings_files(spark):
    # Made-up credentials.
    lines = ["AWS_ACCESS_KEY_ID=AKIA" + "Q7" * 8, "AWS_SECRET_ACCESS_KEY=" + "aB3/dE+gH1" * 4, "AWS_ENDPOINT=https://s3.example.com"]
    text = "\n".join(lines)
    row = linked_credentials(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = {s.kind: text[s.start:s.end] for s in row.spans}
    assert found["key40"] == "aB3/dE+gH1" * 4 and found["endpoint"] == "https://s3.example.com" and "access" in found


def test_urls(spark):
    rows = [(1, "https://A.example.com/en/1?x"), (2, "http://b.net/es/2#y"), (3, None), (4, "no address"),
            (5, "https://www.example.com/en/1"), (6, "https://c.org/es/77"), (7, "https://notexample.com/en/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got == {1: ("a.example.com", "/en/1", "example.com/en/", "block"), 2: ("b.net", "/es/2", "net/es/", "block"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                   6: ("c.org", "/es/77", None, "block"), 7: ("notexample.com", "/en/", "com/", "allow")}


def test_url_tree_against_plain_version(spark):
    """Deep paths have verdicts of their own, and more siblings don't change them."""
    rules = [("a.test", "/en/shop/casino/", "block"), ("a.test", "/en/shop/books/", "allow"), ("b.test", "/", "allow"), ("bad.test", "/", "block")]
    for siblings in (3, 90):
        urls = [f"x://a.test/en/shop/{part}/{i}" for part in ("casino", "books") for i in range(40)]
        urls += [f"x://{host}/{k}/{i}" for host in ("b.test", "bad.test") for k in ("en", "fr") for i in range(30)]
        urls += [f"x://b.test/section{chr(97 + i % 26)}{chr(97 + i // 26)}/p" for i in range(siblings)]
        urls += [f"x://c.test/en/shop/{part}/7" for part in ("casino", "books")] + ["x://c.test/none", "x://c.test/fr/1"]
        split = [(u[4:].split("/")[0], tuple("*" if any(c.isdigit() for c in s) else s for s in ["", *u[4:].split("/")[1:]]), u) for u in urls]
        label = lambda u: next((v for h, start, v in rules if u.startswith(f"x://{h}{start}")), None)
        labels = defaultdict(list)
        for host, way, u in split:
            if label(u):
                for depth in range(len(way)):
                    for of in (host, None):
                        labels[of, way[:depth + 1]].append(label(u) == "block")
        expected = {}
        for host, way, u in split:
            share = np.mean(labels[None, ("",)])
            for depth in range(len(way)):
                for of in (None, host):
                    own = labels[of, way[:depth + 1]]
                    if own and abs(np.mean(own) - share) > 1.96 * np.sqrt(share * (1 - share) / len(own)):
                        share = (sum(own) + 4 * share) / (len(own) + 4)
            expected[u] = share
        table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        got = {urls[r.page_id]: r for r in judge_urls(table, rules).collect()}
        assert {u: round(r.purity, 9) for u, r in got.items()} == {u: round(float(x), 9) for u, x in expected.items()}
        assert got["x://c.test/en/shop/casino/7"].verdict == "block" and got["x://c.test/en/shop/books/7"].verdict == "allow"
        assert got["x://c.test/none"].verdict == "allow"
    assert judge_urls(table.limit(0)).count() == 0


def test_licenses(spark):
    """Notices and licence texts, as they stand in files: wrapped, behind comment marks, inside longer lines."""
    texts = dict(LICENSE_TEXTS)
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(texts["BSD-3-Clause"], 40))
    header = "# This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU General\n" \
        "# Public License as published by the Free Software Foundation,\n# either version 3 of the License, or any later version.\nx = 1"
    long = " ".join(f"word{n}" for n in range(20000))
    rows = [
        ("a/LICENSE", "Released under the MIT License.", "MIT", "file"), ("a/b/c.py", "x = 1", "MIT", "a"),
        ("a/b/d.py", "Licensed under the Apache License, Version 2.0", "Apache-2.0", "file"), ("z/e.py", None, None, None),
        (None, "", None, None), (None, "Released under the MIT License", "MIT", "file"), ("top.py", "the license of this work", None, None),
        ("bsd/any-name", wrapped, "BSD-3-Clause", "file"), ("bsd/f.c", "", "BSD-3-Clause", "bsd"), ("bsd/f.c", "", "BSD-3-Clause", "bsd"),
        ("two/bsd", texts["BSD-2-Clause"], "BSD-2-Clause", "file"), ("mit/x", "Copyright 2020 Someone\n" + texts["MIT"] + "\nThe end.", "MIT", "file"),
        ("lgpl/x", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3", "LGPL-3.0", "file"), ("gpl/x.py", header, "GPL-3.0", "file"),
        ("gpl/y.py", "y = 1", None, None),  # a notice speaks only for its own file
        ("long/x", long + " this part is released under the MIT license since 2019 " + long, "MIT", "file"),
        ("both/LICENSE", texts["ISC"], "ISC", "file"), ("both/COPYING", texts["MIT"], "MIT", "file"), ("both/x.py", "z", None, None),
    ]
    files = spark.createDataFrame([(p, t, "x") for p, t, *_ in rows], "path string, text string, license string").repartition(3)
    got = sorted(((r.path, r.license, r.found_in) for r in file_licenses(files).collect()), key=repr)
    assert got == sorted(((p, *found) for p, _, *found in rows), key=repr)
    assert file_licenses(files.limit(0)).count() == 0


def test_license_scores_are_cosines(spark):
    """One template of few words against plain arithmetic."""
    rows = [("a", "red green blue"), ("b", "x red green pink y"), ("c", "nothing"), ("d", "red red red")]
    got = {r.path: r.score for r in file_licenses(spark.createDataFrame(rows, "path string, text string"),
                                                  texts=[], notices=[("L", "red green blue")], least=0.1).collect()}
    idf = {w: np.log(5 / (1 + n)) + 1 for w, n in {"red": 3, "green": 2, "blue": 1, "pink": 0}.items()}
    own = np.sqrt(sum(idf[w] ** 2 for w in ("red", "green", "blue")))
    part = idf["red"] ** 2 + idf["green"] ** 2
    assert got["a"] == 1 and got["c"] is None
    assert got["b"] == pytest.approx(part / own / np.sqrt(part + idf["pink"] ** 2), abs=1e-6)
    assert got["d"] == pytest.approx(idf["red"] / own, abs=1e-6)


def test_vector_search(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 8))
    points[100:140] = points[0]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [1.0, 2.0])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 50 = 0 or vec_id > 900")
    found = defaultdict(list)
    for r in nearest_vectors(graph_index(vectors, shard_rows=200), asked, block_rows=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        near = (unit @ unit[q]).round(12)
        near[q] = -9
        hits += len(set(np.lexsort((np.arange(600), -near))[:5].tolist()) & set(found[q]))
    assert hits >= 54 and found[0] == [100, 101, 102, 103, 104] and set(found) == set(range(0, 600, 50))


def test_toxicity(spark, docs, empty):
    rows = [(i, sentence(i, 30) + (" vilething nastyword" if i % 4 == 0 else "")) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(300, None)], "doc_id long, toxic int")
    for r in toxicity_scores(texts, labels).where("doc_id >= 200").collect():
        assert (r.score >= 0.7) == (r.doc_id % 4 == 0)
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity_scores(empty, labels).count() == 0


def test_toxicity_weighs_whole_texts(spark):
    """Insults made up for this test: one of their words in a long text, or a longer word of the same start, isn't one."""
    rows = [(i, sentence(i, 30) + (" worthless nastyword" if i % 4 == 0 else "")) for i in range(200)]
    rows += [(200, "worthless nastyword"), (201, " ".join(f"own{n}" for n in range(20000)) + " nastyword"),
             (202, sentence(202, 30) + " worth nasty"), (203, sentence(203, 3000) + " worthless")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score >= 0.7 for r in toxicity_scores(texts, labels).where("doc_id >= 200").collect()}
    assert got == {200: True, 201: False, 202: False, 203: False}


def test_large_ids_beside_a_missing_one(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 2, None]
    docs = spark.createDataFrame([(i, PASSAGE) for i in ids], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    labels = spark.createDataFrame([(ids[0], 1)], "doc_id long, toxic int")
    for found in (benchmark_hits(docs, items), near_duplicates(docs), packed_documents(docs, default_tokenizer()), toxicity_scores(docs, labels)):
        assert {r.doc_id for r in found.collect()} == set(ids)


def test_pipeline(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
