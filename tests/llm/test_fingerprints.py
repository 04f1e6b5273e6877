"""Fingerprints against exact generalised Jaccard similarities, on small texts made up for these tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from courtside.llm.fingerprints import fingerprints, likeness

WORDS = ["".join(p) for p in zip(*[np.random.default_rng(i).choice(["ba", "de", "lo", "mira", "x", "é"], 3000) for i in range(4)])]


def exact(a: str, b: str) -> float:
    a, b = (set(w for w in re.split(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t.lower()) if w) for t in (a, b))
    return sum(map(len, a & b)) / max(1, sum(map(len, a | b)))


def test_likeness_estimates_weighted_jaccard(spark):
    rng, pairs = np.random.default_rng(1), []
    for i in range(300):
        own, shared = rng.choice(WORDS, (2, 150)), rng.choice(WORDS, int(rng.integers(0, 600)))
        pairs.append((i, " ".join([*own[0], *shared]), " ".join([*shared, *own[1]])))
    table = spark.createDataFrame(pairs, "doc_id long, a string, b string")
    one, other = (fingerprints(table.select("doc_id", F.col(c).alias("text")), ["doc_id"]).withColumnRenamed("fingerprint", c) for c in "ab")
    got = dict(one.join(other, "doc_id").select("doc_id", likeness(F.col("a"), F.col("b"))).collect())
    away = np.array([got[i] - exact(a, b) for i, a, b in pairs])
    assert abs(away.mean()) < 0.015 and np.sqrt((away**2).mean()) < 0.08


def test_odd_texts(spark):
    texts = [None, "", " .\n", "One", "one", "two ONE two", "Two one", "É", "é", " ".join(WORDS) * 3]
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)] + [(3, "One", "x", 1.0)]
    got = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, word double"), ["doc_id"])
    found = dict(got.collect())
    assert len(found) == len(texts) and got.count() == len(texts) and {len(f) for f in found.values()} == {256}
    assert found[0] == found[1] == found[2] == "-" * 256
    assert found[3] == found[4] and found[5] == found[6] and found[7] != found[8]
    same = spark.createDataFrame([(found[0], found[1]), (found[0], found[3]), (found[5], found[6])], "a string, b string")
    assert [r[0] for r in same.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 1.0]
    assert fingerprints(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
