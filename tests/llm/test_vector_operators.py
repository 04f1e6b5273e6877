"""Vector codes and hard negatives against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from courtside.llm.hard_negatives import hard_negatives, score_bounds, angles, exact_products
from courtside.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, score string, code string"


def vectors(seed: int, n: int, width: int = 32) -> list[tuple]:
    """Clustered vectors with copies, ties and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    points = (centres[rng.integers(0, 6, n)] + rng.normal(scale=0.4, size=(n, width))) / 8
    points[n // 2:n // 2 + 30] = points[3]
    rows = [(i * 3, p.astype(np.float32).tolist(), int(rng.integers(0, 4)) if i % 11 else None, "x", "y") for i, p in enumerate(points)]
    odd = [None, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] * width]
    return rows + [(10_000 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(20_000, [0.0] * width, 1, None, None)]


def whole(v):
    return None if v is None or any(x is None or not np.isfinite(x) for x in v) else [int(np.floor(256 * x)) for x in v]


@pytest.mark.parametrize("n", [5, 700])
def test_vector_codes(spark, n):
    rows = vectors(n, n)
    kept = sorted((i, whole(v)) for i, v, *_ in rows if whole(v))
    cut = {i: [v[a:a + 2] for a in range(0, 32, 2)] for i, v in kept}
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut[i][part] for i, _ in kept[:64]] for part in range(16)]
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (away(part, book[e]), e))
    for _ in range(2):
        for part, book in enumerate(books):
            members = {}
            for i in cut:
                members.setdefault(nearest(cut[i][part], book), []).append(cut[i][part])
            books[part] = [[sum(x) // len(members[e]) for x in zip(*members[e])] if e in members else entry for e, entry in enumerate(book)]
    codes, found = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.tolist() == books
    got = {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()}
    assert len(got) == len(kept)
    for i, parts in cut.items():
        code = [nearest(p, b) for p, b in zip(parts, books)]
        assert got[i][:2] == (bytes(code).hex(), sum(away(p, b[e]) for p, b, e in zip(parts, books, code)))


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1, None, None)], SCHEMA)
    codes, books = vector_codes(empty)
    assert codes.count() == 0 and books.size == 0
    assert hard_negatives(empty, empty).count() == 0
    one = spark.createDataFrame([(1, [1.0] * 32, 1, None, None)], SCHEMA)
    assert hard_negatives(one, one).count() == 0 and hard_negatives(one, one.limit(0)).count() == 0


@pytest.mark.parametrize("anchor_rows", [16384, 10])
def test_hard_negatives(spark, anchor_rows):
    rows = vectors(9, 600)
    kept = {i: (label, np.array(whole(v))) for i, v, label, *_ in rows if whole(v) and label is not None}
    expected = []
    for a in (i for i in kept if i % 10 == 0):
        ranked = sorted((-int(kept[a][1] @ v), i, label == kept[a][0]) for i, (label, v) in kept.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2]][:5]:
            found = [(i, n) for n, i, same in ranked if not same and 80 * -p <= 100 * -n <= 100 * -p][:5]
            expected += [(a, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(found, 1)]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(4)
    got = hard_negatives(table, table.where("vec_id % 10 = 0"), anchor_rows=anchor_rows)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected) and len(expected) > 100


def test_bounds_hold_every_score():
    rng = np.random.default_rng(4)
    points, anchors = rng.integers(-90, 90, (320, 5)), rng.integers(-90, 90, (40, 5))
    points[7], references, starts = 0, anchors[:3].astype(float), np.arange(0, 320, 32)
    away, lengths = angles(points, references), np.linalg.norm(points, axis=1)
    ends = [f.reduceat(x, starts) for x in (away, lengths) for f in (np.minimum, np.maximum)]
    low, high = score_bounds(anchors, references, *ends)
    scores = exact_products(anchors, points).reshape(40, 10, 32)
    assert (scores >= low[:, :, None]).all() and (scores <= high[:, :, None]).all()
