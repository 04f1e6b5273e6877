"""Scaling, PCA and k-means against numpy and their defining properties."""

from __future__ import annotations

import numpy as np
import pytest

from courtside.operators import kmeans as K
from courtside.operators.pca import fit_pca
from courtside.operators.scaling import minmax_scale

FEATS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def planted(spark):
    """Four well separated groups in four dimensions, plus one repeated point."""
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0, 0, 0], [5, 5, 0, 0], [0, 5, 5, 0], [5, 0, 0, 5]], dtype=float)
    rows = []
    for g, c in enumerate(centres):
        for i in range(60 + 10 * g):
            p = c + rng.normal(scale=0.4, size=4)
            rows.append((f"p{g}_{i}", *map(float, p)))
    rows.append(("dup_a", 1.0, 1.0, 1.0, 1.0))
    rows.append(("dup_b", 1.0, 1.0, 1.0, 1.0))
    return spark.createDataFrame(rows, "name string, a double, b double, c double, d double")


def test_minmax_scale_constant_and_range(spark):
    df = spark.createDataFrame([("x", 1.0, 5.0), ("y", 3.0, 5.0), ("z", None, 5.0)],
                               "name string, a double, b double")
    got = {r.name: (r.a, r.b) for r in minmax_scale(df, ["a", "b"]).collect()}
    assert got == {"x": (0.0, 0.0), "y": (1.0, 0.0), "z": (None, 0.0)}


def test_pca_matches_numpy(planted):
    model = fit_pca(planted, FEATS)
    x = np.array(planted.select(*FEATS).collect(), dtype=float)
    values = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    assert np.allclose(model.eigenvalues, values, rtol=1e-9, atol=1e-12)
    assert np.allclose(model.ratios(), values / values.sum(), atol=1e-12)
    for axis in model.axes:
        assert axis[np.argmax(np.abs(axis))] > 0
        assert abs(np.linalg.norm(axis) - 1) < 1e-9
    scores = np.array(model.transform(planted, 4).select("PCA1", "PCA2", "PCA3", "PCA4").collect())
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(scores.var(axis=0, ddof=1), values, rtol=1e-9)


def brute_check(points: np.ndarray, fit: K.KMeansFit):
    centres = np.array(fit.centres.points)
    d2 = ((points[:, None, :] - centres[None]) ** 2).sum(-1)
    labels = d2.argmin(axis=1)
    for c in range(len(centres)):
        members = points[labels == c]
        assert len(members) == fit.sizes[c] > 0
        assert np.allclose(members.mean(axis=0), centres[c], atol=1e-6)
    cost = d2[np.arange(len(points)), labels].sum()
    assert abs(cost - fit.cost) <= 1e-6 * max(1.0, cost)
    return labels


def test_kmeans_recovers_planted_groups(planted):
    fit = K.fit_kmeans(planted, 4, FEATS, seeds=range(5))
    points = np.array(planted.select(*FEATS).collect(), dtype=float)
    names = [r.name for r in planted.select("name").collect()]
    labels = brute_check(points, fit)
    by_group: dict[str, set] = {}
    for n, lab in zip(names, labels):
        if n.startswith("p"):
            by_group.setdefault(n.split("_")[0], set()).add(int(lab))
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 4
    firsts = [p[0] for p in fit.centres.points]
    assert firsts == sorted(firsts)


def test_elbow_edges(spark, planted):
    small = spark.createDataFrame([("a", 0.0, 0.0), ("b", 2.0, 0.0), ("c", 2.0, 0.0)],
                                  "name string, x double, y double")
    rows = {r.k: r.wss for r in K.elbow(spark, small, ks=[1, 2, 3], columns=["x", "y"]).collect()}
    assert rows[1] == pytest.approx(8.0 / 3.0)
    assert rows[2] == 0.0 and rows[3] == 0.0
    curve = {r.k: r.wss for r in K.elbow(spark, planted, ks=[1, 2, 4], columns=FEATS,
                                         seeds=range(3)).collect()}
    x = np.array(planted.select(*FEATS).collect(), dtype=float)
    assert curve[1] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum())
    assert curve[4] < curve[2] < curve[1]


def test_assign_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([("m", 1.0), ("n", None)], "name string, x double")
    centres = K.Centres(("x",), ((0.0,), (2.0,)))
    got = {r.name: (r.Cluster, r.distance) for r in K.assign(df, centres).collect()}
    assert got == {"m": (0, 1.0), "n": (None, None)}


def test_nearest_neighbours_match_brute_force(spark, planted):
    from courtside.operators.neighbours import nearest_neighbours

    got = {}
    for r in nearest_neighbours(planted, FEATS, k=3).collect():
        got.setdefault(r.name, []).append((r.rank, r.neighbor, r.distance))
    rows = planted.collect()
    names = [r.name for r in rows]
    x = np.array([[r[f] for f in FEATS] for r in rows])
    for i, name in enumerate(names):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], names[j]) for j in range(len(names)) if j != i)[:3]
        mine = sorted(got[name])
        assert [m[1] for m in mine] == [o[1] for o in order]
        assert np.allclose([m[2] for m in mine], [o[0] for o in order])


def test_label_segments_uses_the_callers_map(spark):
    from courtside.plans.segmentation import label_segments

    df = spark.createDataFrame([("a", 0), ("b", 4), ("c", None)], "name string, Cluster int")
    got = {r.name: r["Segment K-means PCA"] for r in
           label_segments(df, {4: "superhero", 0: "robin player"}).collect()}
    assert got == {"a": "robin player", "b": "superhero", "c": None}


def test_season_assignment_matches_numpy(spark, data_root):
    """Season profiles scaled, centred, projected and assigned by hand agree with the job."""
    import os

    from courtside.plans import segmentation as SEG
    from courtside.sources import tables

    stats = tables.player_stats(spark, os.path.join(data_root, "sf0.001"))
    seg = SEG.segment_players(stats)
    profiles = SEG.season_profiles(stats).collect()
    got = {(r.player, r.flag): (r.Cluster, r.distance)
           for r in SEG.season_segment_assign(stats, seg).collect()}
    lo = np.array(seg.scaler.minima)
    rng = np.array(seg.scaler.ranges())
    centres = np.array(seg.kmeans.centres.points)
    assert len(got) == len(profiles)
    for p in profiles:
        x = np.array([p[f] for f in seg.scaler.features], dtype=float)
        scaled = np.where(rng == 0, 0.0, (x - lo) / np.where(rng == 0, 1.0, rng))
        scores = seg.pca.axes[:seg.components] @ (scaled - seg.pca.means)
        d = np.sqrt(((centres - scores) ** 2).sum(axis=1))
        cluster, distance = got[(p.player, p.flag)]
        assert cluster == int(np.argmin(d))
        assert distance == pytest.approx(float(d.min()), abs=1e-9)


def test_nearest_neighbours_with_a_crowd_of_identical_rows(spark):
    from courtside.operators.neighbours import nearest_neighbours

    rng = np.random.default_rng(3)
    rows = [(f"same{i:02d}", 1.0, 1.0, 1.0, 1.0) for i in range(25)]
    rows += [(f"r{i:02d}", *map(float, rng.normal(size=4))) for i in range(40)]
    df = spark.createDataFrame(rows, "name string, a double, b double, c double, d double")
    got = {}
    for r in nearest_neighbours(df, FEATS, k=3).collect():
        got.setdefault(r.name, []).append((r.rank, r.neighbor, r.distance))
    names = [r[0] for r in rows]
    x = np.array([r[1:] for r in rows])
    for i, name in enumerate(names):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], names[j]) for j in range(len(names)) if j != i)[:3]
        mine = sorted(got[name])
        assert [m[1] for m in mine] == [o[1] for o in order]
        assert np.allclose([m[2] for m in mine], [o[0] for o in order])


def test_nearest_neighbours_across_blocks_match_brute_force(spark):
    """Many small blocks, as a large table has; a row is compared only with blocks within its reach."""
    from courtside.operators.neighbours import nearest_neighbours

    x = np.random.default_rng(5).normal(size=(700, 4)).round(1)
    names = [f"r{i:03d}" for i in range(len(x))]
    df = spark.createDataFrame([(n, *map(float, p)) for n, p in zip(names, x)], "name string, a double, b double, c double, d double")
    got = {}
    for r in nearest_neighbours(df, FEATS, k=5, block=64).collect():
        got.setdefault(r.name, []).append((r.rank, r.neighbor, r.distance))
    for i, name in enumerate(names):
        total = 0.0
        for axis in range(4):
            total = total + (x[:, axis] - x[i, axis]) ** 2
        order = sorted((d, n) for d, n in zip(np.sqrt(total).tolist(), names) if n != name)[:5]
        assert sorted(got[name]) == [(rank + 1, n, d) for rank, (d, n) in enumerate(order)]


def test_lloyd_step_counts_a_row_between_two_centres_once():
    import pyarrow as pa

    x = [0.0, 1.0, 2.0, 5.0]
    batch = pa.RecordBatch.from_pydict({"x": x, "__rid": [1, 2, 3, 4]})
    models = {3: np.array([[0.0], [2.0]]), 8: np.array([[2.0]])}
    got = next(K._lloyd_task([batch], ["x"], models)).to_pylist()
    assert [(r["model"], r["cluster"], r["n"], r["cost"], r["sums"]) for r in got] == [
        (3, 0, 2, 1.0, [1.0]), (3, 1, 2, 9.0, [7.0]), (8, 0, 4, 14.0, [8.0])]


def test_a_fit_needs_few_passes_over_all_rows(spark, monkeypatch):
    """Rows without clear groups, for which plain Lloyd steps would read the table dozens of times."""
    monkeypatch.setattr(K, "CELLS", 200, raising=False)
    monkeypatch.setattr(K, "BORDER_ROWS", 1000, raising=False)
    points = np.random.default_rng(11).uniform(size=(4000, 2))
    df = spark.createDataFrame([(str(i), *map(float, p)) for i, p in enumerate(points)], "name string, x double, y double")
    for fit in K.sweep(df, {0: (7, 0), 1: (9, 1)}, ["x", "y"], max_iter=12).values():
        brute_check(points, fit)


def test_expected_salary_does_not_shuffle_rows_to_join_seasons(spark):
    from courtside.columns import FEATURES
    from courtside.plans.pay import expected_salary

    rows = [("s", f"p{i}", "T", 1000.0 + i, *[float(i % (j + 2)) for j in range(len(FEATURES))]) for i in range(30)]
    mart = spark.createDataFrame(rows, "flag string, player string, team string, salary double, "
                                 + ", ".join(f"{f} double" for f in FEATURES))
    found = expected_salary(mart)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert abs(sum(np.log(r.ratio) for r in found.collect())) < 1e-9
