"""Clean tables and what is built on them, on rows made up for these tests with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.columns import FEATURES, INJURIES_SCHEMA, SALARIES_SCHEMA, STATS_SCHEMA
from courtside.plans import segmentation as S
from courtside.plans.history import extend_history, stat_line_history
from courtside.plans.pay import expected_salary
from courtside.sources.stored import ParquetStore, align_to

T0, T1 = (dt.datetime(2022, 3, day, tzinfo=dt.timezone.utc) for day in (1, 8))
DAY = dt.date


@pytest.fixture(scope="module")
def salaries(spark):
    rows = [("Ada  STONE ", "$5", "$6", "2020/21", T0), ("ada stone", "$7", "$8", "2020/21", T1), ("Ada Stone", "$7", "$8", "2020/21", T1),
            ("Ada Stone", "$9", "n/a", "2020/21", T1), ("Bo Lee", "$4", "2003/04", None, T0), ("Bo Lee", "$4", "$3", None, T0)]
    return spark.createDataFrame([("1.", *r) for r in rows], SALARIES_SCHEMA)


@pytest.fixture(scope="module")
def injuries(spark):
    rows = [("A. Stone", "AAA", "Jan 5, 2021", None, "", " Knee", T0), ("A. Stone", "AAA", "2021-01-05", "Jan 9 2021", "5", "knee ", T1),
            ("A. Stone", "AAA", "Jul 1, 2021", "Feb 30, 2022", "1234567890", "Hip", T1), (None, "AAA", "?", None, "3", "Hip", T0),
            (None, "AAA", "", None, "4", "hip", T1), ("A. Stone", "BBB", "Jun 30, 2021", None, "2", "Toe", T1)]
    return spark.createDataFrame(rows, INJURIES_SCHEMA)


@pytest.fixture(scope="module")
def stats(spark):
    rows = [("Ada Stone AAA", "Season_Regular_2020_21", 20.0, T0), ("Ada Stone BBB", "Season_Regular_2020_21", 10.0, T0),
            ("Ada Stone AAA", "Season_Regular_2021_22", 18.0, T0), ("Bo Lee AAA", "Season_Regular_2020_21", 5.0, T0),
            ("Bo Lee AAA", "Season_Regular_2021_22", 6.0, T0), ("Solo", "Season_Regular_2020_21", 1.0, T0),
            ("Bo Lee AAA", "Postseason_2020_21", 50.0, T0), (None, "Season_Regular_2020_21", 1.0, T0)]
    return align_to(spark.createDataFrame(rows, "name string, flag string, per float, loaded_at timestamp"), STATS_SCHEMA)


def test_expected_salary_is_the_ridge_solution(spark):
    rng, rows = np.random.default_rng(2), []
    for flag, n in (("a", 40), ("b", 3)):
        x = rng.uniform(0, 30, (n, 16))
        x[:, 5] = 4
        pay = np.exp(12 + x[:, 0] / 15 + rng.normal(0, 0.2, n))
        rows += [(flag, f"p{i}", "AAA", *map(float, v), float(s)) for i, (v, s) in enumerate(zip(x, pay))]
    odd = [("a", "free", "AAA", *[1.0] * 16, 0.0), ("a", "unknown", "AAA", *[1.0] * 15, None, 5.0), ("a", "nan", "AAA", *[1.0] * 15, float("nan"), 5.0)]
    schema = "flag string, player string, team string, " + ", ".join(f"{c} double" for c in FEATURES) + ", salary double"
    got = {(r.flag, r.player): r for r in expected_salary(spark.createDataFrame(rows + odd, schema).repartition(3)).collect()}
    assert len(got) == 43
    for flag in "ab":
        part = [r for r in rows if r[0] == flag]
        x, y = np.array([r[3:19] for r in part]), np.log([r[19] for r in part])
        span = np.ptp(x, axis=0)
        x = np.where(span > 0, (x - x.min(axis=0)) / np.where(span > 0, span, 1), 0)
        # Penalised least squares as plain least squares with one more row per weight.
        wide = np.vstack([np.column_stack([np.ones(len(x)), x]), np.eye(17)[1:]])
        weights = np.linalg.lstsq(wide, np.r_[y, np.zeros(16)], rcond=None)[0]
        for r, fit in zip(part, np.exp(wide[:len(x)] @ weights)):
            assert got[flag, r[1]].expected == pytest.approx(fit) and got[flag, r[1]].ratio == pytest.approx(r[19] / fit)


def test_segments_keep_their_names_when_clusters_are_renumbered(spark):
    kinds = "aaaaabbbbcccdd"
    before = spark.createDataFrame([(f"p{i}", "abcd".index(k)) for i, k in enumerate(kinds)], "name string, Cluster int")
    names = {0: "small", 1: "tall", 2: "fast", 3: "other"}
    for order in ((0, 1, 2, 3), (2, 0, 3, 1)):
        moved = [(f"p{i}", order["abcd".index(k)]) for i, k in enumerate(kinds)] + [("new", order[1])]
        moved[0] = ("p0", order[1])
        got = {r.name: (r.earlier, r.segment) for r in S.carried_names(spark.createDataFrame(moved, "name string, Cluster int"), before, names).collect()}
        assert got["p0"] == ("small", "tall") and got["new"] == (None, "tall") and got["p13"] == ("other", "other")
        assert all(e == s for n, (e, s) in got.items() if n not in ("p0", "new"))
    first = S.carried_names(before, None, names).where("Cluster = 2").first()
    assert (first.earlier, first.segment) == (None, "fast")


def test_best_pairing_against_all_pairings():
    rng = np.random.default_rng(6)
    for _ in range(20):
        table = rng.integers(0, 9, (4, 5))
        pairs = S.best_pairing({(i, str(j)): int(table[i, j]) for i in range(4) for j in range(5)}, range(4), list("01234"))
        assert len(set(pairs.values())) == 4
        assert sum(table[i, int(j)] for i, j in pairs.items()) == max(sum(table[i, j] for i, j in enumerate(p)) for p in itertools.permutations(range(5), 4))
    with pytest.raises(ValueError):
        S.best_pairing({}, [0, 1], ["only"])


def test_a_run_that_stops_halfway_is_not_read(spark, tmp_path):
    store, rows = ParquetStore(spark, f"{tmp_path}/store"), spark.range(3)
    store.write_run("first", "unit", {"lines": rows, "rejects": rows})
    broken = rows.selectExpr("assert_true(id < 2) is null as id")
    with pytest.raises(Exception):
        store.write_run("second", "unit", {"lines": rows, "rejects": broken})
    assert store.read("lines").count() == 3
    for _ in range(2):
        store.write_run("second", "unit", {"lines": rows, "rejects": rows})
        assert store.read("lines").count() == store.read("rejects").count() == 6


def test_history_of_lines(spark):
    """A set that returns is a new version; an unchanged load and repeated rows change nothing; extending equals rebuilding."""
    day = lambda n: dt.datetime(2022, 1, n, tzinfo=dt.timezone.utc)
    loads = {1: [("a", 1.0), ("a", 2.0), (None, None)], 2: [("a", 2.0), ("a", 1.0), ("a", 1.0)], 3: [("a", 1.0), (None, float("nan"))],
             4: [("a", 1.0), ("a", 2.0), (None, float("nan"))]}
    rows = align_to(spark.createDataFrame([(n, "S", p, day(t)) for t, lines in loads.items() for n, p in lines],
                                          "name string, flag string, per float, loaded_at timestamp"), STATS_SCHEMA)
    plain = lambda history: sorted((str(r.name), str(r.per), r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())
    whole = plain(stat_line_history(rows))
    assert whole == sorted([("a", "1.0", 1, 3), ("a", "2.0", 1, 3), ("a", "1.0", 3, 4), ("a", "1.0", 4, None), ("a", "2.0", 4, None),
                            ("None", "None", 1, 3), ("None", "nan", 3, None)])
    for t in (2, 3, 4):
        now = F.lit(day(t))
        assert plain(extend_history(stat_line_history(rows.where(F.col("loaded_at") < now)), rows.where(F.col("loaded_at") >= now))) == whole
