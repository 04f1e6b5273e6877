"""Reports on segments, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.columns import SALARIES_SCHEMA
from courtside.plans import segmentation as S
from courtside.sources.stored import union_batches

T0 = dt.datetime(2022, 3, 29, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def players(spark):
    rows = [("Ada Stone", 20.0, 10.0), ("Bo Lee", None, 13.0), ("Cy Orr", 20.0, 1.0), ("Di Fox", 25.0, 3.0)]
    return spark.createDataFrame(rows, "name string, per double, pts double")


@pytest.fixture(scope="module")
def assignment(spark):
    rows = [("Ada Stone", 0.5, 0), ("Bo Lee", 0.1, 0), ("Cy Orr", 0.2, 1), ("Di Fox", 0.3, 1)]
    return spark.createDataFrame(rows, "name string, PCA1 double, Cluster int")


def test_cluster_reports(players, assignment):
    assert sorted(map(tuple, S.cluster_sizes(assignment).collect())) == [(0, 2), (1, 2)]
    means = S.cluster_profiles(players, assignment, ["per", "pts"])
    assert sorted(map(tuple, means.collect())) == [(0, 20.0, 11.5), (1, 22.5, 2.0)]
    matrix = S.cluster_profile_matrix(means, 2, ["pts", "per"])
    assert [tuple(r) for r in matrix.collect()] == [("pts", 11.5, 2.0), ("per", 20.0, 22.5)]
    joined = S.attach_model_output(players, assignment)
    assert joined.columns == ["name", "per", "pts", "PCA1", "Cluster"] and joined.count() == 4


def test_top_players_put_missing_ratings_last(players, assignment):
    top = S.top_players_per_cluster(players, assignment, 2).orderBy("Cluster", "rank").collect()
    assert [(r.Cluster, r["rank"], r.name) for r in top] == [
        (0, 1, "Ada Stone"), (0, 2, "Bo Lee"), (1, 1, "Di Fox"), (1, 2, "Cy Orr")]


def test_segment_transitions(spark):
    rows = [("A", "2018-19", 0), ("A", "2019-20", 1), ("A", "2021-22", 1), ("B", "2019-20", 0), ("B", "2020-21", 1), ("C", "2020-21", 0)]
    moves = S.segment_transitions(spark.createDataFrame(rows, "player string, flag string, Cluster int"))
    assert sorted(map(tuple, moves.collect())) == [(0, 1, 2, 2), (1, 1, 1, 1)]


def test_segment_salaries_match_names_loosely(spark, assignment):
    rows = [("1.", " ada  STONE", "$1,000", None, "2020/21", T0), ("1.", "Ada Stone", "$3,000", None, "2021/22", T0),
            ("2.", "Bo Lee", "n/a", None, "2021/22", T0), ("3.", "Cy Orr", "$9", None, "1999/00", T0)]
    found = S.segment_salary_summary(assignment, spark.createDataFrame(rows, SALARIES_SCHEMA))
    assert sorted(map(tuple, found.collect())) == [(0, 2, 1, 2000.0), (1, 2, 0, None)]


def test_labels_name_clusters(assignment):
    named = S.label_segments(assignment, {1: "Big men"}, "kind").orderBy("name").collect()
    assert [r.kind for r in named] == [None, None, "Big men", "Big men"]


def test_union_batches_matches_columns_by_name(spark):
    stored, new = spark.createDataFrame([(1, "x")], "a int, b string"), spark.createDataFrame([("x", 1), ("y", 2)], "b string, a int")
    assert sorted(map(tuple, union_batches(stored, new).collect())) == [(1, "x"), (1, "x"), (2, "y")]
