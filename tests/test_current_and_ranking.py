"""Current rows, copies, ranking and stored-table appends on small built tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from courtside.columns import STATS_SCHEMA
from courtside.operators.current import count_copies, current_stats
from courtside.operators.ranking import percent_rank_by_value
from courtside.plans import reports as R
from courtside.sources.stored import ParquetStore, align_to

T1 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2022, 2, 1, tzinfo=dt.timezone.utc)


def line(name, flag, pts, loaded_at, gp=10):
    values = {f.name: None for f in STATS_SCHEMA.fields}
    values.update(name=name, flag=flag, pts=pts, gp=gp, loaded_at=loaded_at)
    return tuple(values[f.name] for f in STATS_SCHEMA.fields)


@pytest.fixture(scope="module")
def loads(spark):
    rows = [
        line("A X", "Season_Regular_2020_21", 10.0, T1),
        line("A X", "Season_Regular_2020_21", 12.0, T2),
        line("A X", "Season_Regular_2020_21", 12.0, T2),    # retried append
        line(None, "Season_Regular_2020_21", 5.0, T1),
        line(None, "Season_Regular_2020_21", 6.0, T2),
        line("B Y", "Season_Regular_2020_21", float("nan"), T1),
        line("B Y", "Season_Regular_2020_21", float("nan"), T1),
        line("C Z", "Postseason_2020_21", 3.0, T1),
    ]
    return spark.createDataFrame(rows, STATS_SCHEMA)


def test_current_rows_latest_load_wins(loads):
    got = sorted((r.name or "", r.flag, r.pts if not math.isnan(r.pts) else "nan")
                 for r in current_stats(loads).collect())
    assert got == [("", "Season_Regular_2020_21", 6.0), ("A X", "Season_Regular_2020_21", 12.0),
                   ("B Y", "Season_Regular_2020_21", "nan"), ("C Z", "Postseason_2020_21", 3.0)]


def test_copies_sum_to_rows(loads):
    copies = count_copies(loads).collect()
    assert sum(r.copies for r in copies) == loads.count()
    assert max(r.copies for r in copies) == 2


def test_percent_rank_matches_brute_force(spark):
    rows = [("s", float(v)) for v in [3, 1, 2, 2, 5]] + [("t", 7.0)]
    df = spark.createDataFrame(rows, "flag string, pts double")
    got = sorted((r.flag, r.pts, r.pct_rank) for r in
                 percent_rank_by_value(df, "flag", "pts").collect())
    expected = []
    for flag in ["s", "t"]:
        vals = [v for f, v in rows if f == flag]
        for v in vals:
            r = 1 + sum(1 for w in vals if w < v)
            expected.append((flag, v, 0.0 if len(vals) == 1 else (r - 1) / (len(vals) - 1)))
    assert got == sorted(expected)


def test_season_leaders_ties_share_rank(spark):
    rows = [line(n, "Season_Regular_2020_21", p, T1) for n, p in
            [("a", 9.0), ("b", 9.0), ("c", 8.0), ("d", float("nan"))]]
    df = spark.createDataFrame(rows, STATS_SCHEMA)
    got = sorted((r.rank, r.name) for r in R.season_leaders(df, k=2).collect())
    assert got == [(1, "a"), (2, "b")]


def test_store_append_is_idempotent_per_run(spark, tmp_path, loads):
    store = ParquetStore(spark, os.path.join(str(tmp_path), "store"))
    store.append("player_stats", loads, "run1", STATS_SCHEMA)
    store.append("player_stats", loads, "run1", STATS_SCHEMA)
    assert store.read("player_stats").count() == loads.count()
    store.append("player_stats", loads, "run2", STATS_SCHEMA)
    assert store.read("player_stats").count() == 2 * loads.count()
    with pytest.raises(ValueError):
        align_to(loads.withColumn("extra", loads["gp"]), STATS_SCHEMA)
