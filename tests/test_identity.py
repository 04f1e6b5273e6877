"""Linking the three name forms of a player; names are made up for the test."""

from __future__ import annotations

import datetime as dt

from courtside.columns import INJURIES_SCHEMA, SALARIES_SCHEMA, STATS_SCHEMA
from courtside.plans.identity import player_name_resolution

T = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def stats_row(name):
    values = {f.name: None for f in STATS_SCHEMA.fields}
    values.update(name=name, flag="Season_Regular_2020_21", loaded_at=T)
    return tuple(values[f.name] for f in STATS_SCHEMA.fields)


def test_links_short_names_by_team(spark):
    stats = spark.createDataFrame(
        [stats_row(n) for n in ["Kael Vorbenson KDW", "Kai Vorbenson KDW", "Ada Stone AAA",
                                "Solo BBB"]], STATS_SCHEMA)
    salaries = spark.createDataFrame(
        [("1.", " Ada  Stone ", "$1", None, "2020/21", T), ("2.", "Bo Lee", "$2", None, "2020/21", T)],
        SALARIES_SCHEMA)
    injuries = spark.createDataFrame(
        [(p, t, "Jan 5, 2021", "", "", "Knee", T) for p, t in
         [("A. Stone", "AAA"), ("K. Vorbenson", "KDW"), ("B. Lee", "ZZZ"), ("Solo", "BBB"),
          ("X. Nobody", "AAA")]], INJURIES_SCHEMA)
    rows = {(r.source, r.name): r for r in player_name_resolution(stats, salaries, injuries).collect()}
    assert rows[("injuries", "A. Stone")].method == "short_name_team"
    assert rows[("injuries", "A. Stone")].player_id == rows[("stats", "Ada Stone AAA")].player_id
    assert rows[("salaries", " Ada  Stone ")].player_id == rows[("stats", "Ada Stone AAA")].player_id
    assert rows[("injuries", "K. Vorbenson")].method == "ambiguous"
    assert rows[("injuries", "K. Vorbenson")].player_id is None
    assert rows[("injuries", "B. Lee")].method == "short_name"
    assert rows[("injuries", "Solo")].method == "short_name_team"
    assert rows[("injuries", "X. Nobody")].method == "unmatched"
