"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside.functions import (
    encode_position,
    injury_year,
    parse_money,
    round_half_even,
    season_label,
    season_suffix,
    strip_team_suffix,
    strip_ws,
    to_float,
    to_int_part,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_season_label(spark):
    got = one_column(spark, ["2021-22 Regular Season", "2020-21 Postseason", "All Seasons",
                             "a  b", None], season_label)
    assert got == ["Season_Regular_2021_22", "Postseason_2020_21", "Seasons_All", "b__a", None]


def test_strip_team_suffix(spark):
    got = one_column(spark, ["A B Jr. XX/YY", "Solo", "A B ", None, "Kael Vorbenson KDW"],
                     strip_team_suffix)
    assert got == ["A B Jr.", "", "A B", None, "Kael Vorbenson"]


def test_encode_position(spark):
    got = one_column(spark, ["PG", "F", "GF", "pg", " PG", "", None, "C"], encode_position)
    assert got == [1, 7, None, None, None, None, None, 5]


def test_parse_money(spark):
    got = one_column(spark, ["$45,780,966", "1,200", "n/a", "TBD", "$--", "2003/04",
                             " \t$1,200 \n", "$$5", "1234567890123456789", None], parse_money)
    assert got == [45780966, 1200, None, None, None, None, 1200, None, None, None]


def test_int_part_and_float_casts(spark):
    ints = one_column(spark, [" 12 ", "12.7", "-3.9", ".5", "--", "", "1,234", "1e2",
                              "3000000000", None], to_int_part)
    assert ints == [12, 12, -3, 0, None, None, None, None, None, None]
    floats = one_column(spark, ["27.1", " 3 ", "-", "--", "1e2", "abc", None], to_float)
    assert floats[0] == float(__import__("numpy").float32(27.1))
    assert floats[1:] == [3.0, None, None, 100.0, None, None]


def test_suffixes(spark):
    assert one_column(spark, ["Jan 5, 2019", "2019-01-05", "ab", ""], injury_year) == [
        "019", "-05", "ab", ""]
    assert one_column(spark, ["Season_Regular_2021_22", "Postseason_2021_22", "x"],
                      season_suffix) == ["2021_22", "2021_22", "x"]


def test_round_half_even(spark):
    got = one_column(spark, [0.125, 1.015, 0.545, 0.575], lambda c: round_half_even(c, 2),
                     "double")
    assert got == [0.12, 1.01, 0.55, 0.57]
    per = one_column(spark, [15.25, 15.35], lambda c: round_half_even(c, 1), "float")
    assert per == [15.2, 15.4]


def test_strip_ws_unicode(spark):
    # Padding made up for the test: tabs, newlines, no-break and ideographic spaces.
    got = one_column(spark, ["\t a b \n", " x　", "   "], strip_ws)
    assert got == ["a b", "x", ""]


def test_nan_text_is_not_a_number(spark):
    assert one_column(spark, ["NaN", "inf"], to_float) == [None, None]
