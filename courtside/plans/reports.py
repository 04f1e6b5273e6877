"""Season, salary and injury reports over the stored tables.

Every report is a lazy DataFrame -> DataFrame function built from hash
aggregates (with map-side partial aggregation) and, where a report ranks rows
inside a group, windows that either carry a per-task limit (top-k) or run over
already aggregated rows whose count per group is bounded (seasons per player,
distinct values per season).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.columns import INJURIES_COLUMNS, STATS_COLUMNS
from courtside.functions.dates import parse_injury_date
from courtside.functions.numbers import digits_only, nan_to_null, parse_money
from courtside.functions.text import (
    injury_year,
    normalized_name,
    position_group,
    season_suffix,
    strip_team_suffix,
    team_code,
)
from courtside.operators.current import current_salaries, current_stats, injury_records
from courtside.operators.profiles import filter_regular_season
from courtside.operators.ranking import percent_rank_by_value, top_k

# -- trend reports -----------------------------------------------------------


def three_point_trend(stats: DataFrame) -> DataFrame:
    """Mean three-point percentage per regular season, over all stored lines, by season."""
    regular = filter_regular_season(stats)
    out = regular.groupBy("flag").agg(
        F.avg(nan_to_null(F.col("fg3_pct").cast("double"))).alias("fg3_pct_mean")
    )
    return out.select("flag", season_suffix("flag").alias("season"), "fg3_pct_mean").orderBy("flag")


def salary_trend(salaries: DataFrame) -> DataFrame:
    """Mean parsed salary per salary season over all stored rows, repeated loads included."""
    parsed = salaries.where(F.col("flag").isNotNull()).select(
        "flag", parse_money("salary").alias("amount")
    )
    return (parsed.groupBy("flag")
            .agg(F.avg(F.col("amount").cast("double")).alias("salary_mean"),
                 F.count("amount").alias("salaries"))
            .orderBy("flag"))


def injury_counts(injuries: DataFrame) -> DataFrame:
    """Non-null count of every column per injury-year label (last three characters of the date)."""
    counted = [c for c in INJURIES_COLUMNS if c != "loaded_at"]
    rows = injuries.where(F.col("injured_on").isNotNull()).withColumn(
        "year_of_inj", injury_year("injured_on")
    )
    return (rows.groupBy("year_of_inj")
            .agg(*[F.count(c).alias(c) for c in counted])
            .orderBy("year_of_inj"))


def three_point_trend_by_position(stats: DataFrame) -> DataFrame:
    """Lines and mean three-point percentage per regular season and position ('other' for the rest)."""
    rows = filter_regular_season(stats).select(
        "flag", position_group("pos").alias("pos"),
        nan_to_null(F.col("fg3_pct").cast("double")).alias("p"),
    )
    return rows.groupBy("flag", "pos").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("p").alias("three_pt_mean")
    )


# -- salary reports -----------------------------------------------------------


def current_amounts(salaries: DataFrame) -> DataFrame:
    """Current salary rows with a parsed amount and a season label."""
    return (current_salaries(salaries)
            .where(F.col("flag").isNotNull())
            .withColumn("amount", parse_money("salary"))
            .where(F.col("amount").isNotNull()))


def salary_percentiles_approx(salaries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile per salary season; n is exact.

    ``percentile_approx`` keeps a mergeable sketch per group, so a season with
    many rows is summarised map-side and its rank error stays below n / accuracy.
    """
    q = F.percentile_approx("amount", [0.1, 0.5, 0.9], accuracy)
    out = current_amounts(salaries).groupBy("flag").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select("flag", "n", *[F.col("q")[i].cast("bigint").alias(n)
                                     for i, n in enumerate(["p10", "p50", "p90"])])


def top_salaries_per_season(salaries: DataFrame, k: int = 10) -> DataFrame:
    """The k best-paid players of every salary season (ties on amount and name share a rank)."""
    ranked = top_k(current_amounts(salaries), ["flag"],
                   [F.col("amount").desc(), F.col("Player").asc()], k)
    return ranked.select("flag", F.col("rank").cast("int"), "Player",
                         F.col("amount").alias("salary"))


def stats_salary_join(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Regular-season stat lines joined to the same player's salary in the same season."""
    regular = current_stats(stats).where(
        F.col("flag").rlike(r"^Season_Regular_[0-9]{4}_[0-9]{2}$") & F.col("name").isNotNull()
    )
    lines = regular.select(
        "flag", strip_team_suffix("name").alias("player"), "pts",
        F.concat(F.substring("flag", 16, 4), F.lit("/"), F.substring("flag", 21, 2)).alias("sflag"),
    ).withColumn("key", normalized_name("player"))
    pay = current_amounts(salaries).select(
        F.col("flag").alias("sflag"), normalized_name("Player").alias("key"),
        F.col("amount").alias("salary"),
    )
    joined = lines.join(pay, ["sflag", "key"], "inner")
    pts = nan_to_null(F.col("pts").cast("double"))
    return joined.select(
        "flag", "player", "pts", "salary",
        F.try_divide(pts, F.col("salary") / F.lit(1_000_000.0)).alias("pts_per_million"),
    )


# -- injury reports -------------------------------------------------------------


def injury_counts_by_type(injuries: DataFrame) -> DataFrame:
    """Distinct injuries per injury type (trimmed, lower-cased) and calendar year."""
    records = injury_records(injuries)
    return records.select(
        F.lower(F.col("injury_type")).alias("injury"),
        F.year(parse_injury_date("injured_on")).alias("year"),
    ).groupBy("injury", "year").agg(F.count(F.lit(1)).alias("injuries"))


def player_injury_history(injuries: DataFrame) -> DataFrame:
    """Per player and team: distinct injuries, days missed, first and last injury date."""
    records = injury_records(injuries).select(
        "player", "team", digits_only("days_missed").alias("days"),
        parse_injury_date("injured_on").alias("date"),
    )
    return records.groupBy("player", "team").agg(
        F.count(F.lit(1)).alias("injuries"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("bigint").alias("days_missed"),
        F.min("date").alias("first_injury"),
        F.max("date").alias("last_injury"),
    )


# -- stat line reports -------------------------------------------------------------


def season_leaders(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k highest scorers of every season label from the current stat lines."""
    rows = current_stats(stats).where(F.col("pts").isNotNull() & ~F.isnan("pts"))
    ranked = top_k(rows, ["flag"], [F.col("pts").desc(), F.col("name").asc_nulls_last()], k)
    return ranked.select("flag", F.col("rank").cast("int"), "name", "pts", "gp")


def team_season_summary(stats: DataFrame) -> DataFrame:
    """Per team code and season label: lines, mean points and mean efficiency."""
    rows = current_stats(stats).where(F.col("name").isNotNull())
    return rows.groupBy(team_code("name").alias("team"), "flag").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(nan_to_null(F.col("pts").cast("double"))).alias("avg_pts"),
        F.avg(nan_to_null(F.col("per").cast("double"))).alias("avg_per"),
    )


def player_season_points(stats: DataFrame) -> DataFrame:
    """Per (player, regular season): mean points of the current lines (NaN as missing)."""
    rows = filter_regular_season(current_stats(stats)).where(F.col("name").isNotNull())
    return rows.groupBy(strip_team_suffix("name").alias("player"), "flag").agg(
        F.avg(nan_to_null(F.col("pts").cast("double"))).alias("pts")
    )


def player_career_totals(stats: DataFrame) -> DataFrame:
    """Regular-season career per player: seasons, games, points and points per game."""
    rows = filter_regular_season(current_stats(stats)).where(F.col("name").isNotNull())
    pts = nan_to_null(F.col("pts").cast("double"))
    both = F.col("gp").isNotNull() & pts.isNotNull()
    rows = rows.select(
        strip_team_suffix("name").alias("player"), "flag", "gp",
        F.when(both, F.col("gp") * pts).alias("gp_pts"),
        F.when(both, F.col("gp")).alias("gp_both"),
    )
    out = rows.groupBy("player").agg(
        F.countDistinct("flag").alias("seasons"),
        F.coalesce(F.sum("gp"), F.lit(0)).cast("bigint").alias("games"),
        F.sum("gp_pts").alias("points"),
        F.sum("gp_both").alias("gp_both"),
    )
    return out.select(
        "player", "seasons", "games", "points",
        F.when(F.col("gp_both") != 0, F.col("points") / F.col("gp_both")).alias("ppg"),
    )


def player_season_change(stats: DataFrame) -> DataFrame:
    """Change in points per game from the player's previous listed regular season.

    The per-player window runs over one row per season, so its size is bounded
    by the number of seasons, however many lines a common name has.
    """
    seasons = player_season_points(stats)
    w = Window.partitionBy("player").orderBy("flag")
    return seasons.select(
        "player", "flag", "pts",
        F.lag("flag").over(w).alias("prev_flag"),
        (F.col("pts") - F.lag("pts").over(w)).alias("pts_change"),
    )


def rolling_player_form(stats: DataFrame, window: int = 3) -> DataFrame:
    """Mean points per game over the current and up to two previous listed seasons."""
    seasons = player_season_points(stats)
    w = Window.partitionBy("player").orderBy("flag").rowsBetween(-(window - 1), 0)
    return seasons.select(
        "player", "flag",
        F.avg("pts").over(w).alias("pts_3"),
        F.count("pts").over(w).cast("int").alias("seasons_used"),
    )


def season_percentile_rank(stats: DataFrame) -> DataFrame:
    """Percentile rank of each current line's points within its season label."""
    rows = current_stats(stats).where(F.col("pts").isNotNull() & ~F.isnan("pts"))
    ranked = percent_rank_by_value(rows.select("flag", "name", "pts"), "flag", "pts")
    return ranked.select("flag", "name", "pts", "pct_rank")


def position_mix_per_season(stats: DataFrame) -> DataFrame:
    """Share of current player lines at each position in every regular season."""
    rows = filter_regular_season(current_stats(stats)).select(
        "flag", position_group("pos").alias("pos")
    )
    counts = rows.groupBy("flag", "pos").agg(F.count(F.lit(1)).alias("players"))
    totals = counts.groupBy("flag").agg(F.sum("players").alias("__all"))
    return counts.join(totals, "flag").select(
        "flag", "pos", "players", (F.col("players") / F.col("__all")).alias("share")
    )


def distinct_players_per_season_approx(stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct names per season label (HyperLogLog++, mergeable map-side)."""
    return stats.groupBy("flag").agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("players")
    )


def sample_stat_lines(stats: DataFrame, p: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible Bernoulli sample: every stored row kept independently with probability p.

    A row is chosen by its file and its place there, so the sample is the same
    however Spark splits the files. ``stats`` must be read from Parquet files.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return stats.where(F.pmod(place, F.lit(1 << 53)) < int(p * (1 << 53)))


def preview_table(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """A handful of stored rows; the first n in the given order when one is given."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


# -- data quality ---------------------------------------------------------------

_COUNT_STATS = ["pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "reb", "ast", "stl",
                "blk", "dd2", "td3"]


def _missing(c: str):
    col = F.col(c)
    return col.isNull() | F.isnan(col.cast("double"))


def _outside(c: str, lo: float | None, hi: float | None):
    col = F.col(c).cast("double")
    present = col.isNotNull() & ~F.isnan(col)
    cond = None
    if lo is not None:
        cond = col < F.lit(lo)
    if hi is not None:
        over = col > F.lit(hi)
        cond = over if cond is None else cond | over
    return present & cond


def quality_flags(stats: DataFrame) -> DataFrame:
    """Stat lines with one boolean per rule and the list of failed rule names."""
    missing = None
    for c in ["gp", "minutes", *_COUNT_STATS]:
        m = _missing(c)
        missing = m if missing is None else missing | m
    out = [_outside("minutes", 0, 48), _outside("gp", 0, 82)]
    out += [_outside(c, 0, 100) for c in ["fg_pct", "fg3_pct", "ft_pct"]]
    others = [c for c in STATS_COLUMNS
              if c not in ("rk", "minutes", "gp", "fg_pct", "fg3_pct", "ft_pct", "name",
                           "pos", "flag", "loaded_at")]
    out += [_outside(c, 0, None) for c in others]
    out_of_range = out[0]
    for o in out[1:]:
        out_of_range = out_of_range | o

    def over(a: str, b: str):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        return F.coalesce(x > y, F.lit(False)) & ~F.isnan(x) & ~F.isnan(y)

    made = over("fgm", "fga") | over("fg3m", "fg3a") | over("ftm", "fta")
    flagged = stats.select(
        "*",
        F.coalesce(missing, F.lit(False)).alias("__missing"),
        F.coalesce(out_of_range, F.lit(False)).alias("__out_of_range"),
        F.coalesce(made, F.lit(False)).alias("__made_over_attempts"),
    )
    rules = F.array_compact(F.array(
        F.when(F.col("__missing"), F.lit("missing")),
        F.when(F.col("__out_of_range"), F.lit("out_of_range")),
        F.when(F.col("__made_over_attempts"), F.lit("made_over_attempts")),
    ))
    return flagged.withColumn("failed_rules", rules)


def stats_quality_report(stats: DataFrame) -> DataFrame:
    """Per season label: rows and the number failing each rule and any rule."""
    flagged = quality_flags(stats)

    def n(c):
        return F.sum(F.col(c).cast("bigint"))

    return flagged.groupBy("flag").agg(
        F.count(F.lit(1)).alias("rows"),
        n("__missing").alias("missing"),
        n("__out_of_range").alias("out_of_range"),
        n("__made_over_attempts").alias("made_over_attempts"),
        F.sum((F.size("failed_rules") > 0).cast("bigint")).alias("bad_rows"),
    )


def quarantine(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stat lines into (passing rows unchanged, failing rows with their rule names)."""
    flagged = quality_flags(stats)
    good = flagged.where(F.size("failed_rules") == 0).select(*stats.columns)
    bad = flagged.where(F.size("failed_rules") > 0).select(*stats.columns, "failed_rules")
    return good, bad


def load_changes(stats: DataFrame) -> DataFrame:
    """What the latest load of each season label changed against the load before it.

    Rows of the two loads are grouped by (flag, name, row values) with one bit
    per load, so comparing the two sets of rows of a name is an aggregate and
    never collects a name's rows into one list.
    """
    loads = stats.select("flag", "loaded_at").distinct()
    w = Window.partitionBy("flag").orderBy(F.col("loaded_at").desc())
    ranked = loads.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= 2)
    pick = ranked.groupBy("flag").agg(
        F.max(F.when(F.col("__n") == 1, F.col("loaded_at"))).alias("latest"),
        F.max(F.when(F.col("__n") == 2, F.col("loaded_at"))).alias("previous"),
    ).where(F.col("previous").isNotNull())
    values = [c for c in STATS_COLUMNS if c != "loaded_at"]
    # One row per season label.
    rows = stats.join(F.broadcast(pick), "flag").where(
        (F.col("loaded_at") == F.col("latest")) | (F.col("loaded_at") == F.col("previous"))
    )
    bits = rows.groupBy(*values, "latest", "previous").agg(
        F.max((F.col("loaded_at") == F.col("latest")).cast("int")).alias("at_l"),
        F.max((F.col("loaded_at") == F.col("previous")).cast("int")).alias("at_p"),
    )
    names = bits.groupBy("flag", "name", "latest", "previous").agg(
        F.max("at_l").alias("has_l"), F.max("at_p").alias("has_p"),
        F.min(F.col("at_l") * F.col("at_p")).alias("all_both"),
    )
    one = F.lit(1)
    return names.groupBy("flag", "latest", "previous").agg(
        F.sum(F.when((F.col("has_l") == 1) & (F.col("has_p") == 0), one).otherwise(0)).cast("bigint").alias("added"),
        F.sum(F.when((F.col("has_l") == 0) & (F.col("has_p") == 1), one).otherwise(0)).cast("bigint").alias("removed"),
        F.sum(F.when((F.col("has_l") == 1) & (F.col("has_p") == 1) & (F.col("all_both") == 0), one).otherwise(0)).cast("bigint").alias("changed"),
        F.sum(F.when((F.col("has_l") == 1) & (F.col("has_p") == 1) & (F.col("all_both") == 1), one).otherwise(0)).cast("bigint").alias("unchanged"),
    )


# -- crawl health ---------------------------------------------------------------------


def crawl_fetch_summary(crawl: DataFrame) -> DataFrame:
    """Per site and UTC day: fetches, usable fetches, failures, distinct URLs, bytes, truncations."""
    from courtside.operators.pages import complete, usable

    day = F.date_from_unix_date(
        F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    rows = crawl.select(
        "site", day.alias("day"), "url",
        usable().alias("ok"),
        F.octet_length("html").alias("bytes"),
        (usable() & ~complete()).alias("cut"),
    )
    return rows.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.col("ok").cast("bigint")).alias("ok"),
        F.sum((~F.col("ok")).cast("bigint")).alias("failed"),
        F.countDistinct("url").alias("urls"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("html_bytes"),
        F.sum(F.col("cut").cast("bigint")).alias("truncated"),
    )


# -- SQL statements of the same reports, for DuckDB or Spark SQL over the stored tables --

_STATS_COLS = ("rk, name, pos, gp, minutes, pts, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, "
               "fta, ft_pct, reb, ast, stl, blk, tov, dd2, td3, per, flag, loaded_at")

# Current stat lines: per (name, flag) the rows of the latest load, identical rows once.
CURRENT_STATS_SQL = f"""
SELECT DISTINCT {_STATS_COLS} FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY name, flag) AS latest_load FROM player_stats
) t WHERE loaded_at = latest_load
"""

# Current salary rows: per (Player, flag) the rows of the latest load, identical rows once.
CURRENT_SALARIES_SQL = """
SELECT DISTINCT Rank, Player, salary, current_salary_inflation, flag, loaded_at FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY Player, flag) AS latest_load FROM player_salaries
) t WHERE loaded_at = latest_load
"""

# White space as Python's str.strip() sees it, in RE2 syntax.
_WS_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = "regexp_replace({c}, '^" + _WS_CLASS + "+|" + _WS_CLASS + "+$', '', 'g')"

# The money rule: strip white space, drop one leading '$', remove commas, 1-18 digits.
_DIGITS = "replace(regexp_replace(" + _STRIP + ", '^\\$', ''), ',', '')"
_MONEY = ("CASE WHEN regexp_full_match(" + _DIGITS + ", '[0-9]{1,18}') "
          "THEN CAST(" + _DIGITS + " AS BIGINT) END")


def money_sql(column: str) -> str:
    """SQL expression of the money rule over ``column``."""
    return _MONEY.replace("{c}", column)


SALARY_TREND_SQL = f"""
SELECT flag, avg(CAST(amount AS DOUBLE)) AS salary_mean, count(amount) AS salaries
FROM (SELECT flag, {money_sql('salary')} AS amount FROM player_salaries
      WHERE flag IS NOT NULL) t
GROUP BY flag ORDER BY flag
"""

INJURY_COUNTS_SQL = """
SELECT right(injured_on, 3) AS year_of_inj, count(player) AS player, count(team) AS team,
       count(injured_on) AS injured_on, count(returned) AS returned,
       count(days_missed) AS days_missed, count(flag) AS flag
FROM player_injuries WHERE injured_on IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

THREE_POINT_TREND_BY_POSITION_SQL = """
SELECT flag, CASE WHEN pos IN ('PG','SG','SF','PF','C','G','F') THEN pos ELSE 'other' END AS pos,
       count(*) AS rows,
       avg(CASE WHEN isnan(fg3_pct) THEN NULL ELSE CAST(fg3_pct AS DOUBLE) END) AS three_pt_mean
FROM player_stats WHERE starts_with(flag, 'Season')
GROUP BY 1, 2
"""

SEASON_LEADERS_SQL = f"""
SELECT flag, CAST(rank AS INTEGER) AS rank, name, pts, gp FROM (
  SELECT flag, name, pts, gp,
         rank() OVER (PARTITION BY flag ORDER BY pts DESC, name ASC NULLS LAST) AS rank
  FROM ({CURRENT_STATS_SQL}) c WHERE pts IS NOT NULL AND NOT isnan(pts)
) t WHERE rank <= 10
"""

TEAM_SEASON_SUMMARY_SQL = f"""
SELECT string_split(name, ' ')[-1] AS team, flag, count(*) AS players,
       avg(CASE WHEN isnan(pts) THEN NULL ELSE CAST(pts AS DOUBLE) END) AS avg_pts,
       avg(CASE WHEN isnan(per) THEN NULL ELSE CAST(per AS DOUBLE) END) AS avg_per
FROM ({CURRENT_STATS_SQL}) c WHERE name IS NOT NULL
GROUP BY 1, 2
"""

POSITION_MIX_PER_SEASON_SQL = f"""
SELECT flag, pos, players, players / sum(players) OVER (PARTITION BY flag) AS share FROM (
  SELECT flag, CASE WHEN pos IN ('PG','SG','SF','PF','C','G','F') THEN pos ELSE 'other' END AS pos,
         count(*) AS players
  FROM ({CURRENT_STATS_SQL}) c WHERE starts_with(flag, 'Season') GROUP BY 1, 2
) t
"""

SEASON_PERCENTILE_RANK_SQL = f"""
SELECT flag, name, pts,
       CASE WHEN count(*) OVER (PARTITION BY flag) = 1 THEN 0.0
            ELSE percent_rank() OVER (PARTITION BY flag ORDER BY pts) END AS pct_rank
FROM ({CURRENT_STATS_SQL}) c WHERE pts IS NOT NULL AND NOT isnan(pts)
"""

_PLAYER = "array_to_string(string_split(name, ' ')[1:-2], ' ')"

PLAYER_CAREER_TOTALS_SQL = f"""
SELECT player, count(DISTINCT flag) AS seasons, CAST(coalesce(sum(gp), 0) AS BIGINT) AS games,
       sum(CASE WHEN gp IS NOT NULL AND p IS NOT NULL THEN gp * p END) AS points,
       CASE WHEN sum(CASE WHEN gp IS NOT NULL AND p IS NOT NULL THEN gp END) <> 0 THEN
         sum(CASE WHEN gp IS NOT NULL AND p IS NOT NULL THEN gp * p END)
         / sum(CASE WHEN gp IS NOT NULL AND p IS NOT NULL THEN gp END) END AS ppg
FROM (SELECT {_PLAYER} AS player, flag, gp,
             CASE WHEN isnan(pts) THEN NULL ELSE CAST(pts AS DOUBLE) END AS p
      FROM ({CURRENT_STATS_SQL}) c
      WHERE starts_with(flag, 'Season') AND name IS NOT NULL) t
GROUP BY player
"""

_SEASON_POINTS = f"""
SELECT {_PLAYER} AS player, flag,
       avg(CASE WHEN isnan(pts) THEN NULL ELSE CAST(pts AS DOUBLE) END) AS pts
FROM ({CURRENT_STATS_SQL}) c WHERE starts_with(flag, 'Season') AND name IS NOT NULL
GROUP BY 1, 2
"""

PLAYER_SEASON_CHANGE_SQL = f"""
SELECT player, flag, pts, lag(flag) OVER w AS prev_flag, pts - lag(pts) OVER w AS pts_change
FROM ({_SEASON_POINTS}) s WINDOW w AS (PARTITION BY player ORDER BY flag)
"""

ROLLING_PLAYER_FORM_SQL = f"""
SELECT player, flag, avg(pts) OVER w AS pts_3, CAST(count(pts) OVER w AS INTEGER) AS seasons_used
FROM ({_SEASON_POINTS}) s
WINDOW w AS (PARTITION BY player ORDER BY flag ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

TOP_SALARIES_PER_SEASON_SQL = f"""
SELECT flag, CAST(rank AS INTEGER) AS rank, Player, salary FROM (
  SELECT flag, Player, amount AS salary,
         rank() OVER (PARTITION BY flag ORDER BY amount DESC, Player ASC) AS rank
  FROM (SELECT flag, Player, {money_sql('salary')} AS amount
        FROM ({CURRENT_SALARIES_SQL}) c WHERE flag IS NOT NULL) a
  WHERE amount IS NOT NULL
) t WHERE rank <= 10
"""

CRAWL_FETCH_SUMMARY_SQL = """
SELECT site, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS fetches,
       sum(CASE WHEN status = 200 AND html IS NOT NULL THEN 1 ELSE 0 END) AS ok,
       count(*) - sum(CASE WHEN status = 200 AND html IS NOT NULL THEN 1 ELSE 0 END) AS failed,
       count(DISTINCT url) AS urls,
       CAST(coalesce(sum(octet_length(encode(html))), 0) AS BIGINT) AS html_bytes,
       sum(CASE WHEN status = 200 AND html IS NOT NULL
                 AND NOT contains(lower(html), '</html>') THEN 1 ELSE 0 END) AS truncated
FROM crawl_pages GROUP BY 1, 2
"""

STATS_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT flag,
    (gp IS NULL OR minutes IS NULL OR isnan(minutes) OR pts IS NULL OR isnan(pts)
     OR fgm IS NULL OR isnan(fgm) OR fga IS NULL OR isnan(fga) OR fg3m IS NULL OR isnan(fg3m)
     OR fg3a IS NULL OR isnan(fg3a) OR ftm IS NULL OR isnan(ftm) OR fta IS NULL OR isnan(fta)
     OR reb IS NULL OR isnan(reb) OR ast IS NULL OR isnan(ast) OR stl IS NULL OR isnan(stl)
     OR blk IS NULL OR isnan(blk) OR dd2 IS NULL OR td3 IS NULL) AS missing,
    coalesce(NOT isnan(minutes) AND (minutes < 0 OR minutes > 48), FALSE)
     OR coalesce(gp < 0 OR gp > 82, FALSE)
     OR coalesce(NOT isnan(fg_pct) AND (fg_pct < 0 OR fg_pct > 100), FALSE)
     OR coalesce(NOT isnan(fg3_pct) AND (fg3_pct < 0 OR fg3_pct > 100), FALSE)
     OR coalesce(NOT isnan(ft_pct) AND (ft_pct < 0 OR ft_pct > 100), FALSE)
     OR coalesce(NOT isnan(pts) AND pts < 0, FALSE) OR coalesce(NOT isnan(fgm) AND fgm < 0, FALSE)
     OR coalesce(NOT isnan(fga) AND fga < 0, FALSE) OR coalesce(NOT isnan(fg3m) AND fg3m < 0, FALSE)
     OR coalesce(NOT isnan(fg3a) AND fg3a < 0, FALSE) OR coalesce(NOT isnan(ftm) AND ftm < 0, FALSE)
     OR coalesce(NOT isnan(fta) AND fta < 0, FALSE) OR coalesce(NOT isnan(reb) AND reb < 0, FALSE)
     OR coalesce(NOT isnan(ast) AND ast < 0, FALSE) OR coalesce(NOT isnan(stl) AND stl < 0, FALSE)
     OR coalesce(NOT isnan(blk) AND blk < 0, FALSE) OR coalesce(NOT isnan(tov) AND tov < 0, FALSE)
     OR coalesce(dd2 < 0, FALSE) OR coalesce(td3 < 0, FALSE)
     OR coalesce(NOT isnan(per) AND per < 0, FALSE) AS out_of_range,
    coalesce(NOT isnan(fgm) AND NOT isnan(fga) AND fgm > fga, FALSE)
     OR coalesce(NOT isnan(fg3m) AND NOT isnan(fg3a) AND fg3m > fg3a, FALSE)
     OR coalesce(NOT isnan(ftm) AND NOT isnan(fta) AND ftm > fta, FALSE) AS made_over_attempts
  FROM player_stats
)
SELECT flag, count(*) AS rows, sum(CAST(missing AS BIGINT)) AS missing,
       sum(CAST(out_of_range AS BIGINT)) AS out_of_range,
       sum(CAST(made_over_attempts AS BIGINT)) AS made_over_attempts,
       sum(CAST(missing OR out_of_range OR made_over_attempts AS BIGINT)) AS bad_rows
FROM r GROUP BY flag
"""


THREE_POINT_TREND_SQL = """
SELECT flag, right(flag, 7) AS season,
       avg(CASE WHEN isnan(fg3_pct) THEN NULL ELSE CAST(fg3_pct AS DOUBLE) END) AS fg3_pct_mean
FROM player_stats WHERE starts_with(flag, 'Season') GROUP BY flag ORDER BY flag
"""

_INJURY_DATE = ("coalesce(try_strptime(injured_on, '%b %d, %Y'), "
                "try_strptime(injured_on, '%b %d %Y'), try_strptime(injured_on, '%Y-%m-%d'))")

INJURY_COUNTS_BY_TYPE_SQL = f"""
SELECT lower(injury_type) AS injury, CAST(year({_INJURY_DATE}) AS INTEGER) AS year,
       count(*) AS injuries
FROM (SELECT DISTINCT player, team, injured_on, {_STRIP.replace("{c}", "flag")} AS injury_type
      FROM player_injuries) r
GROUP BY 1, 2
"""

_NORMALISED = ("lower(regexp_replace(" + _STRIP + ", '" + _WS_CLASS + "+', ' ', 'g'))")

STATS_SALARY_JOIN_SQL = f"""
SELECT s.flag, s.player, s.pts, p.salary,
       CASE WHEN s.pts IS NULL OR isnan(s.pts) OR p.salary = 0 THEN NULL
            ELSE CAST(s.pts AS DOUBLE) / (p.salary / 1000000.0) END AS pts_per_million
FROM (SELECT flag, {_PLAYER} AS player, pts,
             substr(flag, 16, 4) || '/' || substr(flag, 21, 2) AS sflag
      FROM ({CURRENT_STATS_SQL}) c
      WHERE regexp_full_match(flag, 'Season_Regular_[0-9]{{4}}_[0-9]{{2}}') AND name IS NOT NULL) s
JOIN (SELECT flag AS sflag, Player, {money_sql('salary')} AS salary
      FROM ({CURRENT_SALARIES_SQL}) c WHERE flag IS NOT NULL) p
  ON s.sflag = p.sflag
 AND {_NORMALISED.replace("{c}", "s.player")} = {_NORMALISED.replace("{c}", "p.Player")}
WHERE p.salary IS NOT NULL
"""


PLAYER_INJURY_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, {_STRIP.replace("{c}", "flag")} AS injury_type FROM player_injuries
), latest AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY player, team, injured_on, injury_type) AS m FROM r
), rec AS (
  SELECT player, team, injured_on, injury_type,
         arg_min(CASE WHEN regexp_full_match(days_missed, '[0-9]{{1,18}}')
                      THEN CAST(days_missed AS BIGINT) END,
                 (CAST(returned IS NULL AS INTEGER) + CAST(days_missed IS NULL AS INTEGER),
                  coalesce(returned, ''), coalesce(days_missed, ''), coalesce(flag, ''))) AS days
  FROM latest WHERE loaded_at = m GROUP BY 1, 2, 3, 4
)
SELECT player, team, count(*) AS injuries, CAST(coalesce(sum(days), 0) AS BIGINT) AS days_missed,
       min(CAST({_INJURY_DATE} AS DATE)) AS first_injury,
       max(CAST({_INJURY_DATE} AS DATE)) AS last_injury
FROM rec GROUP BY player, team
"""


def _portable_nan_tests(sql: str) -> str:
    """Rewrite isnan(x) as a text test: DuckDB's isnan misses NaNs stored with a
    non-canonical bit pattern, while their text form is always 'nan'."""
    import re

    return re.sub(r"isnan\((\w+)\)", r"(lower(CAST(\1 AS VARCHAR)) LIKE '%nan')", sql)


for _name in [n for n in list(globals()) if n.endswith("_SQL")]:
    globals()[_name] = _portable_nan_tests(globals()[_name])
