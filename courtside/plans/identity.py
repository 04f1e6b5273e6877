"""One player identity across the three sources' name forms.

* statistics store ``Full Name TEAM``: the full name and the team code;
* salaries store the full name alone;
* injuries store the short form ``F. Surname`` with the team code.

A player identity is a normalised full name (case folded, white space
collapsed); its id is a 64-bit hash of that text, so ids need no global
numbering pass. A statistics or salary name maps to its own identity. An
injury name maps to the full names whose short form equals it and that played
for the same team in the statistics; with exactly one such name the link is
``short_name_team``, with several it is ``ambiguous`` (namesakes on one team),
and without any it falls back to short-form matches on any team
(``short_name``) or stays ``unmatched``.

Everything is distinct name forms joined on (short form, team), so the work
grows with the number of distinct names, not with the stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import normalized_name, strip_team_suffix, strip_ws, team_code


def short_form(full: Column) -> Column:
    """'Kael Vorbenson' -> 'K. Vorbenson'; one-word names stay as they are."""
    parts = F.split(strip_ws(full), " ", -1)
    return F.when(F.size(parts) > 1, F.concat(
        F.substring(F.element_at(parts, 1), 1, 1), F.lit(". "),
        F.array_join(F.slice(parts, 2, F.size(parts) - 1), " ")
    )).otherwise(strip_ws(full))


def _identity(full: Column) -> Column:
    return F.xxhash64(normalized_name(full))


def player_name_resolution(stats: DataFrame, salaries: DataFrame,
                           injuries: DataFrame) -> DataFrame:
    """source, name, team, full_name, player_id, method for every distinct name form."""
    stat_forms = (stats.where(F.col("name").isNotNull())
                  .select(F.col("name"), strip_team_suffix("name").alias("full_name"),
                          team_code("name").alias("team"))
                  .distinct())
    salary_forms = (salaries.where(F.col("Player").isNotNull())
                    .select(F.col("Player").alias("name"), strip_ws("Player").alias("full_name"))
                    .distinct())
    injury_forms = (injuries.where(F.col("player").isNotNull())
                    .select(F.col("player").alias("name"), "team").distinct())

    stats_out = stat_forms.select(
        F.lit("stats").alias("source"), "name", "team", "full_name",
        _identity("full_name").alias("player_id"), F.lit("full_name").alias("method"))
    salary_out = salary_forms.select(
        F.lit("salaries").alias("source"), "name", F.lit(None).cast("string").alias("team"),
        "full_name", _identity("full_name").alias("player_id"), F.lit("full_name").alias("method"))

    by_team = (stat_forms.select(normalized_name(short_form("full_name")).alias("short"),
                                 "team", normalized_name("full_name").alias("norm"), "full_name")
               .groupBy("short", "team").agg(
                   F.countDistinct("norm").alias("n_team"),
                   F.min("full_name").alias("team_full")))
    known = stat_forms.select("full_name").unionByName(salary_forms.select("full_name"))
    by_short = (known.select(normalized_name(short_form("full_name")).alias("short"),
                             normalized_name("full_name").alias("norm"), "full_name")
                .groupBy("short").agg(F.countDistinct("norm").alias("n_any"),
                                      F.min("full_name").alias("any_full")))
    inj = injury_forms.withColumn("short", normalized_name("name"))
    linked = inj.join(by_team, ["short", "team"], "left").join(by_short, "short", "left")
    method = (F.when(F.col("n_team") == 1, F.lit("short_name_team"))
              .when(F.col("n_team") > 1, F.lit("ambiguous"))
              .when(F.col("n_any") == 1, F.lit("short_name"))
              .when(F.col("n_any") > 1, F.lit("ambiguous"))
              .otherwise(F.lit("unmatched")))
    full = (F.when(F.col("n_team") == 1, F.col("team_full"))
            .when(F.col("n_team").isNull() & (F.col("n_any") == 1), F.col("any_full")))
    injury_out = linked.select(
        F.lit("injuries").alias("source"), "name", "team", full.alias("full_name"),
        F.when(full.isNotNull(), _identity(full)).alias("player_id"), method.alias("method"))
    return stats_out.unionByName(salary_out).unionByName(injury_out)
