"""Current rows of append-only tables: the latest load of every key wins.

The stored tables only ever grow: each load run appends what it saw, so the
same player line can appear once per run and, after a retried append, twice
per run. These operators reduce a table to what the latest load says.

Scale: the latest load time per key is a plain aggregate (partial aggregation
runs map-side, so one hot key costs one row per task), and the rows are then
picked with a left-semi join on the key and that time. Adaptive execution
broadcasts the per-key table when it is small at run time, or splits skewed
partitions of the stored side when it is not. No window over a possibly hot
key is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_load_rows(df: DataFrame, keys: Sequence[str], ts: str = "loaded_at") -> DataFrame:
    """Rows whose ``ts`` equals the latest ``ts`` of their key; NULL is a key value of its own."""
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    latest = df.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(
        F.max(ts).alias("__latest")
    )
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    cond.append(F.col(ts) == F.col("__latest"))
    return df.join(latest, cond, "left_semi")


def current_rows(df: DataFrame, keys: Sequence[str], ts: str = "loaded_at") -> DataFrame:
    """Latest load of every key, identical rows kept once (NaN equals NaN)."""
    return latest_load_rows(df, keys, ts).dropDuplicates()


def current_stats(stats: DataFrame) -> DataFrame:
    """Current stat lines: per (name, flag) the rows of the latest load, identical rows once.

    Applying the loads one at a time in load order, each replacing the rows of
    its keys, gives the same table, so rerunning over the same loads changes nothing.
    """
    return current_rows(stats, ["name", "flag"])


def current_salaries(salaries: DataFrame) -> DataFrame:
    """Current salary rows: per (Player, flag) the rows of the latest load, identical rows once."""
    return current_rows(salaries, ["Player", "flag"])


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per group of identical rows (NULL equals NULL, NaN equals NaN) with its size."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def injury_records(injuries: DataFrame) -> DataFrame:
    """Distinct injuries: one row per (player, team, injured_on, trimmed flag).

    The other values come from a row of the record's latest load. Every run
    reloads the whole history (twice, in older runs), so this is how the
    repeated loads collapse into one record each.
    """
    from courtside.functions.text import strip_ws

    keyed = injuries.withColumn("injury_type", strip_ws("flag"))
    keys = ["player", "team", "injured_on", "injury_type"]
    latest = latest_load_rows(keyed, keys)
    # Of the latest load's rows of a record, the most complete one wins (fewest
    # missing values), then the smallest values, so the choice is repeatable.
    missing = F.col("returned").isNull().cast("int") + F.col("days_missed").isNull().cast("int")
    order = F.struct(missing.alias("m"), F.coalesce("returned", F.lit("")).alias("r"),
                     F.coalesce("days_missed", F.lit("")).alias("d"),
                     F.coalesce("flag", F.lit("")).alias("f"))
    row = F.min_by(F.struct("returned", "days_missed", "flag", "loaded_at"), order).alias("__row")
    return latest.groupBy(*keys).agg(row).select(*keys, "__row.*")
