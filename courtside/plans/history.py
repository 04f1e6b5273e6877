"""Every version of each stat line with the time it was valid, to repeat a report as of a past date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.columns import STATS_COLUMNS

LINE = [c for c in STATS_COLUMNS if c != "loaded_at"]


def stat_line_history(stats: DataFrame) -> DataFrame:
    """The stored lines of all loads as versions: their columns, valid_from and valid_to (null: still valid).

    A version is the set of different rows that one load has for a name and
    season; it lasts until a load brings another set. Missing values equal each
    other, as do NaNs. Sets are compared by their size and two sums of 64-bit
    row hashes, so that no set is ever gathered, however many rows share a name.
    """
    rows = stats.select(*LINE, "loaded_at").distinct()
    # Hashes skip missing values, so their places are hashed too.
    holes = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in LINE])
    digest = lambda *more: F.sum(F.xxhash64(holes, *LINE, *more).cast("decimal(20,0)"))
    key = ["name", "flag"]
    loads = rows.groupBy(*key, "loaded_at").agg(F.struct(F.count("*"), digest(), digest(F.lit(1))).alias("rows"))
    # One row per load from here on.
    in_order = Window.partitionBy(*key).orderBy("loaded_at")
    versions = (loads.withColumn("before", F.lag("rows").over(in_order)).where(~F.col("rows").eqNullSafe(F.col("before")))
                .select(F.col("name").alias("of"), F.col("flag").alias("season"), F.col("loaded_at").alias("valid_from"),
                        F.lead("loaded_at").over(in_order).alias("valid_to")))
    same = F.col("name").eqNullSafe(F.col("of")) & F.col("flag").eqNullSafe(F.col("season")) & (F.col("loaded_at") == F.col("valid_from"))
    return rows.join(versions, same).select(*LINE, "valid_from", "valid_to")


def extend_history(history: DataFrame, later: DataFrame) -> DataFrame:
    """A history with the rows of later loads, as if it were built anew from all loads.

    Only versions that are still valid can change; they count as a load of their first day.
    """
    still = history.where("valid_to is null").select(*LINE, F.col("valid_from").alias("loaded_at"))
    return history.where("valid_to is not null").unionByName(
        stat_line_history(still.unionByName(later.select(*LINE, "loaded_at"))))


# The same for DuckDB, with each version as one text.
STAT_LINE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT {', '.join(STATS_COLUMNS)} FROM player_stats),
l AS (SELECT *, CAST(struct_pack({', '.join(f'{c} := {c}' for c in LINE)}) AS VARCHAR) AS line FROM d),
v AS (SELECT name, flag, loaded_at, string_agg(line, '|' ORDER BY line) AS lines FROM l GROUP BY ALL),
c AS (SELECT *, lag(lines) OVER (PARTITION BY name, flag ORDER BY loaded_at) AS before FROM v),
k AS (SELECT *, lead(loaded_at) OVER (PARTITION BY name, flag ORDER BY loaded_at) AS valid_to FROM c WHERE lines IS DISTINCT FROM before)
SELECT {', '.join('d.' + c for c in LINE)}, d.loaded_at AS valid_from, k.valid_to
FROM d JOIN k ON d.name IS NOT DISTINCT FROM k.name AND d.flag IS NOT DISTINCT FROM k.flag AND d.loaded_at = k.loaded_at
"""
