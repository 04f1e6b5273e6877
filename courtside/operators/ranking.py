"""Ranking inside groups without pulling a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_name: str = "rank", dense: bool = False) -> DataFrame:
    """Rows ranked at most k within their group, with SQL ``rank`` semantics (ties share).

    A ``rank() <= k`` filter over a window is planned with a per-task group
    limit ahead of the shuffle, so every task forwards at most about k rows
    per group and a hot group stays cheap.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_name, fn.over(w)).where(F.col(rank_name) <= k)


def percent_rank_by_value(df: DataFrame, group: str, value: str,
                          out: str = "pct_rank") -> DataFrame:
    """(r - 1) / (n - 1) with r = 1 + rows of the group with a lower value; 0 when n = 1.

    Instead of sorting every row of a group in one task, rows are first
    counted per (group, value): the window then runs over distinct values only,
    and the ranks are joined back on (group, value). A season with a third of
    all rows costs a few thousand distinct values, not its rows.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy(group)
    ranks = counts.select(
        group, value,
        (F.coalesce(F.sum("__c").over(w), F.lit(0)) + 1).alias("__r"),
        F.sum("__c").over(totals).alias("__n"),
    )
    pct = F.when(F.col("__n") <= 1, F.lit(0.0)).otherwise(
        (F.col("__r") - 1).cast("double") / (F.col("__n") - 1).cast("double")
    )
    ranked = ranks.select(group, value, pct.alias(out))
    return df.join(ranked, [group, value], "inner")
