"""Choosing stored pages: the latest usable fetch of every URL.

A fetch is usable when its status is 200 and it has a body. The choice is an
aggregate over the narrow columns only (url, page_id, fetched_at, status and a
per-row "complete" bit): the page bodies are never shuffled to pick them. The
bodies of the chosen fetches are then taken with a left-semi join on page_id,
which adaptive execution runs as a broadcast join whenever the chosen ids are
small at run time, and as a shuffle join when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import contains_ci

SITES = ("stats", "salaries", "injuries")


def usable() -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def complete() -> Column:
    """The body holds a closing html tag (case-insensitive); truncated bodies do not."""
    return contains_ci(F.col("html"), "</html>")


# URL classes of the three sites.
def stats_index() -> Column:
    return (F.col("site") == "stats") & F.col("url").endswith("/stats/player")


def stats_season_page() -> Column:
    return (F.col("site") == "stats") & F.col("url").contains("/season/")


def salary_index() -> Column:
    return (F.col("site") == "salaries") & F.col("url").endswith("/players/")


def salary_season_page() -> Column:
    return (F.col("site") == "salaries") & ~F.col("url").endswith("/players/")


def injury_index() -> Column:
    return (F.col("site") == "injuries") & F.col("url").endswith("/injury-report")


def injury_type_page() -> Column:
    return (F.col("site") == "injuries") & F.col("url").contains("/injury-report/")


def data_page() -> Column:
    return stats_season_page() | salary_season_page() | injury_type_page()


def latest_page_fetch(crawl: DataFrame) -> DataFrame:
    """Per URL: the latest usable fetch (ties: larger page_id), fetch and failure counts.

    ``complete`` tells whether the chosen body is whole; NULL when nothing was
    chosen. Only the chosen bodies are read for it.
    """
    rows = crawl.select("url", "site", "page_id", "fetched_at", usable().alias("ok"))
    choice = F.struct("page_id", "fetched_at")
    order = F.when(F.col("ok"), F.struct("fetched_at", "page_id"))
    out = rows.groupBy("url").agg(
        F.min("site").alias("site"),
        F.max_by(choice, order).alias("c"),
        F.count(F.lit(1)).alias("fetches"),
        F.sum((~F.col("ok")).cast("bigint")).alias("failed"),
    ).select("url", "site", F.col("c.page_id").alias("page_id"),
             F.col("c.fetched_at").alias("fetched_at"), "fetches", "failed")
    whole = bodies_of(crawl, out.where(F.col("page_id").isNotNull())).select("page_id", "complete")
    return out.join(whole, "page_id", "left").select(
        "url", "site", "page_id", "fetched_at", "fetches", "failed", "complete")


def latest_usable(crawl: DataFrame, which: Column | None = None) -> DataFrame:
    """Metadata of the chosen fetch of every URL that has a usable one.

    Columns: url, site, page_id, fetched_at. Only narrow columns are read and
    shuffled; the body is tested for NULL but never copied.
    """
    rows = crawl if which is None else crawl.where(which)
    rows = rows.where(usable()).select("url", "site", "page_id", "fetched_at")
    pick = F.max_by(F.struct("site", "page_id", "fetched_at"), F.struct("fetched_at", "page_id"))
    return rows.groupBy("url").agg(pick.alias("c")).select("url", "c.*")


def bodies_of(crawl: DataFrame, chosen: DataFrame) -> DataFrame:
    """page_id, html and complete of the chosen page ids (a semi-join on page_id)."""
    ids = chosen.select("page_id").distinct()
    return (crawl.where(F.col("html").isNotNull()).select("page_id", "html")
            .join(ids, "page_id", "left_semi")
            .withColumn("complete", complete()))


def latest_pages(crawl: DataFrame, which: Column | None = None) -> DataFrame:
    """The chosen fetches with their bodies: page_id, url, site, fetched_at, html, complete.

    Bodies of other pages than those of ``which`` are left out before the join.
    """
    meta = latest_usable(crawl, which)
    return meta.join(bodies_of(crawl if which is None else crawl.where(which), meta), "page_id", "inner")
