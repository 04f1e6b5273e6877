"""Ingest: stored crawl pages -> typed stats, salary and injury rows, with a rejects table.

Each ingest follows the same plan over the whole crawl table:

    index pages -> links -> latest usable fetch per link URL -> element scan
    -> header and rows -> checks -> typed rows        (+ rejects at every step)

Page bodies are read once: they are only joined to the chosen page ids and
handed to the element scan; everything after the scan works on extracted
cells. Pages are independent, so all shuffles are keyed by page and bounded
by page size. A rejected link, page or row never stops the load: it goes to
the rejects table (url, flag, row_idx, reason, cells) and the rest loads.

Reasons, in the order a row is judged: no_page, truncated, odd_rows,
duplicate_header, bad_link, span_without_link, no_visible_span, width_mismatch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.columns import (
    INJURIES_COLUMNS,
    STATS_HEADER_NAMES,
    STATS_INT_COLUMNS,
    STATS_SCHEMA,
    STATS_TEXT_COLUMNS,
)
from courtside.functions.numbers import to_float, to_int_part
from courtside.operators import links as L
from courtside.operators import page_tables as PT
from courtside.operators import pages as P
from courtside.operators.html import scan_elements

STATS_OUT = [f.name for f in STATS_SCHEMA.fields if f.name != "loaded_at"]
STATS_CELLS = [c for c in STATS_OUT if c != "flag"]
SALARY_OUT = ["Rank", "Player", "salary", "current_salary_inflation", "flag"]
INJURY_OUT = [c for c in INJURIES_COLUMNS if c != "loaded_at"]


@dataclass
class Ingest:
    """Accepted rows (with url and row_idx), rejects, and the links of one site."""

    site: str
    rows: DataFrame
    rejects: DataFrame
    links: DataFrame       # url, flag, page_id (NULL when no usable fetch)
    kept: dict = field(default_factory=dict)   # persisted intermediate tables

    def table_rows(self) -> DataFrame:
        """The accepted rows without url and row_idx, as stored."""
        return self.rows.drop("url", "row_idx")

    def release(self) -> None:
        """Drop the tables this ingest kept in memory or on local disk."""
        for df in self.kept.values():
            df.unpersist()


def _rejects(df: DataFrame, reason: Column | str, cells: Column | None = None,
             row_idx: Column | None = None) -> DataFrame:
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(
        F.col("url").cast("string"), F.col("flag").cast("string"),
        (row_idx if row_idx is not None else F.lit(None)).cast("int").alias("row_idx"),
        reason_col.alias("reason"),
        (cells if cells is not None else F.array()).cast("array<string>").alias("cells"),
    )


def _link_pages(crawl: DataFrame, links: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Attach to every distinct link its URL's latest usable fetch.

    Returns (links with page_id, fetched_at and complete; the complete chosen
    page bodies). The choice is an aggregate over narrow columns and the
    bodies come from a semi-join on the chosen ids, and only chosen bodies are
    tested for completeness. The choice is kept before each semi-join: its size
    is then known, and while it is small the bodies stay where they are.
    """
    distinct = links.select(*key).distinct() if key != ["url"] else (
        links.groupBy("url").agg(
            F.min_by("flag", F.struct("index_url", "link_idx")).alias("flag"))
    )
    chosen = P.latest_usable(crawl).select("url", "page_id", "fetched_at")
    found = _kept(distinct.join(chosen, "url", "left"))
    tested = P.bodies_of(crawl, found.where(F.col("page_id").isNotNull())).select("page_id", "complete")
    # Kept, as many readers follow and each would test all bodies again.
    linked = _kept(found.join(tested, "page_id", "left"))
    found.unpersist()
    return linked, P.bodies_of(crawl, linked.where("complete")).select("page_id", "html")


def _kept(df: DataFrame) -> DataFrame:
    """Persist (memory, spilling to disk) and fill the copy at once.

    Filling it before any reader starts matters: branches of one plan run
    concurrently and would otherwise each compute the same partitions. A lost
    block is rebuilt from its lineage.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def _parsed(bodies: DataFrame, tags: list[str]) -> DataFrame:
    """Tables of the chosen pages, parsed once for the header and row passes."""
    return _kept(scan_elements(bodies, tags, elements=False))


def _parsed_stats(bodies: DataFrame) -> DataFrame:
    """The ``stats_pages`` of page bodies, put together once for all readers."""
    return _kept(stats_pages(scan_elements(bodies, PT.ROW_TAGS, elements=False)))


def _one_per_page(pages: DataFrame) -> DataFrame:
    """page_id, url and one flag of each page, however many links lead to it."""
    return pages.groupBy("page_id").agg(F.min("url").alias("url"), F.min("flag").alias("flag"))


def _page_rejects(links: DataFrame, linked: DataFrame) -> DataFrame:
    """One reject per link without a usable fetch, and one per truncated page."""
    fetched = linked.where(F.col("page_id").isNotNull())
    no_page = _rejects(links.join(fetched.select("url"), "url", "left_anti"), "no_page")
    truncated = _rejects(_one_per_page(fetched.where(~F.col("complete"))), "truncated")
    return no_page.unionByName(truncated)


# -- statistics ---------------------------------------------------------------------


def stored_stats_name(header: Column) -> Column:
    """Stored column name of a stats page header: FG% -> fg_pct, MIN -> minutes, others lower-cased."""
    expr = None
    for head, stored in STATS_HEADER_NAMES.items():
        expr = (F.when(header == head, F.lit(stored)) if expr is None
                else expr.when(header == head, F.lit(stored)))
    return expr.otherwise(F.lower(header))


def stats_places(header: str) -> Column:
    """The place of every stored stats column among a page's stored names; -1 without one."""
    return F.array(*[F.array_position(header, name).cast("int") - 1 for name in STATS_CELLS])


def type_stats_columns(places: str, cells: str) -> list[Column]:
    """Typed stats columns from a row's cell texts and their ``stats_places``."""
    cols = []
    for i, name in enumerate(STATS_CELLS):
        text = F.get(cells, F.get(places, F.lit(i)))
        if name in STATS_TEXT_COLUMNS:
            cols.append(text.alias(name))
        elif name in STATS_INT_COLUMNS:
            cols.append(to_int_part(text).alias(name))
        else:
            cols.append(to_float(text).alias(name))
    return cols


def stats_pages(elements: DataFrame) -> DataFrame:
    """page_id, header (stored names) and rows (in page order; NULL without any) of parsed stats season pages."""
    return elements.select("page_id", F.transform("headers", stored_stats_name).alias("header"), PT.stats_page_rows().alias("rows"))


def stats_page_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of ``stats_pages``.

    Returns (accepted: page_id, row_idx, cells, and header and ``stats_places``
    of the page; rejects: page_id, row_idx, reason, cells). A page with an odd row count or a repeated header
    name is rejected whole; a row is rejected for a span without a link or a
    cell count that differs from the header's.
    """
    repeated = F.size(F.array_distinct("header")) != F.size("header")
    odd = F.col("rows").isNotNull() & (F.size("rows") % 2 == 1)
    pages = pages.withColumn("reason", F.when(odd, F.lit("odd_rows")).when(repeated, F.lit("duplicate_header")))
    good = pages.where(F.col("reason").isNull() & F.col("rows").isNotNull())
    # Columns are looked up once per page, not in each of its rows.
    rows, _, raw_rows = PT.stitch_page_arrays(good.withColumn("places", stats_places("header")), "header", "places")
    width_ok = F.size("cells") == F.size("header")
    accepted = rows.where(width_ok)
    rejects = (
        pages.where(F.col("reason").isNotNull()).select(
            "page_id", F.lit(None).cast("int").alias("row_idx"), "reason",
            F.array().cast("array<string>").alias("cells"))
        .unionByName(raw_rows.where(F.col("reason").isNotNull()).select("page_id", "row_idx", "reason", "cells"))
        .unionByName(rows.where(~width_ok).select(
            "page_id", "row_idx", F.lit("width_mismatch").alias("reason"), "cells"))
    )
    return accepted, rejects


def ingest_stats(crawl: DataFrame, template: str = L.STATS_SEASON_URL) -> Ingest:
    """Stats season pages -> typed player stat lines tagged with their season label."""
    candidates = _kept(L.stats_season_candidates(crawl, template))
    links = L.kept(candidates)
    linked, bodies = _link_pages(crawl, links, ["url"])
    parsed = _parsed_stats(bodies)
    accepted, page_rejects = stats_page_rows(parsed)
    pages = linked.where(F.col("page_id").isNotNull() & F.col("complete")).select(
        "page_id", "url", "flag")
    rows = accepted.join(pages, "page_id").select(
        "url", "row_idx", *type_stats_columns("places", "cells"), "flag")
    rejects = (
        _page_rejects(links, linked)
        .unionByName(_rejects(L.rejected(candidates).select("url", "flag"), "bad_link"))
        .unionByName(_rejects(page_rejects.join(pages, "page_id"), F.col("reason"),
                              F.col("cells"), F.col("row_idx")))
    )
    return Ingest("stats", rows, rejects, linked.select("url", "flag", "page_id"),
                  {"elements": parsed, "links": candidates, "linked": linked})


# -- salaries -----------------------------------------------------------------------


def normalize_salary_columns(rows: DataFrame) -> DataFrame:
    """Rank, Player, salary and inflation-adjusted salary are cells 0..3 by position.

    A missing position gives NULL (a three-column page has no adjusted
    amount); later cells are dropped; the season label comes from the link.
    """
    return rows.select(
        *[c for c in rows.columns if c not in ("cells", "flag")],
        *[F.try_element_at("cells", F.lit(i + 1)).alias(name)
          for i, name in enumerate(["Rank", "Player", "salary", "current_salary_inflation"])],
        "flag",
    )


def salary_width_checked(elements: DataFrame) -> DataFrame:
    """Salary rows with their page's header width: page_id, row_idx, cells, width_ok."""
    rows = PT.salary_rows(elements.withColumn("header", PT.salary_header()), "header")
    return rows.withColumn("width_ok", F.size("cells") == F.size("header"))


def salary_page_rows(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted: page_id, row_idx, cells; rejects: page_id, row_idx, reason, cells)."""
    checked = salary_width_checked(elements)
    accepted = checked.where("width_ok").select("page_id", "row_idx", "cells")
    rejects = checked.where(~F.col("width_ok")).select(
        "page_id", "row_idx", F.lit("width_mismatch").alias("reason"), "cells")
    return accepted, rejects


def ingest_salaries(crawl: DataFrame, min_year: int = 2000) -> Ingest:
    """Salary season pages -> salary rows per player and season, values kept as text."""
    candidates = _kept(L.salary_season_candidates(crawl, min_year))
    links = L.kept(candidates)
    linked, bodies = _link_pages(crawl, links, ["url"])
    elements = _parsed(bodies, ["tr", "td", "th"])
    accepted, page_rejects = salary_page_rows(elements)
    pages = linked.where(F.col("page_id").isNotNull() & F.col("complete")).select(
        "page_id", "url", "flag")
    rows = normalize_salary_columns(
        accepted.join(pages, "page_id").select("url", "row_idx", "cells", "flag")
    ).select("url", "row_idx", *SALARY_OUT)
    rejects = (
        _page_rejects(links, linked)
        .unionByName(_rejects(L.rejected(candidates).select("url", "flag"), "bad_link"))
        .unionByName(_rejects(page_rejects.join(pages, "page_id"), F.col("reason"),
                              F.col("cells"), F.col("row_idx")))
    )
    return Ingest("salaries", rows, rejects, linked.select("url", "flag", "page_id"),
                  {"elements": elements, "links": candidates, "linked": linked})


def rows_per_link(written: DataFrame, links: DataFrame) -> DataFrame:
    """Per season link: how many of the written rows are from its page, and whether there are any."""
    counts = written.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    per_link = links.select("url", "flag").join(counts, "url", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return per_link.select("url", "flag", n.alias("rows_appended"), (n > 0).alias("written"))


# -- injuries -----------------------------------------------------------------------


def injury_column_name(header: Column) -> Column:
    """'INJURED ON' -> 'injured_on': lower case, spaces as underscores."""
    return F.regexp_replace(F.lower(header), " ", "_")


def injury_page_rows(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted injury rows (page_id, row_idx and the named columns) and rejects.

    Rows with a span cell but no ``visible-xs`` span, or a cell count other
    than the header's, are rejected, and a page with two columns of one name is
    rejected whole; repeated header rows (player exactly
    'PLAYER') and rows without a player are dropped.
    """
    headers = PT.table_headers(elements)
    repeated = F.size(F.array_distinct(F.transform("header", injury_column_name))) != F.size("header")
    rows = PT.injury_rows(elements.withColumn("header", F.col("headers")).where(~repeated), "header")
    width_ok = F.size("cells") == F.size("header")
    named = F.map_from_arrays(F.transform("header", injury_column_name), F.col("cells"))
    typed = rows.where(F.col("reason").isNull() & width_ok).select(
        "page_id", "row_idx",
        *[F.try_element_at(named, F.lit(c)).alias(c) for c in INJURY_OUT if c != "flag"],
    )
    accepted = typed.where(F.col("player").isNotNull() & (F.col("player") != "PLAYER"))
    rejects = (
        rows.where(F.col("reason").isNotNull()).select("page_id", "row_idx", "reason", "cells")
        .unionByName(rows.where(F.col("reason").isNull() & ~width_ok).select(
            "page_id", "row_idx", F.lit("width_mismatch").alias("reason"), "cells"))
        .unionByName(headers.where(repeated).select(
            "page_id", F.lit(None).cast("int").alias("row_idx"), F.lit("duplicate_header").alias("reason"),
            F.array().cast("array<string>").alias("cells")))
    )
    return accepted, rejects


def ingest_injuries(crawl: DataFrame) -> Ingest:
    """Injury type pages -> injury records; repeated header rows are dropped."""
    links = _kept(L.injury_links(crawl))
    linked, bodies = _link_pages(crawl, links, ["url", "flag"])
    elements = _parsed(bodies, ["tr", "td", "th", "span"])
    accepted, page_rejects = injury_page_rows(elements)
    pages = linked.where(F.col("page_id").isNotNull() & F.col("complete")).select(
        "page_id", "url", "flag")
    rows = accepted.join(pages, "page_id").select("url", "row_idx", *INJURY_OUT)
    rejects = (
        _page_rejects(links, linked)
        .unionByName(_rejects(page_rejects.join(_one_per_page(pages), "page_id"), F.col("reason"),
                              F.col("cells"), F.col("row_idx")))
    )
    return Ingest("injuries", rows, rejects, linked.select("url", "flag", "page_id"),
                  {"elements": elements, "links": links, "linked": linked})


def rows_of_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Accepted and rejected rows of complete pages of all sites, each read by its site's parser.

    ``pages`` holds page_id, site, url and html; index pages are skipped.
    Returns (page_id, row_idx, header, cells), (page_id, row_idx, reason,
    cells) and the element tables kept meanwhile, to be released by the caller.
    Salary rows go by position and have no header.
    """
    site = F.col("site")
    injury_columns = [c for c in INJURY_OUT if c != "flag"]
    text_array = "array<string>"
    parts = [
        ((site == "stats") & ~P.stats_index(), PT.ROW_TAGS, stats_page_rows,
         F.col("header"), F.col("cells")),
        ((site == "salaries") & ~P.salary_index(), ["tr", "td", "th"], salary_page_rows,
         F.lit(None).cast(text_array), F.col("cells")),
        ((site == "injuries") & ~P.injury_index(), ["tr", "td", "th", "span"], injury_page_rows,
         F.array(*[F.lit(c) for c in injury_columns]), F.array(*injury_columns)),
    ]
    rows, rejects, kept = None, None, []
    for which, tags, rows_fn, header, cells in parts:
        bodies = pages.where(which)
        elements = _parsed_stats(bodies) if rows_fn is stats_page_rows else _parsed(bodies, tags)
        good, bad = rows_fn(elements)
        good = good.select("page_id", "row_idx", header.cast(text_array).alias("header"), cells.cast(text_array).alias("cells"))
        bad = bad.select("page_id", "row_idx", "reason", "cells")
        rows = good if rows is None else rows.unionByName(good)
        rejects = bad if rejects is None else rejects.unionByName(bad)
        kept.append(elements)
    return rows, rejects, kept


# -- reports over the ingests ----------------------------------------------------------


def rejects_report(*ingests: Ingest) -> DataFrame:
    """Rejected items per site and reason."""
    out = None
    for ing in ingests:
        counts = ing.rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("items")).select(
            F.lit(ing.site).alias("site"), "reason", "items")
        out = counts if out is None else out.unionByName(counts)
    return out


def header_variants(crawl: DataFrame) -> DataFrame:
    """Distinct header arrays per site across the latest data pages, with page counts.

    Salary pages use the salary header rule, the others every ``th`` text.
    """
    pages = P.latest_pages(crawl, P.data_page())
    elements = _parsed(pages, ["th", "td"])
    sites = pages.select("page_id", "site")
    th = PT.table_headers(elements).join(sites, "page_id").where(F.col("site") != "salaries")
    sal = PT.salary_headers(elements).join(sites, "page_id").where(F.col("site") == "salaries")
    headers = th.unionByName(sal)
    return headers.groupBy("site", "header").agg(
        F.count(F.lit(1)).alias("pages")
    ).withColumn("duplicate_names", F.size(F.array_distinct("header")) != F.size("header"))
