"""Links from the index pages of the three sites, and the stored page of every link.

Index pages are few (one per site and league), so the per-page windows that
number links run over small groups. Each extractor returns every candidate
link with a ``reason`` column: NULL for kept links, otherwise why the link was
rejected; ``kept`` and ``rejected`` split such a frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.text import season_label, strip_ws
from courtside.operators import pages as P
from courtside.operators.html import attr, inside, scan_elements

STATS_SEASON_URL = "https://{host}/stats/player/_/season/{p1}/seasontype/{p2}"

LINK_COLUMNS = ["index_url", "link_idx", "url", "flag"]


def _host(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)", 1)


def _origin(url: Column) -> Column:
    """Scheme and host (and port) of a URL: 'https://a.b.test/x' -> 'https://a.b.test'."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def _fill(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of a URL template with columns."""
    import re

    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(values[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def _index_elements(crawl: DataFrame, which: Column, tags: list[str]) -> DataFrame:
    elements = scan_elements(P.latest_pages(crawl, which), tags).select("page_id", F.inline("elements"))
    return elements.join(P.latest_usable(crawl, which).select("page_id", F.col("url").alias("index_url")), "page_id")


def _number(df: DataFrame) -> DataFrame:
    """Number kept links from 0 per index page in document order; rejected ones get NULL."""
    w = Window.partitionBy("index_url", F.col("reason").isNull()).orderBy("idx")
    return df.withColumn(
        "link_idx",
        F.when(F.col("reason").isNull(), (F.row_number().over(w) - 1).cast("int")),
    )


def kept(links: DataFrame) -> DataFrame:
    return links.where(F.col("reason").isNull()).select(*LINK_COLUMNS)


def rejected(links: DataFrame) -> DataFrame:
    """Rejected links in the rejects layout (url, flag, row_idx, reason, cells)."""
    return links.where(F.col("reason").isNotNull()).select(
        "url", "flag", F.lit(None).cast("int").alias("row_idx"), "reason",
        F.array("raw").alias("cells"),
    )


def stats_season_candidates(crawl: DataFrame, template: str = STATS_SEASON_URL) -> DataFrame:
    """Season options of every stats index page's ``select.dropdown__select``.

    Options need a ``data-param-value`` attribute and a value starting with a
    digit; the first two '|'-separated parts of the value fill the URL
    template. An option whose value has no '|' is rejected (``bad_link``).
    """
    e = _index_elements(crawl, P.stats_index(), ["option"])
    value = attr("value")
    opts = e.where(
        (F.col("tag") == "option")
        & inside("select", "dropdown__select")
        & F.map_contains_key("attrs", "data-param-value")
        & value.rlike("^[0-9]")
    )
    parts = F.split(value, r"\|", -1)
    ok = value.contains("|")
    url = _fill(template, {"host": _host(F.col("index_url")),
                           "p1": F.try_element_at(parts, F.lit(1)),
                           "p2": F.try_element_at(parts, F.lit(2))})
    out = opts.select(
        "index_url", "idx",
        F.when(ok, url).alias("url"),
        season_label("text").alias("flag"),
        F.when(~ok, F.lit("bad_link")).alias("reason"),
        value.alias("raw"),
        F.lit("stats").alias("site"),
    )
    return _number(out)


def stats_season_links(crawl: DataFrame, template: str = STATS_SEASON_URL) -> DataFrame:
    """index_url, link_idx, url, flag of every kept season option."""
    return kept(stats_season_candidates(crawl, template))


def season_option_labels(crawl: DataFrame) -> DataFrame:
    """Every distinct option text of the stats dropdowns with its season label."""
    e = _index_elements(crawl, P.stats_index(), ["option"])
    texts = e.where((F.col("tag") == "option") & inside("select", "dropdown__select"))
    return texts.select("text").distinct().select(
        "text", season_label("text").alias("label")
    )


def salary_season_candidates(crawl: DataFrame, min_year: int = 2000) -> DataFrame:
    """Links inside ``li.all`` of every salary index page.

    The stripped text before the first '/' must be an integer: otherwise the
    link is rejected (``bad_link``); seasons before ``min_year`` are dropped.
    """
    e = _index_elements(crawl, P.salary_index(), ["a"])
    links = e.where((F.col("tag") == "a") & inside("li", "all"))
    text = strip_ws("text")
    part = F.substring_index(text, "/", 1)
    is_int = part.rlike(r"^[+-]?[0-9]+$")
    year = F.when(is_int, part.try_cast("bigint"))
    out = links.select(
        "index_url", "idx",
        attr("href").alias("url"),
        text.alias("flag"),
        F.when(~is_int, F.lit("bad_link")).alias("reason"),
        F.col("text").alias("raw"),
        F.lit("salaries").alias("site"),
        year.alias("year"),
    ).where(~is_int | (F.col("year") >= F.lit(min_year)))
    return _number(out)


def salary_season_links(crawl: DataFrame, min_year: int = 2000) -> DataFrame:
    return kept(salary_season_candidates(crawl, min_year))


def injury_candidates(crawl: DataFrame) -> DataFrame:
    """Every link inside a table cell of an injury index page; duplicates kept."""
    e = _index_elements(crawl, P.injury_index(), ["a"])
    links = e.where((F.col("tag") == "a") & inside("td"))
    out = links.select(
        "index_url", "idx",
        F.concat(_origin(F.col("index_url")), F.coalesce(attr("href"), F.lit(""))).alias("url"),
        F.col("text").alias("flag"),
        F.lit(None).cast("string").alias("reason"),
        F.col("text").alias("raw"),
        F.lit("injuries").alias("site"),
    )
    return _number(out)


def injury_links(crawl: DataFrame) -> DataFrame:
    return kept(injury_candidates(crawl))


def all_candidates(crawl: DataFrame) -> DataFrame:
    cols = ["site", "index_url", "idx", "link_idx", "url", "flag", "reason", "raw"]
    return (stats_season_candidates(crawl).select(*cols)
            .unionByName(salary_season_candidates(crawl).select(*cols))
            .unionByName(injury_candidates(crawl).select(*cols)))


def page_scan(crawl: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Every kept link with the page_id and fetched_at of its URL's latest usable fetch.

    Links without a usable fetch keep NULLs there, so the row count equals the
    link count.
    """
    if links is None:
        links = all_candidates(crawl).where(F.col("reason").isNull())
    chosen = P.latest_usable(crawl).select("url", "page_id", "fetched_at")
    return links.join(chosen, "url", "left").select(
        "site", "index_url", "link_idx", "url", "flag", "page_id", "fetched_at"
    )
