"""Table headers and rows of stored pages, and the stitching of split stats tables.

Everything here is column work over the page table of ``html.scan_elements``,
which holds each page's rows and cells in one array: cells are read by the
rule of their site, rows are filtered, and rows are numbered (and split tables
paired) inside the array. None of it needs a join, a window or a shuffle.

A page holds at most a few thousand rows, so every array is bounded by the
size of one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.text import strip_ws
from courtside.operators import pages as P
from courtside.operators.html import scan_elements

ROW_TAGS = ["tr", "td", "th", "a", "span"]


def table_headers(pages: DataFrame) -> DataFrame:
    """page_id, header: the untrimmed text of every ``th`` of the page in document order."""
    return pages.select("page_id", F.col("headers").alias("header"))


def salary_header() -> Column:
    """Stripped text of every ``td`` inside a ``thead``; blanks become 'Rank'."""
    return F.transform("heads", lambda x: F.when(strip_ws(x) == "", F.lit("Rank")).otherwise(strip_ws(x)))


def salary_headers(pages: DataFrame) -> DataFrame:
    """page_id, header: see ``salary_header``."""
    return pages.select("page_id", salary_header().alias("header"))


def _linked_text(cell: Column) -> Column:
    """A cell holding a span and a link gives the first link's text, a space and the first span's."""
    return F.coalesce(F.concat(cell["link"], F.lit(" "), cell["span"]), cell["text"])


def _visible_text(cell: Column) -> Column:
    """A cell holding a span gives the text of its first ``visible-xs`` span."""
    return F.coalesce(cell["visible"], cell["text"])


def _read_rows(rows: Column, value, needed: str, reason: str) -> Column:
    """Rows as (cells, reason) structs: ``td`` cells read by ``value``; one with a span but not ``needed`` rejects its row."""
    def read(row):
        cells = F.filter(row["cells"], lambda c: ~c["th"])
        bad = F.exists(cells, lambda c: c["span"].isNotNull() & c[needed].isNull())
        return F.struct(F.transform(cells, value).alias("cells"), F.when(bad, F.lit(reason)).alias("reason"))

    return F.transform(rows, read)


def _explode_rows(pages: DataFrame, *others: str) -> DataFrame:
    return pages.select("page_id", *others, F.posexplode("rows").alias("row_idx", "r")).select(
        "page_id", F.col("row_idx").cast("int"), F.col("r.cells").alias("cells"),
        F.col("r.reason").alias("reason"), *others)


def _stats_row(cls) -> Column:
    return F.array_contains(cls, "Table__TR") & F.array_contains(cls, "Table__TR--sm")


def stats_page_rows() -> Column:
    """A page's stats rows (tr with classes Table__TR and Table__TR--sm) in page order; NULL without any."""
    rows = _read_rows(F.filter("rows", lambda r: _stats_row(r["cls"])), _linked_text, "link", "span_without_link")
    return F.when(F.size(rows) > 0, rows)


def stats_rows(pages: DataFrame) -> DataFrame:
    """Rows of stats pages, rejected ones flagged.

    Columns: page_id, row_idx, cells, reason (NULL or ``span_without_link``).
    """
    return _explode_rows(stats_page_arrays(pages))


def injury_rows(pages: DataFrame, *others: str) -> DataFrame:
    """Rows of injury pages (every tr with a td), rejected ones flagged.

    Columns: page_id, row_idx, cells, reason (NULL or ``no_visible_span``) and the ``others`` of the page.
    """
    rows = F.filter("rows", lambda r: F.exists(r["cells"], lambda c: ~c["th"]))
    return _explode_rows(pages.select(
        "page_id", *others, _read_rows(rows, _visible_text, "visible", "no_visible_span").alias("rows")), *others)


def salary_rows(pages: DataFrame, *others: str) -> DataFrame:
    """Rows inside a tbody: stripped, non-empty texts of the row's child cells, in order."""
    def read(row):
        texts = F.transform(F.filter(row["cells"], lambda c: c["child"]), lambda c: strip_ws(c["text"]))
        return F.struct(F.filter(texts, lambda t: t != "").alias("cells"), F.lit(None).cast("string").alias("reason"))

    rows = F.transform(F.filter("rows", lambda r: r["body"]), read)
    return _explode_rows(pages.select("page_id", *others, rows.alias("rows")), *others).drop("reason")


def stats_page_arrays(pages: DataFrame) -> DataFrame:
    """page_id and the page's stats rows as one ordered array (see ``stats_rows``)."""
    return pages.select("page_id", stats_page_rows().alias("rows"))


def stitch_page_arrays(pages: DataFrame, *others: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pair row i with row i + n/2 within each page's row array.

    Returns (stitched rows: page_id, row_idx, cells; odd pages: page_id, n;
    raw rows: page_id, row_idx, cells, reason). Pairing is ``zip_with`` over
    the two halves of the array, so it needs no join and no shuffle. Stitched
    rows also carry the ``others`` columns of their page.
    """
    n = F.size("rows")
    h = (n / 2).cast("int")
    even = pages.where(n % 2 == 0)
    pairs = even.select("page_id", *others, F.zip_with(
        F.slice("rows", 1, h), F.slice("rows", h + 1, h),
        lambda a, b: F.struct(F.concat(a["cells"], b["cells"]).alias("cells"),
                              (a["reason"].isNull() & b["reason"].isNull()).alias("ok")),
    ).alias("pairs"))
    stitched = (pairs.select("page_id", *others, F.posexplode("pairs").alias("row_idx", "p"))
                .where(F.col("p.ok"))
                .select("page_id", F.col("row_idx").cast("int"), F.col("p.cells").alias("cells"), *others))
    odd = pages.where(n % 2 == 1).select("page_id", n.alias("n"))
    return stitched, odd, _explode_rows(pages)


def stitch_split_table(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair row i with row i + n/2 on pages that list all names, then all numbers.

    ``rows`` holds every row of a page with its row_idx (rejected rows too,
    marked by a non-NULL ``reason``). Returns (stitched rows, odd pages): a page
    with an odd row count is rejected whole; a pair with a rejected row is left
    out. Pairing is an aggregate on (page_id, i), with no join.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("page_id"))
    counted = rows.withColumn("n", n)
    odd = counted.where(F.col("n") % 2 == 1).select("page_id", "n").distinct()
    even = counted.where(F.col("n") % 2 == 0).withColumn("h", (F.col("n") / 2).cast("int"))
    second = F.col("row_idx") >= F.col("h")
    keyed = even.select(
        "page_id",
        F.when(second, F.col("row_idx") - F.col("h")).otherwise(F.col("row_idx")).alias("i"),
        F.when(~second, F.col("cells")).alias("a"),
        F.when(second, F.col("cells")).alias("b"),
        F.col("reason").isNotNull().alias("bad"),
    )
    pairs = keyed.groupBy("page_id", "i").agg(
        F.max("a").alias("a"), F.max("b").alias("b"), F.max("bad").alias("bad"),
    ).where(~F.col("bad"))
    stitched = pairs.select("page_id", F.col("i").cast("int").alias("row_idx"),
                            F.concat("a", "b").alias("cells"))
    return stitched, odd


# -- page selections --------------------------------------------------------------


def page_elements(crawl: DataFrame, which: Column, tags=ROW_TAGS) -> tuple[DataFrame, DataFrame]:
    """(chosen pages without bodies, their tables) for the pages matching ``which``."""
    pages = P.latest_pages(crawl, which)
    meta = pages.drop("html")
    return meta, scan_elements(pages, tags, elements=False)
