"""Page extraction on small hand-written pages: round trips and rejects."""

from __future__ import annotations

import datetime as dt

from courtside.columns import CRAWL_SCHEMA
from courtside.operators import links as L
from courtside.operators import page_tables as PT
from courtside.operators import pages as P
from courtside.operators.html import page_elements, scan_elements
from courtside.plans import ingest as I

T0 = dt.datetime(2022, 3, 29, 6, 0, tzinfo=dt.timezone.utc)

# Pages below are made up for the tests.
STATS_INDEX = """<html><body><select class="dropdown__select">
<option data-param-value="x" value="2022|2">2021-22 Regular Season</option>
<option data-param-value="x" value="all">All</option>
<option value="2021|2">No attribute</option>
<option data-param-value="x" value="2021">2020-21 Regular Season</option>
<option data-param-value="x" value="2021|3">2020-21 Postseason</option>
</select></body></html>"""


def stats_page(names, numbers, extra_row=""):
    name_rows = "".join(
        f'<tr class="Table__TR Table__TR--sm"><td>{i + 1}</td><td>{n}</td></tr>'
        for i, n in enumerate(names))
    num_rows = "".join(
        '<tr class="Table__TR Table__TR--sm">' + "".join(f"<td>{v}</td>" for v in row) + "</tr>\n"
        for row in numbers)
    return ("<html><body><table><tr><th>RK</th><th>Name</th></tr>" + name_rows + "</table>"
            "<table><tr><th>POS</th><th>GP</th><th>3P%</th></tr>" + num_rows + extra_row
            + "</table></body></html>")


SALARY_INDEX = """<html><body><ul><li class="all"><a href="/s/2020"> 2020/21 </a>
<a href="/s/1999">1999/00</a><a href="/s/all">All time</a></li>
<li class="other"><a href="/t/2020">2020/21</a></li></ul></body></html>"""

SALARY_PAGE = """<html><body><table><thead><tr><td> </td><td>Player</td><td>2020/21</td>
<td>Adjusted</td><td>Extra</td></tr></thead><tbody>
<tr><td>1.</td><td> Ada Stone </td><td>\t$1,200,000\n</td><td> $1,300,000</td><td>x</td></tr>
<tr><td>2.</td><td>Bo Lee</td><td></td><td>$5</td><td>y</td></tr>
</tbody></table></body></html>"""

INJURY_INDEX = """<html><body><table><tr><td><a href="/i/ankle">Ankle</a></td>
<td><a href="/i/knee"> Knee</a></td></tr></table><p><a href="/about">About</a></p></body></html>"""

INJURY_PAGE = """<html><body><table><tr><th>PLAYER</th><th>INJURED ON</th></tr>
<tr><td><span class="hidden-xs">Ada Stone</span><span class="visible-xs">A. Stone</span></td><td>Jan 5, 2019</td></tr>
<tr><td>PLAYER</td><td>INJURED ON</td></tr>
<tr><td><span class="hidden-xs">Bo Lee</span></td><td>Feb 1, 2019</td></tr>
</table></body></html>"""


def crawl(spark, pages):
    rows = [(i, site, url, T0 + dt.timedelta(minutes=i), status, html)
            for i, (site, url, status, html) in enumerate(pages)]
    return spark.createDataFrame(rows, CRAWL_SCHEMA)


def test_scan_repairs_unclosed_cells():
    els = page_elements("<table><tr><td>a<td>b<tr><td>c</table>", frozenset(["tr", "td"]))
    cells = sorted((e[0], e[1], e[7]) for e in els if e[1] == "td")
    assert [c[2] for c in cells] == ["a", "b", "c"]
    trs = [e for e in els if e[1] == "tr"]
    assert len(trs) == 2


def test_stats_links_and_ingest(spark):
    names = ['<a href="/p/1">Ada Stone</a><span>AAA</span>', '<a href="/p/2">Bo Lee</a><span>BBB</span>']
    numbers = [["PG", "70", "37.5"], ["C", " 12 ", "--"]]
    host = "https://stats.x.test"
    c = crawl(spark, [
        ("stats", f"{host}/stats/player", 200, STATS_INDEX),
        ("stats", f"{host}/stats/player/_/season/2022/seasontype/2", 200, stats_page(names, numbers)),
        ("stats", f"{host}/stats/player/_/season/2021/seasontype/3", 200,
         stats_page(names, numbers, '<tr class="Table__TR Table__TR--sm"><td>Totals</td></tr>')),
    ])
    links = L.stats_season_candidates(c).orderBy("idx").collect()
    kept = [(r.link_idx, r.url, r.flag) for r in links if r.reason is None]
    assert kept == [(0, f"{host}/stats/player/_/season/2022/seasontype/2", "Season_Regular_2021_22"),
                    (1, f"{host}/stats/player/_/season/2021/seasontype/3", "Postseason_2020_21")]
    assert [r.reason for r in links if r.reason] == ["bad_link"]
    ing = I.ingest_stats(c)
    rows = ing.rows.orderBy("row_idx").collect()
    assert [(r.row_idx, r.rk, r.name, r.pos, r.gp, r.fg3_pct, r.flag) for r in rows] == [
        (0, 1, "Ada Stone AAA", "PG", 70, 37.5, "Season_Regular_2021_22"),
        (1, 2, "Bo Lee BBB", "C", 12, None, "Season_Regular_2021_22"),
    ]
    reasons = sorted(r.reason for r in ing.rejects.collect())
    assert reasons == ["bad_link", "odd_rows"]


def test_span_without_link_rejects_its_row(spark):
    names = ['<a href="/p/1">Ada Stone</a><span>AAA</span>', '<span>BBB</span>Bo Lee']
    numbers = [["PG", "70", "37.5"], ["C", "12", "40"]]
    host = "https://stats.y.test"
    c = crawl(spark, [
        ("stats", f"{host}/stats/player", 200, STATS_INDEX),
        ("stats", f"{host}/stats/player/_/season/2022/seasontype/2", 200, stats_page(names, numbers)),
    ])
    ing = I.ingest_stats(c)
    assert [r.name for r in ing.rows.collect()] == ["Ada Stone AAA"]
    reasons = sorted((r.reason, r.row_idx) for r in ing.rejects.collect() if r.row_idx is not None)
    assert reasons == [("span_without_link", 1)]


def test_salary_links_rows_and_ingest(spark):
    c = crawl(spark, [
        ("salaries", "https://sal.x.test/players/", 200, SALARY_INDEX),
        ("salaries", "/s/2020", 200, SALARY_PAGE),
    ])
    cands = L.salary_season_candidates(c).collect()
    assert [(r.url, r.flag, r.reason) for r in cands if r.reason is None] == [("/s/2020", "2020/21", None)]
    assert [r.reason for r in cands if r.reason] == ["bad_link"]
    ing = I.ingest_salaries(c)
    rows = ing.rows.collect()
    assert [(r.Rank, r.Player, r.salary, r.current_salary_inflation, r.flag) for r in rows] == [
        ("1.", "Ada Stone", "$1,200,000", "$1,300,000", "2020/21")]
    assert sorted(r.reason for r in ing.rejects.collect()) == ["bad_link", "width_mismatch"]


def test_injury_links_and_ingest(spark):
    c = crawl(spark, [
        ("injuries", "https://inj.x.test/injury-report", 200, INJURY_INDEX),
        ("injuries", "https://inj.x.test/i/ankle", 200, INJURY_PAGE),
        ("injuries", "https://inj.x.test/i/knee", 503, None),
    ])
    links = L.injury_links(c).orderBy("link_idx").collect()
    assert [(r.url, r.flag) for r in links] == [("https://inj.x.test/i/ankle", "Ankle"),
                                                ("https://inj.x.test/i/knee", " Knee")]
    ing = I.ingest_injuries(c)
    rows = ing.rows.collect()
    assert [(r.player, r.injured_on, r.flag, r.row_idx) for r in rows] == [
        ("A. Stone", "Jan 5, 2019", "Ankle", 0)]
    assert sorted(r.reason for r in ing.rejects.collect()) == ["no_page", "no_visible_span"]


def test_latest_fetch_prefers_newest_usable(spark):
    c = crawl(spark, [
        ("stats", "u", 200, "<html>a</html>"),
        ("stats", "u", 200, "<html>b"),
        ("stats", "u", 503, None),
        ("stats", "v", 404, "<html></html>"),
    ])
    got = {r.url: r for r in P.latest_page_fetch(c).collect()}
    assert (got["u"].page_id, got["u"].fetches, got["u"].failed, got["u"].complete) == (1, 3, 1, False)
    assert (got["v"].page_id, got["v"].fetches, got["v"].failed, got["v"].complete) == (None, 1, 1, None)


def test_stitch_pairs_rows_by_position(spark):
    rows = spark.createDataFrame(
        [(1, 0, ["1", "A"], None), (1, 1, ["2", "B"], "span_without_link"),
         (1, 2, ["x"], None), (1, 3, ["y"], None), (2, 0, ["z"], None)],
        "page_id long, row_idx int, cells array<string>, reason string")
    stitched, odd = PT.stitch_split_table(rows)
    assert [(r.page_id, r.row_idx, r.cells) for r in stitched.collect()] == [(1, 0, ["1", "A", "x"])]
    assert [r.page_id for r in odd.collect()] == [2]


def test_table_headers_keep_pages_without_th(spark):
    c = crawl(spark, [("stats", "a", 200, "<html><table><tr><th> RK</th><th>Name</th></tr></table></html>"),
                      ("stats", "b", 200, "<html><p>none</p></html>")])
    meta, e = PT.page_elements(c, None, ["th"])
    got = {r.page_id: r.header for r in PT.table_headers(e).collect()}
    assert got == {0: [" RK", "Name"], 1: []}


def test_salary_headers_blank_becomes_rank(spark):
    c = crawl(spark, [("salaries", "p", 200, SALARY_PAGE)])
    meta, e = PT.page_elements(c, None, ["td"])
    assert [r.header for r in PT.salary_headers(e).collect()] == [
        ["Rank", "Player", "2020/21", "Adjusted", "Extra"]]


def test_injury_page_with_a_repeated_header_is_rejected_whole(spark):
    """A made-up page with two TEAM columns doesn't stop the load of others."""
    page = ("<table><tr><th>PLAYER</th><th>TEAM</th><th>{}</th></tr>"
            "<tr><td><span class='visible-xs'>K. Vor</span></td><td>KDW</td><td>x</td></tr></table>")
    pages = spark.createDataFrame([(1, page.format("TEAM")), (2, page.format("RETURNED"))], "page_id long, html string")
    accepted, rejects = I.injury_page_rows(scan_elements(pages, ["tr", "td", "th", "span"]))
    assert [r.page_id for r in accepted.collect()] == [2]
    assert [(r.page_id, r.reason) for r in rejects.collect()] == [(1, "duplicate_header")]


def test_plain_pages_give_the_elements_of_the_full_parser():
    """Made-up pages: some can be cut into tags at once, others hold comments, scripts or broken tags."""
    from courtside.operators.html import _Collector

    for page in ['<!DOCTYPE html><table><tr CLASS="a b"><td>a &amp; b<td/>c<tr><th>d<br>e</th></table>&lt',
                 '<td title="x>y">1</td><a href="/p?a=1&amp;b=2" href="z">t</a>', "a < b<td>c", "<!-- <td> --><td x=1>c",
                 "<script>a<td>b</script><td>c", "<title>a<td>b</title><td>c</td>"]:
        parser = _Collector(None)
        parser.feed(page)
        assert page_elements(page, None) == parser.finish()


def test_stats_rows_job_parses_pages_once(spark, monkeypatch, tmp_path):
    from courtside.plans import jobs as J

    c = crawl(spark, [("stats", "https://s.test/season/1", 200, stats_page(["A"], [["PG", "1", "2"]]))])
    parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    scan = PT.scan_elements
    monkeypatch.setattr(J.TB, "crawl_pages", lambda *_: c)
    monkeypatch.setattr(PT, "scan_elements", lambda pages, *args, **kw: scan(
        (p := pages.select("page_id", "html")).mapInArrow(count, p.schema), *args, **kw))
    assert J.stats_rows_job(spark, "", str(tmp_path)).count() == 2
    assert parsed.value == 1


def test_plain_pages_give_the_tables_of_the_full_parser():
    """Made-up pages with nested tables, unclosed cells, links and spans in cells."""
    from courtside.operators.html import _Tables

    for page in ['<table><thead><tr><td> <td>a &amp; b</td></thead><tbody><tr CLASS="x y"><td>1</td><td>2 &lt;</td></tbody></table>',
                 '<table><tr><td><table><tr><td>in</td></tr></table><a href="/p">late</a></td><td>out</td></tr></table>',
                 '<tr><th>h</th><td><a href="/p?a=1">A</a> <span>B</span><span class="visible-xs">C</span></td><td>d</td></tr>',
                 "<td>no row</td><tr><div><td>deep</td></div><td>x"]:
        fed, cut = _Tables(), _Tables()
        fed.feed(page)
        cut.read(page)
        found = [[[th[2] for th in t.headers], [td[2] for td in t.heads],
                  [(cls, body, [tuple(c[:6]) for c in cells]) for cls, body, cells in t.rows]]
                 for t in (fed.finish(), cut.finish())]
        assert found[0] == found[1]


def test_rows_of_pages_are_put_together_without_a_shuffle(spark):
    pages = spark.createDataFrame([(1, SALARY_PAGE)], "page_id long, html string")
    scanned = scan_elements(pages, PT.ROW_TAGS, elements=False)
    for rows in (PT.stats_rows(scanned), I.salary_width_checked(scanned), PT.injury_rows(scanned)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1   # the spread of the pages over the tasks
    assert I.salary_width_checked(scanned).count() == 2


def test_bodies_of_few_chosen_pages_are_not_shuffled(spark):
    url = "https://stats.x.test/stats/player/_/season/2022/seasontype/2"
    pages = crawl(spark, [("stats", url, 200, stats_page(["Ada Stone"], [["PG", 3, 40.5]]))])
    links = spark.createDataFrame([("i", 0, url, "Season")], "index_url string, link_idx int, url string, flag string")
    linked, bodies = I._link_pages(pages, links, ["url"])
    plan = bodies._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in next(line for line in plan.splitlines() if "LeftSemi" in line)
    assert [r.page_id for r in bodies.collect()] == [0]
    linked.unpersist()


def test_neighbouring_cells_of_plain_pages_keep_their_texts():
    from courtside.operators.html import _Tables

    html = "<table><tr><td>a<table><tr><td>b</td>\n <td>c &amp; d</td></tr></table></td><td></td> <td>e</td></tr></table>"
    page = _Tables()
    page.read(html)
    page.finish()
    assert [[cell[2] for cell in cells] for _, _, cells in page.rows] == [["ab\n c & d", "", "e"], ["b", "c & d"]]
