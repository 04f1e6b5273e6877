"""The loader's once-per-run appends and the incremental jobs, on small built tables."""

from __future__ import annotations

import datetime as dt
import os

from courtside.columns import CRAWL_SCHEMA, INJURIES_SCHEMA, SALARIES_SCHEMA, STATS_SCHEMA
from courtside.plans import jobs as J
from courtside.plans import reports as R
from courtside.plans.jobs import load_all_sources
from courtside.sources.stored import ParquetStore, align_to
from courtside.streaming import incremental as S
from tests.test_pages import (
    INJURY_INDEX,
    INJURY_PAGE,
    SALARY_INDEX,
    SALARY_PAGE,
    STATS_INDEX,
    stats_page,
)

T0 = dt.datetime(2022, 3, 29, 6, 0, tzinfo=dt.timezone.utc)
HOST = "https://stats.z.test"
SEASON = f"{HOST}/stats/player/_/season/2022/seasontype/2"


def crawl_rows(extra=()):
    names = ['<a href="/p/1">Ada Stone</a><span>AAA</span>', '<a href="/p/2">Bo Lee</a><span>BBB</span>']
    numbers = [["PG", "70", "37.5"], ["C", "12", "40.0"]]
    pages = [
        ("stats", f"{HOST}/stats/player", 200, STATS_INDEX),
        ("stats", SEASON, 200, stats_page(names, numbers)),
        ("salaries", "https://sal.z.test/players/", 200, SALARY_INDEX),
        ("salaries", "/s/2020", 200, SALARY_PAGE),
        ("injuries", "https://inj.z.test/injury-report", 200, INJURY_INDEX),
        ("injuries", "https://inj.z.test/i/ankle", 200, INJURY_PAGE),
        *extra,
    ]
    return [(i, site, url, T0 + dt.timedelta(minutes=i), status, html)
            for i, (site, url, status, html) in enumerate(pages)]


def test_load_appends_each_table_once_per_run(spark, tmp_path):
    crawl = spark.createDataFrame(crawl_rows(), CRAWL_SCHEMA)
    store = ParquetStore(spark, os.path.join(str(tmp_path), "store"))
    run = dt.datetime(2022, 4, 1, tzinfo=dt.timezone.utc)
    first = {r.table: r for r in load_all_sources(spark, crawl, store, run).collect()}
    assert [first[t].rows_appended for t in ["player_injuries", "player_salaries", "player_stats"]] == [1, 1, 2]
    # A rerun of the same run (after a stop) appends nothing more.
    load_all_sources(spark, crawl, store, run)
    for table, r in first.items():
        assert store.read(table).count() == r.rows_appended
    later = dt.datetime(2022, 4, 2, tzinfo=dt.timezone.utc)
    load_all_sources(spark, crawl, store, later)
    assert store.read("player_stats").count() == 4


def write_parts(spark, folder, name, schema, parts):
    """Write each list of rows as its own file of a table folder, in order."""
    path = os.path.join(folder, f"{name}.parquet")
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def test_stream_counts_match_batch_reports(spark, tmp_path):
    folder = str(tmp_path)
    inj = [("A. B", "T", d, "", "1", " Knee", T0) for d in ["Jan 5, 2019", "2019-01-05", None, "x"]]
    sal = [("1.", "A B", s, None, f, T0) for s, f in [("$1,000", "2020/21"), ("n/a", "2020/21"),
                                                      ("$3,000", None), ("2,000", "2019/20")]]
    write_parts(spark, folder, "player_injuries", INJURIES_SCHEMA, [inj[:2], inj[2:]])
    write_parts(spark, folder, "player_salaries", SALARIES_SCHEMA, [sal[:2], sal[2:]])
    got = S.stream_injury_counts(spark, folder, os.path.join(folder, "inj"))
    want = R.injury_counts(spark.read.parquet(os.path.join(folder, "player_injuries.parquet")))
    assert sorted(got.collect()) == sorted(want.collect())
    got = S.stream_salary_trend(spark, folder, os.path.join(folder, "sal"))
    want = R.salary_trend(spark.read.parquet(os.path.join(folder, "player_salaries.parquet")))
    assert sorted(got.collect()) == sorted(want.collect())
    # A restart over the same files counts nothing twice.
    again = S.stream_salary_trend(spark, folder, os.path.join(folder, "sal"))
    assert sorted(again.collect()) == sorted(want.collect())


def test_stream_page_ingest_ignores_older_fetches(spark, tmp_path):
    folder = str(tmp_path)
    rows = crawl_rows()
    newer = [r for r in rows if r[2] != SEASON]
    season = [r for r in rows if r[2] == SEASON][0]
    # The newer fetch of the season page is a truncated body made up for the test.
    late = (100, "stats", SEASON, T0 + dt.timedelta(days=1), 200, "<html><body><table>")
    older = (101, "stats", SEASON, T0 - dt.timedelta(days=1), 200, season[5])
    write_parts(spark, folder, "crawl_pages", CRAWL_SCHEMA, [newer + [season], [late], [older]])
    out = {r.url: r for r in S.stream_page_ingest(spark, folder, os.path.join(folder, "pages"),
                                                  files_per_batch=1).collect()}
    assert out[SEASON].page_id == 100 and out[SEASON].rows == 0
    assert out["/s/2020"].rows == 1
    assert out["https://inj.z.test/i/ankle"].rows == 1


def test_stream_stores_rows_and_resumes_between_two_writes(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path), os.path.join(str(tmp_path), "pages")
    rows = crawl_rows()
    names = ['<a href="/p/3">Cy Orr</a><span>CCC</span>', "<span>DDD</span>", '<a href="/p/4">Di Fox</a><span>DDD</span>']
    newer = (100, "stats", SEASON, T0 + dt.timedelta(days=1), 200, stats_page(names, [["PG", "70", "37.5"], ["C", "1", "2"], ["C", "3", "4"]]))
    write_parts(spark, folder, "crawl_pages", CRAWL_SCHEMA, [rows, [newer]])
    write, calls = S._write_batch, []

    def stops_once(df, epoch_id, path):
        calls.append(path)
        if epoch_id == 1 and path.endswith("log") and sum(p.endswith("log") for p in calls) == 2:
            raise OSError("stopped for the test")
        write(df, epoch_id, path)

    monkeypatch.setattr(S, "_write_batch", stops_once)
    try:
        S.stream_page_ingest(spark, folder, root, files_per_batch=1)
    except Exception:
        pass
    now = {r.cells[1] for r in S.current_page_rows(spark, root).where(f"url = '{SEASON}'").collect()}
    assert now == {"Ada Stone AAA", "Bo Lee BBB"}
    out = {r.url: r.rows for r in S.stream_page_ingest(spark, folder, root, files_per_batch=1).collect()}
    current = S.current_page_rows(spark, root)
    now = {r.cells[1] for r in current.where(f"url = '{SEASON}'").collect()}
    assert now == {"Cy Orr CCC", "Di Fox DDD"} and out[SEASON] == 2
    assert current.count() == sum(out.values())
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert ("span_without_link", SEASON) in {(r.reason, r.url) for r in rejects}


def test_rejects_report_counts_by_site_and_reason(spark):
    from courtside.plans import ingest as I

    crawl = spark.createDataFrame(crawl_rows(), CRAWL_SCHEMA)
    report = I.rejects_report(I.ingest_stats(crawl), I.ingest_salaries(crawl),
                              I.ingest_injuries(crawl))
    got = sorted((r.site, r.reason, r.items) for r in report.collect())
    assert got == [
        ("injuries", "no_page", 1),
        ("injuries", "no_visible_span", 1),
        ("salaries", "bad_link", 1),
        ("salaries", "width_mismatch", 1),
        ("stats", "bad_link", 1),
        ("stats", "no_page", 1),
    ]


def test_ingests_store_rows_and_rejects(spark, tmp_path):
    crawl = [r for r in crawl_rows() if r[2] != "/s/2020"]
    spark.createDataFrame(crawl, CRAWL_SCHEMA).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    store = ParquetStore(spark, f"{tmp_path}/store")
    assert not store.exists("stats_lines")
    for overwrite, copies in ((False, 1), (False, 2), (True, 1)):
        rows = J.ingest_stats_job(spark, str(tmp_path), store.root, overwrite)
        assert rows.count() == 2
        assert store.read("stats_lines").count() == 2 * copies
    report = J.append_if_nonempty_job(spark, str(tmp_path), store.root).collect()
    assert report and all((r.rows_appended, r.written) == (0, False) for r in report)
    assert not store.exists("salaries_lines")
    assert "no_page" in {r.reason for r in store.read("salaries_rejects").collect()}


def test_a_committed_run_is_not_parsed_again(spark, tmp_path):
    store = ParquetStore(spark, f"{tmp_path}/store")
    first = load_all_sources(spark, spark.createDataFrame(crawl_rows(), CRAWL_SCHEMA), store, T0, "a").collect()
    again = load_all_sources(spark, spark.createDataFrame([], CRAWL_SCHEMA), store, T0, "a").collect()
    assert again == first and all(r.rows_appended for r in first)


def test_sample_does_not_depend_on_file_splits(spark, tmp_path):
    spark.range(20000).repartition(3).write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/rows")
    samples, before = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("8k", "64m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(r.id for r in R.sample_stat_lines(spark.read.parquet(f"{tmp_path}/rows"), 0.1).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and 1800 < len(samples[0]) < 2200


def test_load_changes_compares_the_last_two_loads(spark):
    loads = [(1, {"old": 1}), (2, {"same": 1, "moved": 1, "gone": 1}), (3, {"same": 1, "moved": 2, "new": 1, "more": 1})]
    rows = [(name, "2021-22", float(pts), T0 + dt.timedelta(days=day)) for day, load in loads for name, pts in load.items()]
    stats = align_to(spark.createDataFrame([*rows, ("once", "2020-21", 1.0, T0)], ["name", "flag", "pts", "loaded_at"]), STATS_SCHEMA)
    found = R.load_changes(stats).collect()
    assert [(r.flag, r.added, r.removed, r.changed, r.unchanged) for r in found] == [("2021-22", 2, 1, 1, 1)]


def test_rejects_count_missing_links_and_truncated_pages(spark):
    """Two equal links to a missing page are two rejects; a truncated page under two link texts is one."""
    from courtside.plans import ingest as I

    links = "".join(f'<td><a href="/i/{page}">{text}</a></td>' for page, text in
                    [("gone", "Hip"), ("gone", "Hip"), ("cut", "Toe"), ("cut", "Foot"), ("ankle", "Ankle"), ("ankle", "Heel")])
    host = "https://inj.z.test"
    pages = [(f"{host}/injury-report", f"<html><table><tr>{links}</tr></table></html>"),
             (f"{host}/i/cut", "<html><table>"), (f"{host}/i/ankle", INJURY_PAGE)]
    crawl = spark.createDataFrame([(i, "injuries", url, T0, 200, html) for i, (url, html) in enumerate(pages)], CRAWL_SCHEMA)
    ingest = I.ingest_injuries(crawl)
    assert sorted((r.reason, r.url, r.row_idx) for r in ingest.rejects.collect()) == [
        ("no_page", f"{host}/i/gone", None), ("no_page", f"{host}/i/gone", None),
        ("no_visible_span", f"{host}/i/ankle", 2), ("truncated", f"{host}/i/cut", None)]
    assert sorted(r.flag for r in ingest.rows.collect()) == ["Ankle", "Heel"]


def test_header_variants_count_pages_with_equal_headers(spark):
    from courtside.plans import ingest as I

    page = stats_page(['<a href="/p/1">Ada Stone</a><span>AAA</span>'], [["PG", "70", "37.5"]])
    again = ("stats", SEASON.replace("2022", "2021"), 200, page)
    found = I.header_variants(spark.createDataFrame(crawl_rows([again]), CRAWL_SCHEMA)).where("site = 'stats'").collect()
    assert [(r.header, r.pages, r.duplicate_names) for r in found] == [(["RK", "Name", "POS", "GP", "3P%"], 2, False)]


def test_links_with_their_pages_are_chosen_once(spark):
    from courtside.plans import ingest as I

    ingest = I.ingest_injuries(spark.createDataFrame(crawl_rows(), CRAWL_SCHEMA))
    assert ingest.kept["linked"].storageLevel.useMemory
    ingest.release()
    assert not ingest.kept["linked"].storageLevel.useMemory


def test_stream_chooses_the_fetches_of_a_batch_once(spark, tmp_path, monkeypatch):
    kept = []

    def store(pages, fetches, epoch_id, root):
        kept.append(fetches.storageLevel.useMemory)
        write(pages, fetches, epoch_id, root)

    write = S.store_page_rows
    monkeypatch.setattr(S, "store_page_rows", store)
    S.apply_page_batch(spark, spark.createDataFrame(crawl_rows(), CRAWL_SCHEMA), 0, str(tmp_path))
    assert kept == [True]
