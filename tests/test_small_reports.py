"""Small reports and jobs that store what they reject, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.columns import CRAWL_SCHEMA, SALARIES_SCHEMA, STATS_SCHEMA
from courtside.operators import pca as PCA
from courtside.plans import jobs as J
from courtside.plans import reports as R
from courtside.plans import segmentation as S
from courtside.sources.stored import ParquetStore, align_to
from tests.test_load_and_streams import SEASON, crawl_rows
from tests.test_pages import INJURY_PAGE

T0 = dt.datetime(2022, 3, 29, tzinfo=dt.timezone.utc)


def test_components_for_a_share_of_variance(spark):
    ratios = spark.createDataFrame([(2, 0.25), (1, 0.5), (3, 0.125), (4, 0.125)], "Component int, ratio double")
    running = PCA.cumulative_variance(ratios)
    assert [tuple(r) for r in running.orderBy("Component").collect()] == [(1, 0.5, 0.5), (2, 0.25, 0.75), (3, 0.125, 0.875), (4, 0.125, 1.0)]
    assert [tuple(PCA.components_for_variance(running, t, 4).first()) for t in (0.75, 0.76, 2.0)] == [(0.75, 2, 0.75), (0.76, 3, 0.875), (2.0, 4, 1.0)]


@pytest.fixture(scope="module")
def stats(spark):
    rows = [(f"P{i % 40} AAA", f"Season_Regular_20{10 + i % 3}_{11 + i % 3}", float(i), T0) for i in range(120)]
    return align_to(spark.createDataFrame(rows, "name string, flag string, pts float, loaded_at timestamp"), STATS_SCHEMA)


def test_preview_and_approximate_counts(spark, stats):
    assert [r.pts for r in R.preview_table(stats, 3, ["pts"]).collect()] == [0.0, 1.0, 2.0] and R.preview_table(stats, 3).count() == 3
    assert {r.players for r in R.distinct_players_per_season_approx(stats).collect()} == {40}
    pay = [("1.", f"P{i}", f"${i}", None, "2020/21", T0) for i in range(1, 102)] + [("1.", "X", "n/a", None, "2020/21", T0)]
    found = R.salary_percentiles_approx(spark.createDataFrame(pay, SALARIES_SCHEMA)).first()
    assert found.n == 101 and all(abs(got - want) <= 1 for got, want in zip(found[2:], (11, 51, 91)))


def test_export_keeps_every_line(spark, stats, tmp_path):
    stats.write.parquet(f"{tmp_path}/player_stats.parquet")
    back = J.export_stats_by_season_job(spark, str(tmp_path), f"{tmp_path}/by-season")
    assert back.columns == stats.columns and back.exceptAll(stats).count() == stats.exceptAll(back).count() == 0
    assert spark.read.parquet(f"{tmp_path}/by-season/flag=Season_Regular_2010_11").count() == 40


def test_jobs_store_rejects_and_appends(spark, tmp_path):
    folder, store = str(tmp_path), ParquetStore(spark, f"{tmp_path}/store")
    type_page = ("injuries", "https://inj.z.test/injury-report/ankle", 200, INJURY_PAGE)
    crawl = [r for r in crawl_rows([type_page]) if r[2] != "/s/2020"]
    spark.createDataFrame(crawl, CRAWL_SCHEMA).write.parquet(f"{folder}/crawl_pages.parquet")
    found = J.page_scan_job(spark, folder, store.root).collect()
    missing = {r.url for r in found if r.page_id is None}
    assert "/s/2020" in missing and SEASON not in missing
    assert {(r.url, r.reason) for r in store.read("page_scan_rejects").collect()} == {(url, "no_page") for url in missing}
    assert J.injury_rows_job(spark, folder, store.root).count() > 0
    assert {r.reason for r in store.read("injury_rows_rejects").collect()} == {"no_visible_span"}
    # Without a stored table the appended rows are all there is; every run adds them again, unless it replaces them.
    for overwrite, rows in ((False, 2), (False, 4), (True, 2)):
        assert J.stored_table_append_job(spark, folder, T0, store.root, overwrite).count() == rows
    with pytest.raises(ValueError):
        align_to(spark.range(1).withColumnRenamed("id", "unknown"), STATS_SCHEMA)


def test_points_name_their_segment(spark):
    points = spark.createDataFrame([("a", 0.1, 0.2, 0.3, 1)], "name string, PCA1 double, PCA2 double, PCA3 double, Cluster int")
    seg = S.Segmentation(None, None, None, None, None, points, 3)
    assert tuple(S.segment_points(seg).first()) == ("a", 0.1, 0.2, 0.3, 1, "cluster 1")
    assert tuple(S.segment_points(seg, {1: "tall"}).first())[-1] == "tall"
