"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or a notebook calls. Every job reads
the stored tables it needs from ``base`` (one Parquet file or folder per
table), runs on Spark and returns a DataFrame; nothing is collected. Jobs that
must write (loads, exports) write below the session's shared checkpoint
folder unless given a target.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.columns import INJURIES_SCHEMA, SALARIES_SCHEMA, STATS_COLUMNS, STATS_SCHEMA
from courtside.functions.numbers import parse_money, round_half_even
from courtside.functions.text import (
    encode_position,
    injury_year,
    season_suffix,
    strip_team_suffix,
)
from courtside.operators import current as C
from courtside.operators import kmeans as K
from courtside.operators import links as L
from courtside.operators import page_tables as PT
from courtside.operators import pages as P
from courtside.operators import pca as PCA
from courtside.operators import profiles as PR
from courtside.operators.scaling import minmax_scale
from courtside.plans import clean as CL
from courtside.plans import ingest as I
from courtside.plans import reports as R
from courtside.plans.reports import _STATS_COLS, CURRENT_STATS_SQL, money_sql
from courtside.plans import segmentation as S
from courtside.plans.history import stat_line_history
from courtside.plans.pay import expected_salary
from courtside.session import ensure_checkpoint_dir
from courtside.sources import stored as ST
from courtside.sources import tables as TB


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"courtside-{name}-{uuid.uuid4().hex[:12]}")


# -- page extraction ----------------------------------------------------------------


def _with_url(meta: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(meta.select("page_id", "url"), "page_id")


def stitch_split_table_job(spark: SparkSession, base: str) -> DataFrame:
    crawl = TB.crawl_pages(spark, base)
    _, e = PT.page_elements(crawl, P.stats_season_page())
    stitched, _, _ = PT.stitch_page_arrays(PT.stats_page_arrays(e))
    return stitched


def normalize_salary_columns_job(spark: SparkSession, base: str) -> DataFrame:
    crawl = TB.crawl_pages(spark, base)
    meta, e = PT.page_elements(crawl, P.salary_season_page(), ["tr", "td", "th"])
    rows = I.salary_width_checked(e).where("width_ok")
    links = meta.select("page_id", "url").join(L.salary_season_links(crawl).select("url", "flag"), "url")
    joined = rows.join(links, "page_id").select("page_id", "row_idx", "cells", "flag")
    return I.normalize_salary_columns(joined)


def season_label_job(spark: SparkSession, base: str) -> DataFrame:
    return L.season_option_labels(TB.crawl_pages(spark, base))


def page_scan_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Every link with its stored page; links without one are also stored as rejects."""
    found = L.page_scan(TB.crawl_pages(spark, base))
    missing = found.where(F.col("page_id").isNull()).withColumn("reason", F.lit("no_page"))
    return keep(spark, "page_scan", found, store_root, rejects=missing)


def latest_page_fetch_job(spark: SparkSession, base: str) -> DataFrame:
    return P.latest_page_fetch(TB.crawl_pages(spark, base))


def stats_season_links_job(spark: SparkSession, base: str) -> DataFrame:
    return L.stats_season_links(TB.crawl_pages(spark, base))


def salary_season_links_job(spark: SparkSession, base: str) -> DataFrame:
    return L.salary_season_links(TB.crawl_pages(spark, base))


def injury_links_job(spark: SparkSession, base: str) -> DataFrame:
    return L.injury_links(TB.crawl_pages(spark, base))


def table_headers_job(spark: SparkSession, base: str) -> DataFrame:
    crawl = TB.crawl_pages(spark, base)
    meta, e = PT.page_elements(crawl, None, ["th"])
    return _with_url(meta, PT.table_headers(e)).select("page_id", "url", "header")


def salary_headers_job(spark: SparkSession, base: str) -> DataFrame:
    crawl = TB.crawl_pages(spark, base)
    meta, e = PT.page_elements(crawl, P.salary_season_page(), ["td"])
    return _with_url(meta, PT.salary_headers(e)).select("page_id", "url", "header")


def stats_rows_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """The accepted rows of the pages; rejected ones are stored with their reason."""
    crawl = TB.crawl_pages(spark, base)
    _, e = PT.page_elements(crawl, P.stats_season_page())
    rows = PT.stats_rows(e).persist(StorageLevel.MEMORY_AND_DISK)   # pages are parsed once for both tables
    kept = keep(spark, "stats_rows", rows.where(F.col("reason").isNull()).select("page_id", "row_idx", "cells"), store_root,
                rejects=rows.where(F.col("reason").isNotNull()).select("page_id", "row_idx", "reason", "cells"))
    rows.unpersist()
    return kept


def salary_rows_job(spark: SparkSession, base: str) -> DataFrame:
    crawl = TB.crawl_pages(spark, base)
    _, e = PT.page_elements(crawl, P.salary_season_page(), ["tr", "td", "th"])
    return PT.salary_rows(e)


def injury_rows_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """The accepted rows of the pages; rejected ones are stored with their reason."""
    crawl = TB.crawl_pages(spark, base)
    _, e = PT.page_elements(crawl, P.injury_type_page(), ["tr", "td", "span"])
    rows = PT.injury_rows(e).persist(StorageLevel.MEMORY_AND_DISK)   # pages are parsed once for both tables
    kept = keep(spark, "injury_rows", rows.where(F.col("reason").isNull()).select("page_id", "row_idx", "cells"), store_root,
                rejects=rows.where(F.col("reason").isNotNull()).select("page_id", "row_idx", "reason", "cells"))
    rows.unpersist()
    return kept


def header_variants_job(spark: SparkSession, base: str) -> DataFrame:
    return I.header_variants(TB.crawl_pages(spark, base))


# -- ingest ----------------------------------------------------------------------------


def store_ingest(spark: SparkSession, ingest: I.Ingest, store_root: str | None = None,
                 overwrite: bool = False, run_id: str | None = None) -> DataFrame:
    """Store the rows and rejects of an ingest as one run, and return the rows as stored.

    They are added to the tables ``<site>_lines`` (each row with its page and
    place there) and ``<site>_rejects``, or replace them with ``overwrite``.
    Without rows, no table is created. Readers see rows and rejects together or
    not at all, and repeating a run under the same ``run_id`` adds nothing.
    """
    store = ST.ParquetStore(spark, store_root or scratch_path(spark, "store"))
    run_id = run_id or f"run-{uuid.uuid4().hex}"
    tables = {f"{ingest.site}_lines": ingest.rows, f"{ingest.site}_rejects": ingest.rejects}
    if overwrite:
        for table, rows in tables.items():
            store.overwrite(table, rows, run_id)
    else:
        store.write_run(run_id, ingest.site, tables)
    ingest.release()
    return store.read_run(f"{ingest.site}_lines", run_id, ingest.rows.schema)


def keep(spark: SparkSession, name: str, rows: DataFrame, store_root: str | None = None, **others: DataFrame) -> DataFrame:
    """Write a table, and others that belong to it, as one run of the store, and return its rows as stored."""
    store = ST.ParquetStore(spark, store_root or scratch_path(spark, "store"))
    run_id = f"run-{uuid.uuid4().hex}"
    store.write_run(run_id, name, {name: rows, **{f"{name}_{part}": df for part, df in others.items()}})
    return store.read_run(name, run_id, rows.schema)


def ingest_stats_job(spark: SparkSession, base: str, store_root: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    return store_ingest(spark, I.ingest_stats(TB.crawl_pages(spark, base)), store_root, overwrite)


def ingest_salaries_job(spark: SparkSession, base: str, store_root: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    return store_ingest(spark, I.ingest_salaries(TB.crawl_pages(spark, base)), store_root, overwrite)


def ingest_injuries_job(spark: SparkSession, base: str, store_root: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    return store_ingest(spark, I.ingest_injuries(TB.crawl_pages(spark, base)), store_root, overwrite)


def ingest_rejects_report_job(spark: SparkSession, base: str) -> DataFrame:
    crawl = TB.crawl_pages(spark, base)
    return I.rejects_report(I.ingest_stats(crawl), I.ingest_salaries(crawl),
                            I.ingest_injuries(crawl))


def append_if_nonempty_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Append the salary rows, and report per season link how many its page gave."""
    crawl = TB.crawl_pages(spark, base)
    written = store_ingest(spark, I.ingest_salaries(crawl), store_root)
    return I.rows_per_link(written, L.salary_season_links(crawl))


def load_all_sources(spark: SparkSession, crawl: DataFrame, store, run_time: dt.datetime,
                     run_id: str | None = None) -> DataFrame:
    """Load injuries, then salaries, then statistics into the store, once per run.

    Each table's rows of the run are written in one job; a commit marker per
    (run, table) lets a stopped run resume at the first table not yet
    committed, without parsing the pages of the others again, and a repeated
    append of a run replaces that run's rows. Rejects are stored likewise. The
    first failure stops the run and is raised.
    """
    run_id = run_id or run_time.strftime("%Y%m%dT%H%M%S%f")
    plan = [
        ("player_injuries", "injuries", I.ingest_injuries, INJURIES_SCHEMA),
        ("player_salaries", "salaries", I.ingest_salaries, SALARIES_SCHEMA),
        ("player_stats", "stats", I.ingest_stats, STATS_SCHEMA),
    ]
    summary = []
    for table, site, ingest_fn, schema in plan:
        if not store.committed(run_id, table):
            ingest = ingest_fn(crawl)
            rows = ingest.table_rows().withColumn("loaded_at", F.lit(run_time).cast("timestamp"))
            store.write_run(run_id, table, {table: ST.align_to(rows, schema), f"{site}_rejects": ingest.rejects})
            ingest.release()
        appended = store.run_rows(table, run_id)
        rejects = store.run_rows(f"{site}_rejects", run_id)
        summary.append((table, site, int(appended), int(rejects), "ok"))
    out_schema = T.StructType([
        T.StructField("table", T.StringType()), T.StructField("site", T.StringType()),
        T.StructField("rows_appended", T.LongType()), T.StructField("rejects", T.LongType()),
        T.StructField("status", T.StringType()),
    ])
    return spark.createDataFrame(summary, out_schema)


def load_all_sources_job(spark: SparkSession, base: str, store_root: str | None = None,
                         run_time: dt.datetime | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    store = ST.ParquetStore(spark, store_root or scratch_path(spark, "store"))
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return load_all_sources(spark, TB.crawl_pages(spark, base), store, run_time)


# -- stored tables ----------------------------------------------------------------------


def upsert_player_stats_job(spark: SparkSession, base: str,
                            target: str | None = None) -> DataFrame:
    """Write the current stats table (latest load per name and season) and return it.

    The table is rebuilt from all loads and overwrites ``target``, so rerunning
    over the same loads writes the same rows.
    """
    target = target or scratch_path(spark, "current-stats")
    current = C.current_stats(TB.player_stats(spark, base)).select(*STATS_COLUMNS)
    current.write.mode("overwrite").parquet(target)
    return spark.read.schema(current.schema).parquet(target)


def stored_table_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return TB.player_stats(spark, base)


def stored_table_append_job(spark: SparkSession, base: str, run_time: dt.datetime | None = None,
                            store_root: str | None = None, overwrite: bool = False) -> DataFrame:
    """Append the crawl's stat lines to the stored table, or replace it with ``overwrite``, and return all its rows.

    New rows go into the store's table ``player_stats``, which is created if
    absent; rows that the folder already holds are read from there. Each run adds its rows again.
    """
    store = ST.ParquetStore(spark, store_root or scratch_path(spark, "store"))
    run_time = run_time or dt.datetime(2022, 4, 1, tzinfo=dt.timezone.utc)
    ingest = I.ingest_stats(TB.crawl_pages(spark, base))
    new = ST.align_to(ingest.table_rows().withColumn("loaded_at", F.lit(run_time).cast("timestamp")), STATS_SCHEMA)
    run_id = f"run-{uuid.uuid4().hex}"
    if overwrite:
        store.overwrite("player_stats", new, run_id)
    else:
        store.write_run(run_id, "player_stats", {"player_stats": new})
    ingest.release()
    written = store.read("player_stats", STATS_SCHEMA) if store.exists("player_stats") else spark.createDataFrame([], STATS_SCHEMA)
    if overwrite or not ST.path_exists(spark, TB.table_path(base, "player_stats")):
        return written
    return TB.player_stats(spark, base).unionByName(written)


def union_batches_job(spark: SparkSession, base: str) -> DataFrame:
    stored = TB.player_salaries(spark, base)
    new = I.ingest_salaries(TB.crawl_pages(spark, base)).table_rows()
    return ST.union_batches(stored, new).select(*stored.columns)


def export_stats_by_season_job(spark: SparkSession, base: str,
                               target: str | None = None) -> DataFrame:
    target = target or scratch_path(spark, "stats-by-season")
    ST.export_by_season(TB.player_stats(spark, base), target)
    return ST.read_partitioned(spark, target, STATS_COLUMNS)


def dedupe_player_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return C.count_copies(TB.player_stats(spark, base))


def preview_table_job(spark: SparkSession, base: str) -> DataFrame:
    return R.preview_table(TB.player_stats(spark, base), 5)


# -- clean tables -------------------------------------------------------------------------


def clean_stats_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Write the clean stat lines, and apart from them those that can't be right, with a reason."""
    good, wrong = CL.clean_stats(TB.player_stats(spark, base))
    return keep(spark, "clean_stats", good, store_root, rejects=wrong)


def stat_line_history_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Write every version of each stat line with the time it was valid."""
    return keep(spark, "stat_line_history", stat_line_history(TB.player_stats(spark, base)), store_root)


def clean_salaries_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Write the clean salary table, and apart from it the stored rows without a season."""
    salaries = TB.player_salaries(spark, base)
    return keep(spark, "clean_salaries", CL.clean_salaries(salaries), store_root, rejects=CL.salary_seasons(salaries)[1])


def clean_injuries_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    return keep(spark, "clean_injuries", CL.clean_injuries(TB.player_injuries(spark, base)), store_root)


def player_season_mart_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    mart = CL.player_season_mart(TB.player_stats(spark, base), TB.player_salaries(spark, base), TB.player_injuries(spark, base))
    return keep(spark, "player_season_mart", mart, store_root)


def team_injury_cost_job(spark: SparkSession, base: str) -> DataFrame:
    return CL.team_injury_cost(player_season_mart_job(spark, base))


def expected_salary_job(spark: SparkSession, base: str) -> DataFrame:
    return expected_salary(player_season_mart_job(spark, base))


def injury_aftermath_job(spark: SparkSession, base: str) -> DataFrame:
    return CL.injury_aftermath(TB.player_stats(spark, base), TB.player_injuries(spark, base))


def injury_return_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return CL.injury_return_gaps(TB.player_injuries(spark, base))


def page_vs_stored_lines_job(spark: SparkSession, base: str) -> DataFrame:
    lines = I.ingest_stats(TB.crawl_pages(spark, base)).table_rows()
    return CL.page_vs_stored_lines(lines, TB.player_stats(spark, base))


# -- column functions as reports -----------------------------------------------------------


def strip_team_suffix_job(spark: SparkSession, base: str) -> DataFrame:
    names = TB.player_stats(spark, base).select("name").where(F.col("name").isNotNull()).distinct()
    return names.select("name", strip_team_suffix("name").alias("player"))


def encode_position_job(spark: SparkSession, base: str) -> DataFrame:
    counts = TB.player_stats(spark, base).groupBy("pos").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("pos", encode_position("pos").alias("code"), "rows")


def parse_money_job(spark: SparkSession, base: str) -> DataFrame:
    sal = TB.player_salaries(spark, base)
    texts = (sal.select(F.col("salary").alias("text"))
             .unionByName(sal.select(F.col("current_salary_inflation").alias("text")))
             .where(F.col("text").isNotNull()).distinct())
    return texts.select("text", parse_money("text").alias("amount"))


def season_suffix_job(spark: SparkSession, base: str) -> DataFrame:
    flags = TB.player_stats(spark, base).select("flag").distinct()
    return flags.select("flag", season_suffix("flag").alias("season"))


def injury_year_job(spark: SparkSession, base: str) -> DataFrame:
    inj = TB.player_injuries(spark, base).where(F.col("injured_on").isNotNull())
    counts = inj.groupBy("injured_on").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("injured_on", injury_year("injured_on").alias("year_of_inj"), "rows")


def round_half_even_job(spark: SparkSession, base: str) -> DataFrame:
    per = TB.player_stats(spark, base).select(F.col("per").cast("double").alias("per"))
    per = per.where(F.col("per").isNotNull() & ~F.isnan("per")).distinct()
    return per.select("per", round_half_even("per", 1).alias("PER_1"))


# -- profiles and models -------------------------------------------------------------------


def filter_seasons_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.filter_seasons(TB.player_stats(spark, base))


def filter_regular_season_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.filter_regular_season(TB.player_stats(spark, base))


def player_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.player_profiles(TB.player_stats(spark, base))


def filter_min_minutes_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.kept_profiles(TB.player_stats(spark, base))


def select_features_job(spark: SparkSession, base: str) -> DataFrame:
    return PR.select_features(PR.kept_profiles(TB.player_stats(spark, base)))


def minmax_scale_job(spark: SparkSession, base: str) -> DataFrame:
    return minmax_scale(PR.select_features(PR.kept_profiles(TB.player_stats(spark, base))))


def _scaled(spark: SparkSession, base: str) -> DataFrame:
    _, _, scaled = S.model_inputs(TB.player_stats(spark, base))
    return scaled


def pca_variance_job(spark: SparkSession, base: str) -> DataFrame:
    return PCA.variance_table(spark, PCA.fit_pca(_scaled(spark, base)))


def components_for_variance_job(spark: SparkSession, base: str,
                                threshold: float = 0.95) -> DataFrame:
    ratios = pca_variance_job(spark, base)
    return PCA.components_for_variance(PCA.cumulative_variance(ratios), threshold)


def cumulative_variance_job(spark: SparkSession, base: str) -> DataFrame:
    return PCA.cumulative_variance(pca_variance_job(spark, base))


def pca_project_job(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    scaled = _scaled(spark, base)
    return PCA.fit_pca(scaled).transform(scaled, k)


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return S.saved(pca_project_job(spark, base))


def kmeans_elbow_job(spark: SparkSession, base: str) -> DataFrame:
    return K.elbow(spark, _scores(spark, base))


def kmeans_fit_job(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    return K.centres_table(spark, K.fit_kmeans(_scores(spark, base), k))


def kmeans_assign_job(spark: SparkSession, base: str) -> DataFrame:
    scores = _scores(spark, base)
    fit = K.fit_kmeans(scores, 6)
    return K.assign(scores, fit.centres)


def segment_points_job(spark: SparkSession, base: str) -> DataFrame:
    """The three-component segmentation's scatter-plot rows."""
    return S.segment_points(S.segment_players(TB.player_stats(spark, base), components=3))


def three_component_segments_job(spark: SparkSession, base: str) -> DataFrame:
    """Size and average profile of each segment on three components."""
    return S.segment_report(S.segment_players(TB.player_stats(spark, base), components=3))


def three_component_elbow_job(spark: SparkSession, base: str) -> DataFrame:
    """Within-segment sum of squares on three components, for 1 to 29 segments."""
    return K.elbow(spark, S.saved(pca_project_job(spark, base, 3)), columns=["PCA1", "PCA2", "PCA3"])


def label_segments_job(spark: SparkSession, base: str, names: dict[int, str] = S.SEGMENT_NAMES,
                       earlier: DataFrame | None = None) -> DataFrame:
    """Three-component segments named after those of the fit before the latest load, or of a given one (name, Cluster)."""
    stats = TB.player_stats(spark, base)
    if earlier is None:
        latest = stats.where(F.col("flag") == "Season_Regular_2021_22").agg(F.max("loaded_at").alias("at"))
        before = stats.join(F.broadcast(latest), F.col("loaded_at") < F.col("at"), "left_semi")
        if PR.kept_profiles(before).limit(6).count() == 6:
            earlier = S.segment_players(before, components=3).assignment
    return S.carried_names(S.segment_players(stats, components=3).assignment, earlier, names)


def similar_players_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return S.similar_players(_scaled(spark, base), k)


def segment_players_job(spark: SparkSession, base: str) -> DataFrame:
    return S.segment_players(TB.player_stats(spark, base)).assignment


def _segmentation(spark: SparkSession, base: str) -> S.Segmentation:
    return S.segment_players(TB.player_stats(spark, base))


def season_segment_assign_job(spark: SparkSession, base: str) -> DataFrame:
    stats = TB.player_stats(spark, base)
    return S.season_segment_assign(stats, S.segment_players(stats))


def segment_transitions_job(spark: SparkSession, base: str) -> DataFrame:
    stats = TB.player_stats(spark, base)
    return S.segment_transitions(S.season_segment_assign(stats, S.segment_players(stats)))


def attach_model_output_job(spark: SparkSession, base: str) -> DataFrame:
    seg = _segmentation(spark, base)
    return S.attach_model_output(seg.profiles, seg.assignment)


def cluster_sizes_job(spark: SparkSession, base: str) -> DataFrame:
    return S.cluster_sizes(_segmentation(spark, base).assignment)


def cluster_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    seg = _segmentation(spark, base)
    return S.cluster_profiles(seg.profiles, seg.assignment)


def cluster_profile_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    seg = _segmentation(spark, base)
    return S.cluster_profile_matrix(S.cluster_profiles(seg.profiles, seg.assignment))


def top_players_per_cluster_job(spark: SparkSession, base: str) -> DataFrame:
    seg = _segmentation(spark, base)
    return S.top_players_per_cluster(seg.profiles, seg.assignment)


def segment_salary_summary_job(spark: SparkSession, base: str) -> DataFrame:
    seg = _segmentation(spark, base)
    return S.segment_salary_summary(seg.assignment, TB.player_salaries(spark, base))


def player_name_resolution_job(spark: SparkSession, base: str) -> DataFrame:
    from courtside.plans.identity import player_name_resolution

    return player_name_resolution(TB.player_stats(spark, base), TB.player_salaries(spark, base),
                                  TB.player_injuries(spark, base))


# -- streaming --------------------------------------------------------------------------------


def stream_page_ingest_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    from courtside.streaming.incremental import stream_page_ingest

    return stream_page_ingest(spark, base, root or scratch_path(spark, "page-stream"))


def stream_injury_counts_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    from courtside.streaming.incremental import stream_injury_counts

    return stream_injury_counts(spark, base, root or scratch_path(spark, "injury-stream"))


def stream_salary_trend_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    from courtside.streaming.incremental import stream_salary_trend

    return stream_salary_trend(spark, base, root or scratch_path(spark, "salary-stream"))


# -- reports -----------------------------------------------------------------------------------


def _stats(spark, base):
    return TB.player_stats(spark, base)


def salary_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return R.salary_trend(TB.player_salaries(spark, base))


def injury_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return R.injury_counts(TB.player_injuries(spark, base))


def three_point_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return R.three_point_trend(_stats(spark, base))


def three_point_trend_by_position_job(spark: SparkSession, base: str) -> DataFrame:
    return R.three_point_trend_by_position(_stats(spark, base))


def player_career_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return R.player_career_totals(_stats(spark, base))


def season_leaders_job(spark: SparkSession, base: str) -> DataFrame:
    return R.season_leaders(_stats(spark, base))


def salary_percentiles_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return R.salary_percentiles_approx(TB.player_salaries(spark, base))


def distinct_players_per_season_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return R.distinct_players_per_season_approx(_stats(spark, base))


def top_salaries_per_season_job(spark: SparkSession, base: str) -> DataFrame:
    return R.top_salaries_per_season(TB.player_salaries(spark, base))


def stats_salary_join_job(spark: SparkSession, base: str) -> DataFrame:
    return R.stats_salary_join(_stats(spark, base), TB.player_salaries(spark, base))


def injury_counts_by_type_job(spark: SparkSession, base: str) -> DataFrame:
    return R.injury_counts_by_type(TB.player_injuries(spark, base))


def player_injury_history_job(spark: SparkSession, base: str) -> DataFrame:
    return R.player_injury_history(TB.player_injuries(spark, base))


def team_season_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return R.team_season_summary(_stats(spark, base))


def player_season_change_job(spark: SparkSession, base: str) -> DataFrame:
    return R.player_season_change(_stats(spark, base))


def rolling_player_form_job(spark: SparkSession, base: str) -> DataFrame:
    return R.rolling_player_form(_stats(spark, base))


def stats_quality_report_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Failures per season label; failing lines are stored with the names of the rules, apart from the others."""
    good, bad = R.quarantine(_stats(spark, base))
    keep(spark, "checked_stats", good, store_root, quarantine=bad)
    return R.stats_quality_report(_stats(spark, base))


def load_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return R.load_changes(_stats(spark, base))


def sample_stat_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return R.sample_stat_lines(_stats(spark, base))


def season_percentile_rank_job(spark: SparkSession, base: str) -> DataFrame:
    return R.season_percentile_rank(_stats(spark, base))


def position_mix_per_season_job(spark: SparkSession, base: str) -> DataFrame:
    return R.position_mix_per_season(_stats(spark, base))


def crawl_fetch_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return R.crawl_fetch_summary(TB.crawl_pages(spark, base))


# -- SQL statements of the same jobs, for DuckDB over the stored tables -----------------

_SEGMENT_SEASONS_SQL = ("('Season_Regular_2016_17', 'Season_Regular_2017_18', "
                        "'Season_Regular_2018_19', 'Season_Regular_2019_20', "
                        "'Season_Regular_2020_21', 'Season_Regular_2021_22')")

STRIP_TEAM_SUFFIX_SQL = """
SELECT DISTINCT name, array_to_string(string_split(name, ' ')[1:-2], ' ') AS player
FROM player_stats WHERE name IS NOT NULL
"""

ENCODE_POSITION_SQL = """
SELECT pos, CAST(CASE pos WHEN 'PG' THEN 1 WHEN 'SG' THEN 2 WHEN 'SF' THEN 3 WHEN 'PF' THEN 4
                WHEN 'C' THEN 5 WHEN 'G' THEN 6 WHEN 'F' THEN 7 END AS INTEGER) AS code,
       count(*) AS rows
FROM player_stats GROUP BY pos
"""

PARSE_MONEY_SQL = f"""
SELECT text, {money_sql('text')} AS amount FROM (
  SELECT salary AS text FROM player_salaries
  UNION SELECT current_salary_inflation FROM player_salaries
) t WHERE text IS NOT NULL
"""

SEASON_SUFFIX_SQL = "SELECT DISTINCT flag, right(flag, 7) AS season FROM player_stats"

INJURY_YEAR_SQL = """
SELECT injured_on, right(injured_on, 3) AS year_of_inj, count(*) AS rows
FROM player_injuries WHERE injured_on IS NOT NULL GROUP BY injured_on
"""

ROUND_HALF_EVEN_SQL = """
SELECT DISTINCT CAST(per AS DOUBLE) AS per, round_even(CAST(per AS DOUBLE) * 10, 0) / 10 AS PER_1
FROM player_stats WHERE per IS NOT NULL AND NOT isnan(per)
"""

FILTER_SEASONS_SQL = f"SELECT * FROM player_stats WHERE flag IN {_SEGMENT_SEASONS_SQL}"

FILTER_REGULAR_SEASON_SQL = "SELECT * FROM player_stats WHERE starts_with(flag, 'Season')"


def _mean2(c: str, value: str) -> str:
    return f"round_even(avg({value}) * 100, 0) / 100 AS {c}"


def _profile_values() -> str:
    parts = [_mean2("rk", "CAST(rk AS DOUBLE)"),
             _mean2("pos", "CAST(CASE pos WHEN 'PG' THEN 1 WHEN 'SG' THEN 2 WHEN 'SF' THEN 3 "
                           "WHEN 'PF' THEN 4 WHEN 'C' THEN 5 WHEN 'G' THEN 6 WHEN 'F' THEN 7 "
                           "END AS DOUBLE)"),
             _mean2("gp", "CAST(gp AS DOUBLE)")]
    for c in ["minutes", "pts", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm",
              "fta", "ft_pct", "reb", "ast", "stl", "blk", "tov"]:
        parts.append(_mean2(c, f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS DOUBLE) END"))
    parts += [_mean2("dd2", "CAST(dd2 AS DOUBLE)"), _mean2("td3", "CAST(td3 AS DOUBLE)"),
              _mean2("per", "CASE WHEN isnan(per) THEN NULL ELSE CAST(per AS DOUBLE) END")]
    return ",\n       ".join(parts)


PLAYER_PROFILES_SQL = f"""
SELECT array_to_string(string_split(name, ' ')[1:-2], ' ') AS name,
       {_profile_values()}
FROM player_stats WHERE flag IN {_SEGMENT_SEASONS_SQL} AND name IS NOT NULL
GROUP BY 1
"""

FILTER_MIN_MINUTES_SQL = f"SELECT * FROM ({PLAYER_PROFILES_SQL}) p WHERE gp * minutes > 400"

SELECT_FEATURES_SQL = f"""
SELECT name, pts, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, reb, ast, stl, blk,
       dd2, td3
FROM ({FILTER_MIN_MINUTES_SQL}) k
"""

UPSERT_PLAYER_STATS_SQL = CURRENT_STATS_SQL

DEDUPE_PLAYER_STATS_SQL = f"""
SELECT {_STATS_COLS}, count(*) AS copies FROM player_stats GROUP BY ALL
"""

STORED_TABLE_SCAN_SQL = "SELECT * FROM player_stats"

LATEST_PAGE_FETCH_SQL = """
SELECT url, min(site) AS site,
       arg_max(CASE WHEN ok THEN page_id END, CASE WHEN ok THEN (fetched_at, page_id) END) AS page_id,
       arg_max(CASE WHEN ok THEN fetched_at END, CASE WHEN ok THEN (fetched_at, page_id) END)
         AS fetched_at,
       count(*) AS fetches, sum(CASE WHEN ok THEN 0 ELSE 1 END) AS failed,
       arg_max(CASE WHEN ok THEN contains(lower(html), '</html>') END,
               CASE WHEN ok THEN (fetched_at, page_id) END) AS complete
FROM (SELECT *, status = 200 AND html IS NOT NULL AS ok FROM crawl_pages) c
GROUP BY url
"""


def _portable_nan_tests(sql: str) -> str:
    """Rewrite isnan(x) as a text test: DuckDB's isnan misses NaNs stored with a
    non-canonical bit pattern, while their text form is always 'nan'."""
    import re

    return re.sub(r"isnan\((\w+)\)", r"(lower(CAST(\1 AS VARCHAR)) LIKE '%nan')", sql)


for _name in [n for n in list(globals()) if n.endswith("_SQL")]:
    globals()[_name] = _portable_nan_tests(globals()[_name])
