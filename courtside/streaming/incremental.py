"""Incremental jobs with Structured Streaming: the stored tables read as streams.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off and never counts a source file twice. Results are written
after every micro-batch.

* ``stream_injury_counts`` and ``stream_salary_trend`` keep per-group counts
  and sums as streaming aggregation state and rewrite the (small) result
  table after each batch.
* ``stream_page_ingest`` stores the rows and rejects of every page it applies,
  and then an entry per page URL with the applied fetch, all partitioned by
  batch id. Rows count only through their page's entry, so a batch that stopped
  before its entries were written has changed nothing yet. A
  batch applies a fetch only when it is newer than the URL's applied fetch
  (fetched_at, then page_id), so an older fetch arriving late changes nothing;
  a newer one replaces the URL's rows whole. Replaying a batch after a failure
  rewrites that batch's partition, so nothing is applied twice.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.columns import INJURIES_COLUMNS, TABLE_SCHEMAS
from courtside.functions.numbers import parse_money
from courtside.functions.text import injury_year
from courtside.operators import links as L
from courtside.operators import pages as P
from courtside.plans.ingest import rows_of_pages
from courtside.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, base: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files, with the table's declared schema."""
    path = table_path(base, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run(query_builder, checkpoint: str) -> None:
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _overwrite(out: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    return write


def stream_injury_counts(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Per injury-year label, the non-null count of every column, kept up to date."""
    out = os.path.join(root, "result")
    counted = [c for c in INJURIES_COLUMNS if c != "loaded_at"]
    rows = table_stream(spark, base, "player_injuries").where(F.col("injured_on").isNotNull())
    counts = rows.groupBy(injury_year("injured_on").alias("year_of_inj")).agg(
        *[F.count(c).alias(c) for c in counted])
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite(out)),
         os.path.join(root, "checkpoint"))
    return spark.read.parquet(out).select("year_of_inj", *counted)


def stream_salary_trend(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Mean parsed salary per salary season, from running sums and counts."""
    out = os.path.join(root, "result")
    rows = table_stream(spark, base, "player_salaries").where(F.col("flag").isNotNull())
    state = rows.select("flag", parse_money("salary").alias("amount")).groupBy("flag").agg(
        F.sum(F.col("amount").cast("decimal(38,0)")).alias("total"), F.count("amount").alias("salaries"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.select(
            "flag",
            F.try_divide(F.col("total").cast("double"), F.col("salaries")).alias("salary_mean"),
            F.col("salaries").cast("bigint").alias("salaries"),
        ).write.mode("overwrite").parquet(out)

    _run(state.writeStream.outputMode("complete").foreachBatch(write),
         os.path.join(root, "checkpoint"))
    return spark.read.parquet(out).select("flag", "salary_mean", "salaries")


LOG_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("html", T.StringType()),
])


PAGE_ROWS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("batch", T.LongType()),
])


def _write_batch(df: DataFrame, epoch_id: int, path: str) -> None:
    """Write a batch's part of a table; repeating the batch replaces it."""
    (df.withColumn("batch", F.lit(int(epoch_id)).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def applied_fetches(spark: SparkSession, log: str) -> DataFrame:
    """Per URL the newest applied fetch in the log (ties: larger page_id)."""
    if not _is_dir(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    schema = T.StructType(LOG_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    entries = spark.read.schema(schema).parquet(log)
    pick = F.max_by(F.struct(*[c for c in LOG_SCHEMA.fieldNames() if c != "url"]),
                    F.struct("fetched_at", "page_id"))
    return entries.groupBy("url").agg(pick.alias("a")).select("url", "a.*")


def apply_page_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, root: str) -> None:
    """Apply one micro-batch of fetches: newer usable fetches replace their URL's rows."""
    log = os.path.join(root, "log")
    usable = batch.where(P.usable())
    newest = usable.select("url", "site", "page_id", "fetched_at",
                           P.complete().alias("complete")).groupBy("url").agg(
        F.max_by(F.struct("site", "page_id", "fetched_at", "complete"),
                 F.struct("fetched_at", "page_id")).alias("n")).select("url", "n.*")
    applied = applied_fetches(spark, log).select(
        "url", F.col("page_id").alias("a_page"), F.col("fetched_at").alias("a_at"))
    # Kept, as many readers follow and each would choose and test the bodies again.
    newer = newest.join(applied, "url", "left").where(
        F.col("a_page").isNull()
        | (F.struct("fetched_at", "page_id")
           > F.struct(F.col("a_at").alias("fetched_at"), F.col("a_page").alias("page_id")))
    ).drop("a_page", "a_at").persist(StorageLevel.MEMORY_AND_DISK)
    newer.count()
    bodies = usable.select("page_id", "url", "site", "html")
    store_page_rows(bodies.join(newer.where("complete").select("page_id"), "page_id", "left_semi"), newer, epoch_id, root)
    counts = page_rows(spark, root).where(F.col("batch") == int(epoch_id)).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("rows"))
    index = P.stats_index() | P.salary_index() | P.injury_index()
    entries = newer.join(counts, "page_id", "left").join(
        bodies.where(index).select("page_id", "html"), "page_id", "left").select(
        "url", "site", "page_id", "fetched_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "complete", "html",
    )
    _write_batch(entries, epoch_id, log)
    newer.unpersist()


def store_page_rows(pages: DataFrame, fetches: DataFrame, epoch_id: int, root: str) -> None:
    """Store the rows of a batch's complete pages and all rejects of its fetches, before the batch takes effect."""
    rows, rejects, kept = rows_of_pages(pages)
    _write_batch(rows, epoch_id, os.path.join(root, "rows"))
    none, no_cells = F.lit(None), F.array().cast("array<string>").alias("cells")
    rejects = rejects.join(fetches.select("page_id", "url"), "page_id").select("url", "page_id", "row_idx", "reason", "cells")
    _write_batch(rejects.unionByName(fetches.where(~F.col("complete")).select(
        "url", "page_id", none.cast("int").alias("row_idx"), F.lit("truncated").alias("reason"), no_cells)),
        epoch_id, os.path.join(root, "rejects"))
    for elements in kept:
        elements.unpersist()


def page_rows(spark: SparkSession, root: str) -> DataFrame:
    """All stored page rows with their batch, also those that a later fetch replaced."""
    path = os.path.join(root, "rows")
    if not _is_dir(spark, path):
        return spark.createDataFrame([], PAGE_ROWS_SCHEMA)
    return spark.read.schema(PAGE_ROWS_SCHEMA).parquet(path)


def current_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """url, page_id, row_idx, header, cells: the rows of every URL's applied fetch."""
    applied = applied_fetches(spark, os.path.join(root, "log")).select("url", "page_id")
    rows = page_rows(spark, root).drop("batch").dropDuplicates(["page_id", "row_idx"])
    return applied.join(rows, "page_id").select("url", "page_id", "row_idx", "header", "cells")


def page_ingest_state(spark: SparkSession, root: str) -> DataFrame:
    """site, url, page_id, rows for every data page linked from the applied index pages."""
    state = applied_fetches(spark, os.path.join(root, "log"))
    index_pages = state.where(F.col("html").isNotNull()).select(
        "page_id", "site", "url", "fetched_at", F.lit(200).alias("status"), "html")
    links = L.all_candidates(index_pages).where(F.col("reason").isNull()).select(
        "site", "url").distinct()
    return links.join(state.select("url", "page_id", "rows"), "url", "left").select(
        "site", "url", "page_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def stream_page_ingest(spark: SparkSession, base: str, root: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Ingest crawled pages as they arrive; return the current rows per linked page URL."""
    fetches = table_stream(spark, base, "crawl_pages", files_per_batch)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_page_batch(spark, batch, epoch_id, root)

    _run(fetches.writeStream.foreachBatch(apply), os.path.join(root, "checkpoint"))
    return page_ingest_state(spark, root)
