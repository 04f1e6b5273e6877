"""Removal of lines that many documents repeat, with levelled runs of line keys.

Documents arrive in batches. Each batch adds one run: per line key the number
of documents that hold it and the largest of their ids, sorted by key. When a
level has gathered `fanout` runs, they are merged into one run of the next
level, so a key is rewritten only a few times however many batches arrive.
Lines are then anti-joined with the keys that the merged runs show as repeated.

Everything here is DataFrame work; only hashes of lines are stored and joined,
and a text is moved once, to meet the positions of its dropped lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import ascii_lower, documents, new_folder, stored

WHITE = " \t\n\x0b\f\r"
RUN_SCHEMA = "key string, n_docs long, last_doc long"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column, min_chars: int) -> Column:
    """128-bit hash of a line without outer white space and ASCII case; null for short lines."""
    bare = F.btrim(line, F.lit(WHITE))
    return F.when(F.char_length(bare) >= min_chars, F.base64(F.unhex(F.md5(ascii_lower(bare).cast("binary")))))


@dataclass
class LineRuns:
    """Sorted runs of line keys by level, each a Parquet folder that this object wrote."""

    spark: SparkSession
    fanout: int = 4
    levels: list[list[str]] = field(default_factory=list)

    def add(self, keys: DataFrame) -> None:
        """Add the run of one batch, given (doc_id, keys), and merge levels that are full.

        Each row counts as one document.
        """
        held = keys.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        self._write(0, held.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))

    def merged(self) -> DataFrame:
        """One row per key over all runs: (key, n_docs, last_doc)."""
        return self._merge([run for level in self.levels for run in level])

    def _merge(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        rows = self.spark.read.schema(RUN_SCHEMA).parquet(*runs)
        if len(runs) == 1:
            return rows
        return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, level: int, run: DataFrame) -> None:
        path = new_folder(self.spark, f"line-run-{level}")
        run.sortWithinPartitions("key").write.parquet(path)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(level + 1, self._merge(full))


def id_ranges(docs: DataFrame, batches: int) -> list[Column]:
    """Conditions that split documents into at most so many ranges of doc_id; null ids go with the first."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return [F.lit(True)]
    cuts = sorted({low + (high - low + 1) * i // batches for i in range(1, batches)} - {low})
    ends = [None, *cuts, None]
    ranges = []
    for start, end in zip(ends, ends[1:]):
        inside = F.lit(True) if end is None else F.col("doc_id") < end
        ranges.append(inside & (F.col("doc_id") >= start) if start is not None else inside | F.col("doc_id").isNull())
    return ranges


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Drop lines that at least `min_docs` documents hold, except in the largest doc_id holding them.

    A line's key is the line without outer white space and with A-Z in lower
    case; keys under `min_chars` code points are never dropped. Returns the
    columns of `docs` with the remaining lines in `text`, plus n_lines (before)
    and n_dropped; a column of `docs` with one of these names is replaced.

    A null or empty text is one empty line and comes back as an empty text.
    Rows without doc_id count as documents but keep all their lines. Rows that
    share a doc_id count as documents each; each loses only lines of its own
    text. A text whose lines all go becomes empty; its row stays.
    """
    spark, text_hash = docs.sparkSession, F.xxhash64("text")
    runs, parts = LineRuns(spark), []
    for part in id_ranges(docs, batches):
        keys = stored(docs.where(part).select("doc_id", text_hash.alias("_text"), F.transform(
            lines_of(F.col("text")), lambda line: line_key(line, min_chars)).alias("keys")), "line-keys")
        runs.add(keys)
        parts.append(keys)
    repeated = runs.merged().where(F.col("n_docs") >= min_docs)

    keys = parts[0]
    for more in parts[1:]:
        keys = keys.unionAll(more)
    lines = keys.select("doc_id", "_text", F.posexplode("keys").alias("line", "key")).where("key is not null")
    short = F.unbase64("key")  # a third fewer bytes to shuffle
    dropped = (lines.withColumn("key", short).join(repeated.withColumn("key", short), "key").where("doc_id < last_doc")
               .groupBy("doc_id", "_text").agg(F.array_sort(F.collect_set("line")).alias("_dropped")))

    text, gone = lines_of(F.col("text")), F.col("_dropped")
    bounds = F.concat(F.array(F.lit(-1)), gone, F.array(F.col("n_lines")))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size(gone) + 1), lambda i: F.slice(
        F.col("_lines"), F.get("_bounds", i - 1) + 2, F.get("_bounds", i) - F.get("_bounds", i - 1) - 1)))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    found = docs.select(*others, "text", text_hash.alias("_text")).join(dropped, ["doc_id", "_text"], "left")
    return (found.withColumn("_lines", text).withColumn("n_lines", F.size("_lines"))
            .withColumn("_bounds", bounds)
            .select(*[F.when(gone.isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
                      .alias("text") if c == "text" else F.col(c)
                      for c in docs.columns if c not in ("n_lines", "n_dropped")],
                    F.col("n_lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere and go, and a digest of the text that is kept."""
    return drop_repeated_lines(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
