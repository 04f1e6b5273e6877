"""Shards along a Hilbert curve through several metadata dimensions.

Each dimension is quantised at its own quantiles, so that skewed values still
fill the grid. Rows sorted by their cell's place on the Hilbert curve are cut
into runs of equal length. Neighbours on the curve are neighbours in every
dimension, so each file spans a small range of all of them, and a filter on any
dimension skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import documents, stored


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of grid cells, given as one row of integers per dimension (Skilling's transform)."""
    x = np.array(cells, dtype=np.int64)
    for level in reversed(range(1, bits)):
        q = 1 << level
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(1, bits):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def _as_number(df: DataFrame, name: str) -> Column:
    """A column as a number in the same order: strings by their first six bytes; nulls first."""
    if df.schema[name].dataType.typeName() in ("string", "binary"):
        start = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 6)), 12, "0")
        return F.coalesce(F.conv(start, 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = 8, bits: int = 4) -> DataFrame:
    """Shard and slot of every row of (doc_id, text, *dimensions), in curve order.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, curve,
    shard (0 up to `shards` - 1) and slot (from 0, without gaps). The numbers of
    rows of any two shards differ by one at most. Ties on the curve are broken by
    the text's checksum, which puts equal texts side by side, then by doc_id.

    Null texts count as empty, null dimensions come first. Repeated rows each
    get a slot. Other columns are ignored; an empty table gives an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       *[_as_number(docs, d).alias(f"axis{i}") for i, d in enumerate(dimensions)])
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    quantiles = docs.select(*[_as_number(docs, d).alias(f"axis{i}") for i, d in enumerate(dimensions)]).agg(
        *[F.percentile_approx(f"axis{i}", steps).alias(f"axis{i}") for i in range(len(dimensions))]).first()

    def cell(i: int) -> Column:
        cuts = sorted(set(quantiles[i] or []))
        return sum((F.when(F.col(f"axis{i}") > c, 1).otherwise(0) for c in cuts), F.lit(0))

    @F.pandas_udf("long")
    def place(cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(cells.to_numpy()).T, bits) if len(cells) else [], dtype="int64")

    order = ["curve", "text_crc32", "doc_id"]
    ranked = stored(
        rows.select("doc_id", "size", "text_crc32", place(F.array(*[cell(i) for i in range(len(dimensions))])).alias("curve"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("nth")), "curve-order")

    # One row per written partition: the number of rows before it.
    total, before = 0, []
    for part, n in sorted(ranked.groupBy("part").count().collect()):
        before.append((part, total))
        total += n
    offsets = docs.sparkSession.createDataFrame(before, "part int, before long")
    at = F.col("before") + F.col("nth")
    return (ranked.join(F.broadcast(offsets), "part").withColumn("at", at)
            .withColumn("shard", F.expr(f"int(at * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.col("at") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", "curve", "shard", "slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write documents to one folder per shard, in slot order within files; doc_id must be unique."""
    (docs.join(placed.select("doc_id", "shard", "slot"), "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def curve_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of eight shards of equal row counts, along language, source and length."""
    placed = hilbert_shards(documents(spark, folder), ["lang", "source", "n_chars"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
