"""Short codes for vectors by product quantisation in exact integers.

Components become whole numbers, floor(256 x), and vectors are cut into equal
parts. Each part position has a codebook, refined by rounds of assigning every
part to its nearest entry and moving the entry to the mean of its parts.

Parts are stored in flat blocks along a Hilbert curve, so that a block's parts
lie close together. Each block keeps its bounding box and its sum. In a round,
the distances from the entries to the box leave a short list of entries that
can be nearest to any part of the block. A list of one settles the whole block
by its sum; for longer lists the parts are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import stored
from courtside.llm.hilbert_shards import hilbert_index

BLOCK = 64
LARGEST = 1 << 26  # so that squared distances fit into 64 bits


def finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """floor(256 x) of every component, one row per vector."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * 256)
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"a vector has components beyond {LARGEST // 256}")
    return values.astype(np.int64).reshape(len(vectors), len(values) // max(len(vectors), 1))


def curve_order(points: np.ndarray) -> np.ndarray:
    """The order of points along a Hilbert curve through their bounding box."""
    low = points.min(axis=0)
    axes = points.T[:31]  # more axes don't fit into a place on the curve
    bits = min(8, 62 // len(axes))
    span = np.maximum(points.max(axis=0) - low, 1)[:31, None]
    return np.argsort(hilbert_index((axes - low[:31, None]) * ((1 << bits) - 1) // span, bits), kind="stable")


def nearest_entries(points: np.ndarray, low: np.ndarray, high: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per block the entry that is nearest to all its points, else -1; and the nearest entry of each point of the other blocks."""
    outside = np.maximum(low[:, None] - book, 0) + np.maximum(book - high[:, None], 0)
    across = np.maximum(np.abs(book - low[:, None]), np.abs(book - high[:, None]))
    listed = (outside**2).sum(axis=2) <= (across**2).sum(axis=2).min(axis=1, keepdims=True)
    settled = np.where(listed.sum(axis=1) == 1, listed.argmax(axis=1), -1)
    entries = np.repeat(settled, BLOCK)[:len(points)]
    for block in np.flatnonzero(settled < 0):
        some, these = np.flatnonzero(listed[block]), slice(block * BLOCK, (block + 1) * BLOCK)
        away = points[these, None] - book[some]
        entries[these] = some[np.einsum("pew,pew->pe", away, away).argmin(axis=1)]
    return settled, entries


def block_table(vectors: DataFrame, parts: int, also: str) -> DataFrame:
    """Rows of up to one Arrow batch of vectors: ids, the column `also`, and flat blocks of all parts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (n := batch.num_rows):
                continue
            cut = whole_numbers(batch.column("embedding")).reshape(n, parts, -1).transpose(1, 0, 2)
            order = np.array([curve_order(points) for points in cut])
            cut = np.take_along_axis(cut, order[:, :, None], axis=1)
            starts = np.arange(0, n, BLOCK)
            flat = [order.astype("<i4"), cut.astype("<i4"), np.minimum.reduceat(cut, starts, axis=1).astype("<i4"),
                    np.maximum.reduceat(cut, starts, axis=1).astype("<i4"), np.add.reduceat(cut, starts, axis=1).astype("<i8")]
            lists = [pa.ListArray.from_arrays([0, n], batch.column(name)) for name in ("vec_id", "also")]
            yield pa.RecordBatch.from_arrays([*lists, *[pa.array([x.tobytes()]) for x in flat]],
                                             ["vec_ids", "also", "places", "points", "low", "high", "sums"])

    kind = vectors.schema[also].dataType.simpleString()
    rows = vectors.select("vec_id", F.col(also).alias("also"), "embedding")
    return rows.mapInArrow(pack, f"vec_ids array<long>, also array<{kind}>, places binary, points binary, low binary, high binary, sums binary")


def blocks_of(row: pa.RecordBatch, parts: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per part position: places of the vectors, points, low and high corners and sums of the blocks."""
    read = lambda name, kind, *shape: np.frombuffer(row.column(name)[0].as_buffer(), kind).reshape(parts, -1, *shape).astype(np.int64)
    return zip(read("places", "<i4"), *[read(name, "<i4", width) for name in ("points", "low", "high")], read("sums", "<i8", width))


def refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks moved to the rounded-down means of the parts that are nearest to each entry."""
    parts, size, width = books.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, size, width + 1), dtype=np.int64)  # the last column counts
        for batch in batches:
            for i in range(batch.num_rows):
                for total, book, (_, points, low, high, sums) in zip(totals, books, blocks_of(batch.slice(i, 1), parts, width)):
                    settled, entries = nearest_entries(points, low, high, book)
                    np.add.at(total[:, :width], settled[settled >= 0], sums[settled >= 0])
                    single = np.repeat(settled < 0, BLOCK)[:len(points)]
                    np.add.at(total[:, :width], entries[single], points[single])
                    total[:, width] += np.bincount(entries, minlength=size)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    found = (blocks.select("places", "points", "low", "high", "sums").mapInArrow(tally, "cell long, total long")
             .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    sums = np.zeros(books.size // width * (width + 1), dtype=object)
    for r in found:
        sums[r.cell] = int(r.total)
    sums = sums.reshape(parts, size, width + 1)
    used = sums[:, :, width] > 0
    moved = books.copy()
    moved[used] = (sums[used][:, :width] // sums[used][:, width:]).astype(np.int64)
    return moved


def vector_codes(vectors: DataFrame, also: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of (vec_id, embedding) rows, and the codebooks by part, entry and position.

    Returns vec_id, the column `also`, code (two hex digits per part, at most 256
    entries) and error, the sum of squared distances. Codebooks start with the
    parts of the smallest ids; rows that share an id count once there, as the smallest of them.

    Rows whose vector is null or has null, NaN or infinite components are left
    out, as are vectors of another length than that of the smallest id. The length must be a
    multiple of `parts`, and components at most 262144. Repeated rows are each
    returned. An empty table has no codes and empty codebooks.
    """
    rows = vectors.where(finite(F.col("embedding")))
    first = rows.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(entries)
    start = (rows.join(F.broadcast(first.withColumnRenamed("vec_id", "first")), F.col("vec_id").eqNullSafe(F.col("first")))
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy(F.asc_nulls_last("vec_id")).toArrow()["embedding"])
    length = len(start[0]) if len(start) else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    same = [v.as_py() for v in start if len(v) == length]
    books = whole_numbers(pa.array(same, pa.list_(pa.float64()))).reshape(len(same), parts, length // parts).transpose(1, 0, 2)
    blocks = stored(block_table(rows.where(F.size("embedding") == length), parts, also), "vector-blocks")
    for _ in range(rounds if len(same) else 0):
        books = refined(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids, others = row.column("vec_ids").flatten(), row.column("also").flatten()
                codes, errors = np.zeros((len(ids), parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for part, (places, points, low, high, _) in enumerate(blocks_of(row, parts, length // parts)):
                    _, near = nearest_entries(points, low, high, books[part])
                    codes[places, part] = near
                    errors[places] += ((points - books[part][near])**2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids, others, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                                                 ["vec_id", also, "code", "error"])

    kind = vectors.schema[also].dataType.simpleString()
    return blocks.mapInArrow(encode, f"vec_id long, `{also}` {kind}, code string, error long"), books


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, the error of each label's embeddings, and a checksum of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
