"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Scores are inner products of whole-number vectors, floor(256 x). Vectors lie in
windows of neighbours. Each window stores between which angles its vectors lie
from a few reference directions, and between which lengths. By the triangle
inequality the same angles of an anchor bound its angle to every vector of the
window, and so the window's scores. Only windows that can hold a wanted score
are scored, in exact integers.

Anchors go over the windows in groups of bounded size, and each task keeps only
the best few rows per anchor and positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.common import new_folder, stored
from courtside.llm.vector_codes import finite, whole_numbers

WINDOW = 32
NONE = -(1 << 61)  # lower than any score
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows; doubles hold them exactly while they stay below 2^53."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if most >= 1 << 61:
        raise ValueError("scores of these vectors don't fit into 64 bits")
    kind = float if most < 1 << 53 else np.int64
    return (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)


def angles(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between points and references; a right angle where either has no direction."""
    lengths = np.linalg.norm(points, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    return np.arccos(np.clip((points @ references.T) / np.where(lengths > 0, lengths, 1), -1, 1))


def score_bounds(points: np.ndarray, references: np.ndarray, near: np.ndarray, far: np.ndarray,
                 short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest scores of points with the vectors of each window, a little too wide to allow for rounding.

    `near` and `far` are a window's smallest and largest angles to the references, `short` and `long` its smallest and largest lengths.
    """
    own, lengths = angles(points, references), np.linalg.norm(points, axis=1)[:, None]
    least, most = np.zeros((len(points), len(near))), np.full((len(points), len(near)), np.pi)
    for angle, low, high in zip(own.T[:, :, None], near.T, far.T):
        np.maximum(least, np.maximum(low - angle, angle - high), out=least)
        np.minimum(most, np.where(angle + high <= np.pi, angle + high, np.where(angle + low >= np.pi, 2 * np.pi - angle - low, np.pi)), out=most)
    top, bottom = np.cos(np.maximum(least - 1e-6, 0)), np.cos(np.minimum(most + 1e-6, np.pi))
    room = 1e-9 * lengths * long + 1e-3
    return lengths * np.minimum(bottom * short, bottom * long) - room, lengths * np.maximum(top * short, top * long) + room


def window_table(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Rows of up to one Arrow batch of vectors, sorted into windows with their bounds."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = whole_numbers(batch.column("embedding"))
            away = angles(points, references)
            order = np.lexsort((away.min(axis=1), away.argmin(axis=1)))
            points, away, lengths = points[order], away[order], np.linalg.norm(points[order], axis=1)
            starts = np.arange(0, len(points), WINDOW)
            ids, labels = (batch.column(name).to_numpy(zero_copy_only=False)[order] for name in ("vec_id", "label"))
            flat = [ids.astype("<i8"), labels.astype("<i8"), points.astype("<i4")] + [
                bound.reduceat(x, starts).astype("<f8") for x in (away, lengths) for bound in (np.minimum, np.maximum)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in flat], names)

    names = ["vec_ids", "labels", "points", "near", "far", "short", "long"]
    return rows.select("vec_id", "label", "embedding").mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def best_rows(windows: DataFrame, references: np.ndarray, asked: dict[str, np.ndarray], same_label: bool, k: int) -> DataFrame:
    """Per question the k best-scored rows between its lowest and highest score, as found by each task.

    `asked` has one item per question, questions of an anchor side by side:
    anchor_id, label, point, low, high, positive_id and positive_score.
    """
    sent = windows.sparkSession.sparkContext.broadcast(asked)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        starts = np.flatnonzero(np.r_[True, asked["anchor_id"][1:] != asked["anchor_id"][:-1]])
        owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(asked["anchor_id"])]))
        points = asked["point"][starts]
        best = np.full((len(owner), k), NONE), np.zeros((len(owner), k), dtype=np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                ids, labels = read("vec_ids", "<i8"), read("labels", "<i8")
                rows = read("points", "<i4").reshape(len(ids), -1)
                near, far = (read(name, "<f8").reshape(-1, len(references)) for name in ("near", "far"))
                for at in range(0, len(points), 256):
                    some = points[at:at + 256]
                    first, last = np.searchsorted(owner, [at, at + len(some)])
                    lows = np.minimum.reduceat(np.maximum(asked["low"], best[0][:, -1])[first:last], starts[at:at + 256] - first)
                    highs = np.maximum.reduceat(asked["high"][first:last], starts[at:at + 256] - first)
                    bottom, top = score_bounds(some, references, near, far, read("short", "<f8"), read("long", "<f8"))
                    wanted = (top >= lows[:, None]) & (bottom <= highs[:, None])
                    scores = np.full((len(some), len(ids)), NONE)
                    for window in np.flatnonzero(wanted.any(axis=0)):
                        these = slice(window * WINDOW, (window + 1) * WINDOW)
                        scores[wanted[:, window], these] = exact_products(some[wanted[:, window]], rows[these])
                    for q in range(first, last):
                        row = scores[owner[q] - at]
                        hits = np.flatnonzero((row > NONE) & (row >= max(asked["low"][q], best[0][q, -1])) & (row <= asked["high"][q]))
                        hits = hits[((labels[hits] == asked["label"][q]) == same_label) & (ids[hits] != asked["anchor_id"][q])]
                        if len(hits):
                            found, who = np.r_[best[0][q], row[hits]], np.r_[best[1][q], ids[hits]]
                            order = np.lexsort((who, -found))[:k]
                            best[0][q], best[1][q] = found[order], who[order]
        question, place = np.nonzero(best[0] > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (*[asked[name][question] for name in ("anchor_id", "positive_id", "positive_score")],
                                   best[1][question, place], best[0][question, place])],
            ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return windows.mapInArrow(scan, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   references: int = 16, anchor_rows: int = 16384) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score almost as high.

    `rows` holds (vec_id, label, embedding), `anchors` those of them to start
    from. A negative scores at least `percent` percent of the positive, and no more than it. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Ties go to the smaller vec_id.

    Rows without id or label, or whose vector is null or has null, NaN or
    infinite components, take no part, nor do vectors of another length than most.
    Of rows that share an id, the smallest counts. Anchors without a
    positive, and positives without a negative, return nothing.
    """
    spark = rows.sparkSession
    usable = lambda df: df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding"))).select(
        "vec_id", F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).alias("row")) \
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    sizes = rows.where(finite(F.col("embedding"))).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    root = new_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sizes:
        return spark.createDataFrame([], schema)
    rows, anchors = (usable(df).where(F.size("embedding") == sizes.n) for df in (rows, anchors))
    anchors = stored(anchors, "anchors")
    some = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(references).toArrow()["embedding"].combine_chunks()
    directions = whole_numbers(some).astype(float) if len(some) else np.ones((1, sizes.n))
    windows = stored(window_table(rows, directions), "vector-windows")
    groups = max(1, -(-anchors.count() // anchor_rows))
    for group in range(groups):
        held = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).orderBy("vec_id").toArrow()
        ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        points, n = whole_numbers(held["embedding"].combine_chunks()).reshape(len(ids), sizes.n), len(ids)
        asked = {"anchor_id": ids, "label": labels, "point": points, "low": np.full(n, NONE), "high": np.full(n, -NONE),
                 "positive_id": np.zeros(n, dtype=np.int64), "positive_score": np.zeros(n, dtype=np.int64)}
        best = best_rows(windows, directions, asked, True, positives).orderBy("anchor_id", "rank").toArrow() if n else held
        if not n or not len(best):
            spark.createDataFrame([], schema).write.parquet(f"{root}/group={group}")
            continue
        at, score = np.searchsorted(ids, best["anchor_id"].to_numpy()), best["score"].to_numpy()
        asked = {"anchor_id": ids[at], "label": labels[at], "point": points[at], "low": -(-percent * score // 100), "high": score,
                 "positive_id": best["vec_id"].to_numpy(), "positive_score": score}
        best_rows(windows, directions, asked, False, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{root}/group={group}")
    return spark.read.schema(schema).parquet(root).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
