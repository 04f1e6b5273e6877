"""Exact k nearest neighbours without comparing every pair.

Rows with identical features are one point carrying their k + 1 smallest keys,
so a crowd of identical profiles is searched once. Points are dealt to blocks
of bounded size by a tree of median cuts across their principal axes. Then

1. every block is searched for the nearest of its own points. The distance of
   the k-th one found is a point's reach: nothing farther can be an answer;
2. a point is sent only to the other blocks whose bounding box lies within its
   reach, and compared with their points there.

Inside a block the same rule skips tiles of a few hundred points. What is
shuffled is each point, once per block within its reach, and the few neighbours
found there, never the pairs compared. Distances of neighbours are computed
from the original features.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.pca import fit_pca
from courtside.session import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE = 256
FOUND = "found array<struct<distance: double, names: array<string>>>"


def _cut(y: np.ndarray, size: int) -> tuple | None:
    """A tree of median cuts, (axis, value, below, above), with at most ``size`` rows of ``y`` per leaf."""
    if len(y) <= size:
        return None
    axis = int(np.argmax(y.max(axis=0) - y.min(axis=0)))
    value = float(np.median(y[:, axis]))
    low = y[:, axis] < value
    if not low.any():
        return None
    return axis, value, _cut(y[low], size), _cut(y[~low], size)


def _leaves(tree: tuple | None, y: np.ndarray) -> Iterator[np.ndarray]:
    """The row numbers of ``y`` in every leaf of the tree, from left to right."""
    todo = [(tree, np.arange(len(y)))]
    while todo:
        node, rows = todo.pop()
        if node is None:
            yield rows
            continue
        axis, value, below, above = node
        low = y[rows, axis] < value
        todo += [(above, rows[~low]), (below, rows[low])]


def _tiles(y: np.ndarray) -> list[np.ndarray]:
    """Row numbers of ``y`` in tiles of nearby rows."""
    return [rows[i:i + TILE] for rows in _leaves(_cut(y, TILE), y) for i in range(0, len(rows), TILE)]


def _gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distances from a box (or point) to other boxes."""
    return (np.maximum(np.maximum(lows - high, low - highs), 0.0) ** 2).sum(axis=1)


def _search(points: np.ndarray, queries: np.ndarray, reach: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) that include the ``count`` nearest points within each query's squared reach.

    ``reach`` shrinks in place to the squared distance of the last of them.
    """
    tiles = _tiles(points)
    lows, highs = (np.array([end(points[t], axis=0) for t in tiles]) for end in (np.min, np.max))
    norms = (points ** 2).sum(axis=1)
    slack = 1e-12 * (1.0 + norms.max())
    pairs = []
    for asked in _tiles(queries):
        q = queries[asked]
        own = (q ** 2).sum(axis=1)
        gaps = _gaps(q.min(axis=0), q.max(axis=0), lows, highs)
        found = []
        for t in np.argsort(gaps, kind="stable"):
            if gaps[t] > reach[asked].max() + slack:
                break
            tile = tiles[t]
            d2 = own[:, None] + norms[tile] - 2.0 * (q @ points[tile].T)
            hit = d2 <= reach[asked][:, None] + slack
            many = np.flatnonzero(hit.sum(axis=1) > count)
            if len(many):
                last = np.partition(d2[many], count - 1, axis=1)[:, count - 1]
                reach[asked[many]] = np.minimum(reach[asked[many]], np.maximum(last, 0.0))
                hit[many] = d2[many] <= reach[asked[many]][:, None] + slack
            i, j = np.nonzero(hit)
            found.append((asked[i], tile[j], d2[i, j]))
        if found:
            i, j, d2 = (np.concatenate(part) for part in zip(*found))
            order = np.lexsort((d2, i))
            i, j, d2 = i[order], j[order], d2[order]
            starts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
            sizes = np.diff(np.r_[starts, len(i)])
            full = sizes >= count
            last = d2[starts[full] + count - 1]
            reach[i[starts[full]]] = np.minimum(reach[i[starts[full]]], np.maximum(last, 0.0))
            near = d2 <= reach[i] + slack
            pairs.append((i[near], j[near]))
    if not pairs:
        return np.empty(0, int), np.empty(0, int)
    return tuple(np.concatenate(part) for part in zip(*pairs))


def _neighbours(points: pd.DataFrame, queries: pd.DataFrame, reach: np.ndarray, count: int) -> list[list[dict]]:
    """Per query: the nearest points of a block with their distance and names."""
    found: list[list[dict]] = [[] for _ in range(len(queries))]
    i, j = _search(np.stack(points["y"]), np.stack(queries["y"]), reach, count)
    a, b = np.stack(queries["x"])[i], np.stack(points["x"])[j]
    total = np.zeros(len(i))
    for axis in range(a.shape[1]):
        total += (a[:, axis] - b[:, axis]) ** 2
    names = points["names"].to_numpy()
    for query, point, distance in zip(i.tolist(), j.tolist(), np.sqrt(total).tolist()):
        found[query].append({"distance": distance, "names": names[point]})
    return found


def nearest_neighbours(rows: DataFrame, features: Sequence[str], k: int = 5,
                       key: str = "name", block: int = 16_384) -> DataFrame:
    """key, rank, neighbor, distance: the k nearest other rows of every row.

    Ranks order by distance, then neighbour key. ``rows`` must have unique
    keys and no missing feature. A block holds about ``block`` distinct points.
    """
    features = list(features)
    count = k + 1
    model = fit_pca(rows, features)
    means, axes = model.means, model.axes
    members = rows.select(F.col(key).alias("__k"), *[F.col(f).cast("double").alias(f) for f in features])
    # The names are picked with a rank() <= k + 1 window, limited per task.
    same = Window.partitionBy(*features).orderBy("__k")
    points = saved(
        members.withColumn("__pos", F.rank().over(same)).where(F.col("__pos") <= count)
        .groupBy(*features).agg(F.array_sort(F.collect_list("__k")).alias("names"))
        .select("names", F.array(*features).alias("x")))

    # The cuts come from about 64 points per block; they decide where a point is searched, not what is found.
    per_block = 64
    share = max(1, block // per_block)
    drawn = points.where(F.pmod(F.xxhash64(F.get("names", F.lit(0))), F.lit(share)) == 0).select("x").toPandas()
    tree = _cut((np.stack(drawn["x"]) - means) @ axes.T, per_block) if len(drawn) else None

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                y = (np.stack(batch["x"]) - means) @ axes.T
                blocks = np.empty(len(batch), int)
                for number, inside in enumerate(_leaves(tree, y)):
                    blocks[inside] = number
                yield batch.assign(y=list(y), block=blocks)

    columns = "names array<string>, x array<double>, y array<double>, block int"
    placed = saved(points.mapInPandas(place, columns))
    d = len(features)
    boxes = placed.groupBy("block").agg(*[end(F.get("y", F.lit(a))) for end in (F.min, F.max) for a in range(d)]).collect()
    numbers = np.array([b[0] for b in boxes])
    lows, highs = (np.array([b[start:start + d] for b in boxes], dtype=float).reshape(-1, d) for start in (1, 1 + d))

    def search_own(block: pd.DataFrame) -> pd.DataFrame:
        reach = np.full(len(block), np.inf)
        found = _neighbours(block, block, reach, count)
        others = numbers != block["block"].iloc[0]
        slack = 1e-12 * (1.0 + max(np.abs(lows).max(), np.abs(highs).max()) ** 2 * d)
        visits = [numbers[others & (_gaps(y, y, lows, highs) <= r + slack)] for y, r in zip(block["y"], reach)]
        return block[["names", "x", "y"]].assign(reach=reach, visits=visits, found=found)

    def search_other(block: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        if not len(guests):
            return pd.DataFrame({"x": [], "found": []}, dtype=object)
        return guests[["x"]].assign(found=_neighbours(block, guests, guests["reach"].to_numpy(copy=True), count))

    own = saved(placed.groupBy("block").applyInPandas(
        search_own, f"names array<string>, x array<double>, y array<double>, reach double, visits array<int>, {FOUND}"))
    guests = own.select("x", "y", "reach", F.explode("visits").alias("block"))
    other = placed.groupBy("block").cogroup(guests.groupBy("block")).applyInPandas(search_other, f"x array<double>, {FOUND}")
    near = own.select("x", "found").unionByName(other).select("x", F.explode("found").alias("f"))
    near = near.select("x", F.col("f.distance").alias("distance"), F.explode("f.names").alias("neighbor"))
    best = near.groupBy("x").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbor"))), 1, count).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["neighbor"] != F.col("__k")), 1, k)
    return (members.select("__k", F.array(*features).alias("x")).join(best, "x")
            .select(F.col("__k").alias(key), F.posexplode(others).alias("rank", "b"))
            .select(key, (F.col("rank") + 1).cast("int").alias("rank"), F.col("b.neighbor").alias("neighbor"),
                    F.col("b.distance").alias("distance")))
