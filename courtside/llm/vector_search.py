"""Approximate nearest vectors by cosine, with a hierarchical small-world graph per shard.

Vectors are dealt by hash into shards of bounded size. A shard's graph has
layers, each a random sixteenth of the one below. A vector's neighbours in a
layer are its nearest ones that aren't closer to a neighbour already taken, so
that links lead in all directions; links also run backwards. Layers and links
are stored as flat neighbour arrays in ordinary rows.

A search walks down the layers of every shard with a beam, for a block of
queries at once, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.common import stored


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def layer_links(points: np.ndarray, links: int, block: int = 512) -> np.ndarray:
    """Neighbours of every point of a layer, as one flat array of `2 * links` places per point; -1 is empty.

    The nearest `4 * links` points are candidates. One is taken if it is nearer
    to the point than to all neighbours taken before; the nearest of the rest
    fill up half the links. Places left over take links in the other direction.
    """
    n = len(points)
    out = np.full((n, 2 * links), -1, dtype=np.int32)
    wide = min(4 * links, n - 1)
    if wide < 1:
        return out
    for at in range(0, n, block):
        rows = np.arange(at, min(at + block, n))
        near = points[rows] @ points.T
        near[rows - at, rows] = -np.inf
        some = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        score = np.take_along_axis(near, some, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        some, score = np.take_along_axis(some, order, axis=1), np.take_along_axis(score, order, axis=1)
        among = points[some] @ points[some].transpose(0, 2, 1)
        taken = np.zeros(some.shape, dtype=bool)
        for i in range(wide):
            covered = (taken & (among[:, i] > score[:, i:i + 1])).any(axis=1)
            taken[:, i] = ~covered & (taken.sum(axis=1) < links)
        taken[:, : links // 2] = True
        first = np.argsort(~taken, axis=1, kind="stable")[:, :links]
        chosen = np.take_along_axis(some, first, axis=1)
        out[rows, : chosen.shape[1]] = np.where(np.take_along_axis(taken, first, axis=1), chosen, -1)
    source, target = np.repeat(np.arange(n), links), out[:, :links].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < links
    out[target[fits], links + place[fits]] = source[fits]
    return out


def build_graph(vectors: np.ndarray, links: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Top layer of each vector, and its neighbours in all its layers one after another, from layer 0."""
    n = len(vectors)
    top = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(16)).astype(np.int32)
    lists = [[] for _ in range(n)]
    for layer in range(int(top.max()) + 1):
        nodes = np.flatnonzero(top >= layer)
        near = layer_links(vectors[nodes], links)
        near = np.where(near >= 0, nodes[near], -1)
        for node, row in zip(nodes.tolist(), near):
            lists[node].append(row)
    return top, np.array([np.concatenate(x) for x in lists] + [None], dtype=object)[:-1]


def layer_tables(top: np.ndarray, links: list[np.ndarray]) -> list[np.ndarray]:
    """Per layer, one row of different neighbours for every vector; -1 is empty."""
    width = len(links[0]) // (int(top[0]) + 1)
    tables = []
    for layer in range(int(top.max()) + 1):
        nodes = np.flatnonzero(top >= layer)
        near = np.sort([links[i][layer * width:(layer + 1) * width] for i in nodes], axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1  # linked both forwards and backwards
        tables.append(np.full((len(top), width), -1, dtype=np.int64))
        tables[-1][nodes] = near
    return tables


def search_graph(vectors: np.ndarray, top: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and cosines of the `beam` best vectors found per query, best first; place -1 is empty."""
    many, n = len(queries), len(vectors)
    start = np.flatnonzero(top == len(layers) - 1)[:beam]
    ids, score = np.full((many, beam), -1, dtype=np.int64), np.full((many, beam), -np.inf)
    near = queries @ vectors[start].T
    order = np.argsort(-near, axis=1, kind="stable")
    ids[:, : len(start)], score[:, : len(start)] = start[order], np.take_along_axis(near, order, axis=1)
    for links in reversed(layers):
        seen = np.zeros((many, n + 1), dtype=bool)  # the last column stands for empty places
        np.put_along_axis(seen, ids, True, axis=1)
        done = ids < 0
        while len(active := np.flatnonzero(~done.all(axis=1))):
            at = done[active].argmin(axis=1)  # the best one not followed yet
            done[active, at] = True
            found = links[ids[active, at]]
            row, place = np.nonzero((found >= 0) & ~seen[active[:, None], found])
            row, new = active[row], found[row, place]
            seen[row, new] = True
            value = np.einsum("pd,pd->p", queries[row], vectors[new])
            # Only those better than the worst of a full beam change it.
            better = value > score[row, -1]
            rows, first, count = np.unique(row[better], return_index=True, return_counts=True)
            at = np.repeat(np.arange(len(rows)), count), np.arange(count.sum()) - np.repeat(first, count)
            more = np.full((len(rows), count.max(initial=0)), -1, dtype=np.int64)
            value_of = np.full(more.shape, -np.inf)
            more[at], value_of[at] = new[better], value[better]
            all_ids, all_score = np.hstack([ids[rows], more]), np.hstack([score[rows], value_of])
            best = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
            all_done = np.hstack([done[rows], more < 0])
            ids[rows], score[rows], done[rows] = (np.take_along_axis(x, best, axis=1) for x in (all_ids, all_score, all_done))
    return ids, score


def graph_index(vectors: DataFrame, shard_rows: int = 8192, links: int = 16) -> DataFrame:
    """Index rows of (vec_id, embedding): (dim, shard, vec_ids, vector, top, links).

    Equal vectors of a shard are one row with all their ids, smallest first.
    Vectors without a direction (see `usable`) are left out. Vectors of
    different lengths are never compared, so they have shards of their own.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    shards = max(1, -(-rows.count() // shard_rows))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        raw = np.stack(rows["vector"].to_numpy())
        order = np.lexsort((rows["vec_id"].to_numpy(), *raw.T[::-1]))
        raw, ids = raw[order], rows["vec_id"].to_numpy()[order]
        cuts = np.r_[0, np.flatnonzero((raw[1:] != raw[:-1]).any(axis=1)) + 1]
        top, near = build_graph(unit_rows(raw[cuts]), links)
        return pd.DataFrame({"dim": rows["dim"].iloc[0], "shard": rows["shard"].iloc[0], "node": np.arange(len(cuts)),
                             "vec_ids": np.split(ids, cuts[1:]), "vector": list(raw[cuts]), "top": top, "links": list(near)})

    dealt = rows.withColumn("dim", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("dim", "shard").applyInPandas(
        build, "dim int, shard int, node int, vec_ids array<long>, vector array<double>, top int, links array<int>")


def nearest_vectors(index: DataFrame, queries: DataFrame, k: int = 5, beam: int = 128, block_rows: int = 4096) -> DataFrame:
    """The k nearest vectors of each row of `queries` (vec_id, embedding): query_id, rank, vec_id, score.

    Scores are cosines in double precision; ties go to the smaller vec_id. A
    query never finds its own vec_id. Queries without a direction return
    nothing, and fewer rows come back where there are fewer vectors. Repeated
    rows of a query count once. Queries go through each shard in blocks of
    about `block_rows`; a shard's rows are sent once for each block.
    """
    index = stored(index, "graph-index")
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("query")) \
        .where(usable(F.col("query"))).dropDuplicates(["query_id"]).withColumn("dim", F.size("query"))
    blocks = max(1, -(-asked.count() // block_rows))
    units = index.groupBy("dim", F.col("shard").alias("of")).agg(F.max("shard").alias("shard")).drop("of")

    def search(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(nodes) or not len(asked):
            return empty
        nodes = nodes.sort_values("node", ignore_index=True)
        raw = np.stack(nodes["vector"].to_numpy())
        vectors, top = unit_rows(raw), nodes["top"].to_numpy()
        layers = layer_tables(top, nodes["links"].tolist())
        out = []
        for at in range(0, len(asked), 256):
            part = asked.iloc[at:at + 256]
            aims = unit_rows(np.stack(part["query"].to_numpy()))
            places, scores = search_graph(vectors, top, layers, aims, beam)
            for query, ids, near in zip(part["query_id"], places, scores):
                hits = [(-round(s, 15), v, s) for i, s in zip(ids.tolist(), near.tolist()) if i >= 0
                        for v in nodes["vec_ids"][i][:k + 1] if v != query]
                out.extend((query, v, s) for _, v, s in sorted(hits)[:k])
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]) if out else empty

    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    sent = asked.withColumn("block", block).join(units, "dim")
    nodes = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["dim", "shard", "block"]
    found = nodes.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 15)), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(graph_index(vectors), vectors.where("vec_id % 50 = 0"))
