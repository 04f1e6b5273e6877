"""k-means on the player scores: many models fitted together, assignment, the elbow curve.

A sweep fits many k-means models at once (every k of an elbow curve, every
restart of a fit) over the same rows, so each step reads the data once for
all of them:

* starting centres: all rows are put into the cells of a grid, each cell with
  its mean and its number of rows. The grid is as fine as a bounded number of
  cells allows; with few distinct rows each is a cell of its own. Every model
  runs weighted k-means++ and Lloyd steps over the cells, in a task of its own.
* passes over all rows: every task assigns its rows to the nearest centre of
  every model, adds up count, coordinates and squared distances per cluster,
  and picks the rows nearest to a border between two clusters. One task per
  model puts these together and goes on with Lloyd steps in which only the
  picked rows may change their cluster, until none does. Every such step lowers
  the cost over all rows, so one pass does the work of many. A model is done
  when a pass over all rows finds every centre at the mean of its rows.

Only the cells and the centres (models x k x dimensions numbers) travel
between the driver and the tasks. Tasks use numpy on Arrow batches. Assignment to given centres, in contrast, is plain column arithmetic:
one squared distance per centre and ``least`` over (distance, cluster)
structs, which breaks ties towards the lower cluster id.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.session import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_COLUMNS = [f"PCA{i}" for i in range(1, 8)]


@dataclass(frozen=True)
class Centres:
    columns: tuple[str, ...]
    points: tuple[tuple[float, ...], ...]   # index = cluster id

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [T.StructField("Cluster", T.IntegerType())]
            + [T.StructField(c, T.DoubleType()) for c in self.columns]
        )
        return spark.createDataFrame(
            [(i, *map(float, p)) for i, p in enumerate(self.points)], schema
        )

    @staticmethod
    def from_frame(df: DataFrame, columns: Sequence[str] = SCORE_COLUMNS) -> "Centres":
        """Read a small centre table (Cluster 0..k-1, coordinates) given by the caller."""
        rows = df.select("Cluster", *columns).orderBy("Cluster").collect()
        ids = [r[0] for r in rows]
        if ids != list(range(len(ids))):
            raise ValueError("centre ids must be 0..k-1")
        return Centres(tuple(columns), tuple(tuple(r[1:]) for r in rows))


def squared_distance(columns: Sequence[str], centre: Sequence[float]):
    expr = None
    for c, v in zip(columns, centre):
        term = F.pow(F.col(c) - F.lit(float(v)), 2)
        expr = term if expr is None else expr + term
    return expr


def nearest(columns: Sequence[str], centres: Sequence[Sequence[float]]):
    """Struct (d2, Cluster) of the nearest centre; ties go to the lower id; NULL if a score is NULL."""
    any_null = None
    for c in columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    options = [
        F.struct(squared_distance(columns, p).alias("d2"), F.lit(i).alias("Cluster"))
        for i, p in enumerate(centres)
    ]
    best = options[0] if len(options) == 1 else F.least(*options)
    return F.when(~any_null, best)


def assign(df: DataFrame, centres: Centres, key: str = "name") -> DataFrame:
    """key, Cluster and Euclidean distance to the nearest centre."""
    best = nearest(centres.columns, centres.points)
    return df.select(
        key,
        best["Cluster"].alias("Cluster"),
        F.sqrt(best["d2"]).alias("distance"),
    )


# -- executor side ------------------------------------------------------------------

_FAR = 1e300   # added to a distance that doesn't count
SLICE = 2048   # rows compared with all centres at a time
CELLS = 10_000   # about how many cells stand for all rows when starting centres are sought
BORDER_ROWS = 3_000_000   # rows that may change their cluster between two passes, of all models together
MODEL_BORDER_ROWS = 100_000   # the same, of one model


def _rows(batches, columns):
    for batch in batches:
        if batch.num_rows == 0:
            continue
        yield np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                               for c in columns])


def _weights(centres: np.ndarray) -> np.ndarray:
    """What to multiply ``_slices`` with to get squared distances, less the rows' own squares."""
    return np.column_stack([-2.0 * centres, (centres * centres).sum(axis=1)])


def _slices(x: np.ndarray):
    """(rows, the same as columns with a 1 below) of slices small enough for the processor's cache."""
    for start in range(0, len(x), SLICE):
        part = x[start:start + SLICE]
        yield part, np.ascontiguousarray(np.hstack([part, np.ones((len(part), 1))]).T)


def _owners(d2: np.ndarray) -> np.ndarray:
    """1 where a row (column) is nearest to a centre (row), else 0; ties go to the first centre."""
    own = (d2 == d2.min(axis=0)).astype(np.float64)
    if own.sum() != d2.shape[1]:
        own = (np.arange(len(d2))[:, None] == d2.argmin(axis=0)).astype(np.float64)
    return own


def _lloyd_task(batches, columns, models, keep=0):
    """Per (model, cluster): rows, squared distances and coordinate sums in this task.

    One matrix product gives the distances of a slice of rows to a model's
    centres, and another adds up the rows of each centre. Then, per model, the
    ``keep`` rows nearest to a border follow, as numbers in ``near``: how much
    farther the second nearest centre is, the cluster and the coordinates.
    """
    order = list(models)
    d = len(columns)
    edges = np.cumsum([0] + [len(models[m]) for m in order])
    weights = _weights(np.vstack([models[m] for m in order]))
    totals = np.zeros((len(weights), d + 2))
    near = [np.empty((0, d + 2)) for _ in order]
    limits = [np.inf] * len(order)
    for x in _rows(batches, columns):
        found = [[rows] for rows in near]
        for part, points in _slices(x):
            values = np.column_stack([points.T, (part * part).sum(axis=1)])
            for i, (first, last) in enumerate(zip(edges, edges[1:])):
                d2 = weights[first:last] @ points
                own = _owners(d2)
                totals[first:last] += own @ values
                if keep:
                    margin = -d2.min(axis=0)
                    margin += np.add(d2, own * _FAR, out=d2).min(axis=0)
                    picked = np.flatnonzero(margin < limits[i])
                    if len(picked) > keep:
                        picked = picked[np.argpartition(margin[picked], keep)[:keep]]
                    found[i].append(np.column_stack([margin[picked], np.arange(last - first) @ own[:, picked], part[picked]]))
        for i, rows in enumerate(found):
            near[i] = np.vstack(rows)
            if len(near[i]) > keep:
                near[i] = near[i][np.argpartition(near[i][:, 0], keep)[:keep]]
                limits[i] = near[i][:, 0].max(initial=0.0)
    out = {name: [] for name in _LLOYD_SCHEMA.names}
    for m, first, last in zip(order, edges, edges[1:]):
        for c, row in enumerate(totals[first:last]):
            if row[d] > 0:
                out["model"].append(m)
                out["cluster"].append(c)
                out["n"].append(int(row[d]))
                out["cost"].append(max(0.0, float(row[d + 1] + weights[first + c] @ row[:d + 1])))
                out["sums"].append(row[:d].tolist())
                out["near"].append(None)
    yield pa.RecordBatch.from_pydict(out, schema=_LLOYD_SCHEMA)
    for m, rows in zip(order, near):
        if len(rows):
            yield pa.RecordBatch.from_pylist([{"model": m, "near": rows.tobytes()}], schema=_LLOYD_SCHEMA)


def _nearest_centres(centres: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The number of the centre nearest to each point; the points are columns with a 1 below."""
    weights, numbers = _weights(centres), np.arange(len(centres), dtype=np.float64)
    return np.concatenate([numbers @ _owners(weights @ columns[:, i:i + SLICE])
                           for i in range(0, columns.shape[1], SLICE)] or [[]]).astype(np.int64)


def _means(sums: np.ndarray, n: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The mean of each cluster; an empty one keeps its centre."""
    return np.where(n[:, None] > 0, sums / np.maximum(n, 1e-300)[:, None], centres)


def _settle(centres: np.ndarray, n: np.ndarray, sums: np.ndarray, points: np.ndarray, mass: np.ndarray,
            own: np.ndarray, steps: int = 1000) -> np.ndarray:
    """Lloyd steps in which only the given points change their cluster, until none does.

    ``n`` and ``sums`` are the mass and the coordinate sums of each cluster,
    the given points in their clusters ``own`` included.
    """
    columns = np.ascontiguousarray(np.column_stack([points, np.ones(len(points))]).T)
    values = np.column_stack([mass, points * mass[:, None]])
    totals = np.column_stack([n, sums])
    centres = _means(sums, n, centres)
    for _ in range(steps):
        nearest_now = _nearest_centres(centres, columns)
        moved = np.flatnonzero(nearest_now != own)
        if not len(moved):
            break
        for j, value in enumerate(values[moved].T):
            totals[:, j] += np.bincount(nearest_now[moved], value, len(totals)) - np.bincount(own[moved], value, len(totals))
        own = nearest_now
        # What is left of an emptied cluster is rounding.
        n = np.where(totals[:, 0] > 0.5, totals[:, 0], 0.0)
        centres = _means(totals[:, 1:], n, centres)
    return centres


def _fit_cells(cells: np.ndarray, mass: np.ndarray, k: int, seed: int, restarts: int = 4) -> np.ndarray:
    """Centres of the best of a few weighted k-means++ restarts with Lloyd steps over the cells."""
    rng = np.random.default_rng(seed)
    best, best_cost = None, np.inf
    columns = np.ascontiguousarray(np.column_stack([cells, np.ones(len(cells))]).T)
    for _ in range(restarts):
        centres = [cells[rng.choice(len(cells), p=mass / mass.sum())]]
        d2 = np.full(len(cells), np.inf)
        while len(centres) < k:
            d2 = np.minimum(d2, ((cells - centres[-1]) ** 2).sum(axis=1))
            centres.append(cells[rng.choice(len(cells), p=d2 * mass / (d2 * mass).sum())])
        c = np.array(centres)
        own = _nearest_centres(c, columns)
        n = np.bincount(own, mass, k)
        sums = np.column_stack([np.bincount(own, x * mass, k) for x in cells.T])
        c = _settle(c, n, sums, cells, mass, own)
        cost = float((((cells - c[_nearest_centres(c, columns)]) ** 2).sum(axis=1) * mass).sum())
        if best is None or cost < best_cost:
            best, best_cost = c, cost
    return best


_LLOYD_SCHEMA = pa.schema([("model", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()),
                           ("cost", pa.float64()), ("sums", pa.list_(pa.float64())), ("near", pa.binary())])
_CENTRES_SCHEMA = pa.schema([("model", pa.int32()), ("moved", pa.float64()), ("cost", pa.float64()),
                             ("sizes", pa.list_(pa.float64())), ("centres", pa.list_(pa.float64()))])
_LLOYD_TYPE = "model int, cluster int, n bigint, cost double, sums array<double>, near binary"
_CENTRES_TYPE = "model int, moved double, cost double, sizes array<double>, centres array<double>"


# -- driver side --------------------------------------------------------------------


@dataclass(frozen=True)
class KMeansFit:
    centres: Centres
    cost: float
    sizes: tuple[int, ...]


def prepare(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every column present, as doubles."""
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.where(cond).select(*[F.col(c).cast("double").alias(c) for c in columns])


def _cells(points: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the number of rows of every cell of a grid over all rows.

    The grid is the finest with about ``CELLS`` cells at most; few distinct
    rows are cells themselves.
    """
    cell = [F.col(c) for c in columns]
    if points.select(F.approx_count_distinct(F.struct(*cell))).first()[0] > CELLS:
        ends = points.select(*[F.min(c) for c in columns], *[F.max(c) for c in columns]).first()
        lows = ends[:len(columns)]
        span = max(high - low for low, high in zip(lows, ends[len(columns):]))

        def grid(level):
            return [F.floor((F.col(c) - F.lit(low)) / F.lit(span / 2 ** (level / 4))) for c, low in zip(columns, lows)]

        level, too_fine = 0, 128
        while too_fine - level > 1:
            middle = (level + too_fine) // 2
            if points.select(F.approx_count_distinct(F.struct(*grid(middle)))).first()[0] > CELLS:
                too_fine = middle
            else:
                level = middle
        cell = grid(level)
    rows = points.groupBy(*[c.alias(f"cell{i}") for i, c in enumerate(cell)]).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in columns]).select(*columns, "n").collect()
    found = np.array(sorted(map(tuple, rows)), dtype=np.float64).reshape(-1, len(columns) + 1)
    return found[:, :-1], found[:, -1]


def _seed(points: DataFrame, columns: list[str], specs: dict[int, tuple[int, int]], slices: int) -> dict:
    """Starting centres for every model spec {model: (k, seed)}, each fitted on the cells of all rows."""
    cells, mass = _cells(points, columns)
    if not len(cells):
        return {}

    def run(batches):
        for batch in batches:
            for m in batch.column("id").to_pylist():
                k, seed = specs[m]
                centres = _fit_cells(cells, mass, min(k, len(cells)), seed)
                yield pa.RecordBatch.from_pylist([{"model": m, "centres": centres.ravel().tolist()}], schema=_CENTRES_SCHEMA)

    # Dealt out in turn, as models with many clusters take longer.
    models = points.sparkSession.createDataFrame([(m,) for m in specs], "id int").repartition(slices)
    return {r["model"]: np.array(r["centres"]).reshape(-1, len(columns))
            for r in models.mapInArrow(run, _CENTRES_TYPE).collect()}


def _lloyd(points: DataFrame, columns: list[str], centres: dict[int, np.ndarray], slices: int,
           max_iter: int = 1000, tol: float = 1e-12):
    """Passes over all rows for all models until no centre moves; returns centres, costs and sizes.

    Every model runs until it is a fixed point; one that isn't after
    ``max_iter`` passes is an error.
    """
    d = len(columns)
    active = set(centres)
    costs: dict[int, float] = {}
    sizes: dict[int, np.ndarray] = {}
    for _ in range(max_iter + 1):
        if not active:
            break
        current = {m: centres[m] for m in active}
        keep = 1 + min(BORDER_ROWS // len(active), MODEL_BORDER_ROWS) // slices

        def run(batches, current=current, keep=keep):
            yield from _lloyd_task(batches, columns, current, keep)

        def join(table):
            model = table.column("model")[0].as_py()
            old = current[model]
            n, sums, cost, near = np.zeros(len(old)), np.zeros_like(old), 0.0, [np.empty((0, d + 2))]
            for r in table.to_pylist():
                if r["near"] is None:
                    n[r["cluster"]] += r["n"]
                    sums[r["cluster"]] += r["sums"]
                    cost += r["cost"]
                else:
                    near.append(np.frombuffer(r["near"]).reshape(-1, d + 2))
            new = _means(sums, n, old)
            moved = float(np.abs(new - old).max())
            if moved > tol:
                rows = np.vstack(near)
                new = _settle(old, n, sums, rows[:, 2:], np.ones(len(rows)), rows[:, 1].astype(np.int64))
            return pa.Table.from_pylist([{"model": model, "moved": moved, "cost": cost, "sizes": n.tolist(),
                                          "centres": new.ravel().tolist()}], schema=_CENTRES_SCHEMA)

        parts = points.mapInArrow(run, _LLOYD_TYPE).repartition(slices, "model")
        for r in parts.groupBy("model").applyInArrow(join, _CENTRES_TYPE).collect():
            m = r["model"]
            centres[m] = np.array(r["centres"]).reshape(-1, d)
            costs[m], sizes[m] = r["cost"], np.array(r["sizes"])
            if r["moved"] <= tol:
                active.discard(m)
    if active:
        raise RuntimeError(f"{len(active)} k-means fits still move after {max_iter} passes")
    return centres, costs, sizes


def sweep(df: DataFrame, specs: dict[int, tuple[int, int]],
          columns: Sequence[str] = SCORE_COLUMNS, max_iter: int = 1000) -> dict[int, KMeansFit]:
    """Fit every model {id: (k, seed)} on the rows of ``df``; returns a fit per model.

    ``df`` should be saved (checkpointed or cached) by the caller: every step
    reads it once. Clusters are numbered by ascending first, then second
    coordinate of their centre, so ids do not depend on the seed. The final
    costs come from the last assignment pass, against the final centres.
    """
    columns = list(columns)
    points = prepare(df, columns)
    spark = df.sparkSession
    slices = max(points.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    # Every pass reads the points once for all models; spread them over the
    # cores and keep them, so passes neither recompute nor serialise on one task.
    points = saved(points.repartition(slices))
    specs = dict(specs)
    seeded = _seed(points, columns, specs, slices)
    centres, costs, sizes = _lloyd(points, columns, dict(seeded), slices, max_iter)
    fits = {}
    for m, c in centres.items():
        keep = [i for i in range(len(c)) if sizes[m][i] > 0]
        order = sorted(keep, key=lambda i: (c[i][0], c[i][1] if len(c[i]) > 1 else 0.0, i))
        fits[m] = KMeansFit(
            Centres(tuple(columns), tuple(tuple(map(float, c[i])) for i in order)),
            float(costs[m]),
            tuple(int(sizes[m][i]) for i in order),
        )
    return fits


def fit_kmeans(df: DataFrame, k: int, columns: Sequence[str] = SCORE_COLUMNS,
               seeds: Sequence[int] = tuple(range(10))) -> KMeansFit:
    """The lowest-cost of one k-means++ restart per seed, without empty clusters when possible."""
    fits = sweep(df, {i: (k, s) for i, s in enumerate(seeds)}, columns)
    full = [f for f in fits.values() if len(f.sizes) == k]
    pool = full or list(fits.values())
    return min(pool, key=lambda f: f.cost)


def total_sum_of_squares(df: DataFrame, columns: Sequence[str] = SCORE_COLUMNS) -> float:
    """Sum of squared distances to the overall mean: n * sum of population variances."""
    row = df.agg(F.count(F.lit(1)), *[F.var_pop(c) for c in columns]).first()
    n = int(row[0])
    if n == 0:
        return 0.0
    return float(n * sum(float(v or 0.0) for v in row[1:]))


def elbow(spark: SparkSession, df: DataFrame, ks: Sequence[int] = tuple(range(1, 30)),
          columns: Sequence[str] = SCORE_COLUMNS, seeds: Sequence[int] = tuple(range(10))) -> DataFrame:
    """Within-cluster sum of squares per k, best over the seeds; k = 1 is exact."""
    columns = list(columns)
    distinct_points = df.select(*columns).distinct().count()
    specs = {}
    for k in ks:
        if 1 < k < distinct_points:
            for s in seeds:
                specs[len(specs)] = (k, s)
    fits = sweep(df, specs, columns) if specs else {}
    best: dict[int, float] = {}
    for m, (k, _) in specs.items():
        if m in fits:
            best[k] = min(best.get(k, float("inf")), fits[m].cost)
    rows = []
    for k in ks:
        if k <= 1:
            rows.append((int(k), total_sum_of_squares(df, columns)))
        elif k >= distinct_points:
            rows.append((int(k), 0.0))
        else:
            rows.append((int(k), float(best[k])))
    schema = T.StructType([T.StructField("k", T.IntegerType()),
                           T.StructField("wss", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def centres_table(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """Cluster, centre coordinates and size."""
    rows = [(i, *map(float, p), int(s)) for i, (p, s) in
            enumerate(zip(fit.centres.points, fit.sizes))]
    schema = T.StructType(
        [T.StructField("Cluster", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in fit.centres.columns]
        + [T.StructField("size", T.LongType())]
    )
    return spark.createDataFrame(rows, schema)
