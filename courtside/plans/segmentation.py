"""Player segmentation: profiles -> min-max scaling -> PCA -> k-means -> segment reports.

The profile table (one row per player) is built by one aggregate and saved
once with ``checkpoint()`` in the session's checkpoint folder, so the fits
that follow re-read a short lineage and survive lost executors. Scaling, PCA
and k-means each reduce the data to a handful of numbers on the driver
(feature ranges, a 16 x 16 covariance matrix, k centres); scoring and
assignment are column expressions over the checkpointed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.columns import FEATURES, SEGMENT_SEASONS
from courtside.functions.numbers import nan_to_null, parse_money, round_half_even
from courtside.functions.text import normalized_name, strip_team_suffix
from courtside.operators.current import current_salaries
from courtside.operators.kmeans import KMeansFit, fit_kmeans, nearest
from courtside.operators.pca import PcaModel, complete_rows, fit_pca
from courtside.operators.profiles import filter_seasons, kept_profiles, select_features
from courtside.operators.scaling import MinMaxModel, fit_minmax
from courtside.session import saved


@dataclass
class Segmentation:
    """Everything one segmentation run fits and produces."""

    profiles: DataFrame          # kept, unscaled, rounded profiles
    scaler: MinMaxModel
    pca: PcaModel
    kmeans: KMeansFit
    scores: DataFrame            # name, PCA1..PCAk
    assignment: DataFrame        # name, PCA1..PCAk, Cluster
    components: int

    def centres(self, spark: SparkSession) -> DataFrame:
        return self.kmeans.centres.to_frame(spark)


def model_inputs(stats: DataFrame) -> tuple[DataFrame, MinMaxModel, DataFrame]:
    """Kept profiles, the fitted scaler and the complete scaled feature rows."""
    profiles = saved(kept_profiles(stats))
    features = select_features(profiles)
    scaler = fit_minmax(features)
    scaled = complete_rows(scaler.transform(features))
    return profiles, scaler, scaled


def segment_players(stats: DataFrame, components: int = 7, clusters: int = 6,
                    seeds: Sequence[int] = tuple(range(10))) -> Segmentation:
    """Fit the whole segmentation once and return its parts."""
    profiles, scaler, scaled = model_inputs(stats)
    pca = fit_pca(scaled)
    scores = saved(pca.transform(scaled, components))
    score_cols = [f"PCA{i}" for i in range(1, components + 1)]
    fit = fit_kmeans(scores, clusters, score_cols, seeds=seeds)
    best = nearest(fit.centres.columns, fit.centres.points)
    assignment = scores.select("name", *score_cols, best["Cluster"].alias("Cluster"))
    return Segmentation(profiles, scaler, pca, fit, scores, assignment, components)


def season_profiles(stats: DataFrame, seasons: Sequence[str] = SEGMENT_SEASONS,
                    features: Sequence[str] = FEATURES) -> DataFrame:
    """Per (player, flag): mean of every feature over the stored rows, rounded half to even."""
    lines = filter_seasons(stats, seasons).where(F.col("name").isNotNull())
    lines = lines.select(
        strip_team_suffix("name").alias("player"),
        "flag",
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in features],
    )
    profiles = lines.groupBy("player", "flag").agg(
        *[round_half_even(F.avg(c), 2).alias(c) for c in features]
    )
    return complete_rows(profiles, features)


def season_segment_assign(stats: DataFrame, seg: Segmentation) -> DataFrame:
    """Place every single-season profile into the segments of a fitted model."""
    profiles = season_profiles(stats, features=seg.scaler.features)
    scaled = _scale_keep(profiles, seg.scaler)
    scores = scaled.select("player", "flag", *seg.pca.score_columns(seg.components))
    best = nearest(seg.kmeans.centres.columns, seg.kmeans.centres.points)
    return scores.select(
        "player", "flag",
        best["Cluster"].alias("Cluster"),
        F.sqrt(best["d2"]).alias("distance"),
    )


def _scale_keep(df: DataFrame, scaler: MinMaxModel) -> DataFrame:
    """Apply a scaler while keeping the (player, flag) key."""
    cols = []
    for c, lo, rng in zip(scaler.features, scaler.minima, scaler.ranges()):
        x = F.col(c)
        if lo is None:
            cols.append(F.lit(None).cast("double").alias(c))
        elif rng == 0:
            cols.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            cols.append(((x - F.lit(lo)) / F.lit(rng)).alias(c))
    return df.select("player", "flag", *cols)


def segment_transitions(season_assignment: DataFrame) -> DataFrame:
    """Moves between segments from each season to the player's next listed season.

    A player has at most one row per season, so the per-player window is
    bounded by the number of seasons whatever the table size.
    """
    w = Window.partitionBy("player").orderBy("flag")
    moves = season_assignment.select(
        "player",
        F.col("Cluster").alias("from_cluster"),
        F.lead("Cluster").over(w).alias("to_cluster"),
        F.lead("flag").over(w).alias("next_flag"),
    ).where(F.col("next_flag").isNotNull())
    return moves.groupBy("from_cluster", "to_cluster").agg(
        F.count(F.lit(1)).alias("moves"),
        F.countDistinct("player").alias("players"),
    )


def attach_model_output(profiles: DataFrame, assignment: DataFrame) -> DataFrame:
    """Unscaled profile columns, then the assignment's scores and cluster, matched by name."""
    extra = [c for c in assignment.columns if c != "name"]
    return profiles.join(assignment, "name", "inner").select(*profiles.columns, *extra)


def cluster_sizes(assignment: DataFrame) -> DataFrame:
    """Players per cluster; a NULL cluster forms no row."""
    return (assignment.where(F.col("Cluster").isNotNull())
            .groupBy("Cluster").agg(F.count(F.lit(1)).alias("players")))


def cluster_profiles(profiles: DataFrame, assignment: DataFrame,
                     features: Sequence[str] = FEATURES, places: int = 3) -> DataFrame:
    """Mean unscaled feature values per cluster, rounded half to even."""
    members = profiles.join(assignment.select("name", "Cluster"), "name", "inner")
    return members.groupBy("Cluster").agg(
        *[round_half_even(F.avg(c), places).alias(c) for c in features]
    )


def cluster_profile_matrix(profiles_by_cluster: DataFrame, clusters: int = 6,
                           features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature (model order), one column c0..c{k-1} per cluster."""
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    long = profiles_by_cluster.select(
        "Cluster", F.expr(f"stack({len(features)}, {stack}) AS (stat, value)")
    )
    wide = long.groupBy("stat").pivot("Cluster", list(range(clusters))).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("stat"))
    return wide.select(
        "stat", *[F.col(str(i)).alias(f"c{i}") for i in range(clusters)]
    ).orderBy(order)


def top_players_per_cluster(profiles: DataFrame, assignment: DataFrame, n: int = 5) -> DataFrame:
    """The n best efficiency ratings per cluster (NULL last, then by name).

    ``row_number() <= n`` lets Spark keep only n rows per cluster in every
    task before the shuffle, so a very large cluster never lands whole on one task.
    """
    members = profiles.select("name", "per").join(assignment.select("name", "Cluster"), "name")
    w = Window.partitionBy("Cluster").orderBy(F.col("per").desc_nulls_last(), F.col("name").asc())
    return (members.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("Cluster", "rank", "name", "per"))


def segment_salary_summary(assignment: DataFrame, salaries: DataFrame,
                           seasons: Sequence[str] = ("2016/17", "2017/18", "2018/19",
                                                     "2019/20", "2020/21", "2021/22")) -> DataFrame:
    """Members, members with a salary, and their mean pay, per cluster.

    A player's pay is the mean of the current amounts over all listed seasons;
    names match after case folding, trimming and collapsing inner white space.
    """
    current = current_salaries(salaries.where(F.col("flag").isin(list(seasons))))
    pay = (current.select(normalized_name("Player").alias("key"),
                          parse_money("salary").alias("amount"))
           .where(F.col("amount").isNotNull())
           .groupBy("key").agg(F.avg("amount").alias("pay")))
    members = assignment.select("name", "Cluster").withColumn("key", normalized_name("name"))
    joined = members.join(pay, "key", "left")
    return joined.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("pay").alias("matched"),
        F.avg("pay").alias("mean_salary"),
    )


def similar_players(scaled: DataFrame, k: int = 5,
                    features: Sequence[str] = FEATURES) -> DataFrame:
    """For every kept player, the k most similar others by distance between scaled profiles."""
    from courtside.operators.neighbours import nearest_neighbours

    return nearest_neighbours(scaled, features, k)


def label_segments(assignment: DataFrame, labels: dict[int, str],
                   column: str = "Segment K-means PCA") -> DataFrame:
    """Add the caller's name for every cluster; a cluster without a name gets NULL.

    Cluster numbers of a fit carry no meaning of their own, so the names must
    come from whoever looked at that fit's segment reports.
    """
    if not labels:
        return assignment.withColumn(column, F.lit(None).cast("string"))
    pairs = []
    for cluster, name in sorted(labels.items()):
        pairs += [F.lit(int(cluster)), F.lit(str(name))]
    return assignment.withColumn(column, F.try_element_at(F.create_map(*pairs), F.col("Cluster")))


# Names given to the segments of the first published fit, by cluster number.
SEGMENT_NAMES = {0: "robin", 1: "player", 2: "wingers", 3: "giants", 4: "superhero", 5: "outsider"}


def best_pairing(overlap: dict[tuple[int, str], int], clusters: Sequence[int], names: Sequence[str]) -> dict[int, str]:
    """Give every cluster a name of its own so that the most members agree; both lists are short.

    Goes through the clusters one by one and keeps, for each set of names
    already used, only the best pairing so far.
    """
    if len(names) < len(clusters):
        raise ValueError(f"{len(clusters)} clusters need as many names, not {len(names)}")
    best: dict[frozenset[str], tuple[int, dict[int, str]]] = {frozenset(): (0, {})}
    for cluster in clusters:
        longer: dict[frozenset[str], tuple[int, dict[int, str]]] = {}
        for used, (agree, pairs) in best.items():
            for name in names:
                total = agree + overlap.get((cluster, name), 0)
                if name not in used and total > longer.get(used | {name}, (-1, {}))[0]:
                    longer[used | {name}] = total, {**pairs, cluster: name}
        best = longer
    return max(best.values(), key=lambda found: found[0])[1]


def carried_names(assignment: DataFrame, earlier: DataFrame | None, names: dict[int, str] = SEGMENT_NAMES) -> DataFrame:
    """Name the segments of a new fit after those of an earlier fit that hold most of the same players.

    Both inputs have (name, Cluster); ``names`` maps the earlier fit's clusters.
    Returns name, Cluster, earlier (the player's name before, if any) and
    segment. Without an earlier fit, clusters get their own number's name. Only
    the counts per pair of segments are collected.
    """
    rows = assignment.select("name", "Cluster")
    if earlier is None:
        return label_segments(rows.withColumn("earlier", F.lit(None).cast("string")), names, "segment")
    before = label_segments(earlier.select("name", "Cluster"), names, "earlier").select("name", "earlier")
    rows = saved(rows.join(before, "name", "left"))
    counts = rows.groupBy("Cluster", "earlier").count().collect()
    clusters = sorted({r.Cluster for r in counts})
    pairs = best_pairing({(r.Cluster, r.earlier): r["count"] for r in counts if r.earlier}, clusters, sorted(set(names.values())))
    return label_segments(rows, pairs, "segment")


def segment_report(seg: Segmentation) -> DataFrame:
    """Cluster, players and the average unscaled profile of each segment."""
    return cluster_sizes(seg.assignment).join(cluster_profiles(seg.profiles, seg.assignment), "Cluster")


def segment_points(seg: Segmentation, labels: dict[int, str] | None = None) -> DataFrame:
    """The rows behind the segment scatter plots: name, PCA1..PCA3, Cluster and segment name.

    Without names, each segment is called after its cluster number.
    """
    axes = [f"PCA{i}" for i in range(1, min(3, seg.components) + 1)]
    points = seg.assignment.select("name", *axes, "Cluster")
    if labels is None:
        return points.withColumn("Segment K-means PCA",
                                 F.concat(F.lit("cluster "), F.col("Cluster").cast("string")))
    return label_segments(points, labels)
