"""Principal components of the scaled features.

Fitting reads the rows twice and never shuffles them: one aggregate for the
feature means and variances, and MLlib's PCA, which sums the covariance
matrix in one tree aggregate and decomposes the 16 x 16 result on the
driver. Projection is a dot product written as column arithmetic (centred,
not whitened), so scoring stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.columns import FEATURES


@dataclass(frozen=True)
class PcaModel:
    features: tuple[str, ...]
    means: np.ndarray          # (d,)
    eigenvalues: np.ndarray    # (d,), descending, negatives clipped to 0
    axes: np.ndarray           # (d, d), one unit axis per row, descending eigenvalue
    rows: int

    def ratios(self) -> list[float | None]:
        total = float(self.eigenvalues.sum())
        if total <= 0:
            return [None] * len(self.eigenvalues)
        return [float(v / total) for v in self.eigenvalues]

    def score_columns(self, k: int, prefix: str = "PCA") -> list:
        """Column expressions for the centred, unwhitened scores on the k leading axes."""
        cols = []
        for j in range(k):
            expr = None
            for f, mean, w in zip(self.features, self.means, self.axes[j]):
                term = (F.col(f).cast("double") - F.lit(float(mean))) * F.lit(float(w))
                expr = term if expr is None else expr + term
            cols.append(expr.alias(f"{prefix}{j + 1}"))
        return cols

    def transform(self, df: DataFrame, k: int = 7, key: str = "name") -> DataFrame:
        return df.select(key, *self.score_columns(k))


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every feature present (NaN counts as missing)."""
    cond = None
    for c in features:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def fit_pca(df: DataFrame, features: Sequence[str] = FEATURES) -> PcaModel:
    """Principal axes of ``features`` over complete rows, with means and eigenvalues.

    One aggregate gives the means and the sample variances (whose sum is the
    total variance); MLlib's PCA gives the axes and the share of variance of
    each, from a covariance matrix it builds in one tree aggregate. Each axis
    is signed so that its largest-magnitude loading is positive.
    """
    from pyspark.ml.feature import PCA as MLlibPCA
    from pyspark.ml.feature import VectorAssembler

    features = tuple(features)
    d = len(features)
    data = complete_rows(df, features).select(*[F.col(c).cast("double").alias(c) for c in features])
    stats = data.agg(F.count(F.lit(1)), *[F.avg(c) for c in features],
                     *[F.var_samp(c) for c in features]).first()
    n = int(stats[0])
    if n == 0:
        raise ValueError("PCA needs at least one row with every feature present")
    means = np.array([float(stats[1 + i]) for i in range(d)])
    total = float(sum(float(stats[1 + d + i] or 0.0) for i in range(d)))
    if n < 2 or total <= 0:
        return PcaModel(features, means, np.zeros(d), np.eye(d), n)
    vectors = VectorAssembler(inputCols=list(features), outputCol="__v").transform(data)
    model = MLlibPCA(k=d, inputCol="__v", outputCol="__pc").fit(vectors)
    ratios = np.clip(np.array(model.explainedVariance.toArray(), dtype=np.float64), 0.0, None)
    axes = model.pc.toArray().T.copy()
    for j in range(d):
        lead = int(np.argmax(np.abs(axes[j])))
        if axes[j, lead] < 0:
            axes[j] = -axes[j]
    return PcaModel(features, means, ratios * total, axes, n)


def variance_table(spark: SparkSession, model: PcaModel) -> DataFrame:
    """One row per component: Component (from 1) and its share of the total variance."""
    rows = [(i + 1, r) for i, r in enumerate(model.ratios())]
    schema = T.StructType([T.StructField("Component", T.IntegerType()),
                           T.StructField("ratio", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def cumulative_variance(ratios: DataFrame, places: int = 6) -> DataFrame:
    """Component, Explained Variance (rounded) and the running sum of the unrounded ratios.

    The table has one row per feature, so a single ordered window partition is
    bounded by the feature count, not by the data.
    """
    from pyspark.sql import Window

    from courtside.functions.numbers import round_half_even

    w = Window.orderBy("Component").rowsBetween(Window.unboundedPreceding, 0)
    return ratios.select(
        "Component",
        round_half_even("ratio", places).alias("Explained Variance"),
        F.sum("ratio").over(w).alias("Cumulative Explained Variance"),
    )


def components_for_variance(cumulative: DataFrame, threshold: float = 0.95,
                            components: int = 16) -> DataFrame:
    """The fewest components whose cumulative share reaches ``threshold``.

    When the shares never reach it, all ``components`` are needed.
    """
    cum = F.col("Cumulative Explained Variance")
    pair = F.struct(F.col("Component").alias("c"), cum.alias("v"))
    picked = cumulative.agg(
        F.min(F.when(cum >= F.lit(threshold), pair)).alias("b"),
        F.max(pair).alias("t"),
    )
    return picked.select(
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(F.col("b.c"), F.lit(components)).cast("int").alias("components"),
        F.coalesce(F.col("b.v"), F.col("t.v")).alias("cumulative"),
    )
