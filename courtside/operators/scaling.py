"""Min-max scaling of the model features.

Fitting is one global aggregate (min and max of every feature, partial
aggregation map-side); only those 2 x 16 numbers reach the driver. Applying
the fit is plain column arithmetic with literals, inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.columns import FEATURES


@dataclass(frozen=True)
class MinMaxModel:
    features: tuple[str, ...]
    minima: tuple[float | None, ...]
    maxima: tuple[float | None, ...]

    def ranges(self) -> list[float | None]:
        return [None if lo is None or hi is None else hi - lo
                for lo, hi in zip(self.minima, self.maxima)]

    def transform(self, df: DataFrame, key: str = "name") -> DataFrame:
        """(x - min) / (max - min) per feature; a zero range gives 0 and NULL stays NULL.

        Values outside the fitted range scale outside 0..1, as they should
        when the model is applied to new rows.
        """
        cols = []
        for c, lo, rng in zip(self.features, self.minima, self.ranges()):
            x = F.col(c).cast("double")
            if lo is None:
                scaled = F.lit(None).cast("double")
            elif rng == 0:
                scaled = F.when(x.isNotNull(), F.lit(0.0))
            else:
                scaled = (x - F.lit(lo)) / F.lit(rng)
            cols.append(scaled.alias(c))
        return df.select(key, *cols)


def fit_minmax(df: DataFrame, features: Sequence[str] = FEATURES) -> MinMaxModel:
    """Fit minima and maxima over all non-NULL values of every feature."""
    aggs = []
    for c in features:
        aggs += [F.min(F.col(c).cast("double")), F.max(F.col(c).cast("double"))]
    row = df.agg(*aggs).first()
    minima = tuple(row[2 * i] for i in range(len(features)))
    maxima = tuple(row[2 * i + 1] for i in range(len(features)))
    return MinMaxModel(tuple(features), minima, maxima)


def minmax_scale(df: DataFrame, features: Sequence[str] = FEATURES,
                 key: str = "name") -> DataFrame:
    """Scale every feature of ``df`` to 0..1 over its own rows."""
    return fit_minmax(df, features).transform(df, key)
