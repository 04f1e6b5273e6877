"""What a player's statistics earn in the same season's market: one ridge regression per season."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.columns import FEATURES


def expected_salary(mart: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """flag, player, team, salary, expected, ratio for every line with a salary and all features.

    Per season, each feature is scaled to 0..1, and weights and an intercept
    minimise the squared errors of the logarithm of salary plus the squared
    weights. ``ratio`` is salary over expected pay.

    Each task adds up products of the columns per season. These sums, a few
    hundred numbers a season, are all that is shuffled to solve a season's equations.
    Each season's few numbers then go to the rows, which stay where they are.
    """
    values = [F.col(c).cast("double") for c in features]
    usable = F.col("salary") > 0
    for value in values:
        usable &= value.isNotNull() & ~F.isnan(value)
    rows = mart.where(usable)
    ends = rows.groupBy(F.col("flag").alias("of")).agg(
        F.array(*[F.min(v) for v in values]).alias("low"), F.array(*[F.max(v) - F.min(v) for v in values]).alias("span"))
    scaled = F.zip_with(F.array(*values), F.arrays_zip("low", "span"),
                        lambda x, end: F.when(end["span"] > 0, (x - end["low"]) / end["span"]).otherwise(0.0))
    rows = rows.join(F.broadcast(ends), F.col("flag") == F.col("of")).select("flag", "player", "team", "salary", scaled.alias("x"))
    n = len(features)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for flag, part in batch.groupby("flag"):
                table = np.column_stack([np.ones(len(part)), np.stack(part["x"].to_numpy()), np.log(part["salary"])])
                sums[flag] = sums.get(flag, 0) + table.T @ table
        for flag, total in sums.items():
            yield pd.DataFrame({"flag": flag, "cell": np.arange(total.size), "total": total.ravel()})

    def solve(cells: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((n + 2, n + 2))
        total.ravel()[cells["cell"]] = cells["total"]
        products, aims = total[:-1, :-1] + np.diag([0.0] + [1.0] * n), total[:-1, -1]
        return pd.DataFrame({"of": [cells["flag"].iloc[0]], "weights": [np.linalg.solve(products, aims)]})

    weights = (rows.select("flag", "salary", "x").mapInPandas(multiply, "flag string, cell int, total double")
               .groupBy("flag", "cell").agg(F.sum("total").alias("total"))
               .groupBy("flag").applyInPandas(solve, "of string, weights array<double>"))
    fitted = F.aggregate(F.zip_with("x", F.slice("weights", 2, n), lambda x, w: x * w), F.get("weights", F.lit(0)), lambda a, b: a + b)
    return rows.join(F.broadcast(weights), F.col("flag") == F.col("of")).withColumn("expected", F.exp(fitted)).select(
        "flag", "player", "team", "salary", "expected", (F.col("salary") / F.col("expected")).alias("ratio"))
