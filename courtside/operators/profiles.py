"""Player profiles for segmentation: season filter, per-player means, minutes filter, features.

Scale: one hash aggregate by player name builds all profiles; partial
aggregation runs map-side, so a name that holds a large share of the stat
lines costs one partial row per task, never a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.columns import FEATURES, SEGMENT_SEASONS, STATS_VALUE_COLUMNS
from courtside.functions.numbers import nan_to_null, round_half_even
from courtside.functions.text import encode_position, strip_team_suffix

# Profile columns after the name: every numeric stats column, with pos encoded.
PROFILE_COLUMNS = [c for c in STATS_VALUE_COLUMNS if c not in ("name", "flag")]


def filter_seasons(stats: DataFrame, seasons: Sequence[str] = SEGMENT_SEASONS) -> DataFrame:
    """Stat lines of the given season labels (exact, case-sensitive); repeated rows kept."""
    return stats.where(F.col("flag").isin(list(seasons)))


def filter_regular_season(stats: DataFrame, prefix: str = "Season") -> DataFrame:
    """Stat lines whose label starts with 'Season' (case-sensitive): regular seasons only."""
    return stats.where(F.col("flag").startswith(prefix))


def player_profiles(stats: DataFrame, seasons: Sequence[str] = SEGMENT_SEASONS,
                    places: int = 2) -> DataFrame:
    """One profile per player name: the unweighted mean of every numeric column.

    The name loses its team token, NULL names are left out, pos is encoded as
    1..7, NaN counts as missing, and every mean is rounded half to even.
    Namesakes and traded players merge, as the names compare exactly.
    """
    lines = filter_seasons(stats, seasons).where(F.col("name").isNotNull())
    values = []
    for c in PROFILE_COLUMNS:
        if c == "pos":
            v = encode_position("pos").cast("double")
        else:
            v = nan_to_null(F.col(c).cast("double"))
        values.append(v.alias(c))
    lines = lines.select(strip_team_suffix("name").alias("name"), *values)
    aggs = [round_half_even(F.avg(c), places).alias(c) for c in PROFILE_COLUMNS]
    return lines.groupBy("name").agg(*aggs)


def filter_min_minutes(profiles: DataFrame, threshold: float = 400.0) -> DataFrame:
    """Profiles with gp * minutes above the threshold, strictly, on the rounded means."""
    return profiles.where(F.col("gp") * F.col("minutes") > F.lit(threshold))


def select_features(profiles: DataFrame, features: Sequence[str] = FEATURES,
                    key: str = "name") -> DataFrame:
    """The key and the model features, in model order."""
    return profiles.select(key, *features)


def kept_profiles(stats: DataFrame) -> DataFrame:
    """Profiles of the segmentation seasons that pass the minutes filter."""
    return filter_min_minutes(player_profiles(stats))
