"""Names and schemas shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen model features, in model order.
FEATURES = [
    "pts", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm",
    "fta", "ft_pct", "reb", "ast", "stl", "blk", "dd2", "td3",
]

# Playing positions and their numeric codes 1..7.
POSITIONS = ["PG", "SG", "SF", "PF", "C", "G", "F"]

# The six regular seasons used to build segmentation profiles.
SEGMENT_SEASONS = [
    "Season_Regular_2016_17",
    "Season_Regular_2017_18",
    "Season_Regular_2018_19",
    "Season_Regular_2019_20",
    "Season_Regular_2020_21",
    "Season_Regular_2021_22",
]

# Stats page headers whose stored column name is not just the lower-cased header.
STATS_HEADER_NAMES = {
    "FG%": "fg_pct",
    "3PM": "fg3m",
    "3PA": "fg3a",
    "3P%": "fg3_pct",
    "FT%": "ft_pct",
    "MIN": "minutes",
    "TO": "tov",
}

STATS_INT_COLUMNS = ["rk", "gp", "dd2", "td3"]
STATS_TEXT_COLUMNS = ["name", "pos", "flag"]

STATS_SCHEMA = T.StructType(
    [
        T.StructField("rk", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("gp", T.IntegerType()),
        *[
            T.StructField(c, T.FloatType())
            for c in [
                "minutes", "pts", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct",
                "ftm", "fta", "ft_pct", "reb", "ast", "stl", "blk", "tov",
            ]
        ],
        T.StructField("dd2", T.IntegerType()),
        T.StructField("td3", T.IntegerType()),
        T.StructField("per", T.FloatType()),
        T.StructField("flag", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
STATS_COLUMNS = [f.name for f in STATS_SCHEMA.fields]
STATS_VALUE_COLUMNS = [c for c in STATS_COLUMNS if c != "loaded_at"]
STATS_FLOAT_COLUMNS = [
    f.name for f in STATS_SCHEMA.fields if isinstance(f.dataType, T.FloatType)
]

SALARIES_SCHEMA = T.StructType(
    [
        T.StructField("Rank", T.StringType()),
        T.StructField("Player", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("current_salary_inflation", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
SALARIES_COLUMNS = [f.name for f in SALARIES_SCHEMA.fields]

INJURIES_SCHEMA = T.StructType(
    [
        T.StructField("player", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("injured_on", T.StringType()),
        T.StructField("returned", T.StringType()),
        T.StructField("days_missed", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
INJURIES_COLUMNS = [f.name for f in INJURIES_SCHEMA.fields]

CRAWL_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "crawl_pages": CRAWL_SCHEMA,
    "player_stats": STATS_SCHEMA,
    "player_salaries": SALARIES_SCHEMA,
    "player_injuries": INJURIES_SCHEMA,
}

# Rejected links, pages and rows of the three ingests.
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)
