"""Reading the project's tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside.columns import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``; known tables are read with their declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def crawl_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawl_pages")


def player_stats(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player_stats")


def player_salaries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player_salaries")


def player_injuries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player_injuries")
