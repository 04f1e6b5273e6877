"""Helpers shared by the operators on training text."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir

# For bytes.translate(): A-Z in lower case; ASCII characters that are neither letters nor digits become spaces.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) \
    + bytes(range(128, 256))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not used before, below the checkpoint folder that the whole cluster shares."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then neither repeat the work behind it nor lose it with an
    executor. The files stay for as long as the checkpoint folder does, as
    results that are computed later still read them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whole-number columns as text, on the way into pandas.

    pandas turns whole numbers into floats where one is missing, which changes those beyond 2^53.
    """
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def as_numbers(df: DataFrame, columns: list[str], kind: str = "long") -> DataFrame:
    """The columns of `as_text`, back from pandas, as whole numbers."""
    return df.withColumns({c: F.col(c).cast(kind) for c in columns})


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
