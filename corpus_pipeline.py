"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all documents that the one
before kept, and returns the columns of documents; the last returns packed
pieces. Stages read side tables (labels, benchmark items) from the folder.
Rows without doc_id can't be told apart: they pass the stages that decide by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import documents, stored
from courtside.llm.decontamination import benchmark_hits
from courtside.llm.line_dedup import drop_repeated_lines
from courtside.llm.packing import default_tokenizer, packed_documents
from courtside.llm.simhash import near_duplicates
from courtside.llm.toxicity import held_out, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    toxic = toxicity_scores(docs, labels).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that three or more documents share, except from the newest of them."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("spans") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of up to 4096 tokens."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
