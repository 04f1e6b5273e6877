"""The stored tables: append-only tables of loaded rows, in a Parquet folder or a database.

Both stores have ``read``, ``append`` and ``overwrite``:

* ``ParquetStore`` keeps each table in a folder of Parquet files under a root
  folder (local, HDFS or an object store). An append of a run goes to its own
  ``run_id=...`` partition and replaces only that partition, so repeating the
  append of a run after a failure never duplicates rows. ``write_run`` writes
  several tables as one unit: readers see its rows only once all are written,
  and a committed unit isn't written again.
* ``JdbcStore`` reads and appends over JDBC, with a partitioned parallel scan. A
  repeated append adds its rows again, so the loader doesn't write to it.

Both match columns by name on append: a table column the new rows lack is
filled with NULL, and a new column the table lacks is an error.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_COLUMN = "run_id"


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by name: missing columns are NULL, extra ones are an error."""
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the stored table: {extra}")
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_batches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows plus new rows, columns matched by name, duplicates kept (UNION ALL).

    A column missing on one side is NULL there.
    """
    return stored.unionByName(new, allowMissingColumns=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


class ParquetStore:
    """Tables as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def _exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))

    def exists(self, table: str) -> bool:
        """Whether any run has written rows to the table."""
        fs, jvm = self._fs()
        return bool(fs.globStatus(jvm.org.apache.hadoop.fs.Path(self.path(table), f"{RUN_COLUMN}=*")))

    def read_run(self, table: str, run_id: str, schema: T.StructType) -> DataFrame:
        """The rows that one run wrote to a table; none if it wrote nothing."""
        path = os.path.join(self.path(table), f"{RUN_COLUMN}={run_id}")
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        df = reader.parquet(self.path(table))
        if stopped := self._unfinished(table):
            df = df.where(~F.col(RUN_COLUMN).cast("string").isin(stopped))
        cols = [c for c in df.columns if c != RUN_COLUMN]
        df = df.select(*cols)
        return align_to(df, schema) if schema is not None else df

    def append(self, table: str, df: DataFrame, run_id: str,
               schema: T.StructType | None = None) -> None:
        """Write the rows of one run; repeating the same run replaces its rows."""
        if schema is None and self.exists(table):
            schema = self.read(table).schema
        rows = align_to(df, schema) if schema is not None else df
        (rows.withColumn(RUN_COLUMN, F.lit(run_id))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN_COLUMN)
         .parquet(self.path(table)))

    def run_rows(self, table: str, run_id: str) -> int:
        """Rows a run wrote to a table (0 when it wrote none); read from file footers."""
        path = os.path.join(self.path(table), f"{RUN_COLUMN}={run_id}")
        if not self._exists(path):
            return 0
        return self.spark.read.parquet(path).count()

    def overwrite(self, table: str, df: DataFrame, run_id: str = "overwrite") -> None:
        (df.withColumn(RUN_COLUMN, F.lit(run_id))
         .write.mode("overwrite").partitionBy(RUN_COLUMN).parquet(self.path(table)))

    def _marker(self, run_id: str, table: str) -> str:
        return os.path.join(self.root, "_commits", run_id, table)

    def committed(self, run_id: str, table: str) -> bool:
        return self._exists(self._marker(run_id, table))

    def mark_committed(self, run_id: str, table: str) -> None:
        self._touch(self._marker(run_id, table))

    def _touch(self, path: str) -> None:
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(path), True).close()

    def _unfinished(self, table: str) -> list[str]:
        """Runs that began to write to a table as part of a unit and never committed it."""
        fs, jvm = self._fs()
        begun = fs.globStatus(jvm.org.apache.hadoop.fs.Path(self.root, f"_begun/*/*/{table}")) or []
        units = [found.getPath().getParent() for found in begun]
        return [u.getParent().getName() for u in units if not self.committed(u.getParent().getName(), u.getName())]

    def write_run(self, run_id: str, unit: str, tables: dict[str, DataFrame]) -> None:
        """Append the rows of one run to several tables as a unit.

        A run that stops halfway stays invisible to ``read``. Repeating it under
        its id replaces what it wrote; once committed, it isn't written again.
        """
        if self.committed(run_id, unit):
            return
        for table in tables:
            self._touch(os.path.join(self.root, "_begun", run_id, unit, table))
        for table, rows in tables.items():
            self.append(table, rows, run_id, rows.schema)
        self.mark_committed(run_id, unit)


class JdbcStore:
    """Tables in a database reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def read(self, table: str, schema: T.StructType | None = None,
             column: str | None = None, lower: int | None = None, upper: int | None = None,
             partitions: int | None = None) -> DataFrame:
        """Read a whole table, in parallel slices over a numeric column when one is given.

        Spark splits [lower, upper) into ``partitions`` strides; the first and
        last slices are open-ended and NULLs go to the first, so every row is
        read exactly once whatever the bounds.
        """
        if column is not None:
            df = self.spark.read.jdbc(self.url, table, column=column, lowerBound=lower,
                                      upperBound=upper, numPartitions=partitions,
                                      properties=self.properties)
        else:
            df = self.spark.read.jdbc(self.url, table, properties=self.properties)
        return align_to(df, schema) if schema is not None else df

    def append(self, table: str, df: DataFrame, run_id: str = "",
               schema: T.StructType | None = None) -> None:
        rows = align_to(df, schema) if schema is not None else df
        rows.write.jdbc(self.url, table, mode="append", properties=self.properties)

    def overwrite(self, table: str, df: DataFrame, run_id: str = "") -> None:
        df.write.jdbc(self.url, table, mode="overwrite", properties=self.properties)


def export_by_season(df: DataFrame, path: str, column: str = "flag") -> None:
    """Write a table partitioned by season label, replacing the folder's content.

    Each label gets its own folder, so a filter on the label reads only its part.
    """
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a partitioned export back with the original column order."""
    return spark.read.parquet(path).select(*columns)
