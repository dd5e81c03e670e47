"""Partitioned Parquet tables in the shared folder: idempotent appends and typed read-back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None):
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path raises here
        return df
    except AnalysisException:
        return None


def append_new(df: DataFrame, path: str, key: list[str], partition_by: str | None = None) -> int:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Re-running with the same input appends nothing. When the table is partitioned, only the
    partitions present in the new rows are read for the key check (partition pruning).
    Returns the number of partitions touched.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    new = df
    touched = 0
    if existing is not None:
        keys = existing.select(*key, *([partition_by] if partition_by else []))
        if partition_by:
            parts = [r[0] for r in df.select(partition_by).distinct().collect()]
            touched = len(parts)
            keys = keys.filter(F.col(partition_by).isin(parts))
        new = df.join(keys.select(*key).distinct(), key, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return touched


def append_file(df: DataFrame, path: str) -> None:
    """Append all rows of a small result as one file, so that a stopped run adds nothing.

    The rows are still computed in many tasks and only then brought together: one task for everything would
    hold the memory of every partition's aggregate at once.
    """
    df.repartition(1).write.mode("append").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write a table partitioned by ``partition_by``; rewrites only the partitions present."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition_by).parquet(path)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None,
               where=None) -> DataFrame:
    """Read a (partitioned) table back with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.filter(where)
    return df.select(*(columns or [f.name for f in schema.fields]))
