"""Verify data files against a manifest of pinned SHA-256 digests.

Only the files the manifest names are read: existence is asked of each path's file system
on the driver (one metadata call per manifest entry, no data), and the digests of the
existing files are computed on the executors from a ``binaryFile`` scan, one file per row.
The manifest is then left-joined to the digests, so a missing file shows as failed rather
than disappearing. ``binaryFile`` holds a file in one row, so files must stay under 2 GiB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The fully qualified path and whether it exists as a file."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(jpath).toString()
    return qualified, bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def file_digests(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, length, sha256) of the given files, hashed on the executors."""
    if not paths:
        return spark.createDataFrame([], "path string, length bigint, sha256 string")
    files = spark.read.format("binaryFile").load(paths)
    return files.select("path", "length", F.sha2(F.col("content"), 256).alias("sha256"))


def verify_manifest(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per manifest entry (path, sha256): actual digest, status and passed.

    status is 'ok', 'mismatch' or 'missing'; a missing file fails.
    """
    entries = manifest.select("path", F.lower(F.trim("sha256")).alias("expected")).distinct()
    paths = sorted({r.path for r in entries.select("path").distinct().collect()})
    located = [(p, *_qualified(spark, p)) for p in paths]
    where = spark.createDataFrame(located, "path string, qualified string, present boolean")
    digests = file_digests(spark, sorted({q for _, q, present in located if present}))
    joined = entries.join(F.broadcast(where), "path", "left") \
        .join(digests.withColumnRenamed("path", "qualified"), "qualified", "left")
    status = (F.when(F.col("sha256").isNull(), F.lit("missing"))
              .when(F.col("sha256") == F.col("expected"), F.lit("ok"))
              .otherwise(F.lit("mismatch")))
    return joined.select("path", "expected", F.col("sha256").alias("actual"), "length",
                         status.alias("status"), (status == "ok").alias("passed"))
