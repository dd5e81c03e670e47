"""Evaluation cases as JSON Lines: nested contexts and criteria written and read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerflow.schemas import GOLDEN_CASES


def write_cases(cases: DataFrame, path: str) -> None:
    """One JSON object per line; NULL fields are written as nulls, so they read back as NULL."""
    cases.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_cases(spark: SparkSession, path: str) -> DataFrame:
    """Cases read with their declared schema; blank lines are skipped."""
    return spark.read.schema(GOLDEN_CASES).option("mode", "FAILFAST").json(path) \
        .select(*[f.name for f in GOLDEN_CASES.fields])
