"""Read the raw input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerflow.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of ``base_dir`` read with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, dir).impressions``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def read_raw_csv(spark: SparkSession, path: str, schema, sep: str = ";") -> DataFrame:
    """A delimited file with a header, read with an explicit schema (no inference pass).

    Column names with dots (``emp.var.rate``) are renamed with underscores, since Spark reads
    an unquoted dot as field access. The schema's fields are matched to the file's columns by
    position. Malformed rows fail the read rather than turning into NULLs.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("mode", "FAILFAST")
           .option("enforceSchema", True).schema(schema).csv(path))
    return raw.toDF(*[c.replace(".", "_") for c in raw.columns])
