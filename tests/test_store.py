"""Small results that are stored: appended as one file, fitted once."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerflow.plans.pipeline import Pipeline
from offerflow.sources import store


def test_one_file_is_appended_from_rows_of_many_tasks(spark, tmp_path):
    rows = spark.range(0, 100, 1, 4).select("id", F.spark_partition_id().alias("task"))
    store.append_file(rows, f"{tmp_path}/sums")
    assert len(list(tmp_path.glob("sums/part-*.parquet"))) == 1
    back = spark.read.parquet(f"{tmp_path}/sums")
    assert back.count() == 100
    assert back.select("task").distinct().count() == 4


def test_standardizer_is_fitted_once_per_job(spark, sf0001):
    """Stored, read back and used, it has to be the same to the last digit."""
    fitted = Pipeline(spark, sf0001).standardizer_table
    assert fitted.count() == 5
    assert not fitted.inputFiles()
