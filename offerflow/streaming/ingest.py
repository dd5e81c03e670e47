"""Continuous ingest of the impression stream into the ingested-impressions table.

Row checks are the batch ingest's; repeated deliveries are dropped with state keyed by
event_id and kept for ``lateness`` of event time, which must exceed the latest arrival.
Clean and quarantined rows go to one exactly-once file sink partitioned by status and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.operators import ingest
from offerflow.operators.catalog import Offer
from offerflow.schemas import IMPRESSIONS
from offerflow.streaming.runner import run_available, table_stream

LATENESS = "31 days"

INGESTED_COLUMNS = ingest.CLEAN_IMPRESSION_COLUMNS + ["reasons", "status"]


def ingest_stream(raw: DataFrame, offers: list[Offer], lateness: str = LATENESS) -> DataFrame:
    """Screened impressions, one row per event_id, with ``status`` clean or quarantine."""
    norm = ingest.normalize_impressions(raw, offers)
    once = norm.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["event_id"])
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    return once.withColumn("status", status).select(*INGESTED_COLUMNS)


def start_ingest(spark: SparkSession, source_dir: str, offers: list[Offer], out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Run the ingest over everything in ``source_dir`` now; resumes from ``checkpoint``."""
    raw = table_stream(spark, source_dir, IMPRESSIONS, max_files_per_trigger)
    writer = (ingest_stream(raw, offers).writeStream.format("parquet").outputMode("append")
              .partitionBy("status", "day").option("checkpointLocation", checkpoint).option("path", out_dir))
    return run_available(writer)


def clean_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean impressions written so far, read through the sink's commit log."""
    return spark.read.parquet(out_dir).filter(F.col("status") == "clean") \
        .select(*ingest.CLEAN_IMPRESSION_COLUMNS)


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).filter(F.col("status") == "quarantine") \
        .select("event_id", "day", "offer_id", "reasons")


def ingested_schema():
    from pyspark.sql import types as T
    fields = {f.name: f for f in IMPRESSIONS.fields}
    out = [fields[c] if c in fields else T.StructField(c, T.IntegerType()) for c in ingest.CLEAN_IMPRESSION_COLUMNS]
    return T.StructType(out + [T.StructField("reasons", T.ArrayType(T.StringType())),
                               T.StructField("status", T.StringType())])
