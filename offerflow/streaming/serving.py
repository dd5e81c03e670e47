"""Serving over the request stream: validate, decide, audit; restartable without loss or repeats.

Repeated requests are exact copies, so they get the same decision: copies in one micro-batch are
dropped there, and copies in different ones when the outputs are read. The stream so needs no
state and no watermark, and requests are answered however late they land. Each micro-batch is decided with the frozen
model inlined as literals (no shuffle) and written three ways: decisions, rejections with
their reasons, and audit records. Every output folder is keyed by the batch id and written
in overwrite mode, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.operators import requests as req_ops
from offerflow.operators.catalog import Offer
from offerflow.schemas import DECISION_REQUESTS
from offerflow.streaming.runner import run_available, table_stream


def start_serving(spark: SparkSession, source_dir: str, std: dict, offers: list[Offer], model,
                  policy_version: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    raw = table_stream(spark, source_dir, DECISION_REQUESTS, max_files_per_trigger)
    checked = req_ops.checked_requests(raw, deduplicate=False)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["request_id"]).persist()
        try:
            decided = req_ops.decide_requests(batch, std, offers, model, policy_version)
            decided.select(*req_ops.SERVE_COLUMNS).write.mode("overwrite") \
                .parquet(f"{out_dir}/decisions/batch_id={batch_id}")
            req_ops.rejections(batch).write.mode("overwrite") \
                .parquet(f"{out_dir}/rejected/batch_id={batch_id}")
            req_ops.audit_records(decided).write.mode("overwrite") \
                .parquet(f"{out_dir}/audit/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_available(writer)


def decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/decisions").select(*req_ops.SERVE_COLUMNS).dropDuplicates(["request_id"])


def rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejected").drop("batch_id").distinct()


def audit(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/audit").drop("batch_id").dropDuplicates(["audit_id"])
