"""Arm and ridge statistics kept current as reward labels arrive.

Both are streaming aggregates keyed by offer (one state row per catalog offer), emitted in
complete mode so each micro-batch sees the full, small table. ``foreachBatch`` fills in
never-shown offers, solves the ridge model and publishes a snapshot keyed by the batch id;
a replayed batch overwrites its own snapshot, so restarts never publish twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.operators import joins, policies
from offerflow.operators.catalog import Offer, offers_frame
from offerflow.streaming import rewards as stream_rewards
from offerflow.streaming.runner import file_stream, run_available

REWARD_EVENTS_SCHEMA = stream_rewards.OUTPUT


def label_stream(spark: SparkSession, rewards_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The label rows of the reward sink, read as a stream through its commit log."""
    return file_stream(spark, rewards_dir, REWARD_EVENTS_SCHEMA, max_files_per_trigger) \
        .filter(F.col("kind") == "label")


def _snapshot_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id}"


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The snapshot of the highest batch id."""
    snaps = spark.read.parquet(out_dir)
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.filter(F.col("batch_id") == last).drop("batch_id")


def start_arm_stats(spark: SparkSession, rewards_dir: str, offers: list[Offer], out_dir: str,
                    checkpoint: str, max_files_per_trigger: int | None = None):
    counts = label_stream(spark, rewards_dir, max_files_per_trigger).groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("conversion").alias("_s"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        grid = offers_frame(batch.sparkSession, offers).select("offer_id", "arm_index")
        n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
        s = F.coalesce(F.col("_s"), F.lit(0)).cast("long")
        snap = grid.join(F.broadcast(batch), "offer_id", "left").select(
            "offer_id", n.alias("n"), s.alias("successes"),
            F.when(n == 0, F.lit(0.0)).otherwise(s / n).alias("mean"))
        snap.coalesce(1).write.mode("overwrite").parquet(_snapshot_path(out_dir, batch_id))

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    return run_available(writer)


def start_linear_stats(spark: SparkSession, rewards_dir: str, contexts: DataFrame, offers: list[Offer],
                       out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       hot_prospects: list | None = None):
    """Ridge sums per offer over labels joined to their contexts (a stream-static join).

    ``hot_prospects`` (keys known to hold a large share of the log) are joined against a
    broadcast of their few context rows, so no task receives all of a hot key's rows.
    """
    labelled = label_stream(spark, rewards_dir, max_files_per_trigger).select("prospect_id", "offer_id", "conversion")
    joined = joins.split_hot_join(labelled, contexts.select("prospect_id", "features"), "prospect_id", "inner",
                                  keys=hot_prospects or [])
    sums = policies.linear_sums(joined)

    def publish(batch: DataFrame, batch_id: int) -> None:
        grid = offers_frame(batch.sparkSession, offers).select("offer_id", "arm_index")
        full = grid.join(F.broadcast(batch), "offer_id", "left")
        stats = policies.stats_arrays(full).withColumns({"_a": F.col("a"), "_b": F.col("b")})
        solved = policies.solve_linear(stats).select("offer_id", "n", F.col("_a").alias("a"), F.col("_b").alias("b"), "theta")
        solved.coalesce(1).write.mode("overwrite").parquet(_snapshot_path(out_dir, batch_id))

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    return run_available(writer)
