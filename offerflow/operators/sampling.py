"""Seeded sampling that does not depend on partitioning: keyed uniforms instead of rand()."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.columns import keyed_uniform


def dense_index(keys: DataFrame, key: str) -> DataFrame:
    """Number the distinct keys 0..N-1 in key order without a single-partition window.

    A range-partitioned sort gives each task a contiguous run of keys; per-task counts (one
    row per partition) give the offsets, so the rank is exact whatever the partitioning.
    """
    ordered = keys.select(key).distinct().orderBy(key)
    tagged = ordered.select(key, F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mono"))
    # The partition tags are only stable within one computation, so freeze them once in
    # the shared checkpoint folder before they are counted and joined back.
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mono").alias("_m0"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return tagged.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid").select(
        key, (F.col("_off") + F.col("_mono") - F.col("_m0")).alias("idx"))


def sample_with_replacement(keys: DataFrame, n: int | None, seed: int) -> DataFrame:
    """n independent uniform draws (draw 0..n-1) of a key, with replacement."""
    spark = keys.sparkSession
    indexed = dense_index(keys, "prospect_id")
    total = indexed.count()
    if n is None:
        n = total
    if total == 0 or n <= 0:
        return spark.createDataFrame([], "draw bigint, prospect_id bigint")
    draws = spark.range(n).withColumnRenamed("id", "draw")
    pick = F.floor(keyed_uniform(f"sample:{seed}", "draw") * F.lit(float(total))).cast("long")
    draws = draws.withColumn("idx", F.least(pick, F.lit(total - 1)))
    return draws.join(indexed, "idx").select("draw", "prospect_id")


def assign_uniform(eligible: DataFrame, seed: int) -> DataFrame:
    """Pick one eligible offer uniformly per prospect; propensity = 1 / n_eligible."""
    u = keyed_uniform(f"assign:{seed}", "prospect_id")
    pos = (F.floor(u * F.col("n_eligible")) + 1).cast("int")
    return eligible.filter(F.col("n_eligible") > 0).select(
        "prospect_id", F.element_at("eligible", pos).alias("offer_id"), "n_eligible",
        (F.lit(1.0) / F.col("n_eligible")).alias("propensity"))
