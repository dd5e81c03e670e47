"""Daily drift of the live impression stream against frozen reference edges.

The reference window's quantile edges and bin shares are computed once in batch and frozen.
The stream joins each clean impression to its prospect's context, bins every feature on the
frozen edges and counts (day, feature, bin); the aggregate has days x features x bins rows.
Each micro-batch turns the counts into a PSI per day and feature and publishes a snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.functions.columns import log_day
from offerflow.operators import drift, joins
from offerflow.operators.features import FEATURE_NAMES
from offerflow.streaming import ingest as stream_ingest
from offerflow.streaming.runner import file_stream, run_available
from offerflow.streaming.stats import _snapshot_path

ALERT_AT = 0.25


def frozen_reference(windowed: DataFrame, bins: int = 10,
                     save: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> tuple[DataFrame, DataFrame]:
    """(edges per feature, reference share per feature and bin) from a windowed batch log.

    Both come from one count per feature and value; ``save`` may store it, so that the log is read once.
    """
    counts = save("reference_counts", drift.feature_long(windowed.filter(F.col("window") == "reference")))
    edges = drift.reference_edges(counts, bins)
    shares = drift.bin_shares(counts, edges, bins)
    return edges, shares.select("feature", "bin", F.col("share").alias("r"))


def binned_cells(stream: DataFrame, edges_by_feature: dict[str, list[float]]) -> DataFrame:
    """(day, feature, bin) per impression and feature, bins from the frozen inner edges."""
    cells = []
    for i, name in enumerate(FEATURE_NAMES):
        edges = edges_by_feature[name]
        value = F.get(F.col("features"), i)
        count_le = sum((F.when(F.lit(float(e)) <= value, F.lit(1)).otherwise(F.lit(0)) for e in edges), F.lit(0))
        cells.append(F.struct(F.lit(name).alias("feature"), count_le.alias("bin")))
    return stream.select(log_day(F.col("ts")).alias("day"), F.inline(F.array(*cells)))


def start_drift(spark: SparkSession, ingested_dir: str, contexts: DataFrame, edges: DataFrame,
                reference_shares: DataFrame, first_day: float, out_dir: str, checkpoint: str,
                bins: int = 10, max_files_per_trigger: int | None = None, hot_prospects: list | None = None):
    """Run the daily drift stream over what the ingest sink holds now.

    ``hot_prospects`` are joined to their contexts by broadcast, as in the batch jobs.
    """
    edge_rows = edges.limit(len(FEATURE_NAMES) + 1).collect()
    frozen = {r.feature: list(r.edges) for r in edge_rows}
    ref = reference_shares.collect()
    ref_rows = [(r.feature, int(r.bin), float(r.r)) for r in ref]

    imps = file_stream(spark, ingested_dir, stream_ingest.ingested_schema(), max_files_per_trigger) \
        .filter((F.col("status") == "clean") & (F.col("day") >= F.lit(first_day)))
    joined = joins.split_hot_join(imps.select("prospect_id", "ts"), contexts.select("prospect_id", "features"),
                                  "prospect_id", "inner", keys=hot_prospects or [])
    counts = binned_cells(joined, frozen).groupBy("day", "feature", "bin").agg(F.count(F.lit(1)).alias("cnt"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.persist()
        ref_df = s.createDataFrame(ref_rows, "feature string, bin int, r double")
        sizes = batch.groupBy("day", "feature").agg(F.sum("cnt").alias("n"))
        grid = sizes.join(F.broadcast(ref_df), "feature")
        full = grid.join(batch, ["day", "feature", "bin"], "left")
        c = F.greatest(F.coalesce(F.col("cnt"), F.lit(0)) / F.col("n"), F.lit(drift.FLOOR))
        psi = full.groupBy("day", "feature", "n").agg(F.sum((c - F.col("r")) * F.ln(c / F.col("r"))).alias("psi"))
        psi.select("day", "feature", F.col("n").cast("long").alias("n"), "psi",
                   (F.col("psi") >= ALERT_AT).alias("alert")) \
            .coalesce(1).write.mode("overwrite").parquet(_snapshot_path(out_dir, batch_id))
        batch.unpersist()

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    return run_available(writer)
