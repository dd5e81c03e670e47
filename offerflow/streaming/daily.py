"""Each day's exposure and clicks per offer, published once from the live stream when the day closes.

A day stays open for some days of grace after its end, by the time at which impressions are received. Whether an
impression is late can be read off its own row, so late ones go to a table of their own and never reach the counts.
The others are counted in daily windows behind a watermark as long as the grace: impressions are received no earlier
than they are shown and come in order of receipt, so a window never closes before its last row that counts. Closed
days leave the state, which therefore holds a few days however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.functions.columns import LOG_ORIGIN_MICROS, MICROS_PER_DAY, log_day
from offerflow.operators.catalog import Offer
from offerflow.sources.store import read_if_exists
from offerflow.streaming.ingest import ingested_schema
from offerflow.streaming.runner import file_stream, heartbeat_stream, run_available

GRACE_DAYS = 2
CLOSED = "day int, offer_id string, exposures bigint, clicks bigint, share double"
LATE = "event_id bigint, day int, offer_id string, click int, ts timestamp, received_at timestamp"


def is_late(grace_days: int = GRACE_DAYS) -> Column:
    """Whether an impression was received when its day had closed, or later."""
    closes = (log_day("ts").cast("long") + 1 + grace_days) * MICROS_PER_DAY + LOG_ORIGIN_MICROS
    return F.unix_micros("received_at") >= closes


def closed_days(clean_imps: DataFrame, offers: list[Offer], heartbeats: DataFrame | None = None, grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per closed day and catalog offer, in append mode. A heartbeat moves time on without being counted."""
    rows = clean_imps.where(~is_late(grace_days)).select("ts", "offer_id", "click")
    if heartbeats is not None:
        rows = rows.unionByName(heartbeats.select(F.col("event_time").alias("ts")), allowMissingColumns=True)
    counts = []
    for o in offers:
        shown = F.col("offer_id") == o.offer_id
        counts += [F.count_if(shown).alias(f"shown_{o.arm_index}"), F.count_if(shown & (F.col("click") == 1)).alias(f"clicked_{o.arm_index}")]
    days = rows.withWatermark("ts", f"{int(grace_days)} days").groupBy(F.window("ts", "1 day")).agg(F.count("offer_id").alias("total"), *counts)
    cells = [F.struct(F.lit(o.offer_id).alias("offer_id"), F.col(f"shown_{o.arm_index}").alias("exposures"), F.col(f"clicked_{o.arm_index}").alias("clicks"),
                      (F.col(f"shown_{o.arm_index}") / F.col("total")).alias("share")) for o in offers]
    return days.where("total > 0").select(log_day("window.start").alias("day"), F.inline(F.array(*cells)))


def start_daily_close(spark: SparkSession, ingested_dir: str, heartbeat_dir: str, offers: list[Offer], out_dir: str, checkpoint: str,
                      grace_days: int = GRACE_DAYS, max_files_per_trigger: int | None = None) -> None:
    """Publish the days that have closed to ``closed`` and new late impressions to ``late`` below ``out_dir``.

    Both resume from ``checkpoint``, neither losing nor repeating rows.
    """
    def clean() -> DataFrame:
        return file_stream(spark, ingested_dir, ingested_schema(), max_files_per_trigger).where("status = 'clean'")

    streams = {"closed": closed_days(clean(), offers, heartbeat_stream(spark, heartbeat_dir), grace_days),
               "late": clean().where(is_late(grace_days)).select("event_id", log_day("ts").alias("day"), "offer_id", "click", "ts", "received_at")}
    for name, stream in streams.items():
        run_available(stream.writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", f"{checkpoint}/{name}").option("path", f"{out_dir}/{name}"))


def daily_report(spark: SparkSession, out_dir: str, offers: list[Offer]) -> DataFrame:
    """Every closed day's figures per offer with the impressions that came too late; days with late ones only have zeros."""
    def table(name: str, schema: str) -> DataFrame:
        found = read_if_exists(spark, f"{out_dir}/{name}", schema)
        return spark.createDataFrame([], schema) if found is None else found

    late = table("late", LATE).groupBy("day", "offer_id").agg(F.count(F.lit(1)).alias("late"))
    closed = table("closed", CLOSED)
    every = closed.select("day").union(late.select("day")).distinct().select("day", F.explode(F.array(*[F.lit(o.offer_id) for o in offers])).alias("offer_id"))
    return every.join(closed, ["day", "offer_id"], "left").join(late, ["day", "offer_id"], "left").fillna(
        0, ["exposures", "clicks", "share", "late"]).select("day", "offer_id", "exposures", "clicks", "share", "late")
