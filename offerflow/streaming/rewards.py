"""Reward labels on a stream: delayed conversions meet their impressions, others close as 0.

Clicked impressions are joined to the conversion reports of their event that come at most 14 days
later; the first report labels the impression. Spark keeps both sides in state until the watermark
has passed the bound, then gives out the impressions that never converted. Unclicked impressions
cannot convert; they are labelled without state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow.functions.columns import epoch_day, log_day
from offerflow.operators.ingest import CENSOR_DAYS, screen_conversions
from offerflow.schemas import CONVERSIONS
from offerflow.streaming import ingest as stream_ingest
from offerflow.streaming.runner import file_stream, heartbeat_stream, run_available, table_stream, write_heartbeat

LATENESS = "31 days"

LABEL_COLUMNS = ["event_id", "day", "offer_id", "propensity", "click", "conversion", "reward_delay_days",
                 "reward_available_day", "censored"]

OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("event_id", T.LongType()),
    T.StructField("day", T.IntegerType()), T.StructField("prospect_id", T.LongType()),
    T.StructField("offer_id", T.StringType()), T.StructField("propensity", T.DoubleType()),
    T.StructField("click", T.IntegerType()), T.StructField("conversion", T.IntegerType()),
    T.StructField("reward_delay_days", T.IntegerType()),
    T.StructField("reward_available_day", T.IntegerType()), T.StructField("censored", T.BooleanType()),
])

#: Event id of heartbeat rows. Both inputs use the same one: in a batch that holds nothing else, Spark infers
#: from the join that the other side needs this id, and would filter a different one out below its watermark.
HEARTBEAT_ID = -(1 << 63)

_SHOWN = ["kind", "event_id", "ts", "day", "prospect_id", "offer_id", "propensity", "click"]


def _label(shown: DataFrame, converted_at) -> DataFrame:
    """Rows of OUTPUT from impressions and the time of their first conversion, NULL for none."""
    converted = converted_at.isNotNull()
    delay = F.coalesce(epoch_day(converted_at) - epoch_day("ts"), F.lit(CENSOR_DAYS))
    return shown.select("kind", "event_id", "day", "prospect_id", "offer_id", "propensity", "click",
                        converted.cast("int").alias("conversion"), delay.cast("int").alias("reward_delay_days"),
                        (F.col("day") + delay).cast("int").alias("reward_available_day"), (~converted).alias("censored"))


def reward_stream(clean_imps: DataFrame, conversions: DataFrame, heartbeats: DataFrame | None = None,
                  bound_days: int = CENSOR_DAYS, lateness: str = LATENESS) -> DataFrame:
    """One label per clean impression, in append mode.

    ``clean_imps`` must hold each event once (the ingest stream drops repeats). Impressions and
    reports each have a watermark, and Spark goes by the slower one: when a backlog is read in
    several batches, neither input can make rows of the other late. A heartbeat moves both on; it
    passes through as a row of kind ``heartbeat``.
    """
    imps = clean_imps.withColumn("kind", F.lit("label")).select(*_SHOWN)
    clicked = imps.filter(F.col("click") == 1)
    reports = conversions.select(F.col("event_id").alias("_event"), "converted_at")
    if heartbeats is not None:
        clicked = clicked.unionByName(heartbeats.select(
            F.lit("heartbeat").alias("kind"), F.lit(HEARTBEAT_ID).alias("event_id"),
            F.col("event_time").alias("ts")), allowMissingColumns=True)
        reports = reports.unionByName(heartbeats.select(
            F.lit(HEARTBEAT_ID).alias("_event"), F.col("event_time").alias("converted_at")))
    in_time = F.expr(f"event_id = _event AND converted_at >= ts AND converted_at <= ts + INTERVAL {int(bound_days)} DAYS")
    joined = clicked.withWatermark("ts", lateness).join(reports.withWatermark("converted_at", lateness), in_time, "left")
    first = joined.select(*_SHOWN, F.unix_micros("converted_at").alias("_at")).groupBy(*_SHOWN).agg(F.min("_at").alias("_at"))
    unclicked = imps.filter(F.col("click") != 1)
    return _label(first, F.timestamp_micros("_at")).unionByName(_label(unclicked, F.lit(None).cast("timestamp")))


def start_rewards(spark: SparkSession, ingested_dir: str, conversions_dir: str, heartbeat_dir: str,
                  out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  state_partitions: int | None = None):
    """Run the labelling over what the ingest sink and the conversion folder hold now.

    The join's state gets ``state_partitions`` partitions (default: the cluster's default
    parallelism, one per core), fixed in the checkpoint when the query first starts.
    """
    ingested = file_stream(spark, ingested_dir, stream_ingest.ingested_schema(), max_files_per_trigger)
    clean = ingested.filter(F.col("status") == "clean")
    conv = table_stream(spark, conversions_dir, CONVERSIONS, max_files_per_trigger)
    writer = (reward_stream(clean, conv, heartbeat_stream(spark, heartbeat_dir)).writeStream
              .format("parquet").outputMode("append").partitionBy("kind")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return run_available(writer, state_partitions=state_partitions)


def drain(spark: SparkSession, heartbeat_dir: str, last_event_time, restart) -> None:
    """End a bounded replay: a heartbeat past every bound, then one more run to close what is open."""
    write_heartbeat(spark, heartbeat_dir, last_event_time)
    restart()


def labels(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).filter(F.col("kind") == "label").select(*LABEL_COLUMNS)


def start_reports(spark: SparkSession, conversions_dir: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Append the conversion reports that arrived since the last run to a table of their own."""
    reports = table_stream(spark, conversions_dir, CONVERSIONS, max_files_per_trigger)
    return run_available(reports.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", checkpoint).option("path", out_dir))


def dropped_reports(reports: DataFrame, clean_imps: DataFrame, bound_days: int = CENSOR_DAYS) -> DataFrame:
    """Per day: valid reports beyond the bound, and how many were the first of their event.

    Reports are counted per event and day first, so an event's window holds one row a day.
    """
    valid = screen_conversions(reports, clean_imps).filter(F.col("reason").isNull())
    late = F.col("converted_at") > F.col("_imp_ts") + F.expr(f"INTERVAL {int(bound_days)} DAYS")
    daily = valid.groupBy("event_id", log_day("converted_at").alias("day")).agg(
        F.count_if(late).alias("dropped"), F.min_by(late, F.struct("converted_at", "conversion_id")).alias("_first_late"))
    first_day = F.min("day").over(Window.partitionBy("event_id"))
    lost = (F.col("day") == first_day) & F.col("_first_late")
    return daily.withColumn("_lost", lost).filter(F.col("dropped") > 0).groupBy("day").agg(
        F.sum("dropped").alias("dropped"), F.count_if("_lost").alias("lost_conversions"))
