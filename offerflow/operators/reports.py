"""Funnel report of the labelled log: exposure, click and conversion rates and converter delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.operators.catalog import Offer


def funnel_report(labelled: DataFrame, offers: list[Offer]) -> DataFrame:
    """Rows for level 'all', each catalog offer (zero-filled) and each segment.

    Every impression is expanded into its three (level, key) cells and aggregated once, the
    physical shape of grouping sets; delay figures are kept on the 'all' row only.
    """
    cells = F.array(
        F.struct(F.lit("all").alias("level"), F.lit("").alias("key")),
        F.struct(F.lit("offer").alias("level"), F.col("offer_id").alias("key")),
        F.struct(F.lit("segment").alias("level"), F.coalesce(F.col("segment"), F.lit("unknown")).alias("key")))
    rows = labelled.select("click", "conversion", "n_eligible", "reward_delay_days", F.inline(cells))
    delay = F.when(F.col("conversion") == 1, F.col("reward_delay_days"))
    agg = rows.groupBy("level", "key").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.avg(F.col("click").cast("double")).alias("click_rate"),
        F.avg(F.col("conversion").cast("double")).alias("conversion_rate"),
        F.avg(F.col("n_eligible").cast("double")).alias("mean_eligible"),
        F.avg(delay.cast("double")).alias("delay_mean"),
        F.percentile(delay.cast("double"), 0.5).alias("delay_median"),
        F.max(delay).alias("delay_max"))
    is_all = F.col("level") == "all"
    agg = agg.select("level", "key", F.col("exposures").cast("long").alias("exposures"), "click_rate",
                     "conversion_rate", "mean_eligible",
                     F.when(is_all, F.col("delay_mean")).alias("delay_mean"),
                     F.when(is_all, F.col("delay_median")).alias("delay_median"),
                     F.when(is_all, F.col("delay_max")).cast("int").alias("delay_max"))
    # Every catalog offer joins the aggregate once, so that those never shown appear with nothing.
    catalog = labelled.sparkSession.createDataFrame([("offer", o.offer_id) for o in offers], "level string, key string")
    return agg.join(catalog, ["level", "key"], "full").withColumn("exposures", F.coalesce("exposures", F.lit(0).cast("long")))


def segment_offer_rates(labelled: DataFrame, offers: list[Offer]) -> DataFrame:
    """Exposures, click rate and conversion rate per (segment, offer).

    Every catalog offer appears for every segment seen; pairs never shown have 0 exposures
    and NULL rates. The grid is built from the aggregated segments (a handful of rows), never
    from the log.
    """
    seg = F.coalesce(F.col("segment"), F.lit("unknown")).alias("segment")
    agg = labelled.groupBy(seg, "offer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("click").cast("double")).alias("click_rate"),
        F.avg(F.col("conversion").cast("double")).alias("conversion_rate"))
    catalog = F.array(*[F.lit(o.offer_id) for o in offers])
    grid = agg.select("segment").distinct().select("segment", F.explode(catalog).alias("offer_id"))
    return grid.join(agg, ["segment", "offer_id"], "left").select(
        "segment", "offer_id", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("exposures"),
        "click_rate", "conversion_rate")


def conversion_delay_profile(labelled: DataFrame, censor_days: int) -> DataFrame:
    """Converters per offer and delay in days, with the cumulative share known by that delay.

    Shows how much of each offer's conversions a labelling window of ``censor_days`` keeps.
    The running share is a window over the aggregated (offer, delay) rows only.
    """
    g = labelled.filter(F.col("conversion") == 1).groupBy("offer_id", "reward_delay_days") \
        .agg(F.count(F.lit(1)).alias("converters"))
    upto = Window.partitionBy("offer_id").orderBy("reward_delay_days") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("offer_id")
    return g.select("offer_id", F.col("reward_delay_days").alias("delay_days"),
                    F.col("converters").cast("long").alias("converters"),
                    (F.sum("converters").over(upto) / F.sum("converters").over(total)).alias("cumulative_share"),
                    (F.col("reward_delay_days") <= F.lit(censor_days)).alias("within_window"))
