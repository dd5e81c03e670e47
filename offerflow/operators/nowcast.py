"""Conversions that recent days will end up with, while part of their delayed conversions is still to come.

The delays of the conversions known so far give, per offer, the chance that a conversion has come by a given age
of its impression. Delays are estimated as reverse hazards, each from the days old enough to show it, so days
that are not complete yet don't make delays look shorter than they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conversion_nowcast(labelled: DataFrame, as_of: int) -> DataFrame:
    """Per offer and day up to ``as_of``: impressions, conversions known by then, and those expected in the end.

    Only counts per offer, day and delay leave the log.
    """
    known = (F.col("conversion") == 1) & (F.col("reward_available_day") <= as_of)
    cells = labelled.where(F.col("day") <= as_of).groupBy(
        "offer_id", "day", F.when(known, F.col("reward_delay_days")).alias("delay")).agg(F.count(F.lit(1)).alias("c"))
    days = cells.groupBy("offer_id", "day").agg(F.sum("c").alias("n"), F.sum(F.when(F.col("delay").isNotNull(), F.col("c")).otherwise(0)).alias("known"))
    delays = cells.where("delay is not null")
    # A conversion counts below the line for every delay k from its own on that its day is old enough to show.
    longest = delays.groupBy("offer_id").agg(F.max("delay").alias("longest"))
    shown = delays.join(F.broadcast(longest), "offer_id").select(
        "offer_id", "delay", "c", F.explode(F.sequence("delay", F.least(F.lit(as_of) - F.col("day"), F.col("longest")))).alias("k"))
    hazards = shown.groupBy("offer_id", "k").agg((F.sum(F.when(F.col("delay") == F.col("k"), F.col("c")).otherwise(0)) / F.sum("c")).alias("h"))
    by_offer = hazards.groupBy("offer_id").agg(F.collect_list(F.struct("k", "h")).alias("hazards"))  # one entry per delay in days
    still = F.filter(F.coalesce("hazards", F.array().cast("array<struct<k:int,h:double>>")), lambda x: x["k"] > F.lit(as_of) - F.col("day"))
    aged = days.join(F.broadcast(by_offer), "offer_id", "left").select(
        "offer_id", "day", "n", "known", F.aggregate(F.array_sort(still), F.lit(1.0), lambda acc, x: acc * (1 - x["h"])).alias("complete"))
    rates = aged.groupBy("offer_id").agg((F.sum("known") / F.sum(F.col("n") * F.col("complete"))).alias("rate"))
    return aged.join(F.broadcast(rates), "offer_id").select(
        "offer_id", "day", "n", "known", "complete", (F.col("known") + F.col("n") * F.col("rate") * (1 - F.col("complete"))).alias("expected"))
