"""Late and corrected outcomes: what each delivery of conversion reports changes about stored impressions.

A report counts from the delivery on that brings the later of itself and its impression. Reports are first
reduced to the earliest conversion per impression and delivery, so an impression has at most one
step per delivery, however often it is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.columns import epoch_day


def delivery_date(received: Column | str = "received_at") -> Column:
    """The UTC date on which a row was received."""
    return F.date_add(F.lit("1970-01-01").cast("date"), epoch_day(received))


def match_reports(reports: DataFrame, impressions: DataFrame) -> DataFrame:
    """Every report with its impression's figures and the reason why it does not count (null if it does).

    ``orphan`` means that no clean impression is known yet; such a report may count later.
    """
    own = impressions.select("event_id", "day", "ts", "click", F.col("delivered").alias("_shown"))
    reason = (F.when(F.col("ts").isNull(), "orphan").when(F.col("click") != 1, "no_click")
              .when(F.col("converted_at") < F.col("ts"), "before_impression"))
    return reports.join(own, "event_id", "left").select(
        "event_id", "conversion_id", "converted_at", F.col("delivered").alias("reported"), "day", "ts", F.col("_shown").alias("shown"),
        F.greatest("delivered", "_shown").alias("delivered"), reason.alias("reason"))


def label_steps(matched: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per impression and delivery that brings it an earlier first conversion than it had.

    ``first`` and ``before`` are (converted_at, conversion_id); ``stored`` holds the first conversions of
    earlier runs. ``relabelled`` marks steps of impressions from an earlier delivery that change their conversion or delay.
    """
    found = F.struct("converted_at", "conversion_id")
    daily = matched.where("reason is null").groupBy("event_id", "day", "ts", "shown", "delivered").agg(F.min(found).alias("new"))
    known = stored.select("event_id", found.alias("old"))
    so_far = Window.partitionBy("event_id").orderBy("delivered")
    least = lambda *cols: F.array_min(F.array_compact(F.array(*cols)))
    steps = daily.join(known, "event_id", "left").withColumn("first", least(F.col("old"), F.min("new").over(so_far)))
    steps = steps.withColumn("before", F.coalesce(F.lag("first").over(so_far), "old"))
    delay = lambda conversion: epoch_day(conversion["converted_at"]) - epoch_day("ts")
    changed = F.col("before").isNull() | (delay(F.col("first")) != delay(F.col("before")))
    return steps.where("before is null or first < before").select(
        "event_id", "day", "delivered", "first", "before", ((F.col("shown") < F.col("delivered")) & changed).alias("relabelled"))


def delivery_ledger(dates: DataFrame, new_events: DataFrame, steps: DataFrame) -> DataFrame:
    """Per delivery date: impressions stored for the first time, stored ones relabelled, and new converters."""
    added = new_events.groupBy(F.col("delivered").alias("delivery_date")).agg(F.count("*").alias("new_events"))
    changed = steps.groupBy(F.col("delivered").alias("delivery_date")).agg(
        F.count_if("relabelled").alias("relabelled"), F.count_if(F.col("before").isNull()).alias("new_conversions"))
    return dates.join(added, "delivery_date", "left").join(changed, "delivery_date", "left").na.fill(0)
