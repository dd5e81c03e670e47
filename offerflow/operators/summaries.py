"""Daily summaries of the context features, from which any two weeks can be compared without the log.

A summary cuts a day's values of one feature, in order, into cells that each hold their lowest and highest value and
their count. A value that fills a cell's share by itself gets a cell of its own; any other cell holds less than two
shares of 1/2000. Summaries are merged by putting their cells side by side, so nothing is lost by
merging, in whatever order, and a rank read from them is off by at most one such share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.operators import drift
from offerflow.operators.features import FEATURE_NAMES

#: Cells of one day and feature, apart from frequent values.
CELLS = 2000
WEEK = 7


def daily_values(joined: DataFrame) -> DataFrame:
    """(day, feature, value, cnt) of impressions with their prospect's features."""
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.get("features", F.lit(i)).alias("value")) for i, n in enumerate(FEATURE_NAMES)])
    return joined.select("day", F.inline(cells)).groupBy("day", "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))


def summarise_days(values: DataFrame, cells: int = CELLS) -> DataFrame:
    """One row per day and feature: ``n`` and its ``cells`` of (lo, hi, n) in order.

    Values are dealt to tasks by range, and each task cuts its stretch on its own, so a feature with a different value in
    every row needs no task that sees them all. ``values`` is read more than once: pass a written table.
    """
    sizes = values.groupBy("day", "feature").agg((F.sum("cnt") / cells).alias("step"))
    ranged = values.repartitionByRange("day", "feature", "value").withColumn("stretch", F.spark_partition_id())
    before = F.sum("cnt").over(Window.partitionBy("day", "feature", "stretch").orderBy("value")) - F.col("cnt")
    placed = ranged.withColumn("before", before).join(F.broadcast(sizes), ["day", "feature"])
    cut = placed.groupBy("day", "feature", "stretch", F.floor(F.col("before") / F.col("step")).alias("cell"), (F.col("cnt") >= F.col("step")).alias("alone")).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("cnt").alias("n"))
    return cut.groupBy("day", "feature").agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("lo", "hi", "n"))).alias("cells"))


def week_edges(cells: DataFrame, bins: int = 10) -> DataFrame:
    """Inner edges per week and feature: the smallest cell ends that at least 1/bins, 2/bins, ... of the values don't exceed."""
    ends = cells.groupBy("week", "feature", "hi").agg(F.sum("n").alias("n"))
    of_week = Window.partitionBy("week", "feature")
    ranked = ends.withColumn("upto", F.sum("n").over(of_week.orderBy("hi"))).withColumn("size", F.sum("n").over(of_week))
    edges = [F.min(F.when(F.col("upto") * bins >= F.col("size") * j, F.col("hi"))) for j in range(1, bins)]
    return ranked.groupBy("week", "feature").agg(F.array(*edges).alias("edges"))


def compare_weeks(summaries: DataFrame, bins: int = 10) -> DataFrame:
    """Shares and PSI of every later week against every earlier one, on the earlier week's edges.

    A cell that an edge cuts counts half below it.
    """
    cells = summaries.select(F.floor(F.col("day") / WEEK).cast("int").alias("week"), "feature", F.inline("cells"))
    edges = week_edges(cells, bins).withColumnRenamed("week", "reference_week")

    def below(j: int) -> Column:
        edge = F.get("edges", F.lit(j))
        return F.sum(F.when(F.col("hi") < edge, F.col("n")).when(F.col("lo") < edge, F.col("n") / 2).otherwise(0.0))

    counted = cells.join(F.broadcast(edges), "feature").where("reference_week <= week").groupBy("feature", "reference_week", "week").agg(
        F.first("edges").alias("edges"), F.sum("n").alias("n"), F.array(F.lit(0.0), *[below(j) for j in range(bins - 1)], F.sum("n").cast("double")).alias("ranks"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: (F.get("ranks", i + 1) - F.get("ranks", i)) / F.col("n"))
    counted = counted.select("feature", "reference_week", "week", "edges", "n", shares.alias("shares"))
    reference = counted.where("week = reference_week").select(
        "feature", "reference_week", "edges", F.col("n").alias("n_reference"), F.col("shares").alias("reference_shares"))
    current = counted.where("week > reference_week").select(
        "feature", "reference_week", F.col("week").alias("current_week"), F.col("n").alias("n_current"), F.col("shares").alias("current_shares"))
    floor = F.lit(drift.FLOOR)
    terms = F.zip_with("reference_shares", "current_shares", lambda r, c: (F.greatest(c, floor) - F.greatest(r, floor)) * F.ln(F.greatest(c, floor) / F.greatest(r, floor)))
    return reference.join(current, ["feature", "reference_week"]).select(
        "feature", "reference_week", "current_week", "n_reference", "n_current", "edges", "reference_shares", "current_shares",
        F.aggregate(terms, F.lit(0.0), lambda a, x: a + x).alias("psi"))
