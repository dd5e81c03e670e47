"""Weekly retraining of the linear policy on what was known by then.

An impression joins the training set of a week once 14 days have passed at the week's start, and counts as
converted only from the first week on that starts after its conversion became known. Both are sums, so each
week's model comes from running sums over the weeks before it: the log is aggregated once, however many
weeks there are.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.operators import drift, evaluation, policies
from offerflow.operators.catalog import Offer, offers_frame
from offerflow.operators.ingest import CENSOR_DAYS

WEEK = 7
#: The date of day 0 of the logs.
LOG_START = date(2024, 3, 1)
REPORT = ("week int, n bigint, n_train bigint, snips double, frozen_snips double, max_psi double, reward_change double, "
          "triggers array<string>")


def first_week(day: Column) -> Column:
    """The first week that starts on or after a day."""
    return F.ceil(day / F.lit(float(WEEK))).cast("int")


def training_sums(joined: DataFrame, period: str, joins: Column, known: Column) -> DataFrame:
    """What each period adds to every offer's ridge sums: its new impressions, and rewards that became known.

    ``joins`` is the period in which an impression joins the training set, ``known`` the one in which its
    conversion is known (null without one). A conversion known later than its impression joined adds its
    reward alone, so the running sums always equal those over all rows with their present labels.
    """
    rows = joined.select("offer_id", "features", joins.alias(period), known.alias("known"))
    at_once = rows.withColumn("r", F.coalesce(F.col("known") <= F.col(period), F.lit(False)).cast("int"))
    later = rows.where(F.col("known") > F.col(period)).withColumn(period, F.col("known")).withColumn("r", F.lit(1))
    group = ("offer_id", period)
    first, second = policies.linear_sums(at_once, "r", group), policies.linear_sums(later, "r", group)
    second = second.select(*[F.col(c) if c in group or c.startswith("b_") else F.lit(0).cast(t).alias(c) for c, t in second.dtypes])
    return first.unionByName(second).groupBy(*group).agg(*[F.sum(c).alias(c) for c in first.columns if c not in group])


def running_models(sums: DataFrame, offers: list[Offer], period: str, asked: list) -> DataFrame:
    """The ridge model of every offer after each of the periods ``asked`` for, from the sums up to and including it.

    Columns: the period, offer_id, arm_index, n, successes, theta and width.
    """
    grid = offers_frame(sums.sparkSession, offers).select("offer_id", "arm_index")
    columns = [c for c in sums.columns if c not in ("offer_id", period)]
    wanted = grid.withColumn(period, F.explode(F.array(*[F.lit(a) for a in asked]))).withColumn("asked", F.lit(True))
    every = grid.join(sums, "offer_id").withColumn("asked", F.lit(False)).unionByName(wanted, allowMissingColumns=True)
    so_far = Window.partitionBy("offer_id").orderBy(period)
    running = every.select("offer_id", "arm_index", period, "asked", *[F.sum(c).over(so_far).alias(c) for c in columns]).where("asked")
    # The last of a context's inputs is 1, so its sum of rewards counts the conversions.
    successes = F.coalesce(F.round(f"b_{policies.DIM - 1}"), F.lit(0)).cast("long").alias("successes")
    stats = policies.stats_arrays(running.withColumn("successes", successes), (period, "offer_id", "arm_index", "successes"))
    return policies.solve_linear(stats)


def weekly_models(joined: DataFrame, offers: list[Offer], weeks: list[int]) -> DataFrame:
    """week, offer_id, arm_index, n, successes, theta and width: each week's ridge model from outcomes known at its start."""
    known = F.when(F.col("conversion") == 1, first_week(F.col("reward_available_day")))
    sums = training_sums(joined, "week", first_week(F.col("day") + CENSOR_DAYS), known)
    return running_models(sums, offers, "week", weeks)


def delivery_sums(outcomes: DataFrame, after: date | None, until: date) -> DataFrame:
    """What the deliveries after one date, up to and including another, add to the training sums.

    An impression joins once it is delivered and 14 days have passed since it was shown; ``outcomes`` has its
    ``features`` and when it was ``delivered`` and its conversion ``known``.
    """
    shown = F.date_add(F.lit(LOG_START), F.col("day") + CENSOR_DAYS)
    sums = training_sums(outcomes, "delivery_date", F.greatest("delivered", shown), F.col("known"))
    return sums.where(F.col("delivery_date") <= F.lit(until)).where(F.lit(True) if after is None else F.col("delivery_date") > F.lit(after))


def weekly_values(joined: DataFrame, offers: list[Offer], models: dict[int, dict[str, policies.LinearArm]], fixed: int | None = None) -> DataFrame:
    """week and snips: each week's traffic as its own model would have decided it, or the model of the week ``fixed``."""
    used = {w: policies.model_matrices(models[w if fixed is None else fixed], offers) for w in models}
    week = F.floor(F.col("day") / F.lit(float(WEEK))).cast("int")
    rows = joined.withColumn("week", week).where(F.col("week").isin(list(models)))
    rows = rows.withColumn("_terms", policies.linear_terms(F.col("features"), F.col("week"), used))
    scored = policies.choose(rows, offers, {o.offer_id: F.get(F.col("_terms.lin"), i) for i, o in enumerate(offers)}, prefix="target_")
    return evaluation.off_policy_value(scored, ["week"]).select("week", "n", "snips")


def weekly_drift(joined: DataFrame, weeks: list[int], bins: int = 10) -> DataFrame:
    """week, max_psi and reward_change of each week against all days before it, from one count per week and value."""
    week = F.floor(F.col("day") / F.lit(float(WEEK))).cast("int")
    rows = joined.select(week.alias("own"), "features", "conversion")
    # Counted once by week; a week then stands as 'current' for itself and as part of 'reference' for all later ones.
    counts = drift.feature_long(rows.withColumn("window", F.col("own"))).withColumnRenamed("window", "own")
    later = F.filter(F.array(*[F.lit(w) for w in weeks]), lambda w: w >= F.col("own"))

    def against_earlier(df: DataFrame) -> DataFrame:
        spread = df.withColumn("week", F.explode(later))
        return spread.withColumn("window", F.when(F.col("own") == F.col("week"), "current").otherwise("reference"))

    keyed = against_earlier(counts).groupBy(F.concat_ws(":", "week", "feature").alias("feature"), "window", "value").agg(F.sum("cnt").alias("cnt"))
    psi = drift.psi_from_shares(drift.bin_shares(keyed, drift.reference_edges(keyed, bins), bins))
    worst = psi.groupBy(F.substring_index("feature", ":", 1).cast("int").alias("week")).agg(F.max("psi").alias("max_psi"))
    weekly = against_earlier(rows.groupBy("own").agg(F.count("*").alias("n"), F.sum("conversion").alias("won")))
    rate = lambda name: F.try_divide(F.sum(F.when(F.col("window") == name, F.col("won"))), F.sum(F.when(F.col("window") == name, F.col("n"))))
    change = weekly.groupBy("week").agg(rate("current").alias("now"), F.coalesce(rate("reference"), F.lit(0.0)).alias("before")).select(
        "week", F.when(F.col("before") == 0, F.lit(0.0)).otherwise((F.col("now") - F.col("before")) / F.col("before")).alias("reward_change"))
    return worst.join(change, "week")


def weekly_report(own: DataFrame, frozen: DataFrame, trained: DataFrame, drifted: DataFrame) -> DataFrame:
    """One row per week with its model's value, the first model's value, drift, and what asks for attention."""
    parts = [own, trained, frozen.select("week", F.col("snips").alias("frozen_snips")), drifted]
    triggers = F.array_compact(F.array(F.when(F.col("max_psi") >= drift.ALERT_AT, "data_drift"),
                                       F.when(F.abs("reward_change") >= drift.REWARD_ALERT_AT, "reward_drift")))
    return reduce(lambda a, b: a.join(b, "week"), parts).select(
        "week", "n", "n_train", "snips", "frozen_snips", "max_psi", "reward_change", triggers.alias("triggers"))
