"""Evaluation of policies on logged traffic: off-policy value, modelled value and regret,
summaries per served policy, exposure fairness, evaluation cases and the promotion gate.

Each takes the grouping keys as an argument so many policies or segments are scored in one
aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.columns import in_small_methods, pick_best
from offerflow.operators.catalog import Offer


def ope_aggregates(target: Column, logged: Column, propensity: Column, reward: Column) -> list[Column]:
    """n, logged_value, ips, snips and match_rate for a target policy on a logged sample.

    w = 1[target = logged] / propensity; IPS = avg(w r); SNIPS = sum(w r) / sum(w), 0 when
    no logged choice matches; match_rate is the share of matching rows.
    """
    match = F.coalesce(target == logged, F.lit(False))
    w = F.when(match, F.lit(1.0) / propensity).otherwise(F.lit(0.0))
    r = reward.cast("double")
    sum_w = F.sum(w)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(r).alias("logged_value"),
        F.avg(w * r).alias("ips"),
        F.when(sum_w == 0, F.lit(0.0)).otherwise(F.sum(w * r) / sum_w).alias("snips"),
        F.avg(match.cast("double")).alias("match_rate"),
    ]


def off_policy_value(scored: DataFrame, group: list[str], target: str = "target_offer_id",
                     logged: str = "offer_id", propensity: str = "propensity",
                     reward: str = "conversion") -> DataFrame:
    aggs = ope_aggregates(F.col(target), F.col(logged), F.col(propensity), F.col(reward))
    if group:
        return scored.groupBy(*group).agg(*aggs)
    return scored.agg(*aggs)


def doubly_robust_value(scored: DataFrame, group: str, scores: dict[str, Column]) -> DataFrame:
    """Value of a target policy per group and for 'all', with the standard error of its gain over the logging policy.

    The model's score of the target offer is corrected, where the target equals the logged offer, by what the
    reward differs from the logged offer's score, weighted by 1 / propensity. ``scores`` must come from a
    model that was not fitted on these rows. ``better`` says that the gain is positive beyond 1.96 standard errors.
    """
    match = F.coalesce(F.col("target_offer_id") == F.col("offer_id"), F.lit(False))
    r = F.col("conversion").cast("double")
    value = value_of(scores, F.col("target_offer_id")) + F.when(
        match, (r - value_of(scores, F.col("offer_id"))) / F.col("propensity")).otherwise(F.lit(0.0))
    rows = scored.select(F.col(group).alias("segment"), r.alias("r"), value.alias("d"))
    out = rows.rollup("segment").agg(F.count(F.lit(1)).alias("n"), F.avg("r").alias("logged_value"), F.avg("d").alias("dr_value"),
                                     F.avg(F.col("d") - F.col("r")).alias("gain"),
                                     (F.stddev_samp(F.col("d") - F.col("r")) / F.sqrt(F.count(F.lit(1)))).alias("gain_se")).where("n > 0")
    better = F.coalesce(F.col("gain") - 1.96 * F.col("gain_se") > 0, F.lit(False))
    return out.select(F.coalesce("segment", F.lit("all")).alias("segment"), "n", "logged_value", "dr_value", "gain", "gain_se", better.alias("better"))


def best_value(values: dict[str, Column], offers: list[Offer], eligible: Column) -> Column:
    """struct(score, neg_arm, arm_index, offer_id) of the eligible offer with the highest value."""
    allowed = in_small_methods(eligible)
    return pick_best((F.array_contains(allowed, F.lit(o.offer_id)), values[o.offer_id],
                      o.arm_index, o.offer_id) for o in offers)


def value_of(values: dict[str, Column], offer: Column) -> Column:
    """Modelled value of the offer named by a column; NULL for an id outside the catalog."""
    expr = None
    for oid, v in values.items():
        expr = F.when(offer == oid, v) if expr is None else expr.when(offer == oid, v)
    return expr if expr is not None else F.lit(None).cast("double")


def entropy_over_catalog(counts: DataFrame, group: list[str], catalog_size: int) -> DataFrame:
    """Normalised entropy -sum p ln p / ln K of pulls per group (0 when K = 1)."""
    w = Window.partitionBy(*group)
    p = F.col("pulls") / F.sum("pulls").over(w)
    with_p = counts.withColumn("_p", p)
    agg = with_p.groupBy(*group).agg(F.sum("pulls").alias("decisions"),
                                     (-F.sum(F.col("_p") * F.ln("_p"))).alias("_h"))
    denom = F.lit(float(math.log(catalog_size))) if catalog_size > 1 else None
    ent = F.lit(0.0) if denom is None else F.col("_h") / denom
    return agg.select(*group, F.col("decisions").cast("long").alias("decisions"), ent.alias("entropy"))
