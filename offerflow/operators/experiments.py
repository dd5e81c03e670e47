"""Comparing logging policies on live traffic, and checking the propensities they logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.operators.catalog import Offer

#: Standard errors that a difference must exceed to count (95 %, two-sided).
SIGNIFICANT_AT = 1.96
METRICS = ["click", "conversion"]


def experiment_readout(labelled: DataFrame) -> DataFrame:
    """Per pair of logging policies and metric: both rates, their difference and its standard error.

    A prospect's impressions are not independent, so the error is taken over prospects. With u_x(p) the sum of
    (r - rate_x) over the impressions of prospect p under policy x, divided by the policy's impressions, its square is
    the sum of (u_b(p) - u_a(p))^2. The log is summed per policy and prospect first, so a prospect with very many
    impressions is one row from then on. Policies with one prospect have no error.
    """
    sums = labelled.groupBy("policy_version", "prospect_id").agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in METRICS])
    long = sums.select("policy_version", "prospect_id", "n", F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("r")) for m in METRICS])))
    rates = long.groupBy("policy_version", "metric").agg(
        F.sum("n").alias("total"), (F.sum("r") / F.sum("n")).alias("rate"), F.count(F.lit(1)).alias("prospects"))
    shares = long.join(F.broadcast(rates), ["policy_version", "metric"]).select(
        "policy_version", "metric", "prospect_id", ((F.col("r") - F.col("rate") * F.col("n")) / F.col("total")).alias("u"))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("metric", *[F.col(c).alias(f"{c}_{name}") for c in df.columns if c != "metric"])

    squares = shares.groupBy("policy_version", "metric").agg(F.sum(F.col("u") * F.col("u")).alias("squares"))
    policies = rates.join(squares, ["policy_version", "metric"])
    a, b = side(policies, "a"), side(policies, "b")
    pairs = a.join(b, (a["metric"] == b["metric"]) & (F.col("policy_version_a") < F.col("policy_version_b"))).drop(b["metric"])
    ua = side(shares, "a").withColumnRenamed("prospect_id_a", "prospect_id")
    ub = side(shares, "b").withColumnRenamed("prospect_id_b", "prospect_id")
    both = ua.join(ub, ["metric", "prospect_id"]).where("policy_version_a < policy_version_b").groupBy(
        "metric", "policy_version_a", "policy_version_b").agg(F.sum(F.col("u_a") * F.col("u_b")).alias("shared"))
    out = pairs.join(both, ["metric", "policy_version_a", "policy_version_b"], "left")
    variance = F.col("squares_a") + F.col("squares_b") - 2 * F.coalesce("shared", F.lit(0.0))
    se = F.when((F.col("prospects_a") > 1) & (F.col("prospects_b") > 1), F.sqrt(F.greatest(variance, F.lit(0.0))))
    diff = F.col("rate_b") - F.col("rate_a")
    return out.select(F.col("policy_version_a").alias("policy_a"), F.col("policy_version_b").alias("policy_b"), "metric",
                      F.col("total_a").alias("n_a"), F.col("total_b").alias("n_b"), "rate_a", "rate_b", diff.alias("diff"), se.alias("se"),
                      F.coalesce(F.abs(diff) > SIGNIFICANT_AT * se, F.lit(False)).alias("significant"))


def check_propensities(joined: DataFrame, offers: list[Offer]) -> DataFrame:
    """Per logging policy and catalog offer: the mean of 1/propensity over the impressions that could show the offer.

    It is 1, apart from chance, when the logged propensities are right. ``joined`` holds impressions with their
    prospect's ``eligible_offers``. They are summed per policy, eligible list and shown offer before they meet the
    catalog, so the log itself is never multiplied by the number of offers.
    """
    inverse = F.lit(1.0) / F.col("propensity")
    sums = joined.groupBy("policy_version", "eligible_offers", F.col("offer_id").alias("shown_offer")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(inverse).alias("t"), F.sum(inverse * inverse).alias("t2"))
    cells = sums.select("*", F.explode(F.array(*[F.lit(o.offer_id) for o in offers])).alias("offer_id"))
    allowed, shown = F.array_contains("eligible_offers", F.col("offer_id")), F.col("shown_offer") == F.col("offer_id")

    def total(value: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(value)).otherwise(F.lit(0)))

    out = cells.groupBy("policy_version", "offer_id").agg(
        total("n", allowed).alias("eligible"), total("n", allowed & shown).alias("shown"), total("n", ~allowed & shown).alias("ineligible"),
        total("t", allowed & shown).alias("t"), total("t2", allowed & shown).alias("t2"))
    n = F.col("eligible")
    spread = F.sqrt(F.greatest(F.col("t2") - F.col("t") * F.col("t") / n, F.lit(0.0)) / (n - 1))
    return out.select("policy_version", "offer_id", "eligible", "shown", "ineligible",
                      F.when(n > 0, F.col("t") / n).alias("coverage"), F.when(n > 1, spread / F.sqrt(n)).alias("se"))
