"""Ingest: clean the prospect base, the impression log and the conversion reports, then label rewards.

Every operator returns DataFrames lazily; quarantined rows keep their reasons so nothing is
silently dropped. Repeated deliveries collapse on their key in one shuffle each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.columns import epoch_day
from offerflow.operators.catalog import Offer
from offerflow.schemas import CATEGORICAL, NUMERIC_RAW, PROCESSED_COLUMNS

TEXT_COLUMNS = CATEGORICAL + ["y"]

# Days after which an impression without a conversion is closed as a non-converter.
CENSOR_DAYS = 14


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """Array of the names of the checks that fail, in the given order."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for bad, name in checks]))


# ---------------------------------------------------------------- prospects

def normalize_prospects(raw: DataFrame) -> DataFrame:
    """Trim and lower-case text columns; a NULL category becomes the token 'unknown'."""
    cols = []
    for c in raw.columns:
        if c in TEXT_COLUMNS:
            cols.append(F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown")).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def _prospect_checks() -> list[tuple[Column, str]]:
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NUMERIC_RAW])
    return [
        (~F.col("age").between(17, 120), "age"),
        (F.col("campaign") < 1, "campaign"),
        (F.col("previous") < 0, "previous"),
        (~F.col("y").isin("yes", "no"), "target"),
        (any_null, "null_numeric"),
    ]


def screen_prospects(raw: DataFrame) -> DataFrame:
    """One row per distinct (normalised) prospect version with its broken rules.

    Exact repeats collapse; an id with more than one distinct version is a conflict. The
    data is hash-partitioned on prospect_id once, and the de-duplication and the per-id
    window both reuse that partitioning.
    """
    norm = normalize_prospects(raw).repartition("prospect_id").dropDuplicates()
    versions = F.count(F.lit(1)).over(Window.partitionBy("prospect_id"))
    checked = norm.withColumn("versions", versions)
    rules = _reasons(_prospect_checks())
    return checked.withColumn(
        "reasons",
        F.when(F.col("versions") > 1, F.array(F.lit("conflict"))).otherwise(rules))


def clean_prospects(raw: DataFrame) -> DataFrame:
    """The processed base: valid prospects, no leakage column, subscribed as 0/1."""
    screened = screen_prospects(raw).filter(F.size("reasons") == 0)
    return screened.withColumn("subscribed", (F.col("y") == "yes").cast("int")).select(
        *PROCESSED_COLUMNS)


def prospect_quarantine(raw: DataFrame) -> DataFrame:
    """One row per rejected prospect_id with the reasons (conflicting ids appear once)."""
    bad = screen_prospects(raw).filter(F.size("reasons") > 0)
    return bad.dropDuplicates(["prospect_id"]).select("prospect_id", "reasons")


# ---------------------------------------------------------------- impressions

def offer_arm(offer_col: Column, offers: list[Offer]) -> Column:
    """Arm index of a normalised offer id, NULL for an unknown offer."""
    expr = None
    for o in offers:
        expr = (F.when(offer_col == o.offer_id, F.lit(o.arm_index)) if expr is None
                else expr.when(offer_col == o.offer_id, F.lit(o.arm_index)))
    return expr if expr is not None else F.lit(None).cast("int")


def normalize_impressions(raw: DataFrame, offers: list[Offer]) -> DataFrame:
    """Row-level checks: offer id trimmed and upper-cased, arm index, and the broken rules."""
    norm = raw.withColumn("offer_id", F.upper(F.trim("offer_id")))
    norm = norm.withColumn("arm_index", offer_arm(F.col("offer_id"), offers))
    reasons = _reasons([
        (F.col("arm_index").isNull(), "unknown_offer"),
        (F.col("prospect_id").isNull(), "missing_prospect"),
        (F.col("propensity").isNull(), "missing_propensity"),
        (~((F.col("propensity") > 0) & (F.col("propensity") <= 1)), "bad_propensity"),
    ])
    return norm.withColumn("reasons", reasons)


def screen_impressions(raw: DataFrame, offers: list[Offer]) -> DataFrame:
    """Impressions with normalised offer ids, one row per event_id, arm index and reasons."""
    return normalize_impressions(raw.dropDuplicates(["event_id"]), offers)


CLEAN_IMPRESSION_COLUMNS = ["event_id", "ts", "day", "prospect_id", "segment", "offer_id",
                            "arm_index", "n_eligible", "propensity", "click", "policy_version",
                            "received_at"]


def clean_impressions(raw: DataFrame, offers: list[Offer]) -> DataFrame:
    screened = screen_impressions(raw, offers)
    return screened.filter(F.size("reasons") == 0).select(*CLEAN_IMPRESSION_COLUMNS)


def impression_quarantine(raw: DataFrame, offers: list[Offer]) -> DataFrame:
    screened = screen_impressions(raw, offers)
    return screened.filter(F.size("reasons") > 0).select("event_id", "day", "offer_id",
                                                         "reasons")


# ---------------------------------------------------------------- conversions

def screen_conversions(raw: DataFrame, clean_imps: DataFrame) -> DataFrame:
    """Distinct conversion reports joined to their impression, with the rejection reason."""
    conv = raw.dropDuplicates(["conversion_id"])
    imps = clean_imps.select("event_id", F.col("ts").alias("_imp_ts"), F.col("click").alias("_imp_click"))
    joined = conv.join(imps, "event_id", "left")
    reason = (F.when(F.col("_imp_ts").isNull(), F.lit("orphan"))
              .when(F.col("_imp_click") != 1, F.lit("no_click"))
              .when(F.col("converted_at") < F.col("_imp_ts"), F.lit("before_impression")))
    return joined.withColumn("reason", reason)


def first_conversions(raw: DataFrame, clean_imps: DataFrame) -> DataFrame:
    """First valid conversion per clicked impression and the number of distinct reports."""
    valid = screen_conversions(raw, clean_imps).filter(F.col("reason").isNull())
    agg = valid.groupBy("event_id").agg(
        F.min(F.struct("converted_at", "conversion_id")).alias("_first"),
        F.count(F.lit(1)).alias("n_reports"))
    return agg.select("event_id", F.col("_first.conversion_id").alias("conversion_id"),
                      F.col("_first.converted_at").alias("converted_at"), "n_reports")


def conversion_quarantine(raw: DataFrame, clean_imps: DataFrame) -> DataFrame:
    bad = screen_conversions(raw, clean_imps).filter(F.col("reason").isNotNull())
    return bad.select("conversion_id", "event_id", "converted_at", "reason")


# ---------------------------------------------------------------- rewards

LABEL_COLUMNS = ["event_id", "day", "prospect_id", "offer_id", "propensity", "click",
                 "conversion", "reward_delay_days", "reward_available_day", "censored"]


def label_rewards(clean_imps: DataFrame, first_conv: DataFrame,
                  max_delay_days: int | None = None) -> DataFrame:
    """Every clean impression with its reward, delay, availability day and censoring.

    Converters are known on the UTC day of their conversion; the rest close after 14 days.
    ``max_delay_days`` optionally drops conversions later than that many days after the
    impression (the streaming bound); by default converter delay is unbounded.
    Extra columns (arm_index, segment, policy_version, n_eligible, ts) ride along for the
    operators downstream.
    """
    conv = first_conv.select("event_id", "converted_at")
    joined = clean_imps.join(conv, "event_id", "left")
    converted = F.col("converted_at").isNotNull()
    if max_delay_days is not None:
        converted = converted & (
            F.col("converted_at") <= F.col("ts") + F.expr(f"INTERVAL {int(max_delay_days)} DAYS"))
    delay = F.when(converted, epoch_day("converted_at") - epoch_day("ts")).otherwise(
        F.lit(CENSOR_DAYS))
    return joined.select(
        "event_id", "day", "prospect_id", "offer_id", "propensity", "click",
        converted.cast("int").alias("conversion"),
        delay.cast("int").alias("reward_delay_days"),
        (F.col("day") + delay).cast("int").alias("reward_available_day"),
        (~converted).alias("censored"),
        "arm_index", "segment", "policy_version", "n_eligible", "ts")
