"""The offer catalog and the response model: small, fixed-size tables read to the driver.

Both are bounded by the catalog size (a handful of offers), so they are collected once,
checked against a hard limit and inlined into expressions as literals. Facts never are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_OFFERS = 1024

# Jobs counted as white-collar in segments, features and the advisory rule.
WHITE_COLLAR = ["admin.", "management", "entrepreneur", "self-employed"]


@dataclass(frozen=True)
class Offer:
    arm_index: int
    offer_id: str
    name: str
    product: str
    channel: str
    message_tone: str
    base_appeal: float
    delay_lambda: int
    eligibility_rule: str


@dataclass(frozen=True)
class ResponseModel:
    """Click and conversion coefficients of one offer."""

    offer_id: str
    click_bias: float
    click_weights: tuple
    conv_bias: float
    conv_weights: tuple
    receptive: float


def _bounded_collect(df: DataFrame, limit: int, what: str):
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is meant to be a small table")
    return rows


def load_offers(offers: DataFrame) -> list[Offer]:
    """Offers ordered by arm index, with upper-cased trimmed ids."""
    rows = _bounded_collect(offers.select(
        "arm_index", F.upper(F.trim("offer_id")).alias("offer_id"), "name", "product", "channel",
        "message_tone", "base_appeal", "delay_lambda", "eligibility_rule"), MAX_OFFERS, "offers")
    out = [Offer(r.arm_index, r.offer_id, r.name, r.product, r.channel, r.message_tone,
                 r.base_appeal, r.delay_lambda, r.eligibility_rule) for r in rows]
    return sorted(out, key=lambda o: o.arm_index)


def load_response_models(coefs: DataFrame) -> dict[str, ResponseModel]:
    rows = _bounded_collect(coefs, 4 * MAX_OFFERS, "response_coefs")
    by_offer: dict[str, dict] = {}
    for r in rows:
        d = by_offer.setdefault(r.offer_id.strip().upper(), {})
        d[r.outcome] = r
    out = {}
    for oid, d in by_offer.items():
        click, conv = d["click"], d["conversion"]
        out[oid] = ResponseModel(oid, click.bias, tuple(click.weights), conv.bias,
                                 tuple(conv.weights), conv.receptive or 0.0)
    return out


def offer_ids(offers: list[Offer]) -> list[str]:
    return [o.offer_id for o in offers]


def eligibility_flags(offers: list[Offer]) -> list[Column]:
    """One boolean column per offer, the offer's rule as a SQL predicate; NULL counts as false."""
    return [F.coalesce(F.expr(o.eligibility_rule), F.lit(False)) for o in offers]


def eligible_list(offers: list[Offer]) -> Column:
    """Offer ids whose rule holds, in arm order."""
    return F.array_compact(F.array(*[
        F.when(flag, F.lit(o.offer_id)) for o, flag in zip(offers, eligibility_flags(offers))]))


def offers_frame(spark, offers: list[Offer]) -> DataFrame:
    """The catalog as a tiny DataFrame (arm_index, offer_id, product, channel, message_tone)."""
    return spark.createDataFrame(
        [(o.arm_index, o.offer_id, o.name, o.product, o.channel, o.message_tone) for o in offers],
        "arm_index int, offer_id string, name string, product string, channel string, "
        "message_tone string")
