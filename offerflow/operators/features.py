"""Context features, segments, eligibility and the response model's funnel scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import clip, dot, in_small_methods, sigmoid
from offerflow.operators.catalog import WHITE_COLLAR, Offer, ResponseModel, eligible_list

# The five standardized numeric features, in context order.
ZSCORE_FEATURES = ["age", "previous", "emp_var_rate", "euribor3m", "cons_conf_idx"]
# The six 0/1 flags that follow them.
FLAG_FEATURES = ["pdays_contacted", "poutcome_success", "contact_cellular", "university_degree",
                 "white_collar", "senior"]
FEATURE_NAMES = ZSCORE_FEATURES + FLAG_FEATURES
N_FEATURES = len(FEATURE_NAMES)
# The linear policies append a constant 1 last.
MODEL_FEATURE_ORDER = FEATURE_NAMES + ["intercept"]


def fit_standardizer(valid: DataFrame) -> DataFrame:
    """Mean and population std of the five numeric features (std 0 becomes 1).

    One pass with partial aggregation; the result has one row per feature.
    """
    aggs = []
    for c in ZSCORE_FEATURES:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    wide = valid.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                     F.when(F.col(f"{c}__std") == 0, F.lit(1.0))
                     .otherwise(F.col(f"{c}__std")).alias("std"))
            for c in ZSCORE_FEATURES]
    return wide.select(F.inline(F.array(*rows)))


def load_standardizer(std_table: DataFrame) -> dict[str, tuple[float, float]]:
    """The standardizer's five rows as {feature: (mean, std)}."""
    rows = std_table.limit(64).collect()
    out = {r.feature: (r.mean, r.std) for r in rows}
    missing = [c for c in ZSCORE_FEATURES if c not in out]
    if missing:
        raise ValueError(f"standardizer lacks {missing}")
    return out


def white_collar(job: Column | None = None) -> Column:
    return (job if job is not None else F.col("job")).isin(*WHITE_COLLAR)


def feature_columns(std: dict[str, tuple[float, float]]) -> list[Column]:
    """The eleven context values: five z-scores, then six flags as 1.0/0.0."""
    z = [(F.col(c).cast("double") - F.lit(std[c][0])) / F.lit(std[c][1]) for c in ZSCORE_FEATURES]

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))

    flags = [
        flag(F.col("pdays") != 999),
        flag(F.col("poutcome") == "success"),
        flag(F.col("contact") == "cellular"),
        flag(F.col("education") == "university.degree"),
        flag(white_collar()),
        flag(F.col("age") >= 60),
    ]
    return z + flags


def context_features(valid: DataFrame, std: dict) -> DataFrame:
    return valid.select("prospect_id", F.array(*feature_columns(std)).alias("features"))


def segment_column() -> Column:
    """young (< 35), mid (< 60) or senior, then _wc or _nwc by white-collar job."""
    band = (F.when(F.col("age") < 35, F.lit("young")).when(F.col("age") < 60, F.lit("mid"))
            .otherwise(F.lit("senior")))
    return F.concat(band, F.when(white_collar(), F.lit("_wc")).otherwise(F.lit("_nwc")))


def segment_clients(valid: DataFrame) -> DataFrame:
    return valid.select("prospect_id", segment_column().alias("segment"))


def eligible_offers(valid: DataFrame, offers: list[Offer]) -> DataFrame:
    e = eligible_list(offers)
    return valid.select("prospect_id", e.alias("eligible")).withColumn(
        "n_eligible", F.size("eligible"))


def build_contexts(valid: DataFrame, offers: list[Offer], std: dict,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One decision context per prospect: segment, 11 features, eligible offers in arm order.

    A narrow projection of the valid base with no shuffle; ``keep`` carries extra columns.
    """
    e = eligible_list(offers)
    return valid.select(
        "prospect_id", segment_column().alias("segment"),
        F.array(*feature_columns(std)).alias("features"),
        e.alias("eligible_offers"), *keep,
    ).withColumn("n_eligible", F.size("eligible_offers"))


# ---------------------------------------------------------------- response model

def value_columns(xs: list[Column], subscribed: Column, models: dict[str, ResponseModel],
                  offers: list[Offer]) -> dict[str, tuple[Column, Column, Column]]:
    """Per offer: (p_click, p_conv, value) from the response coefficients.

    p_click = clip(sigmoid(bias + w.x), .03, .75); p_conv = clip(sigmoid(bias + w.x +
    subscribed * receptive), .01, .60); value = p_click * p_conv.
    """
    out, subscribed = {}, in_small_methods(subscribed.cast("double"))
    for o in offers:
        m = models[o.offer_id]
        p_click = clip(sigmoid(F.lit(m.click_bias) + dot(m.click_weights, xs)), 0.03, 0.75)
        p_conv = clip(sigmoid(F.lit(m.conv_bias) + dot(m.conv_weights, xs)
                              + subscribed * F.lit(m.receptive)), 0.01, 0.60)
        out[o.offer_id] = (p_click, p_conv, p_click * p_conv)
    return out


def offer_values(xs: list[Column], subscribed: Column, models, offers) -> dict[str, Column]:
    return {k: v[2] for k, v in value_columns(xs, subscribed, models, offers).items()}


def with_offer_values(df: DataFrame, xs: list[Column], subscribed: Column, models,
                      offers: list[Offer], prefix: str = "_v") -> tuple[DataFrame, dict[str, Column]]:
    """Add one modelled-value column per offer in its own projection.

    Later expressions refer to the columns, so each value is computed once per row and the
    generated code stays small.
    """
    vals = offer_values(xs, subscribed, models, offers)
    staged = df.select("*", *[vals[o.offer_id].alias(f"{prefix}{o.arm_index}") for o in offers])
    return staged, {o.offer_id: F.col(f"{prefix}{o.arm_index}") for o in offers}


def with_features(df: DataFrame, std: dict, prefix: str = "_x") -> tuple[DataFrame, list[Column]]:
    """Add the eleven context values as scalar columns in their own projection."""
    staged = df.select("*", *[c.alias(f"{prefix}{i}") for i, c in enumerate(feature_columns(std))])
    return staged, [F.col(f"{prefix}{i}") for i in range(N_FEATURES)]


def funnel_scores(valid: DataFrame, std: dict, models: dict[str, ResponseModel],
                  offers: list[Offer]) -> DataFrame:
    """Click, conversion and reward probability of every offer for every prospect."""
    base = valid.select("prospect_id", "subscribed", *[c.alias(f"_x{i}") for i, c in
                                                       enumerate(feature_columns(std))])
    xs = [F.col(f"_x{i}") for i in range(N_FEATURES)]
    cols = value_columns(xs, F.col("subscribed"), models, offers)
    rows = [F.struct(F.lit(oid).alias("offer_id"), pc.alias("p_click"), pv.alias("p_conv"),
                     val.alias("value")) for oid, (pc, pv, val) in cols.items()]
    return base.select("prospect_id", F.inline(F.array(*rows)))
