"""Drift between a reference window and a current window of the impression log.

PSI bins come from exact quantiles of the reference window. Values are first counted per
(feature, window, value), so the quantile and bin steps work on distinct values with their
frequencies rather than on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.operators.features import FEATURE_NAMES, FLAG_FEATURES

FLOOR = 1e-6
DRIFTED_AT = 0.10
ALERT_AT = 0.25
REWARD_ALERT_AT = 0.30


def median_day(clean_imps: DataFrame) -> float:
    """Exact interpolated median of day, from the (day, count) table."""
    daily = clean_imps.groupBy("day").agg(F.count(F.lit(1)).alias("_c"))
    row = daily.agg(F.percentile(F.col("day").cast("double"), 0.5, F.col("_c")).alias("m")).collect()[0]
    return float(row.m) if row.m is not None else 0.0


def window_column(m: float):
    return F.when(F.col("day") < F.lit(m), F.lit("reference")).otherwise(F.lit("current"))


def split_windows(clean_imps: DataFrame) -> DataFrame:
    m = median_day(clean_imps)
    return clean_imps.select("event_id", window_column(m).alias("window"))


def feature_long(df: DataFrame, names: list[str] = FEATURE_NAMES) -> DataFrame:
    """(window, feature, value, count) for the context features of each row."""
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.get(F.col("features"), i).alias("value"))
                      for i, n in enumerate(FEATURE_NAMES) if n in names])
    long = df.select("window", F.inline(cells))
    return long.groupBy("window", "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))


def reference_edges(counts: DataFrame, bins: int = 10) -> DataFrame:
    """Inner edges per feature: exact interpolated quantiles at 1/bins .. (bins-1)/bins.

    The aggregate keeps one entry per distinct value of a feature in the reference window,
    which is small for these features; see ``approximate_edges`` for features with very many
    distinct values.
    """
    probs = [i / bins for i in range(1, bins)]
    ref = counts.filter(F.col("window") == "reference")
    return ref.groupBy("feature").agg(F.percentile("value", probs, F.col("cnt")).alias("edges"))


def approximate_edges(windowed: DataFrame, bins: int = 10, accuracy: int = 10000) -> DataFrame:
    """Inner edges from ``percentile_approx`` over the reference rows: bounded memory per
    feature whatever the number of distinct values; edges are observed values, not interpolated."""
    probs = [i / bins for i in range(1, bins)]
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.get(F.col("features"), i).alias("value"))
                      for i, n in enumerate(FEATURE_NAMES)])
    ref = windowed.filter(F.col("window") == "reference").select(F.inline(cells))
    return ref.groupBy("feature").agg(F.percentile_approx("value", probs, int(accuracy)).alias("edges"))


def bin_shares(counts: DataFrame, edges: DataFrame, bins: int = 10) -> DataFrame:
    """Share of each window in each bin (bin = number of inner edges <= value), zero-filled."""
    binned = counts.join(F.broadcast(edges), "feature").withColumn(
        "bin", F.size(F.filter("edges", lambda e: e <= F.col("value"))))
    per_bin = binned.groupBy("feature", "window", "bin").agg(F.sum("cnt").alias("n"))
    sizes = counts.groupBy("feature", "window").agg(F.sum("cnt").alias("size"))
    grid = sizes.select("feature", "window", "size", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(per_bin, ["feature", "window", "bin"], "left")
    return full.select("feature", "window", "bin",
                       F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("size"), F.lit(FLOOR)).alias("share"))


def psi_from_shares(shares: DataFrame, key: str = "bin") -> DataFrame:
    ref = shares.filter(F.col("window") == "reference").select("feature", key, F.col("share").alias("r"))
    cur = shares.filter(F.col("window") == "current").select("feature", key, F.col("share").alias("c"))
    both = ref.join(cur, ["feature", key], "full")
    r = F.coalesce("r", F.lit(FLOOR))
    c = F.coalesce("c", F.lit(FLOOR))
    return both.groupBy("feature").agg(F.sum((c - r) * F.ln(c / r)).alias("psi"))


def feature_psi(windowed: DataFrame, bins: int = 10, approx_accuracy: int | None = None) -> DataFrame:
    """PSI per feature; ``approx_accuracy`` switches the edges to ``approximate_edges``."""
    counts = feature_long(windowed)
    edges = approximate_edges(windowed, bins, approx_accuracy) if approx_accuracy else reference_edges(counts, bins)
    return psi_from_shares(bin_shares(counts, edges, bins))


def flag_drift(windowed: DataFrame) -> DataFrame:
    """Per-value PSI of the 0/1 flags, visible even when a flag is rare."""
    counts = feature_long(windowed, FLAG_FEATURES)
    sizes = counts.groupBy("feature", "window").agg(F.sum("cnt").alias("size"))
    ones = counts.filter(F.col("value") == 1.0).groupBy("feature", "window").agg(F.sum("cnt").alias("ones"))
    s = sizes.join(ones, ["feature", "window"], "left").select(
        "feature", "window", (F.coalesce("ones", F.lit(0)) / F.col("size")).alias("p1"))
    ref = s.filter(F.col("window") == "reference").select("feature", F.col("p1").alias("r1"))
    cur = s.filter(F.col("window") == "current").select("feature", F.col("p1").alias("c1"))
    both = ref.join(cur, "feature", "full")
    r1 = F.greatest(F.coalesce("r1", F.lit(0.0)), F.lit(FLOOR))
    c1 = F.greatest(F.coalesce("c1", F.lit(0.0)), F.lit(FLOOR))
    r0 = F.greatest(F.lit(1.0) - F.coalesce("r1", F.lit(0.0)), F.lit(FLOOR))
    c0 = F.greatest(F.lit(1.0) - F.coalesce("c1", F.lit(0.0)), F.lit(FLOOR))
    psi = (c1 - r1) * F.ln(c1 / r1) + (c0 - r0) * F.ln(c0 / r0)
    return both.select("feature", r1.alias("reference_share"), c1.alias("current_share"),
                       psi.alias("psi"), (psi >= DRIFTED_AT).alias("drifted"))


def drift_monitoring(windowed: DataFrame, bins: int = 10) -> DataFrame:
    """PSI per feature, the relative change of the conversion rate and the data alert."""
    psi = feature_psi(windowed, bins).select("feature", F.col("psi").alias("value"),
                                             (F.col("psi") >= DRIFTED_AT).alias("drifted"))
    rates = windowed.groupBy("window").agg(F.avg(F.col("conversion").cast("double")).alias("rate"))
    rr = rates.agg(F.max(F.when(F.col("window") == "reference", F.col("rate"))).alias("_r"),
                   F.max(F.when(F.col("window") == "current", F.col("rate"))).alias("_c"))
    change = F.when(F.coalesce(F.col("_r"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        (F.coalesce(F.col("_c"), F.lit(0.0)) - F.col("_r")) / F.col("_r"))
    reward = rr.select(F.lit("reward").alias("feature"), change.alias("value"),
                       (F.abs(change) >= REWARD_ALERT_AT).alias("drifted"))
    rows = psi.unionByName(reward)
    alert = psi.agg((F.max("value") >= ALERT_AT).alias("data_alert"))
    return rows.withColumn("_k", F.lit(1)).join(alert.withColumn("_k", F.lit(1)), "_k").drop("_k")

