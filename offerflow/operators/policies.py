"""Bandit policies: state as distributed aggregates, decisions as row-local expressions.

Fitting is an aggregate over the log grouped by offer (a handful of keys, so partial
aggregation leaves a few rows per task). The fitted state has one row per offer; it is
collected under a size check and inlined as literals, so deciding needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow.functions.columns import elements, in_small_methods, keyed_uniform, pick_best
from offerflow.operators.catalog import MAX_OFFERS, Offer, offers_frame
from offerflow.operators.features import N_FEATURES
from offerflow.session import ship_package

DIM = N_FEATURES + 1


def model_inputs(features: str | Column = "features") -> list[Column]:
    """x = the eleven features with a constant 1 appended last."""
    return elements(features, N_FEATURES) + [F.lit(1.0)]


def choose(df: DataFrame, offers: list[Offer], scores: dict[str, Column],
           eligible: str = "eligible_offers", prefix: str = "") -> DataFrame:
    """Add the best eligible offer (ties to the lowest arm index) and its score."""
    allowed = in_small_methods(F.col(eligible))
    best = pick_best((F.array_contains(allowed, F.lit(o.offer_id)), scores[o.offer_id],
                      o.arm_index, o.offer_id) for o in offers)
    return (df.withColumn("_best", best)
            .withColumn(f"{prefix}offer_id", F.col("_best.offer_id"))
            .withColumn(f"{prefix}arm_index", F.col("_best.arm_index"))
            .withColumn(f"{prefix}score", F.col("_best.score"))
            .drop("_best"))


# ---------------------------------------------------------------- context-free state

def arm_stats(labelled: DataFrame, offers: list[Offer], spark=None) -> DataFrame:
    """Pulls n, successes and mean per offer; never-shown offers get n = 0 and mean 0."""
    agg = labelled.groupBy("offer_id").agg(F.count(F.lit(1)).alias("_n"),
                                           F.sum("conversion").alias("_s"))
    grid = offers_frame(spark or labelled.sparkSession, offers).select("offer_id", "arm_index")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    s = F.coalesce(F.col("_s"), F.lit(0)).cast("long")
    return grid.join(F.broadcast(agg), "offer_id", "left").select(
        "offer_id", "arm_index", n.alias("n"), s.alias("successes"),
        F.when(n == 0, F.lit(0.0)).otherwise(s / n).alias("mean"))


@dataclass(frozen=True)
class ArmState:
    n: int
    successes: int
    mean: float


def load_arm_stats(stats: DataFrame) -> dict[str, ArmState]:
    rows = stats.limit(MAX_OFFERS + 1).collect()
    if len(rows) > MAX_OFFERS:
        raise ValueError("arm statistics exceed the catalog bound")
    return {r.offer_id: ArmState(int(r.n), int(r.successes), float(r.mean)) for r in rows}


def greedy_scores(state: dict[str, ArmState]) -> dict[str, Column]:
    """Unplayed arms score +inf (the lowest index wins among them), others their mean."""
    return {k: F.lit(math.inf if v.n == 0 else v.mean) for k, v in state.items()}


def ucb_scores(state: dict[str, ArmState], c: float) -> dict[str, Column]:
    """mean + c * sqrt(ln t / n), t = total pulls + 1; +inf for unplayed arms."""
    t = sum(v.n for v in state.values()) + 1
    out = {}
    for k, v in state.items():
        out[k] = F.lit(math.inf if v.n == 0 else v.mean + c * math.sqrt(math.log(t) / v.n))
    return out


def decide_greedy(contexts: DataFrame, offers: list[Offer], state) -> DataFrame:
    return choose(contexts, offers, greedy_scores(state))


def decide_ucb(contexts: DataFrame, offers: list[Offer], state, c: float = 1.0) -> DataFrame:
    return choose(contexts, offers, ucb_scores(state, c))


def decide_ucb1(contexts: DataFrame, offers: list[Offer], state) -> DataFrame:
    return decide_ucb(contexts, offers, state, math.sqrt(2.0))


# ---------------------------------------------------------------- Thompson sampling

def thompson_posterior(stats: DataFrame, alpha0: float = 1.0, beta0: float = 1.0) -> DataFrame:
    a = F.lit(float(alpha0)) + F.col("successes")
    b = F.lit(float(beta0)) + F.col("n") - F.col("successes")
    return stats.select("offer_id", a.cast("double").alias("alpha"),
                        b.cast("double").alias("beta"),
                        (a / (a + b)).alias("posterior_mean"))


_M64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays."""
    with np.errstate(over="ignore"):
        x = (x + np.uint64(0x9E3779B97F4A7C15)) & _M64
        x = ((x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _M64
        x = ((x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _M64
        return x ^ (x >> np.uint64(31))


def _uniform(keys: np.ndarray, *stream: int) -> np.ndarray:
    h = keys
    for s in stream:
        h = _mix(h ^ _mix(np.full_like(h, np.uint64(s & 0xFFFFFFFFFFFFFFFF))))
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _gamma(shape: float, keys: np.ndarray, tag: int) -> np.ndarray:
    """Gamma(shape, 1) draws by Marsaglia and Tsang (2000), one per key, fed by keyed uniforms."""
    boost = shape < 1.0
    a = shape + 1.0 if boost else shape
    d = a - 1.0 / 3.0
    c = 1.0 / math.sqrt(9.0 * d)
    out = np.full(keys.shape[0], np.nan)
    todo = np.arange(keys.shape[0])
    attempt = 0
    while todo.size and attempt < 256:
        k = keys[todo]
        u1, u2, u3 = (_uniform(k, tag, attempt, j) for j in range(3))
        z = np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * math.pi * u2)
        v = (1.0 + c * z) ** 3
        ok = v > 0
        with np.errstate(invalid="ignore", divide="ignore"):
            ok &= np.log(u3) < 0.5 * z * z + d - d * v + d * np.log(np.where(ok, v, 1.0))
        out[todo[ok]] = d * v[ok]
        todo = todo[~ok]
        attempt += 1
    if boost:
        out = out * _uniform(keys, tag, 1 << 20) ** (1.0 / shape)
    return out


def beta_draws(keys: np.ndarray, alphas, betas, seed: int) -> np.ndarray:
    """One Beta(alpha_k, beta_k) draw per key and arm, as a ratio of Gamma draws."""
    base = _mix(keys.astype(np.uint64) ^ _mix(np.full(keys.shape, np.uint64(seed))))
    cols = []
    for k, (a, b) in enumerate(zip(alphas, betas)):
        x = _gamma(float(a), base, 2 * k + 1)
        y = _gamma(float(b), base, 2 * k + 2)
        cols.append(x / (x + y))
    return np.stack(cols, axis=1) if cols else np.zeros((keys.shape[0], 0))


def thompson_draw_column(key: Column, alphas: list[float], betas: list[float], seed: int) -> Column:
    """Arrow-batched draws: an array of one posterior draw per arm for each key."""
    alphas = [float(a) for a in alphas]
    betas = [float(b) for b in betas]
    ship_package(SparkSession.getActiveSession())

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def draws(k: pd.Series) -> pd.Series:
        values = beta_draws(k.to_numpy(dtype=np.int64).view(np.uint64), alphas, betas, seed)
        return pd.Series(list(values))

    return draws(key)


def decide_thompson(contexts: DataFrame, offers: list[Offer], posterior: dict[str, tuple],
                    seed: int = 7) -> DataFrame:
    """One draw per offer from its Beta posterior per prospect; the best eligible draw wins."""
    alphas = [posterior[o.offer_id][0] for o in offers]
    betas = [posterior[o.offer_id][1] for o in offers]
    df = contexts.withColumn("_draws", thompson_draw_column(F.col("prospect_id"), alphas, betas, seed))
    scores = {o.offer_id: F.col("_draws").getItem(i) for i, o in enumerate(offers)}
    return choose(df, offers, scores).drop("_draws")


# ---------------------------------------------------------------- linear (ridge) state

def linear_sums(joined: DataFrame, reward: str = "conversion",
                group: tuple[str, ...] = ("offer_id",)) -> DataFrame:
    """Partial sufficient statistics per group: n, upper triangle of sum x x^T, sum r x."""
    xs = model_inputs()
    r = F.col(reward).cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(DIM):
        for j in range(i, DIM):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"s_{i}_{j}"))
    for i in range(DIM):
        aggs.append(F.sum(r * xs[i]).alias(f"b_{i}"))
    return joined.groupBy(*group).agg(*aggs)


def stats_arrays(sums: DataFrame, keep: tuple[str, ...] = ("offer_id",)) -> DataFrame:
    """n, a = I + sum x x^T (row-major, 144 values) and b from the partial sums.

    The identity is added once, after the sums are merged; missing sums count as 0.
    """
    def s(i, j):
        lo, hi = min(i, j), max(i, j)
        return F.coalesce(F.col(f"s_{lo}_{hi}"), F.lit(0.0)) + F.lit(1.0 if i == j else 0.0)

    a = F.array(*[s(i, j) for i in range(DIM) for j in range(DIM)])
    b = F.array(*[F.coalesce(F.col(f"b_{i}"), F.lit(0.0)) for i in range(DIM)])
    return sums.select(*keep, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                       a.alias("a"), b.alias("b"))


def linear_stats(joined: DataFrame, offers: list[Offer], reward: str = "conversion") -> DataFrame:
    """One row per catalog offer: n, a (144 doubles), b (12); unshown offers get a = I, b = 0."""
    sums = linear_sums(joined, reward)
    grid = offers_frame(joined.sparkSession, offers).select("offer_id", "arm_index")
    full = grid.join(F.broadcast(sums), "offer_id", "left")
    return stats_arrays(full, ("offer_id", "arm_index"))


SOLVED = T.StructType([
    T.StructField("theta", T.ArrayType(T.DoubleType())),
    T.StructField("width", T.ArrayType(T.DoubleType())),
])


def _solve_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    thetas, widths = [], []
    for a_flat, b_flat in zip(pdf["a"], pdf["b"]):
        a = np.asarray(a_flat, dtype=np.float64).reshape(DIM, DIM)
        b = np.asarray(b_flat, dtype=np.float64)
        thetas.append(np.linalg.solve(a, b).tolist())
        # x^T a^-1 x = |L^-1 x|^2 with a = L L^T; keep L^-1 row-major.
        widths.append(np.linalg.inv(np.linalg.cholesky(a)).reshape(-1).tolist())
    out = pdf.drop(columns=["a", "b"]).copy()
    out["theta"] = thetas
    out["width"] = widths
    return out


def solve_linear(stats: DataFrame) -> DataFrame:
    """theta = a^-1 b per row (and the Cholesky inverse for confidence widths).

    One small solve per offer, run on the executors with Arrow batches.
    """
    ship_package(stats.sparkSession)
    keep = [f for f in stats.schema.fields if f.name not in ("a", "b")]
    out_schema = T.StructType(keep + list(SOLVED.fields))
    return stats.mapInPandas(lambda it: (_solve_rows(p) for p in it), out_schema)


@dataclass(frozen=True)
class LinearArm:
    n: int
    theta: tuple
    width: tuple


def load_linear_model(model: DataFrame) -> dict[str, LinearArm]:
    rows = model.limit(MAX_OFFERS + 1).collect()
    if len(rows) > MAX_OFFERS:
        raise ValueError("linear model exceeds the catalog bound")
    return {r.offer_id: LinearArm(int(r.n), tuple(r.theta), tuple(r.width or ())) for r in rows}


def linear_scores(model: dict[str, LinearArm], xs: list[Column]) -> dict[str, Column]:
    """theta . x per offer, unrolled."""
    from offerflow.functions.columns import dot
    return {k: dot(v.theta, xs) for k, v in model.items()}


def linucb_scores(model: dict[str, LinearArm], xs: list[Column], alpha: float) -> dict[str, Column]:
    """theta . x + alpha * sqrt(x^T a^-1 x), the width computed as |L^-1 x|."""
    from offerflow.functions.columns import dot
    out = {}
    for k, v in model.items():
        m = np.asarray(v.width).reshape(DIM, DIM)
        sq = None
        for i in range(DIM):
            row = dot(m[i, : i + 1].tolist(), xs[: i + 1])
            term = row * row
            sq = term if sq is None else sq + term
        out[k] = dot(v.theta, xs) + F.lit(float(alpha)) * F.sqrt(sq)
    return out


LINEAR_TERMS = T.StructType([
    T.StructField("lin", T.ArrayType(T.DoubleType())),
    T.StructField("wid", T.ArrayType(T.DoubleType())),
])


def linear_terms(features: Column, key: Column, models: dict) -> Column:
    """theta . x and sqrt(x^T a^-1 x) of every arm, vectorised with NumPy per Arrow batch.

    ``models`` maps a key (a day, or 0 for one fixed model) to (thetas K x D, chol_inv K x D x D);
    x is the features with 1 appended. Rows whose key has no model get NULL.
    """
    ship_package(SparkSession.getActiveSession())
    packed = {int(k): (np.asarray(t, dtype=np.float64), np.asarray(w, dtype=np.float64))
              for k, (t, w) in models.items()}

    @F.arrow_udf(LINEAR_TERMS)
    def terms(feats: pa.Array, keys: pa.Array) -> pa.Array:
        n, arms = len(feats), max((len(t) for t, _ in packed.values()), default=0)
        x = np.ones((n, DIM))
        x[:, : DIM - 1] = feats.flatten().to_numpy(zero_copy_only=False).reshape(n, DIM - 1)
        lin, wid, unknown = np.zeros((n, arms)), np.zeros((n, arms)), np.ones(n, dtype=bool)
        for k in keys.unique().to_pylist():
            if k not in packed:
                continue
            idx = np.flatnonzero(pc.equal(keys, k).fill_null(False).to_numpy(zero_copy_only=False))
            thetas, linv = packed[k]
            xs = x[idx]
            lin[idx] = xs @ thetas.T
            wid[idx] = np.sqrt(np.square(np.einsum("kij,nj->nki", linv, xs)).sum(axis=2))
            unknown[idx] = False
        ends = pa.array(np.arange(n + 1, dtype=np.int32) * arms)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(v.reshape(-1)), mask=pa.array(unknown))
                                           for v in (lin, wid)], names=["lin", "wid"])

    return terms(features, key)


def model_matrices(model: dict[str, "LinearArm"], offers: list[Offer]):
    thetas = [model[o.offer_id].theta for o in offers]
    linv = [np.asarray(model[o.offer_id].width).reshape(DIM, DIM) for o in offers]
    return thetas, linv


def decide_linear(contexts: DataFrame, offers: list[Offer], model, prefix: str = "") -> DataFrame:
    """Frozen linear policy: highest theta . x among eligible offers, ties to the lowest arm."""
    return choose(contexts, offers, linear_scores(model, model_inputs()), prefix=prefix)


def decide_linucb(contexts: DataFrame, offers: list[Offer], model, alpha: float = 0.5) -> DataFrame:
    """theta . x + alpha * width per eligible offer; the linear algebra runs in one Arrow UDF."""
    terms = linear_terms(F.col("features"), F.lit(0), {0: model_matrices(model, offers)})
    staged = contexts.withColumn("_terms", terms)
    scores = {o.offer_id: F.get(F.col("_terms.lin"), i) + F.lit(float(alpha)) * F.get(F.col("_terms.wid"), i)
              for i, o in enumerate(offers)}
    return choose(staged, offers, scores).drop("_terms")


def decision_records(contexts: DataFrame, offers: list[Offer], model, policy_version: str) -> DataFrame:
    """Choice, eligible list, the scores of all offers and four ordered reason codes."""
    scores = linear_scores(model, model_inputs())
    decided = choose(contexts, offers, scores)
    product = F.element_at(F.create_map(*[x for o in offers for x in (F.lit(o.offer_id), F.lit(o.product))]),
                           F.col("offer_id"))
    channel = F.element_at(F.create_map(*[x for o in offers for x in (F.lit(o.offer_id), F.lit(o.channel))]),
                           F.col("offer_id"))
    reasons = F.array(
        F.concat(F.lit("selected_max_expected_reward:"), F.col("offer_id")),
        F.concat(F.lit("eligible_count:"), F.size("eligible_offers").cast("string")),
        F.concat(F.lit("product:"), product),
        F.concat(F.lit("channel:"), channel))
    score_map = F.map_from_arrays(F.array(*[F.lit(o.offer_id) for o in offers]),
                                  F.array(*[scores[o.offer_id] for o in offers]))
    return decided.withColumn("scores", score_map).withColumn("reason_codes", reasons) \
        .withColumn("policy_version", F.lit(policy_version))


# ---------------------------------------------------------------- epsilon-greedy

def epsilon(updates: int, floor: float = 0.03, decay: float = 0.9995, warmup: int = 128) -> float:
    if updates < warmup:
        return 1.0
    return max(floor, decay ** updates)


def decide_epsilon_greedy(contexts: DataFrame, scores: DataFrame, offers: list[Offer],
                          eps: float, seed: int = 11) -> DataFrame:
    """Explore uniformly among eligible offers with probability eps, else take the best score.

    ``scores`` is any long table (prospect_id, offer_id, p). The best eligible score per
    prospect is a grouped max (prospects are unique keys, so no group is hot). Both joins have a row
    per prospect on either side, so neither side is broadcast, however small its files are.
    """
    arm = F.create_map(*[x for o in offers for x in (F.lit(o.offer_id), F.lit(o.arm_index))])
    elig = contexts.select("prospect_id", "eligible_offers")
    cand = scores.join(elig.hint("merge"), "prospect_id").filter(F.array_contains("eligible_offers", F.col("offer_id")))
    best = cand.groupBy("prospect_id").agg(
        F.max(F.struct(F.col("p"), (-F.element_at(arm, F.col("offer_id"))).alias("neg_arm"),
                       F.col("offer_id"))).alias("_b"))
    df = elig.join(best.hint("merge"), "prospect_id", "left").withColumn("_n", F.size("eligible_offers"))
    explore = keyed_uniform(f"explore:{seed}", "prospect_id") < F.lit(float(eps))
    pick = F.element_at(F.col("eligible_offers"),
                        (F.floor(keyed_uniform(f"uniform:{seed}", "prospect_id") * F.col("_n")) + 1).cast("int"))
    best_id = F.coalesce(F.col("_b.offer_id"), F.element_at("eligible_offers", 1))
    chosen = F.when(explore, pick).otherwise(best_id)
    share = F.lit(float(eps)) / F.col("_n")
    prop = F.when(chosen == best_id, F.lit(1.0 - float(eps)) + share).otherwise(share)
    return df.select("prospect_id", chosen.alias("offer_id"), prop.alias("propensity"))
