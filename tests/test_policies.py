"""Bandit policies: ridge fits against NumPy, laws of the decisions, and seeded draws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import same_multiset
from offerflow.operators import features, policies, sampling
from offerflow.plans import jobs
from offerflow.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipe(spark, sf001):
    return Pipeline(spark, sf001, "test-policies")


def _xs_by_offer(pipe):
    rows = pipe.joined_log.select("offer_id", "features", "conversion").collect()
    out = {}
    for r in rows:
        out.setdefault(r.offer_id, []).append((list(r.features) + [1.0], float(r.conversion)))
    return out


def test_ridge_theta_matches_numpy_solve(pipe):
    model = {r.offer_id: r for r in pipe.linear_model_table().collect()}
    data = _xs_by_offer(pipe)
    for o in pipe.offers:
        pairs = data.get(o.offer_id, [])
        x = np.array([p[0] for p in pairs]).reshape(-1, policies.DIM)
        r = np.array([p[1] for p in pairs])
        a = np.eye(policies.DIM) + x.T @ x
        theta = np.linalg.solve(a, x.T @ r)
        assert np.allclose(model[o.offer_id].theta, theta, rtol=1e-9, atol=1e-12)
        assert model[o.offer_id].n == len(pairs)


def test_linear_sums_add_up_over_disjoint_parts(pipe):
    log = pipe.joined_log
    half = F.pmod(F.col("event_id"), F.lit(2)) == 0
    parts = [policies.linear_stats(log.filter(c), pipe.offers) for c in (half, ~half)]
    whole = {r.offer_id: r for r in policies.linear_stats(log, pipe.offers).collect()}
    a0 = {r.offer_id: r for r in parts[0].collect()}
    a1 = {r.offer_id: r for r in parts[1].collect()}
    eye = np.eye(policies.DIM).reshape(-1)
    for oid, w in whole.items():
        merged = np.array(a0[oid].a) + np.array(a1[oid].a) - eye
        assert np.allclose(merged, w.a)
        assert np.allclose(np.array(a0[oid].b) + np.array(a1[oid].b), w.b)
        assert a0[oid].n + a1[oid].n == w.n


def test_linucb_scores_match_numpy(spark, pipe):
    stats = {r.offer_id: r for r in pipe.linear_stats.collect()}
    decided = policies.decide_linucb(pipe.contexts.limit(300), pipe.offers, pipe.linear_model, 0.5) \
        .select("features", "eligible_offers", "offer_id", "score").collect()
    for row in decided:
        x = np.array(list(row.features) + [1.0])
        best, best_key = None, None
        for o in pipe.offers:
            if o.offer_id not in row.eligible_offers:
                continue
            a = np.array(stats[o.offer_id].a).reshape(policies.DIM, policies.DIM)
            theta = np.linalg.solve(a, np.array(stats[o.offer_id].b))
            s = theta @ x + 0.5 * math.sqrt(x @ np.linalg.solve(a, x))
            key = (round(s, 9), -o.arm_index)
            if best_key is None or key > best_key:
                best, best_key = (o.offer_id, s), key
        assert row.offer_id == best[0]
        assert row.score == pytest.approx(best[1], rel=1e-9)


@pytest.mark.parametrize("name", ["decide_greedy", "decide_ucb1", "decide_ucb", "decide_thompson",
                                  "decide_linear", "decide_linucb", "decide_epsilon_greedy"])
def test_decisions_are_always_eligible_and_cover_every_prospect(spark, sf001, pipe, name):
    decided = getattr(jobs, name)(spark, sf001)
    elig = pipe.contexts.select("prospect_id", "eligible_offers")
    joined = decided.join(elig, "prospect_id", "right")
    bad = joined.filter(~F.coalesce(F.array_contains("eligible_offers", F.col("offer_id")), F.lit(False))).count()
    assert bad == 0
    assert decided.count() == decided.select("prospect_id").distinct().count() == elig.count()


def test_ucb_with_root_two_is_ucb1(pipe):
    a = policies.decide_ucb(pipe.contexts, pipe.offers, pipe.arm_state, math.sqrt(2.0)).select("prospect_id", "offer_id")
    b = policies.decide_ucb1(pipe.contexts, pipe.offers, pipe.arm_state).select("prospect_id", "offer_id")
    assert same_multiset(a, b)


def test_greedy_tries_unplayed_offers_first(pipe):
    state = dict(pipe.arm_state)
    first = pipe.offers[2].offer_id
    state[first] = policies.ArmState(0, 0, 0.0)
    decided = policies.decide_greedy(pipe.contexts, pipe.offers, state)
    rows = decided.filter(F.array_contains("eligible_offers", F.lit(first))).select("offer_id").distinct().collect()
    assert [r.offer_id for r in rows] == [first]


def test_thompson_draws_follow_the_posteriors():
    keys = np.arange(1, 40001, dtype=np.int64).view(np.uint64)
    draws = policies.beta_draws(keys, [3.0, 0.5, 40.0], [7.0, 0.5, 10.0], seed=5)
    for k, (a, b) in enumerate([(3.0, 7.0), (0.5, 0.5), (40.0, 10.0)]):
        mean, var = a / (a + b), a * b / ((a + b) ** 2 * (a + b + 1))
        sd_mean = math.sqrt(var / len(keys))
        assert abs(draws[:, k].mean() - mean) < 5 * sd_mean
        assert draws[:, k].var() == pytest.approx(var, rel=0.05)
    assert np.all((draws > 0) & (draws < 1))


def test_thompson_same_seed_same_choices_after_repartition(spark, sf001, pipe):
    post = {r.offer_id: (r.alpha, r.beta) for r in policies.thompson_posterior(pipe.arm_stats_table).collect()}
    a = policies.decide_thompson(pipe.contexts, pipe.offers, post, 3).select("prospect_id", "offer_id")
    b = policies.decide_thompson(pipe.contexts.repartition(13), pipe.offers, post, 3).select("prospect_id", "offer_id")
    assert same_multiset(a, b)


def test_sample_clients_is_uniform_and_stable(spark, pipe):
    keys = pipe.valid_prospects.select("prospect_id")
    n_keys = keys.count()
    n = 50 * n_keys
    a = sampling.sample_with_replacement(keys, n, 9)
    counts = np.array([r["count"] for r in a.groupBy("prospect_id").count().collect()])
    counts = np.concatenate([counts, np.zeros(n_keys - len(counts))])
    expected = n / n_keys
    chi2 = ((counts - expected) ** 2 / expected).sum()
    dof = n_keys - 1
    assert chi2 < dof + 3.1 * math.sqrt(2 * dof) + 10
    b = sampling.sample_with_replacement(keys.repartition(7), n, 9)
    assert same_multiset(a, b)


def test_assign_uniform_shares_and_propensity(spark, sf001):
    df = jobs.assign_uniform(spark, sf001, seed=1)
    assert df.filter(F.abs(F.col("propensity") * F.col("n_eligible") - 1) > 1e-12).count() == 0
    elig = jobs.eligible_offers(spark, sf001)
    joined = df.join(elig.select("prospect_id", "eligible"), "prospect_id")
    assert joined.filter(~F.array_contains("eligible", F.col("offer_id"))).count() == 0
    groups = joined.groupBy("eligible", "offer_id").count().join(
        joined.groupBy("eligible").count().withColumnRenamed("count", "total"), "eligible").collect()
    for g in groups:
        p = 1.0 / len(g.eligible)
        sd = math.sqrt(g.total * p * (1 - p))
        assert abs(g["count"] - g.total * p) <= 5 * sd + 1e-9


def test_sums_for_every_offer_are_computed_in_small_methods(pipe):
    """One generated method for all offers is too large for the JVM to compile, so such projections stay out of generated stages."""
    model = {o.offer_id: policies.LinearArm(1, (0.1,) * policies.DIM, ()) for o in pipe.offers}
    xs = policies.model_inputs()[: features.N_FEATURES]
    for df in (policies.decide_linear(pipe.joined_log, pipe.offers, model),
               features.with_offer_values(pipe.joined_log, xs, F.col("subscribed"), pipe.response_models, pipe.offers)[0]):
        plan = df._jdf.queryExecution().executedPlan().toString()
        node, _ = max(plan.splitlines(), key=len).split("Project", 1)
        assert "*" not in node, plan


def test_model_terms_per_key_and_none_without_a_model(spark):
    rng = np.random.default_rng(3)
    models = {k: (rng.normal(size=(2, policies.DIM)), rng.normal(size=(2, policies.DIM, policies.DIM))) for k in (0, 4)}
    rows = [(i, rng.normal(size=policies.DIM - 1).tolist(), key) for i, key in enumerate([0, 4, None, 7, 4, 0])]
    df = spark.createDataFrame(rows, "i int, features array<double>, day int")
    found = {r.i: r.t for r in df.select("i", policies.linear_terms(df.features, df.day, models).alias("t")).collect()}
    for i, features, key in rows:
        if key not in models:
            assert found[i].lin is None and found[i].wid is None
            continue
        thetas, widths = models[key]
        x = np.array([*features, 1.0])
        assert np.allclose(found[i].lin, thetas @ x) and np.allclose(found[i].wid, np.linalg.norm(widths @ x, axis=1))
