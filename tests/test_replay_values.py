"""The replay and the parameter sweep against a plain NumPy replay of the same log."""

from __future__ import annotations

import numpy as np
import pytest

from offerflow.operators import backtest
from offerflow.plans import jobs
from offerflow.plans.pipeline import Pipeline


class Replay:
    """The labelled log in memory, and what a policy would have earned on it."""

    def __init__(self, pipe: Pipeline, values: dict):
        self.arms = [o.offer_id for o in pipe.offers]
        at = {o: i for i, o in enumerate(self.arms)}
        self.all = np.array([(at[r.offer_id], r.reward_available_day, r.conversion) for r in pipe.labelled.collect()])
        self.rows = pipe.joined_log.collect()
        self.x = np.array([[*r.features, 1.0] for r in self.rows])
        self.arm = np.array([at[r.offer_id] for r in self.rows])
        self.day, self.known, self.won, self.p = (np.array([r[c] for r in self.rows]) for c in
                                                  ("day", "reward_available_day", "conversion", "propensity"))
        self.eligible = np.array([[o in r.eligible_offers for o in self.arms] for r in self.rows])
        self.value = np.array([[values[r.prospect_id, o] for o in self.arms] for r in self.rows])

    def counts(self, before: float):
        seen = self.all[self.all[:, 1] < before]
        n = np.bincount(seen[:, 0], minlength=len(self.arms))
        return n, np.bincount(seen[:, 0], weights=seen[:, 2], minlength=len(self.arms)) / np.maximum(n, 1)

    def scores(self, policy: str, param: float, rows: np.ndarray, before: float) -> np.ndarray:
        if policy in ("greedy", "ucb"):
            n, mean = self.counts(before)
            bonus = param * np.sqrt(np.log(n.sum() + 1) / np.maximum(n, 1))
            return np.tile(np.where(n == 0, np.inf, mean + bonus), (len(rows), 1))
        out = np.empty((len(rows), len(self.arms)))
        for i in range(len(self.arms)):
            used = (self.arm == i) & (self.known < before)
            inverse = np.linalg.inv(np.eye(12) + self.x[used].T @ self.x[used])
            x = self.x[rows]
            out[:, i] = x @ inverse @ (self.x[used].T @ self.won[used]) + param * np.sqrt(np.einsum("ij,jk,ik->i", x, inverse, x))
        return out

    def metrics(self, policy: str, param: float, daily: bool) -> dict:
        target = np.empty(len(self.rows), dtype=int)
        for day in np.unique(self.day) if daily else [np.inf]:
            rows = np.flatnonzero(self.day == day) if daily else np.arange(len(self.rows))
            scores = np.where(self.eligible[rows], self.scores(policy, param, rows, day), -np.inf)
            # Scores that differ by rounding alone are ties, which go to the first offer.
            best = scores.max(axis=1, keepdims=True)
            target[rows] = (scores >= np.where(np.isinf(best), best, best - 1e-13)).argmax(axis=1)
        match = target == self.arm
        value = self.value[np.arange(len(target)), target]
        regret = np.where(self.eligible, self.value, -np.inf).max(axis=1) - value
        return {"snips": (match * self.won / self.p).sum() / (match / self.p).sum(), "match_rate": match.mean(),
                "mean_value": value.mean(), "mean_regret": regret.mean()}


@pytest.fixture(scope="module")
def pipe(spark, sf0001):
    return Pipeline(spark, sf0001, "test-replay")


@pytest.fixture(scope="module")
def plain(spark, sf0001, pipe):
    return Replay(pipe, {(r.prospect_id, r.offer_id): r.value for r in jobs.funnel_scores(spark, sf0001).collect()})


def test_backtest_equals_plain_replay(pipe, plain):
    params = {"greedy": ("greedy", 0.0), "ucb1": ("ucb", np.sqrt(2)), "ucb": ("ucb", 1.0), "linucb": ("linucb", 0.5), "linear": ("linear", 0.0)}
    rows = backtest.policy_backtest(pipe.joined_log, pipe.labelled, pipe.offers, pipe.response_models).collect()
    assert {r.policy for r in rows} == set(params)
    for r in rows:
        expected = plain.metrics(*params[r.policy], daily=True)
        assert {m: r[m] for m in expected} == pytest.approx(expected, abs=1e-9), r.policy


def test_sweep_equals_plain_decisions(pipe, plain):
    rows = backtest.parameter_sweep(pipe.joined_log, pipe.offers, pipe.response_models, pipe.arm_stats_table, pipe.linear_model_table()).collect()
    assert len(rows) == 9
    for r in rows:
        expected = plain.metrics(r.policy, r.param, daily=False)
        assert {m: r[m] for m in expected} == pytest.approx(expected, abs=1e-9), (r.policy, r.param)
