"""Campaign plans against every possible plan of small groups, and against the bound that prices give for larger ones."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from offerflow.operators import campaign
from offerflow.plans import jobs
from offerflow.plans.pipeline import Pipeline


def highest_bound(values: np.ndarray, budget: int) -> float:
    """No plan is worth more than this: the least found of what prospects keep above some prices plus all budgets at these prices."""
    prices = np.zeros(values.shape[1])
    best = np.inf
    for step in range(6000):
        above = np.column_stack([values - prices, np.zeros(len(values))])
        best = min(best, above.max(axis=1).sum() + budget * prices.sum())
        takers = np.bincount(above.argmax(axis=1), minlength=above.shape[1])[:-1]
        prices = np.maximum(prices + 0.3 * 0.997 ** step * (takers - budget) / len(values), 0)
    return best


@pytest.fixture
def save(spark, tmp_path):
    def write(name, df):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{tmp_path}/{name}")
    return write


def test_few_prospects_get_the_best_of_all_plans():
    rng = np.random.default_rng(3)
    for _ in range(40):
        values = np.column_stack([rng.integers(1, 9, (6, 3)) / 10, np.zeros(6)])
        values[:, :3][rng.random((6, 3)) < 0.3] = -np.inf
        budget = int(rng.integers(0, 4))
        start = values.argmax(axis=1)
        room = np.array([budget - (start == i).sum() for i in range(3)] + [np.inf])
        found = campaign.settle(values, start, room)
        best = max(sum(values[i, c] for i, c in enumerate(p)) for p in product(range(4), repeat=6) if all(p.count(o) <= budget for o in range(3)))
        assert all((found == o).sum() <= budget for o in range(3))
        assert sum(values[i, c] for i, c in enumerate(found)) == pytest.approx(best)


@pytest.mark.parametrize("share", [0.05, 0.2, 1.0])
@pytest.mark.parametrize("alike", [False, True])
def test_many_prospects_come_close_to_the_bound(spark, save, share, alike, monkeypatch):
    monkeypatch.setattr(campaign, "CLOSE_CALLS", 50)
    monkeypatch.setattr(campaign, "SAMPLE", 2_000)
    rng = np.random.default_rng(5)
    values = rng.uniform(0.01, 0.1, (6_000, 4)) + [0.05, 0.03, 0.0, 0.0]
    values[rng.random(values.shape) < 0.2] = -np.inf
    if alike:
        values[:3_000] = [0.12, 0.12, 0.05, -np.inf]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "prospect_id long, values array<double>")
    found = campaign.plan_campaign(rows, list("ABCD"), share, save).collect()
    assert sorted(r.prospect_id for r in found) == list(range(len(values)))
    assert all(r.value == (None if r.offer_id is None else values[r.prospect_id, "ABCD".index(r.offer_id)]) for r in found)
    assert all(r.value is None or np.isfinite(r.value) for r in found)
    budget = int(share * len(values) + 1e-9)
    assert max(Counter(r.offer_id for r in found if r.offer_id).values()) <= budget
    assert sum(r.value or 0.0 for r in found) >= 0.999 * highest_bound(values, budget)


def test_no_prospects_and_no_budget(spark, save):
    none = spark.createDataFrame([], "prospect_id long, values array<double>")
    assert campaign.plan_campaign(none, ["A"], 0.2, lambda name, df: save(f"none_{name}", df)).collect() == []
    one = spark.createDataFrame([(1, [0.5])], none.schema)
    assert [tuple(r) for r in campaign.plan_campaign(one, ["A"], 0.2, save).collect()] == [(1, None, None)]


def test_unlimited_budget_gives_everyone_the_best_eligible_offer(spark, sf001):
    found = jobs.plan_campaign(spark, sf001, budget=1.0)
    p = Pipeline(spark, sf001)
    eligible = {r.prospect_id: r.eligible for r in jobs.eligible_offers(spark, sf001).collect()}
    scores = {(r.prospect_id, r.offer_id): r.value for r in jobs.funnel_scores(spark, sf001).collect()}
    rows = found.collect()
    assert {r.prospect_id for r in rows} == set(eligible) and len(rows) == p.valid_prospects.count()
    assert all(r.offer_id in eligible[r.prospect_id] and r.value == pytest.approx(scores[r.prospect_id, r.offer_id]) for r in rows if r.offer_id)
    best = sum(max((scores[i, o] for o in offers), default=0.0) for i, offers in eligible.items())
    assert sum(r.value or 0.0 for r in rows) >= 0.999 * best
