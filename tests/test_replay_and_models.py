"""Replayed state over long logs, and fitted models under version names that look like other types."""

from __future__ import annotations

import pytest

from offerflow.operators.backtest import daily_counts
from offerflow.plans import jobs
from offerflow.plans.pipeline import Pipeline


def test_daily_counts_cover_days_beyond_ninety(spark, sf0001):
    offers = Pipeline(spark, sf0001).offers
    log = [(offers[i % 3].offer_id, 7 * i, i % 2) for i in range(20)]
    labelled = spark.createDataFrame(log, "offer_id string, reward_available_day int, conversion int")
    for r in daily_counts(labelled, offers, 134).collect():
        known = [won for offer, day, won in log if offer == r.offer_id and day < r.day]
        assert (r.n, r._s) == (len(known), sum(known))


def test_backtest_policies_are_ranked_by_regret(spark, sf0001):
    rows = jobs.policy_backtest(spark, sf0001).collect()
    assert len(rows) == 5 and len({r.n for r in rows}) == 1
    ordered = [round(r.mean_regret, 9) for r in sorted(rows, key=lambda r: r["rank"])]
    assert ordered == sorted(ordered)


@pytest.mark.parametrize("version", ["007", "2024-03-01"])
def test_model_versions_come_back_as_text(spark, sf0001, version):
    for job in (jobs.model_roundtrip, jobs.fit_linear_policy):
        assert {r.policy_version for r in job(spark, sf0001, policy_version=version).collect()} == {version}
