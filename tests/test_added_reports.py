"""Learning curves of the replay, exploration weights on the cases, undeclared categories, dropped reports."""

from __future__ import annotations

import pytest

from offerflow.operators.requests import undeclared_categories
from offerflow.plans import jobs, stream_jobs


def test_daily_replay_adds_up_to_the_whole_replay(spark, sf0001):
    whole = {r.policy: r for r in jobs.policy_backtest(spark, sf0001).collect()}
    curves = {}
    for r in sorted(jobs.policy_backtest_daily(spark, sf0001).collect(), key=lambda r: r.day):
        curves.setdefault(r.policy, []).append(r)
    assert set(curves) == set(whole)
    assert len({tuple((r.day, r.decisions) for r in rows) for rows in curves.values()}) == 1
    for policy, rows in curves.items():
        n = sum(r.decisions for r in rows)
        assert n == whole[policy].n
        assert rows[-1].cum_regret / n == pytest.approx(whole[policy].mean_regret)
        assert rows[-1].cum_value / n == pytest.approx(whole[policy].mean_value)
        assert all(a.cum_regret <= b.cum_regret + 1e-9 for a, b in zip(rows, rows[1:]))


def test_alpha_zero_passes_what_the_frozen_policy_passes(spark, sf0001):
    checked = jobs.check_cases(spark, sf0001).collect()
    rows = {r.alpha: r for r in jobs.case_alpha_sensitivity(spark, sf0001, alphas=(0.0, 1e-9, 2.0)).collect()}
    for alpha in (0.0, 1e-9):
        assert rows[alpha].failed_cases == sorted(r.case_id for r in checked if not r.passed)
    for r in rows.values():
        assert r.cases == len(checked) == r.passed + len(r.failed_cases)
        assert r.pass_rate == pytest.approx(r.passed / r.cases)


def test_undeclared_categories_are_reported_as_given(spark):
    fields = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "day_of_week", "poutcome"]
    good = ("admin.", "single", "illiterate", "no", "yes", "unknown", "cellular", "may", "mon", "success")
    rows = [("a", *good), ("b", " ADMIN. ", *good[1:]), ("c", "pilot", None, *good[2:]), ("d", *good[:-1], "")]
    df = spark.createDataFrame(rows, "request_id string, " + ", ".join(f"`{f}` string" for f in fields))
    assert {tuple(r) for r in undeclared_categories(df).collect()} == {
        ("b", "job", " ADMIN. ", True), ("c", "job", "pilot", False), ("d", "poutcome", "", False)}


def test_dropped_reports_explain_the_missing_conversions(spark, sf0001):
    dropped = stream_jobs.stream_rewards_dropped(spark, sf0001).collect()
    late = jobs.label_rewards(spark, sf0001).filter("conversion = 1 and reward_delay_days > 14").count()
    assert all(0 <= r.lost_conversions <= r.dropped for r in dropped)
    assert sum(r.lost_conversions for r in dropped) >= late > 0
