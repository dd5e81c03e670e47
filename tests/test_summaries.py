"""Weeks compared from daily summaries stay within the stated error, however days are split or merged."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerflow.operators import summaries
from offerflow.operators.features import FEATURE_NAMES
from offerflow.plans import jobs
from offerflow.plans.pipeline import Pipeline


def check_within_bounds(row, reference: np.ndarray, current: np.ndarray) -> None:
    n, edges = len(reference), np.array(row.edges)
    assert (row.n_reference, row.n_current) == (n, len(current)) and (np.diff(edges) >= 0).all() and len(edges) == 9
    slack = 0.005 + 1 / n
    for j, edge in enumerate(edges, 1):
        assert (reference < edge).mean() <= j / 10 + slack and (reference <= edge).mean() >= j / 10 - slack
    for values, shares in ((reference, row.reference_shares), (current, row.current_shares)):
        true = np.bincount(np.searchsorted(edges, values, side="right"), minlength=10) / len(values)
        assert np.abs(true - shares).max() <= 0.002
    r, c = (np.maximum(s, 1e-6) for s in (row.reference_shares, row.current_shares))
    assert row.psi == pytest.approx(((c - r) * np.log(c / r)).sum(), abs=1e-9)


def test_many_distinct_values(spark):
    # Made-up days: a continuous feature, one with a very frequent value, days of very different size.
    rng = np.random.default_rng(5)
    rows, weeks = [], {0: [], 1: []}
    for day, size in ((0, 30_000), (3, 4_000), (6, 11), (8, 20_000), (9, 9_000)):
        plain = rng.normal(day / 10, 1 + day / 20, size)
        for name, values in (("plain", plain), ("peaked", np.where(rng.random(size) < 0.35, 0.25, plain))):
            weeks[day // 7].append((name, values))
            rows += [(day, name, float(v), int(c)) for v, c in zip(*np.unique(values, return_counts=True))]
    values = spark.createDataFrame(rows, "day int, feature string, value double, cnt bigint").repartition(5)
    made = summaries.summarise_days(values.cache())
    assert made.agg(F.max(F.size("cells"))).first()[0] < 3 * summaries.CELLS
    got = summaries.compare_weeks(made).collect()
    assert sorted((r.feature, r.reference_week, r.current_week) for r in got) == [("peaked", 0, 1), ("plain", 0, 1)]
    for r in got:
        check_within_bounds(r, *[np.concatenate([v for name, v in weeks[w] if name == r.feature]) for w in (0, 1)])


def test_job_on_the_log_and_a_second_run(spark, sf0001, tmp_path):
    got = {(r.feature, r.reference_week, r.current_week): r for r in jobs.drift_between_weeks(spark, sf0001, str(tmp_path)).collect()}
    p = Pipeline(spark, sf0001)
    log = p.join_contexts(p.clean_impressions.select("day", "prospect_id")).select("day", "features").collect()
    weeks = sorted({r.day // 7 for r in log})
    assert set(got) == {(f, a, b) for f in FEATURE_NAMES for a in weeks for b in weeks if a < b}
    for (feature, a, b), row in got.items():
        i = FEATURE_NAMES.index(feature)
        check_within_bounds(row, *[np.array([r.features[i] for r in log if r.day // 7 == w]) for w in (a, b)])
    files = spark.read.parquet(f"{tmp_path}/days").inputFiles()
    again = {(r.feature, r.reference_week, r.current_week): r for r in jobs.drift_between_weeks(spark, sf0001, str(tmp_path)).collect()}
    assert again == got and spark.read.parquet(f"{tmp_path}/days").inputFiles() == files
