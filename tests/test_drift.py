"""Drift: PSI against a NumPy version of the same definition, and its laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerflow.operators import drift
from offerflow.operators.features import FEATURE_NAMES, FLAG_FEATURES
from offerflow.plans.pipeline import Pipeline


def numpy_psi(ref: np.ndarray, cur: np.ndarray, bins: int = 10) -> float:
    """Inner edges: interpolated quantiles of ref; bin = number of inner edges <= value."""
    edges = np.quantile(ref, [i / bins for i in range(1, bins)])
    rb = np.searchsorted(edges, ref, side="right")
    cb = np.searchsorted(edges, cur, side="right")
    r = np.maximum(np.bincount(rb, minlength=bins) / len(ref), 1e-6)
    c = np.maximum(np.bincount(cb, minlength=bins) / len(cur), 1e-6)
    return float(((c - r) * np.log(c / r)).sum())


@pytest.fixture(scope="module")
def windowed(spark, sf001):
    p = Pipeline(spark, sf001, "test-drift")
    m = drift.median_day(p.clean_impressions)
    log = p.join_contexts(p.clean_impressions.select("event_id", "prospect_id", "day"))
    return log.withColumn("window", drift.window_column(m)).select("window", "features").cache()


def test_feature_psi_matches_numpy(windowed):
    got = {r.feature: r.psi for r in drift.feature_psi(windowed).collect()}
    rows = windowed.collect()
    for i, name in enumerate(FEATURE_NAMES):
        ref = np.array([r.features[i] for r in rows if r.window == "reference"])
        cur = np.array([r.features[i] for r in rows if r.window == "current"])
        assert got[name] == pytest.approx(numpy_psi(ref, cur), rel=1e-9, abs=1e-12)


def test_window_against_itself_is_zero(windowed):
    ref = windowed.filter(F.col("window") == "reference")
    same = ref.unionByName(ref.withColumn("window", F.lit("current")))
    assert all(abs(r.psi) < 1e-12 for r in drift.feature_psi(same).collect())


def test_flag_drift_sees_a_shift_in_a_rare_flag(spark):
    # Made-up windows: a flag present in 1% of reference rows and 30% of current rows.
    n = 2000
    rows = [("reference", [0.0] * 11) for _ in range(n)]
    for i in range(n // 100):
        rows[i][1][10] = 1.0
    cur = [("current", [0.0] * 10 + [1.0 if i < 600 else 0.0]) for i in range(n)]
    df = spark.createDataFrame(rows + cur, "window string, features array<double>")
    flags = {r.feature: r for r in drift.flag_drift(df).collect()}
    senior = flags[FLAG_FEATURES[-1]]
    assert senior.reference_share == pytest.approx(0.01)
    assert senior.current_share == pytest.approx(0.30)
    assert senior.drifted
    # Quantile bins cannot see it: every inner edge of the reference is 0, so 0 and 1 share a bin.
    quantile_psi = {r.feature: r.psi for r in drift.feature_psi(df).collect()}
    assert quantile_psi[FLAG_FEATURES[-1]] == pytest.approx(0.0, abs=1e-12)


def test_approximate_edges_stay_close(windowed):
    exact = {r.feature: r.psi for r in drift.feature_psi(windowed).collect()}
    approx = {r.feature: r.psi for r in drift.feature_psi(windowed, approx_accuracy=100000).collect()}
    assert set(exact) == set(approx)
    for f in exact:
        assert approx[f] == pytest.approx(exact[f], abs=0.02)
