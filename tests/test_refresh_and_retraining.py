"""Lasting reward tables, doubly robust value and weekly retraining against independent calculations."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerflow.operators import evaluation, policies, retraining
from offerflow.operators.features import FEATURE_NAMES
from offerflow.plans import jobs
from offerflow.plans.pipeline import Pipeline
from offerflow.sources.rewards import RewardTables
from test_drift import numpy_psi

# ---------------------------------------------------------------- lasting reward tables


def labels_by(impressions: pd.DataFrame, conversions: pd.DataFrame, day: date) -> pd.DataFrame:
    """Conversion and delay of every clean impression from the rows received up to a date."""
    imps = impressions[impressions.received_at.dt.date <= day].drop_duplicates("event_id")
    conv = conversions[conversions.received_at.dt.date <= day].merge(imps[["event_id", "ts", "click"]], on="event_id")
    conv = conv[(conv.click == 1) & (conv.converted_at >= conv.ts)]
    first = conv.groupby("event_id").converted_at.min()
    out = imps.set_index("event_id")[["ts"]].join(first)
    delay = (out.converted_at.dt.normalize() - out.ts.dt.normalize()).dt.days
    return pd.DataFrame({"conversion": out.converted_at.notna().astype(int), "delay": delay.fillna(14).astype(int)})


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    """The impression log, the conversion reports and the catalog."""
    p = Pipeline(spark, sf0001)
    return p.tables.impressions, p.tables.conversions, p.offers


def clean_frames(raw):
    impressions, conversions, offers = raw
    imps = impressions.toPandas()
    imps["offer_id"] = imps.offer_id.str.strip().str.upper()
    clean = imps[imps.offer_id.isin([o.offer_id for o in offers]) & imps.prospect_id.notna() & imps.propensity.between(0, 1, inclusive="right")]
    return imps, clean, conversions.toPandas()


def stored(tables: RewardTables) -> pd.DataFrame:
    rows = tables.rewards().toPandas().set_index("event_id")
    return rows[["conversion", "reward_delay_days"]].rename(columns={"reward_delay_days": "delay"}).astype(int).sort_index()


def test_every_delivery_leaves_the_labels_of_all_rows_so_far(spark, raw, tmp_path):
    everything, clean, conversions = clean_frames(raw)
    tables = RewardTables(spark, str(tmp_path / "steps"))
    for until in (date(2024, 3, 20), date(2024, 4, 25), None):
        tables.load(*raw, until=until)
        expected = labels_by(clean, conversions, until or date(2030, 1, 1)).sort_index()
        pd.testing.assert_frame_equal(stored(tables), expected, check_dtype=False)
    ledger = [tuple(r) for r in tables.deliveries().collect()]
    dates = sorted({*everything.received_at.dt.date, *conversions.received_at.dt.date})
    before, expected = pd.DataFrame({"conversion": [], "delay": []}), []
    for day in dates:
        now = labels_by(clean, conversions, day)
        both = now.join(before, how="inner", rsuffix="_before")
        changed = (both.conversion != both.conversion_before) | (both.delay != both.delay_before)
        expected.append((day, len(now) - len(before), int(changed.sum()), len(now), int(now.conversion.sum())))
        before = now
    assert ledger == expected
    at_once = RewardTables(spark, str(tmp_path / "once"))
    at_once.load(*raw)
    assert [tuple(r) for r in at_once.deliveries().collect()] == ledger
    pd.testing.assert_frame_equal(stored(at_once), stored(tables))


def test_repeated_and_stopped_loads_change_nothing(spark, raw, tmp_path):
    impressions, conversions, offers = raw
    tables = RewardTables(spark, str(tmp_path / "tables"))
    assert tables.rewards().count() == tables.deliveries().count() == 0
    tables.load(*raw, until=date(2024, 4, 1))
    kept, ledger = stored(tables), tables.deliveries().collect()
    tables.load(*raw, until=date(2024, 4, 1))
    fails = conversions.withColumn("converted_at", F.when(F.col("event_id") >= 0, F.raise_error(F.lit("stopped")).cast("timestamp")))
    with pytest.raises(Exception, match="stopped"):
        tables.load(impressions, fails, offers)
    again = RewardTables(spark, str(tmp_path / "tables"))
    pd.testing.assert_frame_equal(stored(again), kept)
    assert again.deliveries().collect() == ledger
    again.load(*raw)
    _, clean, reports = clean_frames(raw)
    pd.testing.assert_frame_equal(stored(again), labels_by(clean, reports, date(2030, 1, 1)).sort_index(), check_dtype=False)


def test_the_job_continues_where_it_stopped(spark, sf0001, tmp_path):
    first = jobs.refresh_rewards(spark, sf0001, str(tmp_path), until=date(2024, 3, 10)).collect()
    assert jobs.refresh_rewards(spark, sf0001, str(tmp_path)).collect()[:len(first)] == first
    labelled = jobs.label_rewards(spark, sf0001)
    assert RewardTables(spark, str(tmp_path)).rewards().select(labelled.columns).exceptAll(labelled).count() == 0


def test_refreshed_models_equal_full_refits(spark, sf0001, raw, tmp_path):
    """In two runs; each compared with a ridge model over the labels that held after its delivery."""
    first = jobs.refresh_model(spark, sf0001, str(tmp_path), until=date(2024, 4, 10)).collect()
    found = jobs.refresh_model(spark, sf0001, str(tmp_path)).collect()
    as_text = lambda rows: {str(r) for r in rows}
    assert as_text(first) <= as_text(found) == as_text(jobs.refresh_model(spark, sf0001, str(tmp_path)).collect())
    by_key = {(r.delivery_date, r.offer_id): r for r in found}
    assert len(by_key) == len(found) == 8 * RewardTables(spark, str(tmp_path)).deliveries().count()
    _, clean, conversions = clean_frames(raw)
    contexts = {r.prospect_id: [*r.features, 1.0] for r in Pipeline(spark, sf0001).contexts.collect()}
    for day in (date(2024, 3, 5), date(2024, 4, 10), date(2024, 4, 11), date(2024, 5, 20), max(r.delivery_date for r in found)):
        labels = labels_by(clean, conversions, day)
        rows = clean.drop_duplicates("event_id").set_index("event_id").join(labels.conversion, how="inner")
        rows = rows[(rows.day + 14 <= (day - date(2024, 3, 1)).days) & rows.prospect_id.isin(list(contexts))]
        for offer in {r.offer_id for r in found}:
            own = rows[rows.offer_id == offer]
            x = np.array([contexts[int(i)] for i in own.prospect_id]).reshape(-1, 12)
            got = by_key[day, offer]
            assert (got.n, got.successes) == (len(own), own.conversion.sum())
            assert got.theta == pytest.approx(np.linalg.solve(np.eye(12) + x.T @ x, x.T @ own.conversion.to_numpy(float)).tolist(), abs=1e-9)


# ---------------------------------------------------------------- policies on later traffic

JOINED = ("event_id long, day int, offer_id string, propensity double, conversion int, reward_available_day int, ctx_segment string, "
          "features array<double>, eligible_offers array<string>")


@pytest.fixture(scope="module")
def log(spark, sf0001):
    """A made-up joined log of 60 days: three offers, conversions that depend on features and become known late."""
    rng = np.random.default_rng(4)
    ids, rows = [o.offer_id for o in Pipeline(spark, sf0001).offers][:3], []
    for i in range(3000):
        x, arm, day = rng.normal(size=len(FEATURE_NAMES)).round(1), int(rng.integers(3)), int(rng.integers(60))
        won = int(rng.random() < 0.1 + 0.3 * (x[arm] > 0))
        rows.append((i, day, ids[arm], 1 / 3, won, day + (int(rng.integers(1, 30)) if won else 14), "ab"[i % 2], x.tolist(), ids))
    return spark.createDataFrame(rows, JOINED).cache()


def ridge(rows, ids, reward) -> dict[str, np.ndarray]:
    thetas = {}
    for offer in ids:
        own = [r for r in rows if r.offer_id == offer]
        x = np.array([[*r.features, 1.0] for r in own]).reshape(-1, len(FEATURE_NAMES) + 1)
        thetas[offer] = np.linalg.solve(np.eye(x.shape[1]) + x.T @ x, x.T @ np.array([reward(r) for r in own], float))
    return thetas


def decided(row, thetas) -> str:
    return max(row.eligible_offers, key=lambda o: (thetas[o] @ [*row.features, 1.0], -row.eligible_offers.index(o)))


def test_doubly_robust_value_equals_numpy(spark, sf0001, log):
    offers = Pipeline(spark, sf0001).offers
    model = policies.load_linear_model(policies.solve_linear(policies.linear_stats(log.where("day < 30"), offers)))
    later = log.where("day >= 30").union(log.where("day >= 30").limit(1).withColumn("ctx_segment", F.lit("one")))
    scored = policies.decide_linear(later, offers, model, prefix="target_")
    found = {r.segment: r for r in evaluation.doubly_robust_value(scored, "ctx_segment", policies.linear_scores(model, policies.model_inputs())).collect()}
    thetas = ridge(log.where("day < 30").collect(), [o.offer_id for o in offers], lambda r: r.conversion)
    values: dict[str, list] = {"all": []}
    for r in later.collect():
        q, target = {o: thetas[o] @ [*r.features, 1.0] for o in r.eligible_offers}, decided(r, thetas)
        d = q[target] + (target == r.offer_id) / r.propensity * (r.conversion - q[r.offer_id])
        for key in ("all", r.ctx_segment):
            values.setdefault(key, []).append((r.conversion, d))
    assert set(found) == set(values) and found["one"].gain_se is None and not found["one"].better
    for key, pairs in values.items():
        r, d = np.array(pairs).T
        got = found[key]
        assert (got.n, got.logged_value, got.dr_value, got.gain) == (len(r), pytest.approx(r.mean()), pytest.approx(d.mean()), pytest.approx((d - r).mean()))
        if len(r) > 1:
            se = (d - r).std(ddof=1) / len(r) ** 0.5
            assert got.gain_se == pytest.approx(se) and got.better == ((d - r).mean() > 1.96 * se)
    assert found["all"].better  # the features decide, and logging was at random


def test_weekly_models_know_only_what_was_known(spark, sf0001, log):
    offers = Pipeline(spark, sf0001).offers
    weeks = [2, 3, 6, 8]
    found = {(r.week, r.offer_id): r for r in retraining.weekly_models(log, offers, weeks).collect()}
    rows = log.collect()
    for week in weeks:
        known = [r for r in rows if r.day + 14 <= 7 * week]
        thetas = ridge(known, [o.offer_id for o in offers], lambda r: int(r.conversion == 1 and r.reward_available_day <= 7 * week))
        for offer, theta in thetas.items():
            assert found[week, offer].n == sum(r.offer_id == offer for r in known)
            assert found[week, offer].theta == pytest.approx(theta.tolist(), abs=1e-9)
    # Outcomes that become known from day 42 on leave the model of week 6 as it is.
    late = F.col("reward_available_day") > 42
    changed = log.withColumn("conversion", F.when(late, 1 - F.col("conversion")).otherwise(F.col("conversion")))
    for r in retraining.weekly_models(changed, offers, [6]).collect():
        assert r.theta == pytest.approx(found[6, r.offer_id].theta, abs=1e-9)


def test_weekly_values_and_drift_equal_numpy(spark, sf0001, log):
    offers = Pipeline(spark, sf0001).offers
    weeks, rows = [2, 3, 8], log.collect()
    models: dict = {w: {} for w in weeks}
    for r in retraining.weekly_models(log, offers, weeks).collect():
        models[r.week][r.offer_id] = policies.LinearArm(r.n, tuple(r.theta), tuple(r.width))
    own, frozen = ({r.week: r.snips for r in retraining.weekly_values(log, offers, models, f).collect()} for f in (None, 2))
    drifted = {r.week: r for r in retraining.weekly_drift(log, weeks).collect()}
    for week in weeks:
        now, before = [r for r in rows if r.day // 7 == week], [r for r in rows if r.day < 7 * week]
        for found, fitted in ((own, week), (frozen, 2)):
            thetas = {o: np.array(arm.theta) for o, arm in models[fitted].items()}
            agreed = [r.conversion for r in now if decided(r, thetas) == r.offer_id]
            assert found[week] == pytest.approx(np.mean(agreed))
        features = lambda part: np.array([r.features for r in part]).T
        assert drifted[week].max_psi == pytest.approx(max(map(numpy_psi, features(before), features(now))))
        rates = [np.mean([r.conversion for r in part]) for part in (before, now)]
        assert drifted[week].reward_change == pytest.approx(rates[1] / rates[0] - 1)
