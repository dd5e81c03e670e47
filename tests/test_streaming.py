"""Streams equal their batch twins, across stops, restarts and a replayed batch.

Each test lays a table out as several files in arrival order in a landing folder, runs the
stream over the first files, lands the rest, runs again from the same checkpoint, then
simulates a crash after the last batch wrote its output but before it committed (its commit
file is dropped), so the restart replays that batch.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offerflow.operators import ingest, requests as req_ops
from offerflow.plans.pipeline import Pipeline
from offerflow.sources.tables import read_table
from offerflow.streaming import ingest as stream_ingest
from offerflow.streaming import rewards as stream_rewards
from offerflow.streaming import serving as stream_serving
from offerflow.streaming import stats as stream_stats


def land_in_parts(df, order_col: str, parts: int, staging: str, landing: str) -> list[list[str]]:
    """Write ``df`` as ``parts`` files by arrival order; return the files of each part (not yet landed)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col))).cache()
    out = []
    for k in range(1, parts + 1):
        folder = os.path.join(staging, f"part{k}")
        ranked.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(folder)
        out.append(sorted(glob.glob(os.path.join(folder, "*.parquet"))))
    os.makedirs(landing, exist_ok=True)
    return out


def land(files: list[str], landing: str, tag: str) -> None:
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(landing, f"{tag}-{i}.parquet"))


def drop_last_commit(checkpoint: str) -> None:
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def rows_by_key(df, key: str) -> dict:
    out = {}
    for r in df.collect():
        assert r[key] not in out, f"repeated {key} {r[key]}"
        out[r[key]] = tuple(r)
    return out


@pytest.fixture(scope="module")
def base(sf0001):
    return sf0001


def test_stream_ingest_equals_batch_across_restarts(spark, base, tmp_path):
    p = Pipeline(spark, base, "test")
    raw = read_table(spark, base, "impressions")
    landing = str(tmp_path / "landing")
    parts = land_in_parts(raw, "received_at", 4, str(tmp_path / "staging"), landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    land(parts[0] + parts[1], landing, "a")
    stream_ingest.start_ingest(spark, landing, p.offers, out, ck, max_files_per_trigger=1)
    land(parts[2] + parts[3], landing, "b")
    stream_ingest.start_ingest(spark, landing, p.offers, out, ck, max_files_per_trigger=1)
    drop_last_commit(ck)
    stream_ingest.start_ingest(spark, landing, p.offers, out, ck, max_files_per_trigger=1)
    got = rows_by_key(stream_ingest.clean_rows(spark, out), "event_id")
    cols = ingest.CLEAN_IMPRESSION_COLUMNS
    expected = rows_by_key(ingest.clean_impressions(raw, p.offers).select(*cols), "event_id")
    assert got == expected
    bad = stream_ingest.quarantined_rows(spark, out).select("event_id").collect()
    assert len(bad) == len({r.event_id for r in bad}) > 0


def test_stream_rewards_equal_bounded_batch_labels(spark, base, tmp_path):
    p = Pipeline(spark, base, "test")
    raw_imps = read_table(spark, base, "impressions")
    raw_conv = read_table(spark, base, "conversions")
    imp_landing, conv_landing = str(tmp_path / "imps"), str(tmp_path / "convs")
    imp_parts = land_in_parts(raw_imps, "received_at", 3, str(tmp_path / "s1"), imp_landing)
    conv_parts = land_in_parts(raw_conv, "received_at", 3, str(tmp_path / "s2"), conv_landing)
    ingested, ck_i = str(tmp_path / "ingested"), str(tmp_path / "ck_i")
    out, ck_r, hb = str(tmp_path / "rewards"), str(tmp_path / "ck_r"), str(tmp_path / "hb")

    def run():
        stream_ingest.start_ingest(spark, imp_landing, p.offers, ingested, ck_i)
        stream_rewards.start_rewards(spark, ingested, conv_landing, hb, out, ck_r)

    for k in range(3):
        land(imp_parts[k], imp_landing, f"p{k}")
        land(conv_parts[k], conv_landing, f"p{k}")
        run()
    drop_last_commit(ck_r)
    last = raw_imps.agg(F.max("ts")).first()[0]
    stream_rewards.drain(spark, hb, last + dt.timedelta(days=60),
                         lambda: stream_rewards.start_rewards(spark, ingested, conv_landing, hb, out, ck_r))
    got = rows_by_key(stream_rewards.labels(spark, out), "event_id")
    clean = ingest.clean_impressions(raw_imps, p.offers)
    expected = rows_by_key(ingest.label_rewards(clean, ingest.first_conversions(raw_conv, clean), max_delay_days=14)
                           .select(*stream_rewards.LABEL_COLUMNS), "event_id")
    assert got == expected
    unbounded = ingest.label_rewards(clean, ingest.first_conversions(raw_conv, clean))
    lost = unbounded.filter("conversion = 1").count() - sum(1 for v in got.values() if v[5] == 1)
    shown = {r.event_id: r.ts for r in clean.filter("click = 1").select("event_id", "ts").collect()}
    reports = {r.conversion_id: r for r in raw_conv.collect()}.values()
    late = sum(1 for r in reports if r.event_id in shown and r.converted_at > shown[r.event_id] + dt.timedelta(days=14))
    dropped = stream_rewards.dropped_reports(raw_conv, clean).collect()
    assert sum(r.dropped for r in dropped) == late > 0
    assert sum(r.lost_conversions for r in dropped) == lost


def test_stream_rewards_lose_nothing_when_a_backlog_is_split(spark, base, tmp_path):
    p = Pipeline(spark, base, "test")
    raw_imps, raw_conv = read_table(spark, base, "impressions"), read_table(spark, base, "conversions")
    ingested, out, hb = str(tmp_path / "ingested"), str(tmp_path / "rewards"), str(tmp_path / "hb")
    stream_ingest.start_ingest(spark, f"{base}/impressions.parquet", p.offers, ingested, str(tmp_path / "ck_i"))

    def run():
        stream_rewards.start_rewards(spark, ingested, f"{base}/conversions.parquet", hb, out, str(tmp_path / "ck_r"),
                                     max_files_per_trigger=60)

    run()
    stream_rewards.drain(spark, hb, raw_imps.agg(F.max("ts")).first()[0] + dt.timedelta(days=60), run)
    clean = ingest.clean_impressions(raw_imps, p.offers)
    expected = ingest.label_rewards(clean, ingest.first_conversions(raw_conv, clean), max_delay_days=14)
    assert rows_by_key(stream_rewards.labels(spark, out), "event_id") == rows_by_key(
        expected.select(*stream_rewards.LABEL_COLUMNS), "event_id")


def test_stream_arm_stats_equal_batch_on_stream_labels(spark, base, tmp_path):
    p = Pipeline(spark, base, "test")
    ingested, out = str(tmp_path / "ingested"), str(tmp_path / "rewards")
    stream_ingest.start_ingest(spark, f"{base}/impressions.parquet", p.offers, ingested, str(tmp_path / "ck_i"))
    hb = str(tmp_path / "hb")

    def run():
        stream_rewards.start_rewards(spark, ingested, f"{base}/conversions.parquet", hb, out, str(tmp_path / "ck_r"))

    run()
    last = p.tables.impressions.agg(F.max("ts")).first()[0]
    stream_rewards.drain(spark, hb, last + dt.timedelta(days=60), run)
    snaps = str(tmp_path / "arm")
    stream_stats.start_arm_stats(spark, out, p.offers, snaps, str(tmp_path / "ck_a"), max_files_per_trigger=2)
    got = {r.offer_id: (r.n, r.successes) for r in stream_stats.latest_snapshot(spark, snaps).collect()}
    labels = stream_rewards.labels(spark, out)
    counts = {r.offer_id: (r.n, r.s) for r in labels.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("conversion").alias("s")).collect()}
    assert set(got) == {o.offer_id for o in p.offers}
    for oid, (n, s) in got.items():
        assert (n, s) == counts.get(oid, (0, 0))


def test_stream_decisions_equal_batch_across_restarts(spark, base, tmp_path):
    p = Pipeline(spark, base, "test")
    raw = read_table(spark, base, "decision_requests")
    landing = str(tmp_path / "landing")
    parts = land_in_parts(raw, "received_at", 3, str(tmp_path / "staging"), landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for k in (2, 0, 1):  # the latest requests land first
        land(parts[k], landing, f"p{k}")
        stream_serving.start_serving(spark, landing, p.standardizer, p.offers, p.linear_model, "v1", out, ck)
    drop_last_commit(ck)
    stream_serving.start_serving(spark, landing, p.standardizer, p.offers, p.linear_model, "v1", out, ck)
    got = rows_by_key(stream_serving.decisions(spark, out), "request_id")
    checked = req_ops.checked_requests(raw)
    expected = rows_by_key(req_ops.decide_requests(checked, p.standardizer, p.offers, p.linear_model, "v1")
                           .select(*req_ops.SERVE_COLUMNS), "request_id")
    assert got == expected
    audit_ids = [r.audit_id for r in stream_serving.audit(spark, out).collect()]
    assert len(audit_ids) == len(set(audit_ids)) == len(expected)
    rejected = {r.request_id for r in stream_serving.rejected(spark, out).select("request_id").collect()}
    assert rejected | {r.request_id for r in stream_serving.decisions(spark, out).collect()} == {
        r.request_id for r in raw.select("request_id").collect()}


def test_stream_linear_stats_equal_batch_on_stream_labels(spark, base, tmp_path):
    from offerflow.operators import policies
    p = Pipeline(spark, base, "test")
    ingested, out = str(tmp_path / "ingested"), str(tmp_path / "rewards")
    stream_ingest.start_ingest(spark, f"{base}/impressions.parquet", p.offers, ingested, str(tmp_path / "ck_i"))
    hb = str(tmp_path / "hb")

    def run():
        stream_rewards.start_rewards(spark, ingested, f"{base}/conversions.parquet", hb, out, str(tmp_path / "ck_r"))

    run()
    last = p.tables.impressions.agg(F.max("ts")).first()[0]
    stream_rewards.drain(spark, hb, last + dt.timedelta(days=60), run)
    contexts = p.contexts.select("prospect_id", "features")
    hot = [r.prospect_id for r in stream_ingest.clean_rows(spark, ingested).groupBy("prospect_id").count()
           .orderBy(F.desc("count")).limit(1).collect()]
    snaps = str(tmp_path / "lin")
    stream_stats.start_linear_stats(spark, out, contexts, p.offers, snaps, str(tmp_path / "ck_l"),
                                    max_files_per_trigger=2, hot_prospects=hot)
    got = {r.offer_id: r for r in stream_stats.latest_snapshot(spark, snaps).collect()}
    joined = spark.read.parquet(out).filter(F.col("kind") == "label") \
        .select("prospect_id", "offer_id", "conversion").join(contexts, "prospect_id")
    expected = {r.offer_id: r for r in policies.solve_linear(policies.linear_stats(joined, p.offers))
                .select("offer_id", "n", "theta").join(policies.linear_stats(joined, p.offers).select(
                    "offer_id", "a", "b"), "offer_id").collect()}
    assert set(got) == set(expected)
    for oid, r in got.items():
        e = expected[oid]
        assert r.n == e.n
        assert r.a == pytest.approx(e.a) and r.b == pytest.approx(e.b) and r.theta == pytest.approx(e.theta)


def test_stream_drift_equals_batch_psi_per_day(spark, base):
    from offerflow.operators import drift
    from offerflow.plans import stream_jobs
    got = {(r.day, r.feature): r for r in stream_jobs.stream_drift(spark, base).collect()}
    p = Pipeline(spark, base, "test")
    m = drift.median_day(p.clean_impressions)
    log = p.join_contexts(p.clean_impressions.select("event_id", "prospect_id", "day", "ts")) \
        .withColumn("window", drift.window_column(m)).cache()
    ref = log.filter(F.col("window") == "reference")
    days = sorted({d for d, _ in got})
    assert days and min(days) >= m
    for d in days[:2] + days[-1:]:
        cur = log.filter((F.col("window") == "current") & (F.col("day") == d))
        expected = {r.feature: r.psi for r in drift.feature_psi(ref.unionByName(cur)).collect()}
        for feature, psi in expected.items():
            assert got[(d, feature)].psi == pytest.approx(psi, rel=1e-9, abs=1e-12)
            assert got[(d, feature)].n == cur.count()
