"""Streaming jobs over a folder of tables: each stage runs to the end of the input it finds.

The raw tables are read as file streams. Stages chain through their sinks in a run folder
below the shared root, each with its own checkpoint, so a stopped stage resumes where it
stopped. A bounded replay ends by draining the reward stage with a heartbeat.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.operators import drift as drift_ops
from offerflow.operators import joins
from offerflow.plans.pipeline import DEFAULT_POLICY_VERSION, Pipeline
from offerflow.sources.tables import table_path
from offerflow.streaming import daily as stream_daily_ops
from offerflow.streaming import drift as stream_drift_ops
from offerflow.streaming import ingest as stream_ingest_ops
from offerflow.streaming import rewards as stream_reward_ops
from offerflow.streaming import serving as stream_serving_ops
from offerflow.streaming import stats as stream_stats_ops

# Heartbeat distance past the last event: bound + lateness + a margin, so every impression
# closes and every tombstone expires.
DRAIN_DAYS = 14 + 31 + 2


class StreamRun:
    """The stages of one streaming run over the tables of ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, job: str):
        self.spark = spark
        self.base_dir = base_dir
        self.p = Pipeline(spark, base_dir, job)

    def path(self, name: str) -> str:
        return f"{self.p.run_dir}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.p.run_dir}/checkpoints/{name}"

    @cached_property
    def ingested(self) -> str:
        out = self.path("ingested")
        stream_ingest_ops.start_ingest(self.spark, table_path(self.base_dir, "impressions"), self.p.offers,
                                       out, self.checkpoint("ingest"))
        return out

    def _last_event_time(self, ingested: str):
        a = self.spark.read.parquet(ingested).agg(F.max("ts")).first()[0]
        b = self.p.tables.conversions.agg(F.max("converted_at")).first()[0]
        times = [t for t in (a, b) if t is not None]
        return max(times) if times else dt.datetime(1970, 1, 1)

    @cached_property
    def rewards(self) -> str:
        ingested = self.ingested
        out, hb = self.path("reward_events"), self.path("heartbeats")

        def run():
            stream_reward_ops.start_rewards(self.spark, ingested, table_path(self.base_dir, "conversions"), hb,
                                            out, self.checkpoint("rewards"))

        run()
        last = self._last_event_time(ingested) + dt.timedelta(days=DRAIN_DAYS)
        stream_reward_ops.drain(self.spark, hb, last, run)
        return out

    @cached_property
    def hot_prospects(self) -> list:
        """Prospects holding a large share of the impressions ingested so far (a bounded list)."""
        return joins.hot_keys(stream_ingest_ops.clean_rows(self.spark, self.ingested), "prospect_id")

    @cached_property
    def contexts(self) -> DataFrame:
        return self.p.stage("contexts", self.p.contexts.select("prospect_id", "features"))


def stream_ingest_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean impressions ingested continuously from the impression stream."""
    run = StreamRun(spark, base_dir, "stream_ingest_impressions")
    return stream_ingest_ops.clean_rows(spark, run.ingested)


def stream_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reward labels from the impression and conversion streams, conversions bounded at 14 days."""
    run = StreamRun(spark, base_dir, "stream_rewards")
    return stream_reward_ops.labels(spark, run.rewards)


def stream_rewards_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion reports per day that the reward stream leaves out for coming after 14 days."""
    run = StreamRun(spark, base_dir, "stream_rewards_dropped")
    reports = run.path("reports")
    stream_reward_ops.start_reports(spark, table_path(base_dir, "conversions"), reports, run.checkpoint("reports"))
    return stream_reward_ops.dropped_reports(spark.read.parquet(reports),
                                             stream_ingest_ops.clean_rows(spark, run.ingested))


def stream_arm_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-offer pulls and conversions as the reward labels arrive; the last snapshot."""
    run = StreamRun(spark, base_dir, "stream_arm_stats")
    out = run.path("arm_stats")
    stream_stats_ops.start_arm_stats(spark, run.rewards, run.p.offers, out, run.checkpoint("arm_stats"))
    return stream_stats_ops.latest_snapshot(spark, out).select("offer_id", "n", "successes", "mean")


def stream_linear_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-offer ridge statistics and solved theta as the reward labels arrive; the last snapshot."""
    run = StreamRun(spark, base_dir, "stream_linear_stats")
    out = run.path("linear_stats")
    stream_stats_ops.start_linear_stats(spark, run.rewards, run.contexts, run.p.offers, out,
                                        run.checkpoint("linear_stats"), hot_prospects=run.hot_prospects)
    return stream_stats_ops.latest_snapshot(spark, out).select("offer_id", "n", "a", "b", "theta")


def stream_drift(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """PSI of each current-window day and feature against the frozen reference window."""
    run = StreamRun(spark, base_dir, "stream_drift")
    p = run.p
    m = drift_ops.median_day(p.saved_impressions)
    windowed = p.join_contexts(p.saved_impressions.select("event_id", "prospect_id", "day")) \
        .withColumn("window", drift_ops.window_column(m))
    edges, ref_shares = stream_drift_ops.frozen_reference(windowed, bins, p.stage)
    out = run.path("drift")
    stream_drift_ops.start_drift(spark, run.ingested, run.contexts, edges, ref_shares, m, out,
                                 run.checkpoint("drift"), bins, hot_prospects=run.hot_prospects)
    return stream_stats_ops.latest_snapshot(spark, out).select("day", "feature", "n", "psi", "alert")


def stream_daily_close(spark: SparkSession, base_dir: str, grace_days: int = stream_daily_ops.GRACE_DAYS) -> DataFrame:
    """Exposure and clicks per day and offer, each day published once when it closes, with the impressions that came too late."""
    run = StreamRun(spark, base_dir, "stream_daily_close")
    out, heartbeats = run.path("daily"), run.path("heartbeats")

    def close() -> None:
        stream_daily_ops.start_daily_close(spark, run.ingested, heartbeats, run.p.offers, out, run.checkpoint("daily"), grace_days)

    close()
    last = run._last_event_time(run.ingested) + dt.timedelta(days=grace_days + 2)
    stream_reward_ops.drain(spark, heartbeats, last, close)
    return stream_daily_ops.daily_report(spark, out, run.p.offers)


def stream_decisions(spark: SparkSession, base_dir: str,
                     policy_version: str = DEFAULT_POLICY_VERSION) -> DataFrame:
    """Decisions served over the request stream with the frozen linear model."""
    run = StreamRun(spark, base_dir, "stream_decisions")
    p = run.p
    out = run.path("serving")
    stream_serving_ops.start_serving(spark, table_path(base_dir, "decision_requests"), p.standardizer, p.offers,
                                     p.linear_model, policy_version, out, run.checkpoint("serving"))
    return stream_serving_ops.decisions(spark, out)
