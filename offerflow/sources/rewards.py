"""Lasting impression and reward tables that deliveries keep up to date.

Everything lies below one folder. A run writes its rows to folders of its own and then adds one row to the
commit log, which names the folders that make up each table from then on. A run that is stopped before that
leaves the tables as they were; the next one starts from the last commit. Days whose labels change are
written anew, all others keep their files. One writer at a time.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from offerflow.operators import ingest
from offerflow.operators.catalog import Offer
from offerflow.operators.deliveries import delivery_date, delivery_ledger, label_steps, match_reports
from offerflow.sources.store import read_if_exists

COMMIT = """number int, run string, impression_runs array<string>, label_runs map<int,string>, waiting_run string,
 deliveries array<struct<delivery_date:date,new_events:bigint,relabelled:bigint,events:bigint,conversions:bigint>>"""
IMPRESSION = """event_id long, ts timestamp, prospect_id long, segment string, offer_id string, arm_index int, n_eligible int, propensity double,
 click int, policy_version string, received_at timestamp, delivered date, run string, day int"""
FIRST = "event_id long, conversion_id long, converted_at timestamp, known date, run string, day int"
REPORT = "event_id long, conversion_id long, converted_at timestamp, delivered date"
REWARD = """event_id long, prospect_id long, offer_id string, propensity double, click int, conversion int, reward_delay_days int,
 reward_available_day int, censored boolean, run string, day int"""


class RewardTables:
    """Clean impressions, first conversions and reward labels below ``root``, by day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def last_commit(self) -> Row | None:
        log = read_if_exists(self.spark, f"{self.root}/commits")
        return log.orderBy(F.desc("number")).first() if log is not None else None

    def read(self, table: str, schema: str, runs: set[str], of_day: dict[int, str] | None = None) -> DataFrame:
        """A table's rows from the folders of some runs; with ``of_day``, each day only from the run named for it."""
        if not runs:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*[f"{self.root}/{table}/run={run}" for run in sorted(runs)])
        if of_day is None:
            return rows
        return rows.where(F.create_map(*[F.lit(x) for pair in of_day.items() for x in pair])[F.col("day")] == F.col("run"))

    def impressions(self) -> DataFrame:
        commit = self.last_commit()
        return self.read("impressions", IMPRESSION, set(commit.impression_runs) if commit else set())

    def outcomes(self) -> DataFrame:
        """Every stored impression with its offer and prospect, when it was delivered, and when its conversion became known."""
        commit = self.last_commit()
        runs = commit.label_runs if commit else {}
        known = self.read("first_conversions", FIRST, set(runs.values()), runs).select("event_id", "known")
        return self.impressions().select("event_id", "day", "prospect_id", "offer_id", "delivered").join(known, "event_id", "left")

    def rewards(self) -> DataFrame:
        """Every stored impression with its present label."""
        commit = self.last_commit()
        runs = commit.label_runs if commit else {}
        return self.read("rewards", REWARD, set(runs.values()), runs).select(ingest.LABEL_COLUMNS)

    def deliveries(self) -> DataFrame:
        """What each delivery loaded so far has changed."""
        commit = self.last_commit()
        rows = [tuple(d) for d in (commit.deliveries if commit else [])]
        return self.spark.createDataFrame(rows, "delivery_date date, new_events bigint, relabelled bigint, events bigint, conversions bigint")

    def load(self, impressions: DataFrame, conversions: DataFrame, offers: list[Offer], until: date | None = None) -> None:
        """Load all deliveries after the last one loaded, up to and including ``until``.

        A delivery is all rows of both tables that were received on one UTC date. However many are loaded at once,
        the tables and the figures of each delivery are as if they had come one by one. Deliveries loaded before are
        left out, so loading them again changes nothing.
        """
        commit = self.last_commit()
        run = uuid.uuid4().hex
        date_of = delivery_date()
        fresh = F.lit(True)
        if commit and commit.deliveries:
            fresh = date_of > F.lit(max(d.delivery_date for d in commit.deliveries))
        if until is not None:
            fresh = fresh & (date_of <= F.lit(until))
        raw, reports = (df.withColumn("delivered", date_of).where(fresh) for df in (impressions, conversions))
        dates = raw.select(F.col("delivered").alias("delivery_date")).union(reports.select("delivered")).distinct()
        if dates.isEmpty():
            return

        def saved(df: DataFrame, table: str, by_day: bool = False) -> DataFrame:
            path = f"{self.root}/{table}/run={run}"
            (df.write.partitionBy("day") if by_day else df.write).parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        known = self.impressions()
        screened = ingest.normalize_impressions(raw.dropDuplicates(["event_id"]), offers)
        saved(screened.where(F.size("reasons") > 0).select("event_id", "offer_id", "delivered", "reasons"), "impression_quarantine")
        clean = screened.where(F.size("reasons") == 0).select(*ingest.CLEAN_IMPRESSION_COLUMNS, "delivered")
        new = saved(clean.join(known.select("event_id"), "event_id", "left_anti"), "impressions", by_day=True)

        waiting = self.spark.createDataFrame([], REPORT)
        if commit:
            waiting = self.spark.read.schema(REPORT).parquet(f"{self.root}/waiting_reports/run={commit.waiting_run}")
        reports = reports.dropDuplicates(["conversion_id"]).select(waiting.columns).union(waiting)
        shown = [df.select("event_id", "day", "ts", "click", "delivered") for df in (known, new)]
        matched = saved(match_reports(reports, reduce(DataFrame.union, shown)), "matched_reports")
        saved(matched.where("reason = 'orphan'").select("event_id", "conversion_id", "converted_at", F.col("reported").alias("delivered")),
              "waiting_reports")
        saved(matched.where("reason <> 'orphan'").select("event_id", "conversion_id", "converted_at", "reason"), "conversion_quarantine")

        label_runs = dict(commit.label_runs) if commit else {}

        def known_firsts(days: DataFrame) -> tuple[list[int], DataFrame]:
            """The distinct days, of which there are few, and the first conversions stored for them."""
            days = sorted(d for (d,) in days.select("day").distinct().collect())
            runs = {d: label_runs[d] for d in days if d in label_runs}
            return days, self.read("first_conversions", FIRST, set(runs.values()), runs)

        steps = saved(label_steps(matched, known_firsts(matched.where("reason is null"))[1]), "label_steps")
        days, old = known_firsts(steps.select("day").union(new.select("day")))
        best = steps.groupBy("event_id", "day").agg(F.min("first").alias("first"), F.min("delivered").alias("since")).join(
            old.select("event_id", "known"), "event_id", "left").select(
            "event_id", "day", "first.conversion_id", "first.converted_at", F.least("known", "since").alias("known"))
        firsts = saved(old.join(best, "event_id", "left_anti").select(best.columns).union(best), "first_conversions", by_day=True)
        of_days = [df.where(F.col("day").isin(days)).select(ingest.CLEAN_IMPRESSION_COLUMNS) for df in (known, new)]
        labels = ingest.label_rewards(reduce(DataFrame.union, of_days), firsts)
        saved(labels.select(ingest.LABEL_COLUMNS), "rewards", by_day=True)

        ledger, (events, converted) = [], (0, 0)
        if commit and commit.deliveries:
            ledger, last = list(commit.deliveries), commit.deliveries[-1]
            events, converted = last.events, last.conversions
        for d in delivery_ledger(dates, new, steps).orderBy("delivery_date").collect():
            events, converted = events + d.new_events, converted + d.new_conversions
            ledger.append((d.delivery_date, d.new_events, d.relabelled, events, converted))
        row = ((commit.number if commit else 0) + 1, run, [*(commit.impression_runs if commit else []), run],
               label_runs | {d: run for d in days}, run, ledger)
        self.spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
