"""The shared dataflow of the jobs, built lazily once per job run.

raw tables -> clean prospects, impressions, conversions -> labelled log
valid prospects -> standardizer -> contexts (features, segment, eligible offers)
labelled log + contexts -> joined log -> ridge model per offer -> decisions and evaluation
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.operators import catalog, features, ingest, joins, policies
from offerflow.session import new_run_dir
from offerflow.sources.tables import Tables

DEFAULT_POLICY_VERSION = "linear-frozen"


class Pipeline:
    """Lazily built stages of one job run over the tables in ``base_dir``.

    Small model tables (catalog, standardizer, per-offer state) are collected under size
    checks; the large stages stay DataFrames. ``stage`` writes a DataFrame that several steps
    reuse to the shared folder, cutting its lineage so a lost executor never replays the
    whole ingest.
    """

    def __init__(self, spark: SparkSession, base_dir: str, job: str = "job",
                 materialize: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = Tables(spark, base_dir)
        self.job = job
        self.materialize = materialize
        self._run_dir: str | None = None

    # -------------------------------------------------------------- storage
    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, self.job)
        return self._run_dir

    def stage(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        if not self.materialize:
            return df
        path = f"{self.run_dir}/{name}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path) if not partition_by else \
            self.spark.read.parquet(path).select(*df.columns)

    # -------------------------------------------------------------- catalog
    @cached_property
    def offers(self) -> list[catalog.Offer]:
        return catalog.load_offers(self.tables.offers)

    @cached_property
    def response_models(self) -> dict[str, catalog.ResponseModel]:
        return catalog.load_response_models(self.tables.response_coefs)

    # -------------------------------------------------------------- prospects
    @cached_property
    def valid_prospects(self) -> DataFrame:
        return ingest.clean_prospects(self.tables.prospects)

    @cached_property
    def standardizer_table(self) -> DataFrame:
        """One row per numeric feature, fitted once: a second pass may add in another order and differ in the last digits."""
        fitted = features.fit_standardizer(self.valid_prospects)
        return self.spark.createDataFrame(fitted.collect(), fitted.schema)

    @cached_property
    def standardizer(self) -> dict:
        return features.load_standardizer(self.standardizer_table)

    @cached_property
    def contexts(self) -> DataFrame:
        return features.build_contexts(self.valid_prospects, self.offers, self.standardizer,
                                       keep=("subscribed",))

    # -------------------------------------------------------------- logs
    @cached_property
    def clean_impressions(self) -> DataFrame:
        return ingest.clean_impressions(self.tables.impressions, self.offers)

    @cached_property
    def saved_impressions(self) -> DataFrame:
        """The clean log, written once: the raw log is read and freed of repeats a single time."""
        return self.stage("impressions", self.clean_impressions)

    @cached_property
    def first_conversions(self) -> DataFrame:
        return ingest.first_conversions(self.tables.conversions, self.saved_impressions)

    @cached_property
    def labelled(self) -> DataFrame:
        return ingest.label_rewards(self.saved_impressions, self.first_conversions)

    def join_contexts(self, log: DataFrame, how: str = "inner", keys: list | None = None) -> DataFrame:
        """Attach contexts on prospect_id, hot prospects (``keys``, or found in the log) joined by broadcast."""
        ctx = self.contexts.select("prospect_id", F.col("segment").alias("ctx_segment"),
                                   "features", "eligible_offers", "subscribed")
        return joins.split_hot_join(log, ctx, "prospect_id", how, keys=keys)

    @cached_property
    def joined_log(self) -> DataFrame:
        """Labelled impressions with their prospect's context; impressions without one drop."""
        cols = ["event_id", "day", "prospect_id", "offer_id", "arm_index", "propensity", "click",
                "conversion", "reward_available_day", "policy_version", "ts"]
        hot = joins.hot_keys(self.saved_impressions, "prospect_id")
        joined = self.join_contexts(self.labelled.select(*cols), keys=hot)
        return self.stage("joined_log", joined)

    # -------------------------------------------------------------- models
    @cached_property
    def linear_stats(self) -> DataFrame:
        return policies.linear_stats(self.joined_log, self.offers)

    def linear_model_table(self, policy_version: str = DEFAULT_POLICY_VERSION) -> DataFrame:
        solved = policies.solve_linear(self.linear_stats)
        return solved.select(F.lit(policy_version).alias("policy_version"), "offer_id",
                             "arm_index", "n", "theta", "width")

    @cached_property
    def linear_model(self) -> dict[str, policies.LinearArm]:
        return policies.load_linear_model(self.linear_model_table())

    @cached_property
    def arm_stats_table(self) -> DataFrame:
        return policies.arm_stats(self.labelled, self.offers, self.spark)

    @cached_property
    def arm_state(self) -> dict[str, policies.ArmState]:
        return policies.load_arm_stats(self.arm_stats_table)
