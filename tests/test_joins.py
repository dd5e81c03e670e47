"""Joins on prospects send only hot keys' rows through a broadcast."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from offerflow.operators import joins, policies


@pytest.mark.parametrize("keys, broadcasts", [([], 0), ([3], 1)])
def test_only_hot_keys_are_broadcast(spark, keys, broadcasts):
    log = spark.range(1000).select((F.col("id") % 10).alias("prospect_id"), "id")
    contexts = spark.range(8).select(F.col("id").alias("prospect_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("features"))
    joined = joins.split_hot_join(log, contexts, "prospect_id", keys=keys)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == broadcasts
    assert plan.count("SortMergeJoin") == 1
    assert joined.count() == 800


def test_epsilon_greedy_broadcasts_no_table_of_prospects(spark):
    offers = [SimpleNamespace(offer_id=f"O{k}", arm_index=k) for k in range(2)]
    contexts = spark.range(100).select(F.col("id").alias("prospect_id"), F.array(F.lit("O0"), F.lit("O1")).alias("eligible_offers"))
    scores = contexts.select("prospect_id", F.explode("eligible_offers").alias("offer_id")).withColumn(
        "p", F.when(F.col("offer_id") == "O1", 0.9).otherwise(0.1))
    decided = policies.decide_epsilon_greedy(contexts, scores, offers, 0.0)
    plan = decided._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    assert decided.count() == decided.where("offer_id = 'O1' and propensity = 1").count() == 100
