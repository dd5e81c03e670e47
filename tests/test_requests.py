"""Request completion and validation on made-up payloads, and case checks on made-up cases."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from offerflow.operators import requests as req_ops


def requests_frame(spark, payloads):
    # Made-up requests for the test, one broken JSON and one repeated request among them.
    rows = [(f"r{i}", p) for i, p in enumerate(payloads)] + [("r0", payloads[0])]
    df = spark.createDataFrame(rows, "request_id string, payload string")
    return df.select("request_id", F.current_timestamp().alias("received_at"), F.lit("test").alias("source"), "payload")


def test_completion_and_validation(spark):
    payloads = [
        json.dumps({"age": 30, "emp.var.rate": -1.8, "job": " ADMIN. "}),
        json.dumps({"age": "abc", "campaign": 0, "previous": -1}),
        "{not json",
        json.dumps({"age": 15, "emp_var_rate": 2.0, "emp.var.rate": 9.0, "subscribed": 3, "notes": "x" * 5000}),
        json.dumps({}),
    ]
    df = requests_frame(spark, payloads)
    done = {r.request_id: r for r in req_ops.complete_contexts(df).collect()}
    assert set(done) == {"r0", "r1", "r3", "r4"}
    assert done["r0"].emp_var_rate == -1.8 and done["r0"].job == " ADMIN. " and done["r0"].pdays == 999
    assert done["r1"].age is None
    assert done["r3"].emp_var_rate == 2.0
    assert done["r4"].age == 40 and done["r4"].nr_employed == 5191.0
    checked = {r.request_id: r for r in req_ops.validate_contexts(df).collect()}
    assert len(checked) == 5
    assert checked["r0"].valid and checked["r0"].violations == []
    assert checked["r1"].violations == ["type", "campaign", "previous"]
    assert checked["r2"].violations == ["parse"]
    assert checked["r3"].violations == ["age", "subscribed"]
