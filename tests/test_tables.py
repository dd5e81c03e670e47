"""Written tables: idempotent appends, partition pruning, round trips; profiling against NumPy."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import same_multiset
from offerflow.operators import ingest, profiling
from offerflow.plans import jobs
from offerflow.plans.pipeline import Pipeline
from offerflow.sources import store


@pytest.fixture(scope="module")
def pipe(spark, sf001):
    return Pipeline(spark, sf001, "test-tables")


def test_rerun_of_ingest_adds_nothing(spark, pipe, tmp_path):
    path = str(tmp_path / "clean")
    clean = ingest.clean_impressions(pipe.tables.impressions, pipe.offers)
    store.append_new(clean, path, ["event_id"], "day")
    first = spark.read.parquet(path).count()
    store.append_new(clean, path, ["event_id"], "day")
    assert spark.read.parquet(path).count() == first == clean.count()


def test_ingest_does_not_depend_on_row_order(spark, pipe):
    raw = pipe.tables.impressions
    a = ingest.clean_impressions(raw, pipe.offers)
    b = ingest.clean_impressions(raw.repartition(11).orderBy(F.rand(3)), pipe.offers)
    assert same_multiset(a, b)


def test_roundtrip_and_partition_pruning(spark, sf001):
    back = jobs.table_roundtrip(spark, sf001)
    labelled = jobs.label_rewards(spark, sf001)
    assert back.schema == labelled.schema
    assert same_multiset(back, labelled)
    some = back.filter(F.col("day").isin(3, 4))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan), plan
    assert some.count() == labelled.filter(F.col("day").isin(3, 4)).count()


def test_model_roundtrip_is_unchanged(spark, sf001, pipe):
    back = {r.offer_id: r for r in jobs.model_roundtrip(spark, sf001, "v7").collect()}
    model = {r.offer_id: r for r in pipe.linear_model_table("v7").collect()}
    assert set(back) == set(model)
    for oid, r in back.items():
        assert list(r.theta) == list(model[oid].theta)
        assert r.policy_version == "v7" and len(r.feature_order) == 12 and r.feature_order[-1] == "intercept"


def test_histograms_match_numpy(pipe):
    valid = pipe.valid_prospects
    got = {(r.column, r.bin): r["count"] for r in profiling.histograms(valid).collect()}
    rows = valid.select("age", "euribor3m").collect()
    for name in ("age", "euribor3m"):
        values = np.array([float(r[name]) for r in rows])
        counts, _ = np.histogram(values, bins=30, range=(values.min(), values.max()))
        assert [got[(name, b)] for b in range(30)] == counts.tolist()


def test_correlations_match_numpy(pipe):
    cols = ["age", "campaign", "euribor3m", "subscribed"]
    got = {(r.x, r.y): r.corr for r in profiling.correlations(pipe.valid_prospects, cols).collect()}
    rows = pipe.valid_prospects.select(*cols).collect()
    m = np.corrcoef(np.array([[float(r[c]) for c in cols] for r in rows]).T)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            assert got[(a, b)] == pytest.approx(m[i, j], rel=1e-9, abs=1e-12)


def test_leakage_density_matches_numpy(pipe):
    out = profiling.leakage_profile(pipe.tables.prospects).collect()
    raw = pipe.tables.prospects.dropDuplicates().withColumn("y", F.lower(F.trim("y"))) \
        .filter(F.col("y").isin("yes", "no")).select("y", "duration").collect()
    for cls in ("yes", "no"):
        d = np.array([float(r.duration) for r in raw if r.y == cls])
        for r in out:
            if r.y == cls and r.grid in (0, 250, 1000):
                dens = np.mean(np.exp(-((r.grid - d) / 100.0) ** 2 / 2) / (100.0 * math.sqrt(2 * math.pi)))
                assert r.density == pytest.approx(dens, rel=1e-9)
                assert r.median_duration == pytest.approx(float(np.median(d)))


def test_raw_csv_reads_with_explicit_schema_and_renames_dots(spark, pipe, tmp_path):
    from offerflow.schemas import PROSPECTS
    from offerflow.sources.tables import read_raw_csv
    rows = pipe.tables.prospects.limit(50).collect()
    header = [f.name.replace("_rate", ".rate").replace("_idx", ".idx") if f.name in
              ("emp_var_rate", "cons_price_idx", "cons_conf_idx") else f.name for f in PROSPECTS.fields]
    header = [h.replace("emp_var.rate", "emp.var.rate").replace("cons_price.idx", "cons.price.idx")
              .replace("cons_conf.idx", "cons.conf.idx") for h in header]
    path = tmp_path / "base.csv"
    with open(path, "w") as f:
        f.write(";".join(header) + "\n")
        for r in rows:
            f.write(";".join("" if v is None else str(v) for v in r) + "\n")
    dotted = [f.name.replace("_", ".") if f.name in ("emp_var_rate", "cons_price_idx", "cons_conf_idx")
              else f.name for f in PROSPECTS.fields]
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(dotted, PROSPECTS.fields)])
    back = read_raw_csv(spark, str(path), schema)
    assert back.columns == [f.name for f in PROSPECTS.fields]
    got = back.collect()
    assert len(got) == len(rows)
    for a, b in zip(got, rows):
        assert a.prospect_id == b.prospect_id and a.emp_var_rate == b.emp_var_rate and a.age == b.age


def test_cases_roundtrip_is_exact(spark, sf001):
    back = jobs.cases_roundtrip(spark, sf001)
    original = Pipeline(spark, sf001, "t").tables.golden_cases
    assert back.schema == original.schema

    def canonical(df):
        return sorted(json.dumps(r.asDict(recursive=True), sort_keys=True) for r in df.collect())
    assert canonical(back) == canonical(original)
