"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from offerflow.plans import jobs, reference_sql

from compare import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, sf001, name):
    expected = duckdb_frame(sf001, reference_sql.QUERIES[name])
    assert_same_rows(getattr(jobs, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    expected = duckdb_frame(odd, reference_sql.QUERIES[name])
    assert_same_rows(getattr(jobs, name)(spark, odd), expected)
