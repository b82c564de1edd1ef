"""Every table job against its DuckDB reference SQL, on real and odd rows."""

from __future__ import annotations

import pytest

from visitpay.plans import jobs
from visitpay.plans.reference_sql import REFERENCE_SQL

from rows import assert_same_rows, duckdb_rows, spark_rows

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(spark_rows(df), duckdb_rows(sf001, REFERENCE_SQL[name]), name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(spark_rows(df), duckdb_rows(odd, REFERENCE_SQL[name]), name)
