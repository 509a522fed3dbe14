"""Every report with reference SQL returns exactly the rows the SQL returns,
on the regular tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from shoplens.plans import reports
from shoplens.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, sf001, name):
    got = spark_rows(getattr(reports, name)(spark, sf001))
    want = duckdb_rows(sf001, SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = spark_rows(getattr(reports, name)(spark, odd))
    want = duckdb_rows(odd, SQL[name])
    assert got == want, diff(got, want)
