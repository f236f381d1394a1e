"""Each report query against its reference SQL on DuckDB, over the sample
tables and over the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from storelens.plans import reports
from storelens.plans.report_sql import REFERENCE_SQL

REPORTS = sorted(n for n in REFERENCE_SQL if hasattr(reports, n))


@pytest.fixture(scope="module")
def sample_duck(sample_dir):
    return duck_connection(sample_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    if odd_dir is None:
        pytest.skip("no odd tables")
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_sample(spark, sample_dir, sample_duck, name):
    got = getattr(reports, name)(spark, sample_dir).collect()
    want = sample_duck.sql(REFERENCE_SQL[name]).fetchall()
    assert diff(got, want) == ""


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    got = getattr(reports, name)(spark, odd_dir).collect()
    want = odd_duck.sql(REFERENCE_SQL[name]).fetchall()
    assert diff(got, want) == ""


def test_unique_contacts_estimate_within_five_percent(spark, small_dir):
    exact = reports.campaign_leads(spark, small_dir).count()
    approx = reports.unique_contacts_approx(spark, small_dir).first()["approx_unique_contacts"]
    assert abs(approx - exact) <= 0.05 * exact
