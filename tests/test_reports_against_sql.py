"""Every job with reference SQL returns exactly what DuckDB returns.

Runs over the regular tables and over the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tabmodel.plans import account_jobs, run_reports, scored_reports
from tabmodel.plans.reference_sql import reference_sql, reference_sql_names

from conftest import data_dir, duckdb_query
from helpers import assert_same_rows

REPORT_JOBS = {
    name: (getattr(scored_reports, name, None) or getattr(run_reports, name, None)
           or getattr(account_jobs, name, None))
    for name in reference_sql_names()
}
REPORT_JOBS = {k: v for k, v in REPORT_JOBS.items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_JOBS))
def test_report_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    expected = duckdb_query(tables, reference_sql(name))
    assert_same_rows(REPORT_JOBS[name](spark, tables), expected)
