"""Check that each job with a SQL statement returns the same rows and types as DuckDB."""

import pytest
from ledgerflow.jobs import JOBS
from ledgerflow.sql_statements import SqlStatements
from tests.support.results import assert_matches_sql

STATEMENTS = SqlStatements()
JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENTS]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job, data_dir, result):
    assert_matches_sql(result, data_dir, STATEMENTS[job])
