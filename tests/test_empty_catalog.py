"""Check that every job handles empty tables, as found in a new installation."""

import pytest

from perfdelta.cli import available_jobs
from tests.support import collect_rows, started_ahead, write_catalog

JOBS = available_jobs()
JOB_ARGUMENTS = {
    "sql": ["SELECT * FROM regression_report"],
    "system_work_list": ["any system"],
}
COUNT_COLUMN_BY_JOB = {"load_catalog": "n_rows", "catalog_key_audit": "n_surplus_rows"}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    empty_catalog = write_catalog(tmp_path_factory.mktemp("empty"))
    with started_ahead(
        request,
        lambda name: collect_rows(
            JOBS[name](spark, empty_catalog, *JOB_ARGUMENTS.get(name, []))
        ),
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", JOBS)
def test_job_returns_no_rows_or_zero_counts(outcomes, case):
    rows = outcomes[case].result()
    if case in COUNT_COLUMN_BY_JOB:
        assert {row[COUNT_COLUMN_BY_JOB[case]] for row in rows} == {0}
    else:
        assert rows == []
