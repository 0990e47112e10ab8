"""Check reports against their reference SQL and on empty input tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from stockloop.cli import discover_reports
from tests.comparing import assert_same_rows, rows, run_sql

REPORTS = discover_reports()
SQL_BY_REPORT = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            sys.modules[report.__module__], f"{name.upper()}_SQL", None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Precompute the selected tests' reports concurrently, as one small report leaves cores idle."""

    def run_report(name, data_dir):
        return rows(REPORTS[name](spark, data_dir))

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_report, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_REPORT)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_report_matches_reference_sql(request, results, tables, name):
    expected = run_sql(request.getfixturevalue(tables), SQL_BY_REPORT[name])
    assert expected, "the tables should give the report something to do"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_report_on_empty_tables_is_empty(results, tables, name):
    assert results[name, tables].result() == []
