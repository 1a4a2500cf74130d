"""Check that every job with reference SQL matches DuckDB's result and uses no cross joins or row-wise Python UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tablewarden
from tablewarden.jobs import JOB_PACKAGES, get_all_jobs
from tests.support import assert_matches_sql, explain_plan

JOBS = get_all_jobs()
PACKAGE = Path(tablewarden.__file__).parent
SQL = {
    file.stem: file.read_text()
    for area in JOB_PACKAGES
    for file in sorted(PACKAGE.glob(f"{area}/sql/*.sql"))
}

# Jobs whose query plan depends on a size check.
SIZE_CHECKED_JOBS = (
    "catalog_table_columns",
    "deadlock_groups",
    "fragmentation_report",
    "fragmentation_trend",
    "frequent_statements",
    "id_gap_ranges",
    "incident_runbook",
    "lock_root_blockers",
    "metadata_lock_blockers",
    "metadata_lock_owners",
    "monitor_recheck",
    "recent_server_history",
    "reclaim_priority",
    "root_blocker_sessions",
    "running_statements",
)


def check_job(spark, name, data_dir):
    result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, SQL[name], data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain_plan(result)
    )


@pytest.fixture(scope="module")
def checks(spark, request):
    """Return a completed future per selected case. Cases run concurrently because one alone leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                check_job,
                spark.newSession(),
                case["name"],
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize("name", SIZE_CHECKED_JOBS)
def test_skew_handling_plan_matches_reference_sql(
    spark, odd_dir, every_group_hot, name
):
    assert_matches_sql(JOBS[name](spark, odd_dir), SQL[name], odd_dir)
