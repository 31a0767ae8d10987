"""Compare each job with its reference SQL, where the result can be expressed exactly in SQL."""

from threading import Lock

import pytest

from cartilha.jobs import JOBS
from cartilha.statements import statements
from tests.comparison import assert_matches_job_sql

pytestmark = pytest.mark.side_by_side

JOBS_WITH_SQL = [name for name in JOBS if name in statements()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in statements()]

# Concurrent runs of a job that registers tables would race on the same catalog names.
JOB_LOCKS = {name: Lock() for name in JOBS}
JOB_LOCKS["refresh_and_compare"] = JOB_LOCKS["register_derived_tables"]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sf0.001", "odd", "empty"])
def test_job_matches_reference_sql(spark, raw_dirs, tables, job):
    with JOB_LOCKS[job]:
        assert_matches_job_sql(
            JOBS[job](spark, raw_dirs[tables]), raw_dirs[tables], job
        )


@pytest.mark.parametrize(
    "job",
    [
        "cut_sensitivity",
        "income_gradient",
        "redelivery_report",
        "refresh_indicator_incrementally",
        "repeated_pupil_audit",
        "school_indicator",
        "silver_consolidated",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(spark, odd_dir, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_job_sql(JOBS[job](spark, odd_dir), odd_dir, job)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, raw_dirs, job
):
    with JOB_LOCKS[job]:
        assert JOBS[job](spark, raw_dirs["empty"]).collect() == []
