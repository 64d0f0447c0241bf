"""Each job with a SQL definition must return the same rows, columns and types as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.definitions import load_definition, has_definition
from tallyhouse.jobs import JOBS
from tests.comparing import assert_matches_sql
from tests.inputs import LARGE_DATA_SETTINGS

DATABASE_JOBS = {"export_name_records"}
JOBS_WITH_DEFINITIONS = sorted(
    name for name in JOBS if has_definition(name) and name not in DATABASE_JOBS
)

ORDERED_JOBS = {
    "channel_directory",
    "channels_by_revenue",
    "monthly_channel_revenue",
    "stream_top_users",
    "top_users_by_revenue",
    "user_gross_revenue",
}

JOBS_REJECTING_EMPTY_INPUT = {
    "channel_summary_build",
    "daily_bookings_build",
    "interrupted_daily_run",
    "mau_summary_build",
    "nps_summary_build",
}

CASES = [
    (tables, job)
    for tables in ("sample", "awkward", "hot", "empty")
    for job in JOBS_WITH_DEFINITIONS
    if not (tables == "empty" and job in JOBS_REJECTING_EMPTY_INPUT)
]


def compare(spark, settings, job, source):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    assert_matches_sql(
        JOBS[job](session, source),
        source,
        load_definition(job),
        ordered=job in ORDERED_JOBS,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    sources = {"sample": sample, "awkward": awkward, "hot": awkward, "empty": empty}
    selected_cases = [
        (test.callspec.params["tables"], test.callspec.params["job"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (tables, job): pool.submit(
            compare,
            spark,
            LARGE_DATA_SETTINGS if tables == "hot" else {},
            job,
            sources[tables],
        )
        for tables, job in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job_matches_sql_definition(comparisons, tables, job):
    comparisons[tables, job].result()
