"""Test that the daily run executes pending jobs and skips completed ones."""

from datetime import date

import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.plans.daily import DAILY_JOBS, daily_run
from tests.comparing import assert_matches_sql, assert_rows
from tests.inputs import generate_edge_case_tables, write_raw_file, write_raw_tables

MONDAY = date(2023, 6, 5)
TUESDAY = date(2023, 6, 6)


@pytest.fixture
def started(monkeypatch):
    """Replace each daily job with a stub that appends its table name to the returned list."""
    tables = []
    for table in DAILY_JOBS:
        monkeypatch.setitem(
            DAILY_JOBS, table, lambda *_, table=table: tables.append(table)
        )
    return tables


def test_job_failure_fails_run_and_restart_retries_only_that_job(
    spark, tmp_path, warehouse
):
    tables = dict(generate_edge_case_tables())
    late_responses = tables.pop("nps_responses")
    source = write_raw_tables(tmp_path, tables)
    with pytest.raises(ExceptionGroup, match="incomplete"):
        daily_run(spark, source, warehouse.schema, MONDAY)

    write_raw_file(tmp_path, "nps_responses", late_responses)
    run_log_df = daily_run(spark, source, warehouse.schema, MONDAY)
    expected = [
        (1, table, "failed" if table == "nps" else "published") for table in DAILY_JOBS
    ]
    expected.append((2, "nps", "published"))
    assert_rows(run_log_df.select("attempt", "table_name", "outcome"), expected)
    for table, job in DAILY_JOBS.items():
        assert_matches_sql(
            warehouse.published(table).read(), source, load_definition(job.__name__)
        )


def test_each_job_runs_once_per_date(spark, empty, warehouse, started):
    daily_run(spark, empty, warehouse.schema, MONDAY, stop_after="stock_info")
    assert started == ["name_gender", "stock_info"]
    daily_run(spark, empty, warehouse.schema, MONDAY)
    daily_run(spark, empty, warehouse.schema, MONDAY)
    assert started == list(DAILY_JOBS)
    daily_run(spark, empty, warehouse.schema, TUESDAY)
    assert started == 2 * list(DAILY_JOBS)


def test_rejects_unknown_stop_after_before_running_jobs(spark, empty, started):
    with pytest.raises(ValueError, match="stop_after"):
        daily_run(spark, empty, stop_after="prices")
    assert started == []
