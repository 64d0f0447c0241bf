"""The resumable daily pipeline that runs all loads and summary builds."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.names.refresh import name_gender_full_refresh
from tallyhouse.nps.load import nps_keyed_load
from tallyhouse.operators.joining import sampling_once
from tallyhouse.plans.summaries import channel_summary_build, mau_summary_build
from tallyhouse.prices.loads import price_incremental_upsert
from tallyhouse.sources.raw import Source
from tallyhouse.tables.plain import LOAD_TIME_SQL
from tallyhouse.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

# Jobs in execution order, keyed by the table each one publishes.
DAILY_JOBS = {
    "name_gender": name_gender_full_refresh,
    "stock_info": price_incremental_upsert,
    "nps": nps_keyed_load,
    "mau_summary": mau_summary_build,
    "channel_summary": channel_summary_build,
}

_LOG_SCHEMA = "run_date date, attempt int, table_name string, outcome string, logged_at timestamp_ntz"


@sampling_once()
def daily_run(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    run_date: date | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the jobs that have not yet published for `run_date`, and return that day's run log.

    Every outcome is recorded in `daily_run_log`. A failed job does not block the others; failures
    are raised at the end. If the run crashes before a finished job is logged, that job is rerun,
    which is safe because jobs are idempotent. `stop_after` stops the run after the named table,
    leaving the remaining jobs for a later attempt.
    """
    if stop_after not in (None, *DAILY_JOBS):
        raise ValueError(f"stop_after must be one of {', '.join(DAILY_JOBS)}")
    run_date = run_date or date.today()
    warehouse = Warehouse(spark, schema)
    run_log = warehouse.table("daily_run_log")
    run_log.ensure(_LOG_SCHEMA, defaults={"logged_at": LOAD_TIME_SQL})
    is_run_date = F.col("run_date") == run_date

    history = run_log.read().filter(is_run_date).collect()
    attempt = max((entry.attempt for entry in history), default=0) + 1
    published_tables = {
        entry.table_name for entry in history if entry.outcome == "published"
    }

    def log_outcome(table: str, outcome: str) -> None:
        log.info("%s, attempt %d: %s %s", run_date, attempt, table, outcome)
        entry_sql = "SELECT ? AS run_date, ? AS attempt, ? AS table_name, ? AS outcome"
        run_log.append(spark.sql(entry_sql, [run_date, attempt, table, outcome]))

    errors = []
    for table, job in DAILY_JOBS.items():
        if table not in published_tables:
            try:
                job(spark, source, warehouse.schema)
            except Exception as error:
                error.add_note(f"while loading {table}")
                errors.append(error)
                log_outcome(table, "failed")
            else:
                log_outcome(table, "published")
        if table == stop_after:
            break
    if errors:
        raise ExceptionGroup(f"the run of {run_date} is incomplete", errors)
    return run_log.read().filter(is_run_date)
