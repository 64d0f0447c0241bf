"""Standard warehouse summaries. A summary is not published if any input or its output is empty."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.nps.score import daily_score
from tallyhouse.plans.runner import SummaryBuild, build_check_report, run_specs
from tallyhouse.plans.specs import CountCheck, SummarySpec
from tallyhouse.sessions.activity import monthly_active_users
from tallyhouse.sessions.channels import first_last_channel
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.checks import require
from tallyhouse.tables.warehouse import Warehouse


def build_non_empty_spec(
    table: str,
    query: str | Callable[[RawTables], DataFrame],
    input_tables: Sequence[str],
) -> SummarySpec:
    """Build a spec that requires each raw input table and the output to be non-empty."""
    return SummarySpec(
        table,
        query,
        input_checks=[
            CountCheck(f"SELECT count(*) FROM {{{name}}}") for name in input_tables
        ],
        output_checks=[CountCheck("SELECT count(*) FROM {schema}.temp_{table}")],
    )


CHANNEL_SUMMARY = build_non_empty_spec(
    "channel_summary",
    lambda raw: first_last_channel(raw.spark, raw.source),
    ["user_session_channel", "session_timestamp"],
)
MAU_SUMMARY = build_non_empty_spec(
    "mau_summary",
    lambda raw: monthly_active_users(raw.spark, raw.source),
    ["user_session_channel", "session_timestamp"],
)
NPS_SUMMARY = build_non_empty_spec(
    "nps_summary",
    lambda raw: daily_score(raw.answers),
    ["nps_responses"],
)
DAILY_BOOKINGS = build_non_empty_spec(
    "daily_bookings",
    """
    SELECT to_date(started.ts) AS day, sum(paid.payments) AS payments, sum(paid.amount) AS amount
    FROM (
        SELECT sessionid, count(amount) AS payments, sum(amount) AS amount
        FROM {session_transaction}
        GROUP BY sessionid
    ) paid
    LEFT JOIN (
        SELECT sessionid, min(ts) AS ts FROM {session_timestamp} GROUP BY sessionid
    ) started USING (sessionid)
    GROUP BY day
    """,
    ["session_transaction", "session_timestamp"],
)


def channel_summary_build(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Build, validate and publish `channel_summary`: each user's first and last channel."""
    return SummaryBuild(
        CHANNEL_SUMMARY, RawTables(spark, source), Warehouse(spark, schema)
    ).run()


def mau_summary_build(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Build, validate and publish `mau_summary`: exact monthly active user counts."""
    return SummaryBuild(
        MAU_SUMMARY, RawTables(spark, source), Warehouse(spark, schema)
    ).run()


def nps_summary_build(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Build, validate and publish `nps_summary`: daily NPS from the latest response per id."""
    return SummaryBuild(
        NPS_SUMMARY, RawTables(spark, source), Warehouse(spark, schema)
    ).run()


def daily_bookings_build(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Build, validate and publish `daily_bookings`, which counts every payment exactly once.

    Payments are attributed to their session's start date, or to a null date if it is unknown.
    """
    return SummaryBuild(
        DAILY_BOOKINGS, RawTables(spark, source), Warehouse(spark, schema)
    ).run()


def summary_spec_runner(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    specs: Sequence[SummarySpec] = (CHANNEL_SUMMARY, MAU_SUMMARY),
    strict: bool = False,
) -> DataFrame:
    """Build the summaries in `specs` and return a report of all check results.

    If a summary fails a check, its existing table is left unchanged. With `strict`, the job also
    fails after the remaining summaries are built.
    """
    builds = run_specs(specs, RawTables(spark, source), Warehouse(spark, schema))
    if strict:
        unpublished_tables = [
            str(build.target) for build in builds if not build.published
        ]
        require(
            not unpublished_tables, f"not published: {', '.join(unpublished_tables)}"
        )
    return build_check_report(spark, builds)
