"""Row-level extracts of the session tables, as starting points for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_timestamp
from tallyhouse.operators import windows
from tallyhouse.operators.ranking import keep_first
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source


def sessions_with_times(spark: SparkSession, source: Source) -> DataFrame:
    """Left join sessions to timestamps. `ts` is null for sessions with no timestamp row."""
    raw = RawTables(spark, source)
    return joins.timed_rows(raw.sessions, raw.times)


def timestamped_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the session rows with a matching timestamp row, as used for active user counts."""
    raw = RawTables(spark, source)
    return joins.get_timestamped_rows(raw.sessions, raw.times)


def sessions_with_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Left join sessions to timestamps and transactions, the basis of all revenue reports."""
    raw = RawTables(spark, source)
    return joins.joined_rows(raw.sessions, raw.times, raw.transactions)


def first_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full row of each user's first (acquisition) session."""
    sort_order = [F.asc_nulls_last(name) for name in joins.SESSION_ORDER]
    return keep_first(sessions_with_times(spark, source), ["userid"], sort_order)


def sessions_by_first_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session with its user's first-touch channel."""
    raw = RawTables(spark, source)
    return joins.timed_rows(
        raw.sessions, raw.times, first_channel=windows.first("channel")
    )


def sessions_by_last_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session with its user's last-touch channel."""
    raw = RawTables(spark, source)
    return joins.timed_rows(
        raw.sessions, raw.times, last_channel=windows.last_value("channel")
    )


def session_times_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Format session timestamps as strings with second precision, for export to other systems."""
    times = RawTables(spark, source).times
    return times.select("sessionid", format_timestamp(F.col("ts")).alias("ts_text"))


def payment_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booked transaction with its gross and net amount."""
    return RawTables(spark, source).transactions.select(
        "sessionid",
        F.col("amount").alias("gross_amount"),
        joins.net_amount().alias("net_amount"),
    )
