"""Individual metrics by session, channel or month that scan less than the full revenue report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.text import strip_white_space
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source


def channel_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per raw channel value, sorted so that near-duplicates are adjacent.

    Case and surrounding whitespace only affect the sort order as tiebreakers.
    """
    by_channel = RawTables(spark, source).sessions.groupBy("channel")
    counts = by_channel.agg(F.count("*").alias("sessions"))
    normalized_channel = F.lower(strip_white_space("channel"))
    return counts.orderBy(normalized_channel.asc_nulls_last(), "channel")


def channel_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact all-time count of distinct non-null user ids per channel."""
    by_channel = RawTables(spark, source).sessions.groupBy("channel")
    return by_channel.agg(F.count_distinct("userid").alias("users"))


def channel_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct (`channel`, `userid`) pairs, excluding null user ids."""
    sessions = joins.drop_null_user_ids(RawTables(spark, source).sessions)
    return sessions.select("channel", "userid").distinct()


def visit_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return a histogram of session row counts per known user."""
    sessions = joins.drop_null_user_ids(RawTables(spark, source).sessions)
    per_user = sessions.groupBy("userid").agg(F.count("*").alias("sessions"))
    return per_user.groupBy("sessions").agg(F.count("*").alias("users"))


def monthly_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Count timestamp rows per month, including those with no matching session."""
    by_month = RawTables(spark, source).times.groupBy(joins.session_month())
    return _with_month_label(by_month.agg(F.count("*").alias("sessions")))


def monthly_channel_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Count timestamped session rows per month and channel."""
    raw = RawTables(spark, source)
    joined = joins.join_session_tables(
        raw.sessions.drop("userid"), raw.times, joins.session_month()
    )
    return _with_month_label(
        joined.groupBy("month", "channel").agg(F.sum("weight").alias("sessions"))
    )


def session_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return booked gross revenue per session id, or null if all of its amounts are null."""
    totals = joins.compute_session_totals(RawTables(spark, source).transactions)
    return totals.select("sessionid", "gross_revenue")


def payment_states(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions by `is_paid` (has an amount) and `is_unrefunded` (null if unknown)."""
    flags = F.isnotnull("amount").alias("is_paid"), (~F.col("refunded")).alias(
        "is_unrefunded"
    )
    by_state = RawTables(spark, source).transactions.groupBy(*flags)
    return by_state.agg(F.count("*").alias("transactions"))


def channels_by_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the channels with a payment, sorted by gross revenue in descending order."""
    totals = joins.sum_totals(_load_payer_totals(spark, source), "channel")
    revenue = totals.select("channel", "gross_revenue")
    return revenue.orderBy(F.desc("gross_revenue"), F.asc_nulls_last("channel"))


def monthly_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the revenue explicitly marked as not refunded for each month with a payment."""
    revenue = joins.sum_totals(_load_payer_totals(spark, source), "month")
    return _with_month_label(revenue.select("month", "net_revenue"))


def channel_revenue_kept(spark: SparkSession, source: Source) -> DataFrame:
    """Return the net-to-gross revenue ratio per channel with a payment, or null if gross is 0."""
    net_ratio = F.try_divide("net_revenue", "gross_revenue").alias("kept_share")
    return joins.sum_totals(_load_payer_totals(spark, source), "channel").select(
        "channel", net_ratio
    )


def monthly_payers(spark: SparkSession, source: Source) -> DataFrame:
    """Count known users and paying users per month."""
    return _with_month_label(_count_users_and_payers(spark, source, "month"))


def channel_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's conversion rate (paying users / known users) to two decimals."""
    rate = rounded_ratio(F.col("paid_users"), F.col("unique_users")).alias(
        "conversion_rate"
    )
    return _count_users_and_payers(spark, source, "channel").select("channel", rate)


def channel_prospects(spark: SparkSession, source: Source) -> DataFrame:
    """Count each channel's known users, payers and prospects (users with no payment through it)."""
    counts = _count_users_and_payers(spark, source, "channel")
    return counts.withColumn("prospects", F.col("unique_users") - F.col("paid_users"))


def _load_payer_totals(spark: SparkSession, source: Source) -> DataFrame:
    raw = RawTables(spark, source)
    return joins.compute_payer_totals(raw.sessions, raw.times, raw.transactions)


def _count_users_and_payers(spark: SparkSession, source: Source, key: str) -> DataFrame:
    raw = RawTables(spark, source)
    totals = joins.compute_all_totals(raw.sessions, raw.times, raw.transactions)
    per_user = joins.sum_totals(totals, key, "userid")
    return per_user.groupBy(key).agg(joins.unique_users(), joins.paid_users())


def _with_month_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", format_month("month"))
