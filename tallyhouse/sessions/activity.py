"""Daily and monthly active users, retention and churn.

Sessions are first deduplicated to one row per user and period, so the size of a per-user window
partition is bounded by the number of periods, regardless of the user's session count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, month_index, timestamp_ntz_literal
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.skew import salted_join
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.warehouse import Warehouse


def get_distinct_user_months(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Return distinct (`month`, `userid`) pairs of sessions with a timestamp row, keeping nulls."""
    joined = joins.join_session_tables(
        sessions.drop("channel"), times, joins.session_month()
    )
    return joined.select("month", "userid").distinct()


class ActiveUserTables:
    """Incrementally maintains `monthly_active_users` from `active_user_months`.

    Distinct counts are not additive, so each month's user ids are stored. Both tables are
    partitioned by month, and only the partitions with new timestamps are overwritten.
    """

    def __init__(self, warehouse: Warehouse):
        self.members = warehouse.published("active_user_months", format_month("month"))
        self.summary = warehouse.published("monthly_active_users", F.col("month"))

    def add(self, sessions: DataFrame, new_times: DataFrame) -> DataFrame:
        """Merge `new_times` idempotently and return the rebuilt months."""
        months = self.members.merge(
            get_distinct_user_months(sessions, new_times), DataFrame.distinct
        )
        self.summary.replace(_count_monthly_users(self.members.stored(months)), months)
        return self.summary.stored(months).select("month")


def monthly_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct non-null user ids per month.

    Sessions without a timestamp row are excluded. Null timestamps are grouped under a null month.
    """
    raw = RawTables(spark, source)
    return _count_monthly_users(get_distinct_user_months(raw.sessions, raw.times))


def mau_incremental_refresh(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    new_from: date = date(2023, 5, 15),
) -> DataFrame:
    """Refresh the active user tables with timestamps that are null or on or after `new_from`.

    The first run backfills the earlier timestamps. Returns each month's MAU before and after the
    refresh, and whether the month was rebuilt.
    """
    raw = RawTables(spark, source)
    tables = ActiveUserTables(Warehouse(spark, schema))
    is_historical = F.col("ts") < timestamp_ntz_literal(new_from)
    if not tables.summary.exists():
        tables.add(raw.sessions, raw.times.filter(is_historical))
    mau_before = tables.summary.read().withColumnRenamed("mau", "mau_before")
    rebuilt = tables.add(
        raw.sessions, raw.times.filter(~is_historical | F.isnull("ts"))
    )
    comparison = salted_join(tables.summary.read(), mau_before, ["month"])
    return salted_join(
        comparison, rebuilt.withColumn("rebuilt", F.lit(True)), ["month"]
    ).select("month", "mau_before", "mau", F.isnotnull("rebuilt").alias("rebuilt"))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention per cohort, where a user's cohort is their first active month."""
    cohort_metrics = _aggregate_by_cohort(
        _get_active_user_months(RawTables(spark, source))
    )
    return cohort_metrics.withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


def cohort_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative net revenue per user by cohort and months since acquisition.

    This is the highest customer acquisition cost that would be paid back by that month.
    """
    raw = RawTables(spark, source)
    sessions = joins.drop_null_user_ids(raw.sessions).drop("channel")
    totals = joins.compute_all_totals(sessions, raw.times, raw.transactions).filter(
        F.isnotnull("month")
    )
    cohort_metrics = _aggregate_by_cohort(
        joins.sum_totals(totals, "userid", "month"),
        sum_or_zero("net_revenue").alias("net_revenue"),
    )
    cum_revenue = F.sum("net_revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_metrics.withColumn(
        "lifetime_value", cum_revenue / F.col("cohort_users")
    )


def mau_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Split each month's MAU into new, retained and returning users, and count churned users.

    Months with no users between the first and last active month are included.
    """
    user_months = _get_active_user_months(RawTables(spark, source))
    prev_active_month = F.lag("month").over(
        Window.partitionBy("userid").orderBy("month")
    )
    monthly = (
        user_months.withColumn(
            "away", month_index("month") - month_index(prev_active_month)
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("mau"),
            F.count_if(F.isnull("away")).alias("new_users"),
            F.count_if(F.col("away") == 1).alias("retained_users"),
            F.count_if(F.col("away") > 1).alias("returning_users"),
        )
    )

    # Only one row per month remains, so an unpartitioned window is safe.
    month_window = Window.orderBy("month")
    fill_until = F.coalesce(
        F.add_months(F.lead("month").over(month_window), -1), "month"
    )
    month_range = F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))
    is_active = F.col("covered") == F.col("month")
    gap_filled = (
        monthly.withColumn("until", fill_until)
        .withColumn("covered", F.explode(month_range))
        .select(
            F.col("covered").alias("month"),
            *(
                F.when(is_active, F.col(c)).otherwise(0).alias(c)
                for c in monthly.columns[1:]
            ),
        )
    )
    churned = F.lag("mau", default=0).over(month_window) - F.col("retained_users")
    return gap_filled.withColumn("lost_users", churned).withColumn(
        "month", format_month("month")
    )


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact daily and trailing 7- and 30-day active users for each day with activity.

    Each user is counted exactly once per day, using their latest visit as of that day. Visits are
    pre-aggregated by date and by how many days they remain the latest, then exploded over those
    days.
    """
    raw = RawTables(spark, source)
    user_days = joins.visits(raw.sessions, raw.times, joins.session_day()).select(
        "userid", "day"
    )
    next_visit = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    days_as_latest = F.least(F.datediff(next_visit, "day"), F.lit(30))
    visits = (
        user_days.distinct()
        .withColumn("days", days_as_latest)
        .groupBy("day", "days")
        .count()
    )
    exploded = visits.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    counts = exploded.groupBy(F.date_add("day", "age").alias("activity_date")).agg(
        *(
            F.sum(F.when(F.col("age") < n, F.col("count"))).alias(f"users_{n}d")
            for n in (1, 7, 30)
        )
    )
    active_days = counts.filter(F.col("users_1d").isNotNull())
    return active_days.withColumn("stickiness", F.col("users_1d") / F.col("users_30d"))


def _get_active_user_months(raw: RawTables) -> DataFrame:
    return get_distinct_user_months(
        joins.drop_null_user_ids(raw.sessions), joins.drop_null_timestamps(raw.times)
    )


def _aggregate_by_cohort(user_months: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute user counts and `agg_exprs` by cohort and month, given one row per user and month."""
    cohort = F.min("month").over(Window.partitionBy("userid"))
    months_since = (month_index("month") - month_index("cohort")).alias("months_since")
    return (
        user_months.withColumn("cohort", cohort)
        .groupBy(F.col("cohort").alias("cohort_month"), months_since)
        .agg(*agg_exprs, F.count("*").alias("active_users"))
        .withColumn("cohort_month", format_month("cohort_month"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
    )


def _count_monthly_users(user_months: DataFrame) -> DataFrame:
    counts = user_months.groupBy("month").agg(F.count("userid").alias("mau"))
    return counts.withColumn("month", format_month("month"))
