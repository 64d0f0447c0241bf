"""Revenue by user, month and channel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.numbers import int_div, ceil_div, rounded_ratio, sum_or_zero
from tallyhouse.operators import windows
from tallyhouse.operators.ranking import top, top_per_group
from tallyhouse.operators.windows import GroupWindow
from tallyhouse.scratch import materialize
from tallyhouse.sessions import joins
from tallyhouse.sources.literal import create_literal_df
from tallyhouse.sources.raw import RawTables, Source


def rank_users(revenue: DataFrame, users: int) -> DataFrame:
    """Return the top `users` rows by `gross_revenue`, breaking ties by ascending `userid`."""
    return top(
        revenue.select("userid", "gross_revenue"),
        _richest_first(),
        users,
        "revenue_rank",
    )


def user_gross_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return every user's gross revenue in descending order.

    Non-payers have null revenue and sort first, matching a descending sort in PostgreSQL. For a
    leaderboard, use `top_users_by_revenue`.
    """
    raw = RawTables(spark, source)
    revenue = joins.compute_user_revenue(raw.sessions, raw.times, raw.transactions)
    return revenue.orderBy(
        F.desc_nulls_first("gross_revenue"), F.asc_nulls_last("userid")
    )


def top_users_by_revenue(
    spark: SparkSession, source: Source, users: int = 10
) -> DataFrame:
    """Return the top users by gross revenue, in rank order.

    Non-payers rank last, so they are queried only if there are fewer than `users` payers.
    """
    raw = RawTables(spark, source)
    payer_totals = joins.compute_payer_totals(
        raw.sessions.drop("channel"), raw.times, raw.transactions
    )
    ranked = rank_users(joins.sum_totals(payer_totals, "userid"), users)
    payer_rows = ranked.collect()
    top_payers = create_literal_df(spark, payer_rows, ranked.schema)
    if len(payer_rows) == users:
        return top_payers
    all_users = top_payers.unionByName(
        raw.sessions.select("userid"), allowMissingColumns=True
    )
    revenue = all_users.groupBy("userid").agg(
        F.max("gross_revenue").alias("gross_revenue")
    )
    return rank_users(revenue, users)


def top_users_by_channel_month(
    spark: SparkSession, source: Source, users: int = 10
) -> DataFrame:
    """Return the top payers by gross revenue per month and channel, excluding null user IDs."""
    raw = RawTables(spark, source)
    payer_totals = joins.compute_payer_totals(
        joins.drop_null_user_ids(raw.sessions), raw.times, raw.transactions
    )
    user_totals = joins.sum_totals(payer_totals, "month", "channel", "userid")
    top_payers = top_per_group(
        user_totals, ["month", "channel"], _richest_first(), users, "revenue_rank"
    )
    return top_payers.select(
        _year_month(), "channel", "revenue_rank", "userid", "gross_revenue"
    )


def monthly_channel_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute users, payers, conversion rate, and gross and net revenue per month and channel.

    A user with any non-null amount counts as a payer, even if it is zero or refunded. Sessions
    without a timestamp are grouped under a null month. A group without payments has null gross and
    zero net revenue. Results are sorted by channel, then month.
    """
    user_totals = _user_month_totals(RawTables(spark, source))
    report = user_totals.groupBy("month", "channel").agg(
        joins.unique_users(),
        joins.paid_users(),
        rounded_ratio(joins.paid_users(), joins.unique_users()).alias(
            "conversion_rate"
        ),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    formatted = report.select(_year_month(), "*").drop("month")
    return formatted.orderBy(
        F.asc_nulls_last("channel"), F.asc_nulls_last("year_month")
    )


def channel_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute users, payers and revenue by month and channel, with subtotals and a grand total.

    Each user is counted once per subtotal. `grain` distinguishes the null in a rolled-up column
    from a null in the data.
    """
    user_totals = _user_month_totals(RawTables(spark, source))
    grouping_sets = [["month", "channel"], ["month"], ["channel"], []]
    grain_names = F.lit(["_".join(keys) or "total" for keys in grouping_sets])
    grain = grain_names[F.grouping("month") * 2 + F.grouping("channel")]
    user_totals_by_grain = user_totals.groupingSets(
        [[*keys, "userid"] for keys in grouping_sets], "month", "channel", "userid"
    ).agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in joins.TOTAL_COLUMNS)
    )
    report = user_totals_by_grain.groupBy("grain", "month", "channel").agg(
        joins.unique_users(),
        joins.paid_users(),
        sum_or_zero("gross_revenue").alias("gross_revenue"),
        sum_or_zero("net_revenue").alias("net_revenue"),
    )
    return report.withColumn("month", format_month("month")).withColumnRenamed(
        "month", "year_month"
    )


def revenue_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gross revenue by payer decile (1 is the highest), excluding null user IDs.

    Users with equal revenue are interchangeable, so only distinct revenue values are ranked. Each
    value covers a range of ranks, which is split across deciles arithmetically.
    """
    raw = RawTables(spark, source)
    payer_totals = joins.compute_payer_totals(
        joins.drop_null_user_ids(raw.sessions), raw.times, raw.transactions
    )
    revenue = F.col("gross_revenue")
    user_count = F.col("count")
    total_payers = F.col("payers")
    constant_key = F.lit(True).alias("everyone")
    revenue_counts = materialize(
        joins.sum_totals(payer_totals, "userid").groupBy(constant_key, revenue).count()
    )
    ranked = GroupWindow.sized_by(revenue_counts, "everyone").apply(
        revenue_counts,
        [revenue.desc()],
        end=windows.running_sum(user_count),
        payers=windows.group_sum(user_count),
        earned=windows.running_sum(revenue * user_count),
        total=windows.group_sum(revenue * user_count),
    )

    start = F.col("end") - user_count
    end = F.col("end")
    decile = F.col("decile")
    deciles = F.sequence(
        int_div(start * 10, total_payers) + 1, int_div((end - 1) * 10, total_payers) + 1
    )
    segment_start = F.greatest(start, ceil_div((decile - 1) * total_payers, 10))
    segment_end = F.least(end, ceil_div(decile * total_payers, 10))
    segments = ranked.withColumn("decile", F.explode(deciles)).filter(
        segment_end > segment_start
    )
    cumulative_revenue = F.col("earned") - (end - segment_end) * revenue
    return segments.groupBy(decile.cast("int").alias("decile")).agg(
        F.sum(segment_end - segment_start).alias("users"),
        F.sum((segment_end - segment_start) * revenue).alias("gross_revenue"),
        F.min(revenue).alias("min_revenue"),
        F.max(revenue).alias("max_revenue"),
        F.try_divide(F.max_by(cumulative_revenue, end), F.max("total")).alias(
            "cumulative_share"
        ),
    )


def _richest_first() -> list[Column]:
    return [F.desc_nulls_last("gross_revenue"), F.asc_nulls_last("userid")]


def _year_month() -> Column:
    return format_month("month").alias("year_month")


def _user_month_totals(raw: RawTables) -> DataFrame:
    totals = joins.compute_all_totals(raw.sessions, raw.times, raw.transactions)
    return joins.sum_totals(totals, "month", "channel", "userid")
