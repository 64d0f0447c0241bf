"""Metrics from sketches and histograms, for when shuffling every user or payment is too costly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, format_quarter
from tallyhouse.operators import windows
from tallyhouse.operators.joining import JoinInputs, sampling_once
from tallyhouse.operators.windows import GroupWindow
from tallyhouse.scratch import materialize
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.warehouse import Warehouse

# HyperLogLog sketches of 2**14 buckets take at most 16 KiB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = (50, 90, 99)

# Counters per potential heavy hitter. Keeps the count error under 20% of the threshold row count.
_COUNTERS_PER_HEAVY_USER = 20
_SUMMARY_GROUPS = 256


def approx_monthly_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's exact joined row count and a HyperLogLog estimate of its active users."""
    raw = RawTables(spark, source)
    return (
        joins.join_session_tables(
            raw.sessions.drop("channel"), raw.times, joins.session_month()
        )
        .groupBy("month")
        .agg(
            F.sum("weight").alias("joined_rows"),
            F.hll_sketch_estimate(_user_sketch()).alias("mau_estimate"),
        )
        .withColumn("month", format_month("month"))
    )


def build_daily_reach_sketches(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of known `users` per `day` and `channel`."""
    visits = joins.join_session_tables(
        joins.drop_null_user_ids(sessions),
        joins.drop_null_timestamps(times),
        joins.session_day(),
    )
    return visits.groupBy("day", "channel").agg(_user_sketch().alias("users"))


def estimate_reach(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Count active days and estimate distinct users per channel and period.

    `sketches` is the output of `build_daily_reach_sketches`. Each period is an expression that maps
    a day to its period label.
    """
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("period", "channel")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def approx_channel_reach(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Publish `daily_channel_reach` and estimate monthly, quarterly and all-time reach from it."""
    raw = RawTables(spark, source)
    sketches = build_daily_reach_sketches(raw.sessions, raw.times)
    published = Warehouse(spark, schema).publish("daily_channel_reach", sketches)
    return estimate_reach(
        published, format_month("day"), format_quarter("day"), F.lit("all")
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p50, p90 and p99 payment amounts per channel.

    Spark's quantile sketch does not support weights, so it would need the full join fan-out.
    Amounts have low cardinality, so a weighted histogram is just as compact and is exact: each
    result is the smallest amount whose cumulative weight reaches the percentile.
    """
    raw = RawTables(spark, source)
    weight = F.col("weight")
    sessions = raw.sessions.drop("userid")
    payments = joins.drop_null_amounts(raw.transactions)
    with sampling_once():
        paid = joins.join_session_tables(
            sessions, raw.times, transactions=payments, paid_only=True
        )
        inputs = JoinInputs("sessionid", sessions=sessions, payments=payments)
    amount_counts = (
        joins.drop_null_session_ids(payments).groupBy("sessionid", "amount").count()
    )
    session_channels = paid.select("sessionid", "channel", "weight")
    histogram = materialize(
        inputs.salted_join(
            session_channels, amount_counts, "inner", "sessions", ["payments"]
        )
        .groupBy("channel", "amount")
        .agg(F.sum(F.col("count") * weight).alias("weight"))
    )
    ranked = GroupWindow.sized_by(histogram, "channel").apply(
        histogram,
        ["amount"],
        rank=windows.running_sum(weight),
        total=windows.group_sum(weight),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("rank") * 100 >= F.col("total") * percent
        return F.min(F.when(reaches_percentile, F.col("amount"))).alias(f"p{percent}")

    return ranked.groupBy("channel").agg(
        F.sum(weight).alias("payments"), *map(percentile, PERCENTILES)
    )


def approx_heavy_users(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters, such as shared logins and bots, with at least 1/`one_in` of session rows.

    Each task builds a Misra-Gries sketch. The sketches are merged in groups and the groups' top-k
    counts are summed, giving `4 * one_in` candidates with no false negatives. A second scan counts
    only the candidates, so the counts are exact and no other user ids are shuffled. Spark's sketch
    supports `one_in` up to 50,000.
    """
    users = joins.drop_null_user_ids(RawTables(spark, source).sessions)
    num_counters = F.lit(_COUNTERS_PER_HEAVY_USER * one_in)
    top_k = 4 * one_in
    sketch = F.call_function("approx_top_k_accumulate", "userid", num_counters)
    estimates = (
        users.select(
            "userid", (F.spark_partition_id() % _SUMMARY_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            F.call_function("approx_top_k_estimate", sketch, F.lit(top_k)).alias(
                "largest"
            )
        )
        .select(F.inline("largest"))
        .groupBy(F.col("item").alias("candidate"))
        .agg(F.sum("count").alias("estimate"))
    )
    candidates = F.broadcast(estimates.orderBy(F.desc("estimate")).limit(top_k))
    counts = (
        users.join(candidates, F.col("userid") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("userid"))
        .agg(F.count("*").alias("rows_estimate"))
    )
    with_total = counts.withColumn(
        "total_rows", F.sum("rows_estimate").over(Window.partitionBy())
    )
    is_heavy_hitter = F.col("rows_estimate") * one_in >= F.col("total_rows")
    return with_total.filter(F.col("userid").isNotNull() & is_heavy_hitter)


def _user_sketch() -> Column:
    return F.hll_sketch_agg("userid", HLL_LG_CONFIG_K)
