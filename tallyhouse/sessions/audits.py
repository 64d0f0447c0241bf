"""Audits of how missing and duplicate session ids affect the joins, without running the joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.scratch import materialize
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source


def session_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions and join output rows by key cardinality (none, one or many) in each table."""
    users = F.col("users")
    times = F.col("times")
    transactions = F.col("transactions")
    fanout = F.when(times == 0, users).otherwise(
        users * times * F.greatest(transactions, F.lit(1))
    )
    return (
        joins.drop_null_session_ids(_count_rows_per_session(RawTables(spark, source)))
        .groupBy(
            _cardinality_label(users).alias("user_rows"),
            _cardinality_label(times).alias("timestamp_rows"),
            _cardinality_label(transactions).alias("transaction_rows"),
        )
        .agg(F.count("*").alias("sessions"), F.sum(fanout).alias("joined_rows"))
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile booked payments with reported gross revenue, grouped by join outcome."""
    user_rows = F.col("users")
    timestamp_rows = F.col("times")
    status = (
        F.when(F.isnull("sessionid"), "no_sessionid")
        .when(user_rows == 0, "no_session")
        .when(timestamp_rows == 0, "no_timestamp")
        .when((user_rows == 1) & (timestamp_rows == 1), "counted_once")
        .otherwise("multiplied")
    )
    booked = sum_or_zero("amount")
    reported = sum_or_zero(
        F.when(F.isnotnull("sessionid"), F.col("amount") * user_rows * timestamp_rows)
    )
    return (
        _count_rows_per_session(RawTables(spark, source))
        .filter(F.col("transactions") > 0)
        .groupBy(status.alias("status"))
        .agg(
            F.sum("transactions").alias("transactions"),
            booked.alias("booked_amount"),
            reported.alias("reported_amount"),
            (reported - booked).alias("difference"),
        )
    )


def linked_user_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of users linked by shared session ids.

    `group_id` is the component's minimum user id. Each user is linked only to the session's minimum
    user id, which yields the same components as linking all pairs.
    """
    users = joins.drop_null_user_ids(RawTables(spark, source).sessions)
    shared = materialize(
        joins.drop_null_session_ids(users)
        .groupBy("sessionid")
        .agg(F.min("userid").alias("smallest"), F.max("userid").alias("greatest"))
        .filter(F.col("smallest") < F.col("greatest"))
    )
    edges = skew_aware_join(users, shared, ["sessionid"], "inner").select(
        "userid", "smallest"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("vertex", "userid")
    )
    groups = components.groupBy("component").agg(
        F.min("userid").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_users = skew_aware_join(components, groups, ["component"])
    all_users = users.select("userid").distinct().join(linked_users, "userid", "left")
    return all_users.select(
        "userid",
        F.coalesce("group_id", "userid").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _count_rows_per_session(raw: RawTables) -> DataFrame:
    """Count each session id's rows per table and sum its booked `amount` in a single shuffle."""
    tagged = (
        raw.sessions.select("sessionid", F.lit(True).alias("users"))
        .unionByName(raw.times.select("sessionid", F.lit(True).alias("times")), True)
        .unionByName(raw.transactions.withColumn("transactions", F.lit(True)), True)
    )
    return tagged.groupBy("sessionid").agg(
        *(F.count(table).alias(table) for table in ("users", "times", "transactions")),
        F.sum("amount").alias("amount"),
    )


def _cardinality_label(rows: Column) -> Column:
    return F.when(rows == 0, "none").when(rows == 1, "one").otherwise("many")
