"""Materialized session fact tables, so that reports need not recompute the joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, format_timestamp
from tallyhouse.functions.text import lower_ascii
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.warehouse import Warehouse


def session_facts_table(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Publish `session_facts`: all joined rows with formatted timestamps and paid and refund flags.

    `is_unrefunded` is null when the refund status is unknown.
    """
    raw = RawTables(spark, source)
    facts = joins.joined_rows(raw.sessions, raw.times, raw.transactions).select(
        "userid",
        "sessionid",
        "channel",
        "ts",
        format_month("ts").alias("year_month"),
        format_timestamp(F.col("ts")).alias("ts_text"),
        "refunded",
        "amount",
        F.col("amount").isNotNull().alias("is_paid"),
        (~F.col("refunded")).alias("is_unrefunded"),
        joins.net_amount().alias("net_amount"),
    )
    return Warehouse(spark, schema).publish("session_facts", facts)


def clean_sessions_table(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Publish `clean_sessions`: one row per session, with its revenue counted exactly once.

    Deduplicates by taking the minimum user id, normalized channel and timestamp. Payments are
    included whether or not the session has a timestamp row.
    """
    raw = RawTables(spark, source)
    normalized_channel = F.nullif(
        lower_ascii(F.btrim("channel", F.lit(" \t"))), F.lit("")
    )
    deduplicated = (
        joins.drop_null_session_ids(raw.sessions)
        .groupBy("sessionid")
        .agg(
            F.min("userid").alias("userid"), F.min(normalized_channel).alias("channel")
        )
    )
    start_times = raw.times.groupBy("sessionid").agg(F.min("ts").alias("ts"))
    sessions = (
        deduplicated.join(start_times, "sessionid", "left")
        .join(joins.compute_session_totals(raw.transactions), "sessionid", "left")
        .select(
            *deduplicated.columns,
            "ts",
            F.zeroifnull("transactions").alias("transactions"),
            F.zeroifnull("gross_revenue").alias("gross_amount"),
            F.zeroifnull("net_revenue").alias("net_amount"),
        )
    )
    return Warehouse(spark, schema).publish("clean_sessions", sessions)
