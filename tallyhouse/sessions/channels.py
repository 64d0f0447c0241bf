"""First-touch and last-touch channels per user."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators import windows
from tallyhouse.operators.skew import salted_join
from tallyhouse.scratch import materialize
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.layered import LayeredTable
from tallyhouse.tables.warehouse import Warehouse


def get_first_last_sessions(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Return each user's `first_session` and `last_session` sort keys. Null ids form one group."""
    return _aggregate_first_last_sessions(
        joins.join_session_tables(sessions, times, keep_undated=True)
    )


def user_channels(warehouse: Warehouse) -> LayeredTable:
    """Return the merge-on-read table of each user's first and last channel and timestamp.

    Append the output of `get_first_last_sessions` to update it.
    """
    aggregations = {"first_session": "min", "last_session": "max"}
    fields = product(("first", "last"), ("channel", "ts"))
    select_exprs = [
        f"{prefix}_session.{field} AS {prefix}_{field}" for prefix, field in fields
    ]
    return warehouse.layered("user_channels", "userid", aggregations, select_exprs)


def first_last_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the channel of each user's first and last session.

    Sessions without a timestamp sort last. Null channels are returned rather than skipped.
    """
    raw = RawTables(spark, source)
    return get_first_last_sessions(raw.sessions, raw.times).select(
        "userid",
        F.col("first_session.channel").alias("first_channel"),
        F.col("last_session.channel").alias("last_channel"),
    )


def channel_switch_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count known users for each pair of first and last channel.

    `share` is the pair's fraction of all users with the same first channel.
    """
    known_users = first_last_channel(spark, source).filter(F.col("userid").isNotNull())
    pairs = known_users.groupBy("first_channel", "last_channel").agg(
        F.count("*").alias("users")
    )
    first_channel_total = F.sum("users").over(Window.partitionBy("first_channel"))
    return pairs.withColumn("share", F.col("users") / first_channel_total)


def session_touch_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each user's sessions in both directions; add the first, previous and last channel."""
    raw = RawTables(spark, source)
    numbered = joins.timed_rows(
        raw.sessions,
        raw.times,
        seq=windows.row_number(),
        user_rows=windows.group_sum(F.lit(1)),
        first_channel=windows.first("channel"),
        previous_channel=windows.lag("channel"),
        last_channel=windows.last_value("channel"),
    )
    return numbered.select(
        "userid",
        "seq",
        "sessionid",
        "channel",
        "ts",
        (F.col("user_rows") - F.col("seq") + 1).alias("seq_from_end"),
        "first_channel",
        "previous_channel",
        "last_channel",
    )


def channel_summary_merge(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    new_from: date = date(2023, 5, 15),
) -> DataFrame:
    """Upsert sessions dated on or after `new_from`, or with no timestamp, into `user_channels`.

    The first run backfills the earlier sessions, so later runs only need new sessions in the
    source. `change` reports whether each user was `inserted`, `updated` or `unchanged` by the
    merge.
    """
    raw = RawTables(spark, source)
    table = user_channels(Warehouse(spark, schema))
    is_historical = (F.to_date("ts") < new_from).alias("is_old")
    joined = joins.join_session_tables(
        raw.sessions, raw.times, is_historical, keep_undated=True
    )
    joined = joined.fillna(False, "is_old")
    if table.has_rows():
        updates = _aggregate_first_last_sessions(joined.filter("NOT is_old"))
    else:
        first_last_sessions = materialize(
            _aggregate_first_last_sessions(joined, "is_old")
        )
        table.append(first_last_sessions.filter("is_old"))
        updates = first_last_sessions.filter("NOT is_old")

    channels = F.struct("first_channel", "last_channel")
    before_merge = table.read().select("userid", channels.alias("before"))
    table.append(updates)
    table.fold_if_due()

    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == channels, "unchanged")
        .otherwise("updated")
    )
    return salted_join(table.read(), before_merge, ["userid"]).select(
        "userid", "first_channel", "last_channel", change_type.alias("change")
    )


def _aggregate_first_last_sessions(
    joined_sessions: DataFrame, *extra_keys: str
) -> DataFrame:
    return joined_sessions.groupBy("userid", *extra_keys).agg(
        F.min(joins.session_sort_key("first_ts")).alias("first_session"),
        F.max(joins.session_sort_key("last_ts")).alias("last_session"),
    )
