"""Streaming session reports that handle out-of-order and arbitrarily late data."""

from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.scratch import materialize
from tallyhouse.sessions import joins
from tallyhouse.sessions.activity import ActiveUserTables
from tallyhouse.sessions.channels import user_channels, get_first_last_sessions
from tallyhouse.sessions.revenue import rank_users
from tallyhouse.settings import SHUFFLE_PARTITIONS
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.streaming.runs import MicroBatch, process_available_batches
from tallyhouse.tables.layered import LayeredTable
from tallyhouse.tables.published import BucketSpec, PublishedTable
from tallyhouse.tables.warehouse import Warehouse

# Columns that each of the three streams contributes to a paid session.
_PAID_SESSION_PARTS = {
    "user_session_channel": ("userid", "channel"),
    "session_timestamp": ("ts",),
    "session_transaction": ("refunded", "amount"),
}

# Partition that buffers each stream's rows. Values are short because every row carries one during
# the write. Rows written without partitioning are in `_MIXED_PART`, regardless of their stream.
_ARRIVAL_PARTS = {
    "user_session_channel": "sessions",
    "session_timestamp": "times",
    "session_transaction": "payments",
}
_MIXED_PART = "all"


def stream_monthly_active_users(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain exact counts in `monthly_active_users` as timestamps arrive.

    Each batch rewrites only the affected months.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    tables = ActiveUserTables(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        tables.add(raw.sessions, batch.rows)

    stream = raw.stream("session_timestamp", files_per_batch)
    return process_available_batches(stream, warehouse, tables.summary, process_batch)


def stream_first_last_channel(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's first and last session in `user_channels`.

    Each batch writes only the affected users.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    channels_table = user_channels(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        batch.append_once(
            channels_table, get_first_last_sessions(batch.rows, raw.times)
        )
        channels_table.fold_if_due()

    stream = raw.stream("user_session_channel", files_per_batch)
    return process_available_batches(stream, warehouse, channels_table, process_batch)


def stream_monthly_channel_revenue(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain payments, payers and revenue per month and channel in `channel_revenue`.

    `channel_payers` holds per-payer totals so that each payer is counted once across batches. Each
    batch rewrites only the months of its sessions.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    payers_table = warehouse.published("channel_payers", format_month("month"))
    revenue_table = warehouse.published("channel_revenue", F.col("year_month"))

    def aggregate_by_payer(totals: DataFrame) -> DataFrame:
        return joins.sum_totals(totals, "month", "channel", "userid")

    def process_batch(batch: MicroBatch) -> None:
        payer_totals = joins.compute_payer_totals(raw.sessions, raw.times, batch.rows)
        affected_months = batch.merge_once(
            payers_table, payer_totals, aggregate_by_payer
        )
        grouped = payers_table.stored(affected_months).groupBy(
            format_month("month").alias("year_month"), "channel"
        )
        report = grouped.agg(
            F.sum("payments").alias("payments"),
            F.count("userid").alias("paid_users"),
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("net_revenue").alias("net_revenue"),
        )
        revenue_table.replace(report, affected_months)

    stream = raw.stream("session_transaction", files_per_batch)
    return process_available_batches(stream, warehouse, revenue_table, process_batch)


def stream_top_users(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    files_per_batch: int | None = None,
    users: int = 10,
) -> DataFrame:
    """Maintain the top payers by gross revenue in `top_users` as transactions arrive.

    A negative amount can reduce a top user's revenue, so `payer_revenue` keeps totals for all
    payers. Each batch writes only its payers' deltas, and ranks only those payers and the current
    top users unless a top user's revenue decreased.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    totals_table = warehouse.layered(
        "payer_revenue", "userid", {"gross_revenue": "sum"}
    )
    top_users_table = warehouse.published("top_users")

    def process_batch(batch: MicroBatch) -> None:
        payer_totals = joins.compute_payer_totals(
            raw.sessions.drop("channel"), raw.times, batch.rows
        )
        deltas = materialize(joins.sum_totals(payer_totals, "userid"))
        batch.append_once(totals_table, deltas)
        top_users_table.replace(
            rank_users(
                _get_top_user_candidates(totals_table, top_users_table, deltas, users),
                users,
            )
        )
        totals_table.fold_if_due()

    stream = raw.stream("session_transaction", files_per_batch)
    return process_available_batches(
        stream, warehouse, top_users_table, process_batch
    ).orderBy("revenue_rank")


def stream_paid_sessions(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally join sessions, timestamps and payments, appending matches to `paid_sessions`.

    The three tables are unioned into one stream and buffered in `session_arrivals`, partitioned by
    source stream and bucketed by session ID. A match is written by the batch that delivers the last
    of its three rows. Only buffered rows whose session IDs are in the batch are shuffled or joined.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    bucket_spec = BucketSpec("sessionid", SHUFFLE_PARTITIONS.get(spark))
    partition_expr = F.create_map(*map(F.lit, chain(*_ARRIVAL_PARTS.items())))[
        F.col("origin")
    ]
    arrivals_table = warehouse.published(
        "session_arrivals", partition_expr, bucket_spec
    )
    paid_sessions_table = warehouse.published("paid_sessions")

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn("batch", F.lit(batch.number).cast("long"))
        batch.append_once(arrivals_table, batch_df)
        batch.append_once(
            paid_sessions_table, _get_new_join_matches(arrivals_table, batch)
        )

    streams = [
        raw.stream(table, files_per_batch).withColumn("origin", F.lit(table))
        for table in _PAID_SESSION_PARTS
    ]
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    can_match = (F.col("origin") != "session_transaction") | F.isnotnull("amount")
    return process_available_batches(
        joins.drop_null_session_ids(combined_stream).filter(can_match),
        warehouse,
        paid_sessions_table,
        process_batch,
    )


def _get_top_user_candidates(
    totals_table: LayeredTable,
    top_users_table: PublishedTable,
    deltas: DataFrame,
    limit: int,
) -> DataFrame:
    """Return totals for the users who could rank in the top `limit` after applying `deltas`.

    Fall back to all payers if the ranking is missing or incomplete, or a top user lost revenue.
    """
    if not top_users_table.exists() or top_users_table.read().count() < limit:
        return totals_table.read()
    top_user_ids = top_users_table.read().select("userid")
    if not top_user_ids.intersect(
        deltas.filter("gross_revenue < 0").select("userid")
    ).isEmpty():
        return totals_table.read()
    return totals_table.rows_of(deltas.select("userid").union(top_user_ids).distinct())


def _get_new_join_matches(
    arrivals_table: PublishedTable, batch: MicroBatch
) -> DataFrame:
    """Return the join matches whose last input row arrived in `batch`."""
    if batch.number > 0:
        batch_session_ids = materialize(batch.rows.select("sessionid").distinct())
        matching_rows = materialize(
            arrivals_table.read().join(batch_session_ids, "sessionid", "left_semi")
        )
        buffered_by_origin = dict.fromkeys(_ARRIVAL_PARTS, matching_rows)
    else:
        buffered_by_origin = {
            origin: arrivals_table.stored([partition, _MIXED_PART])
            for origin, partition in _ARRIVAL_PARTS.items()
        }
    sessions, times, payments = (
        buffered_by_origin[origin]
        .filter(F.col("origin") == origin)
        .select("sessionid", *columns, F.col("batch").alias(origin))
        for origin, columns in _PAID_SESSION_PARTS.items()
    )
    joined = joins.paid_rows(sessions, times, payments)
    is_new = F.greatest(*_PAID_SESSION_PARTS) == batch.number
    return joined.filter(is_new).select(
        "sessionid", *chain(*_PAID_SESSION_PARTS.values())
    )
