"""Smoke tests for table maintenance and recovery, run on full copies of real tables.

Use them to validate a new cluster, catalog or file system before running the daily pipeline on it.
"""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.plans.daily import DAILY_JOBS, daily_run
from tallyhouse.plans.runner import SummaryBuild
from tallyhouse.plans.specs import InvalidSpec
from tallyhouse.plans.summaries import MAU_SUMMARY
from tallyhouse.plans.upkeep import TABLE_STATS_SCHEMA, get_table_stats
from tallyhouse.prices.bars import VERSION_COLUMN
from tallyhouse.prices.loads import ensure_versioned_table
from tallyhouse.sources.literal import create_literal_df
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.checks import CheckFailed, count_table_rows
from tallyhouse.tables.plain import get_load_time
from tallyhouse.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

LIFECYCLE_STEPS = (
    "ensure append ensure append clear clear append recreate drop drop".split()
)

# Spark's year-month pattern, followed by two that mean year-month only in PostgreSQL.
MONTH_PATTERNS = ("yyyy-MM", "yyyy-mm", "YYYY-MM")

# Deduplicate each side first to avoid join fan-out when a session ID is hot in both.
_ACTIVE_USERS_SQL = """
SELECT month, count(DISTINCT userid) AS mau
FROM (SELECT DISTINCT sessionid, userid FROM {user_session_channel})
JOIN (SELECT DISTINCT sessionid, to_char(ts, '%s') AS month FROM {session_timestamp})
USING (sessionid)
GROUP BY month
"""


def table_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Run `LIFECYCLE_STEPS`, including repeats, on a price table and return stats after each."""
    prices_df = RawTables(spark, source).stored_prices
    table = Warehouse(spark).table("stock_info")
    actions = {
        "ensure": partial(table.ensure, prices_df.schema),
        "append": partial(table.append, prices_df),
        "clear": table.clear,
        "recreate": partial(table.recreate, prices_df.schema),
        "drop": table.drop,
    }
    step_stats = []
    for step_number, action in enumerate(LIFECYCLE_STEPS, start=1):
        actions[action]()
        step_stats.append((step_number, action, *get_table_stats(table)))
    return create_literal_df(
        spark, step_stats, f"step_number int, action string, {TABLE_STATS_SCHEMA}"
    )


def snapshot_and_restore(spark: SparkSession, source: Source) -> DataFrame:
    """Snapshot, truncate and restore a copy of the price table, and return the restored rows."""
    prices_df = RawTables(spark, source).stored_prices
    table = ensure_versioned_table(Warehouse(spark), "stock_info")
    table.append(prices_df)
    snapshot = table.snapshot("stock_info_snapshot")
    table.clear()
    table.restore(snapshot)
    return table.read()


def default_load_time(spark: SparkSession, source: Source) -> DataFrame:
    """Copy the price table, omitting null load times, and count the defaulted rows per symbol.

    `unstamped_rows` is 0 if the catalog applies column defaults.
    """
    prices_df = RawTables(spark, source).stored_prices
    load_time = F.col(VERSION_COLUMN)
    table = ensure_versioned_table(Warehouse(spark), "stock_info")
    start_time = get_load_time(spark)
    table.append(prices_df.filter(load_time.isNotNull()))
    table.append(prices_df.filter(load_time.isNull()).drop(VERSION_COLUMN))
    is_defaulted = load_time.between(
        timestamp_ntz_literal(start_time), timestamp_ntz_literal(get_load_time(spark))
    )
    return (
        table.read()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(is_defaulted).alias("defaulted_rows"),
            F.count_if(load_time.isNull()).alias("unstamped_rows"),
            F.max(F.when(~is_defaulted, load_time)).alias("newest_supplied"),
        )
    )


def interrupted_daily_run(
    spark: SparkSession, source: Source, stop_after: str = "stock_info"
) -> DataFrame:
    """Interrupt and resume a daily run; return each table's row count and publishing attempt."""
    warehouse, today = Warehouse(spark), date.today()
    daily_run(spark, source, warehouse.schema, today, stop_after)
    run_log = daily_run(spark, source, warehouse.schema, today)
    row_counts = count_table_rows(
        {table: warehouse.published(table).read() for table in DAILY_JOBS}
    )
    attempts_df = run_log.select(
        "table_name", F.col("attempt").alias("published_in_attempt")
    )
    return row_counts.join(attempts_df, "table_name")


def month_pattern_guard(spark: SparkSession, source: Source) -> DataFrame:
    """Try building the MAU summary with each of `MONTH_PATTERNS`, and report the published state.

    Invalid patterns are `refused` before staging, so the first published table is left unchanged.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark)
    table = warehouse.published(MAU_SUMMARY.table)
    attempts = []
    for attempt, pattern in enumerate(MONTH_PATTERNS, start=1):
        try:
            spec = replace(MAU_SUMMARY, query=_ACTIVE_USERS_SQL % pattern)
            SummaryBuild(spec, raw, warehouse).run()
            outcome = "published"
        except (InvalidSpec, CheckFailed) as error:
            log.warning("%s", error)
            outcome = "refused" if isinstance(error, InvalidSpec) else "check_failed"
        agg_exprs = F.count("*"), F.sum("mau"), F.max("month")
        published_stats = (
            table.read().agg(*agg_exprs).first()
            if table.exists()
            else (None,) * len(agg_exprs)
        )
        attempts.append((attempt, pattern, outcome, *published_stats))
    return create_literal_df(
        spark,
        attempts,
        "attempt int, pattern string, outcome string, "
        "visible_rows bigint, total_mau bigint, last_month string",
    )
