"""Incremental loads of the price table."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, timestamp_ntz_literal
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.operators.skew import salted_join
from tallyhouse.prices import bars
from tallyhouse.prices.bars import (
    BAR_COLUMNS,
    KEY_COLUMNS,
    VALUE_COLUMNS,
    VERSION_COLUMN,
)
from tallyhouse.scratch import make_unique_name
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.raw import SCHEMAS, RawTables, Source
from tallyhouse.tables.plain import LOAD_TIME_SQL, Table, get_load_time
from tallyhouse.tables.published import PublishedTable
from tallyhouse.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default load timestamps for the batches appended by `price_version_check`.
CHECK_LOAD_TIMES = (datetime(2023, 5, 5), datetime(2023, 6, 6), datetime(2023, 7, 7))


def get_price_table(warehouse: Warehouse, name: str) -> PublishedTable:
    """Return the upsert target, partitioned by month because a fetch covers only recent weeks."""
    return warehouse.published(name, format_month("trade_date"))


def ensure_versioned_table(warehouse: Warehouse, name: str) -> Table:
    """Get or create a plain table of all bar versions, with the version defaulting to load time."""
    table = warehouse.table(name)
    table.ensure(SCHEMAS["stock_info"], defaults={VERSION_COLUMN: LOAD_TIME_SQL})
    return table


def upsert_bars(
    target: PublishedTable,
    incoming_df: DataFrame,
    initial: DataFrame | None = None,
    feed_id: str | None = None,
) -> None:
    """Upsert `incoming_df` into `target`, rewriting only the affected monthly partitions.

    A new target is seeded from `initial`, if given. On a version tie the incoming row takes
    precedence, unless the stored row has the same `feed_id`. In that case the value columns break
    the tie, as if the feed's batches had been loaded together.
    """
    feed_id = feed_id or make_unique_name("load")
    changes_df = incoming_df.select(*BAR_COLUMNS, F.lit(feed_id).alias("_feed"))
    if initial is not None and not target.exists():
        changes_df = changes_df.unionByName(
            initial.select(*BAR_COLUMNS), allowMissingColumns=True
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        flagged_df = df.withColumn("_incoming", F.col("_feed").eqNullSafe(feed_id))
        return keep_latest(
            flagged_df, KEY_COLUMNS, VERSION_COLUMN, ("_incoming", *VALUE_COLUMNS)
        ).drop("_incoming")

    target.merge(changes_df, deduplicate)


def quarantine_unparseable_rows(
    warehouse: Warehouse, table: str, fetched_df: DataFrame
) -> None:
    """Append rows with unparseable dates to `<table>_unreadable`, skipping those already there."""
    quarantine_table = warehouse.published(f"{table}_unreadable")
    unparseable_df = bars.get_unparseable_rows(fetched_df)
    quarantine_table.append(
        unparseable_df.exceptAll(quarantine_table.read())
        if quarantine_table.exists()
        else unparseable_df
    )


def read_initial_prices(raw: RawTables) -> DataFrame | None:
    """Return the source's stored prices to seed a new target, or None if it has no `stock_info`."""
    return raw.stored_prices if raw.has("stock_info") else None


def price_incremental_upsert(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    table: str = "stock_info",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert fetched bars into the price table, keeping the latest version of each.

    A new table is seeded from the source's `stock_info`. Bars are versioned by fetch time, so reruns
    are idempotent. If `loaded_at` is set, each bar's latest fetch uses that timestamp instead.
    Values are not validated. Rows with unparseable dates are quarantined in `<table>_unreadable`.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    quarantine_unparseable_rows(warehouse, table, raw.fetches)
    incoming_df = bars.parse_fetched_bars(raw.fetches)
    if loaded_at is not None:
        incoming_df = bars.get_latest_bars(incoming_df).withColumn(
            VERSION_COLUMN, timestamp_ntz_literal(loaded_at)
        )
    target = get_price_table(warehouse, table)
    upsert_bars(target, incoming_df, read_initial_prices(raw))
    return target.read()


def price_reload(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    table: str = "stock_info",
) -> DataFrame:
    """Upsert fetched bars with the current timestamp, overwriting manual corrections as well.

    Returns the table with a `change` column in place of the load timestamp: `inserted` for a new
    key, `replaced` for an overwritten bar, or `kept` for an untouched bar.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    now = get_load_time(spark)
    target = get_price_table(warehouse, table)
    previous_df = target.read() if target.exists() else read_initial_prices(raw)
    prices_df = price_incremental_upsert(spark, source, warehouse.schema, table, now)
    existing_keys_df = (
        (prices_df.limit(0) if previous_df is None else previous_df)
        .select(*KEY_COLUMNS)
        .distinct()
    )
    change_type = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.col(VERSION_COLUMN) == timestamp_ntz_literal(now), "replaced")
        .otherwise("kept")
    )
    joined_df = salted_join(
        prices_df, existing_keys_df.withColumn("was_stored", F.lit(True)), KEY_COLUMNS
    )
    return joined_df.select(*KEY_COLUMNS, *VALUE_COLUMNS, change_type.alias("change"))


def export_price_updates(
    spark: SparkSession, source: Source, database: Database, table: str = "stock_info"
) -> DataFrame:
    """Upsert fetched bars into an external database's price table in a single transaction.

    Spark deduplicates the fetched rows and exports only the latest version of each bar, without
    reading the target table. Returns the exported bars.
    """
    latest_df = bars.get_latest_bars(
        bars.parse_fetched_bars(RawTables(spark, source).fetches)
    )
    database.upsert(
        latest_df,
        table,
        KEY_COLUMNS,
        VERSION_COLUMN,
        column_types="symbol varchar(255)",
    )
    return latest_df


def price_upsert_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Preview an upsert, classifying each fetched bar as `insert`, `update`, `restamp` or `ignore`."""
    raw = RawTables(spark, source)
    version = F.struct(VERSION_COLUMN, F.struct(*VALUE_COLUMNS).alias("values"))
    fetched_df = bars.get_latest_bars(bars.parse_fetched_bars(raw.fetches)).select(
        *KEY_COLUMNS, version.alias("new")
    )
    stored_df = bars.get_latest_bars(raw.stored_prices).select(
        *KEY_COLUMNS, version.alias("old")
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert")
        .when(
            old[VERSION_COLUMN].isNull() | (old[VERSION_COLUMN] > new[VERSION_COLUMN]),
            "ignore",
        )
        .when(old["values"] == new["values"], "restamp")
        .otherwise("update")
    )
    return fetched_df.join(stored_df, list(KEY_COLUMNS), "left").select(
        *KEY_COLUMNS,
        action.alias("action"),
        F.col("old.values.close_price").alias("stored_close"),
        F.col("new.values.close_price").alias("fetched_close"),
    )


def price_keep_latest(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    table: str = "stock_info_latest",
    keys: Sequence[str] = KEY_COLUMNS,
    version: str = VERSION_COLUMN,
) -> DataFrame:
    """Append the latest row per key in `stock_info` to `table`. Reruns append duplicates."""
    target = ensure_versioned_table(Warehouse(spark, schema), table)
    target.append(keep_latest(RawTables(spark, source).stored_prices, keys, version))
    return target.read()


def append_price_batch(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    table: str = "stock_info_versions",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append all fetched bars to a versioned table, timestamped with `loaded_at` or fetch time."""
    target = ensure_versioned_table(Warehouse(spark, schema), table)
    appended_count = target.append(
        bars.parse_fetched_bars(RawTables(spark, source).fetches, loaded_at)
    )
    log.info(
        "appended %d rows to %s, stamped %s",
        appended_count,
        target,
        loaded_at or "as fetched",
    )
    return target.read()


def price_version_check(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    load_times: Sequence[datetime] = CHECK_LOAD_TIMES,
) -> DataFrame:
    """Check latest-version deduplication by loading the same batch with several load timestamps.

    Appends the batches to `price_check_versions`, then copies the latest row of each bar to
    `price_check_latest`. Returns those rows with the number of stored versions per bar.
    Both tables are reserved for this check and are truncated first.
    """
    warehouse = Warehouse(spark, schema)
    table_names = ("price_check_versions", "price_check_latest")
    for existing_table in filter(Table.exists, map(warehouse.table, table_names)):
        existing_table.clear()
    versions_table, latest_table = (
        ensure_versioned_table(warehouse, name) for name in table_names
    )
    for loaded_at in load_times:
        append_price_batch(
            spark, source, warehouse.schema, versions_table.name, loaded_at
        )
    latest_table.append(bars.get_latest_bars(versions_table.read()))
    version_counts_df = (
        versions_table.read()
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("stored_versions"))
    )
    return latest_table.read().join(version_counts_df, list(KEY_COLUMNS))
