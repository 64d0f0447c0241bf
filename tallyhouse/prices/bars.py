"""Parse fetched price histories into typed, validated bars."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    parse_date_prefix,
    extract_timestamp_prefix,
    timestamp_ntz_literal,
)
from tallyhouse.functions.evaluation import pushdown_barrier
from tallyhouse.operators.keys import any_null
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.warehouse import Warehouse

KEY_COLUMNS = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
VERSION_COLUMN = "created_date"
BAR_COLUMNS = (*KEY_COLUMNS, *VALUE_COLUMNS, VERSION_COLUMN)


def trade_date() -> Column:
    """Return a fetched bar's exchange-local date, or null if `bar_time` cannot be parsed."""
    return parse_date_prefix("bar_time")


def get_unparseable_rows(fetched_df: DataFrame) -> DataFrame:
    """Return fetched rows with no parseable trade date. All loads exclude these rows."""
    return fetched_df.filter(trade_date().isNull())


def parse_fetched_bars(
    fetched_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Convert parseable rows to the price table schema, versioned by `loaded_at` or fetch time."""
    version = (
        F.col("fetched_at") if loaded_at is None else timestamp_ntz_literal(loaded_at)
    )
    return _get_parseable_rows(fetched_df).select(
        *KEY_COLUMNS, *VALUE_COLUMNS, version.alias(VERSION_COLUMN)
    )


def get_latest_bars(bars_df: DataFrame) -> DataFrame:
    """Return the latest version of each bar."""
    return keep_latest(bars_df, KEY_COLUMNS, VERSION_COLUMN, VALUE_COLUMNS)


def merge_latest_bars(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the latest version of each bar across both inputs, preferring `incoming_df` on ties."""
    combined_df = stored_df.withColumn("_incoming", F.lit(False)).unionByName(
        incoming_df.withColumn("_incoming", F.lit(True))
    )
    return keep_latest(
        combined_df, KEY_COLUMNS, VERSION_COLUMN, ("_incoming", *VALUE_COLUMNS)
    ).drop("_incoming")


def has_finite_prices() -> Column:
    """Return a predicate that is true when no OHLC price is null, NaN or infinite."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return ~any_null(PRICE_COLUMNS) & (
        F.greatest(*map(F.abs, PRICE_COLUMNS)) < float("inf")
    )


def bar_status() -> Column:
    """Return the first validation error for a fetched row, or `ok`."""
    below_low = F.least("open_price", "close_price") < F.col("low_price")
    above_high = F.greatest("open_price", "close_price") > F.col("high_price")
    return (
        F.when(trade_date().isNull(), "bad_date")
        .when(~has_finite_prices(), "missing_price")
        .when(F.least(*PRICE_COLUMNS) <= 0, "nonpositive_price")
        .when(below_low | above_high, "bad_range")
        .when(F.isnull("volume") | (F.col("volume") < 0), "bad_volume")
        .otherwise("ok")
    )


def ingest_price_history(
    spark: SparkSession, source: Source, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return fetched price histories as typed daily records, optionally filtered to `symbols`.

    UTC offsets are dropped without conversion, so midnight in Seoul keeps its Korean date. Rows
    with unparseable dates are excluded; see `unreadable_price_rows`.
    """
    fetched_df = RawTables(spark, source).fetches
    if symbols is not None:
        fetched_df = fetched_df.filter(F.col("symbol").isin(list(symbols)))
    local_time = extract_timestamp_prefix("bar_time").alias("local_time")
    return _get_parseable_rows(fetched_df).select(
        *KEY_COLUMNS, *VALUE_COLUMNS, local_time, "fetched_at"
    )


def fetched_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fetched bar's start timestamp and turnover (volume times close price)."""
    return ingest_price_history(spark, source).select(
        *KEY_COLUMNS,
        F.col("local_time").cast("timestamp_ntz").alias("bar_start"),
        (F.col("volume").cast("double") * F.col("close_price")).alias("turnover"),
    )


def unreadable_price_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows rejected by ingestion, with all columns, so they can be refetched."""
    return get_unparseable_rows(RawTables(spark, source).fetches)


def price_bar_validation(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Publish `price_bars_valid` and `price_bars_quarantine`; count bars per symbol and status."""
    warehouse = Warehouse(spark, schema)
    validated_df = RawTables(spark, source).fetches.withColumn(
        "status", pushdown_barrier(bar_status())
    )
    is_valid = F.col("status") == "ok"
    quarantined_df = warehouse.publish(
        "price_bars_quarantine", validated_df.filter(~is_valid)
    )
    valid_df = warehouse.publish("price_bars_valid", validated_df.filter(is_valid))
    return (
        valid_df.unionByName(quarantined_df)
        .groupBy("symbol", "status")
        .agg(F.count("*").alias("bars"), F.max("fetched_at").alias("last_fetched_at"))
    )


def _get_parseable_rows(fetched_df: DataFrame) -> DataFrame:
    return fetched_df.withColumn("trade_date", pushdown_barrier(trade_date())).filter(
        F.isnotnull("trade_date")
    )
