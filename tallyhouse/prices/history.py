"""Price history reports: current and point-in-time prices, revisions, gaps and monthly summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    format_month,
    month_start,
    timestamp_ntz_literal,
    weekdays_between,
)
from tallyhouse.operators import windows
from tallyhouse.operators.ranking import latest_first
from tallyhouse.operators.windows import GroupWindow
from tallyhouse.prices import bars
from tallyhouse.prices.bars import (
    KEY_COLUMNS,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
    VERSION_COLUMN,
)
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.warehouse import Warehouse


def all_price_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all stored and fetched versions of every bar, including duplicates."""
    raw = RawTables(spark, source)
    return raw.stored_prices.unionByName(bars.parse_fetched_bars(raw.fetches))


def current_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each bar in the stored price table."""
    return bars.get_latest_bars(RawTables(spark, source).stored_prices)


def numbered_price_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all stored rows with `seq`, the row number per bar, where 1 is the latest version."""
    stored_df = RawTables(spark, source).stored_prices
    bar_window = GroupWindow.sized_by(stored_df, *KEY_COLUMNS)
    return bar_window.apply(
        stored_df, latest_first(VERSION_COLUMN, VALUE_COLUMNS), seq=windows.row_number()
    )


def close_price_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fetched close price with the first and last close fetched for the same bar."""
    fetched_df = bars.parse_fetched_bars(RawTables(spark, source).fetches)
    closes_df = fetched_df.select(*KEY_COLUMNS, VERSION_COLUMN, "close_price")
    return GroupWindow.sized_by(closes_df, *KEY_COLUMNS).apply(
        closes_df,
        [VERSION_COLUMN, "close_price"],
        first_close=windows.first("close_price"),
        last_close=windows.last_value("close_price"),
    )


def price_table_as_of(
    spark: SparkSession, source: Source, as_of: datetime = datetime(2023, 6, 6)
) -> DataFrame:
    """Return a point-in-time view of prices at `as_of`, excluding rows with no load timestamp."""
    raw = RawTables(spark, source)
    as_of_filter = F.col(VERSION_COLUMN) <= timestamp_ntz_literal(as_of)
    return bars.merge_latest_bars(
        raw.stored_prices.filter(as_of_filter),
        bars.parse_fetched_bars(raw.fetches).filter(as_of_filter),
    )


def price_revision_history(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Publish `price_revisions`, an SCD Type 2 history of each bar's values.

    Consecutive fetches with identical values form one revision, but reverting to earlier values
    starts a new one. `valid_to` is null for the current revision.
    """
    fetched_df = bars.parse_fetched_bars(RawTables(spark, source).fetches)
    bar_window = GroupWindow.sized_by(fetched_df, *KEY_COLUMNS)
    values = F.struct(*VALUE_COLUMNS)
    dedup_order = [VERSION_COLUMN, *map(F.desc_nulls_last, VALUE_COLUMNS)]
    with_prev_version_df = bar_window.apply(
        fetched_df, dedup_order, before=windows.lag(VERSION_COLUMN)
    )
    deduped_df = with_prev_version_df.filter(
        ~F.col(VERSION_COLUMN).eqNullSafe(F.col("before"))
    ).drop("before")
    with_prev_values_df = bar_window.apply(
        deduped_df, [VERSION_COLUMN], before=windows.lag(values)
    )
    changed_df = with_prev_values_df.filter(~values.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    revisions_df = bar_window.apply(
        changed_df,
        [VERSION_COLUMN],
        revision=windows.row_number(),
        valid_to=windows.lead(VERSION_COLUMN),
    ).select(
        *KEY_COLUMNS,
        *VALUE_COLUMNS,
        F.col("revision").cast("int"),
        F.col(VERSION_COLUMN).alias("valid_from"),
        "valid_to"
    )
    return Warehouse(spark, schema).publish("price_revisions", revisions_df)


def price_gap_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return ranges of weekdays with no stored or fetched bar, as backfill candidates.

    Market holidays count as missing. Each symbol's window partition has only one row per date,
    regardless of input size.
    """
    dated_df = all_price_versions(spark, source).filter(F.isnotnull("trade_date"))
    keys_df = dated_df.select(*KEY_COLUMNS).distinct()
    prev_date = F.lag("trade_date").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    date_pairs_df = keys_df.select(
        "symbol",
        prev_date.alias("date_before"),
        F.col("trade_date").alias("date_after"),
    )
    gaps_df = date_pairs_df.withColumn(
        "missing_weekdays", weekdays_between("date_before", "date_after")
    )
    return gaps_df.filter(F.col("missing_weekdays") > 0)


def stale_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return symbols with bars made stale by a dividend or split, as backfill candidates.

    These corporate actions restate all earlier prices, but a fetch covers only recent weeks. A bar
    is stale if, after merging pending fetches, both its trade date and its version date precede
    the symbol's latest corporate action.
    """
    raw = RawTables(spark, source)
    dividend, split = (
        F.nanvl(name, F.lit(0.0)) for name in ("dividends", "stock_splits")
    )
    latest_events_df = (
        bars.parse_fetched_bars(raw.fetches.filter((dividend > 0) | (split > 0)))
        .groupBy("symbol")
        .agg(F.max("trade_date").alias("event_date"))
    )
    current_df = bars.merge_latest_bars(
        raw.stored_prices, bars.parse_fetched_bars(raw.fetches)
    )
    event_date = F.col("event_date")
    return (
        current_df.join(latest_events_df, "symbol")
        .filter(
            (F.col("trade_date") < event_date)
            & (F.to_date(VERSION_COLUMN) < event_date)
        )
        .groupBy("symbol", "event_date")
        .agg(
            F.count("*").alias("stale_bars"),
            F.min("trade_date").alias("first_stale_date"),
            F.max("trade_date").alias("last_stale_date"),
        )
    )


def price_monthly_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate current stored prices into monthly bars with month-over-month returns.

    A day is excluded unless all OHLC prices in its latest version are finite and positive.
    """
    current_df = current_prices(spark, source).filter(F.isnotnull("trade_date"))
    monthly_df = (
        current_df.filter(bars.has_finite_prices() & (F.least(*PRICE_COLUMNS) > 0))
        .groupBy("symbol", month_start("trade_date").alias("month"))
        .agg(
            F.count("*").alias("trading_days"),
            F.min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.sum("volume").alias("volume"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("month")
    is_consecutive_month = F.lag("month").over(symbol_window) == F.add_months(
        "month", -1
    )
    close_ratio = F.col("close_price") / F.lag("close_price").over(symbol_window)
    return (
        monthly_df.withColumn(
            "monthly_return", F.when(is_consecutive_month, close_ratio - 1)
        )
        .withColumn("month", format_month("month"))
        .withColumnRenamed("month", "year_month")
    )
