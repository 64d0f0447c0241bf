"""Daily technical indicators per symbol, computed from the price table."""

from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.prices.bars import KEY_COLUMNS
from tallyhouse.prices.loads import price_incremental_upsert
from tallyhouse.sources.raw import Source
from tallyhouse.tables.warehouse import Warehouse


def compute_daily_indicators(prices_df: DataFrame, span: int = 20) -> DataFrame:
    """Compute indicators for bars with a trade date and a finite, positive close price.

    `prices_df` has one row per symbol and date, which bounds the size of each window partition.
    The moving average and volatility cover `span` bars, regardless of date gaps, and are null
    until the window is full.
    """
    close = F.col("close_price")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    rolling_window = symbol_window.rowsBetween(1 - span, Window.currentRow)

    def aggregate_full_window(agg_func, column: str) -> Column:
        return F.when(
            F.count(column).over(rolling_window) == span,
            agg_func(column).over(rolling_window),
        )

    valid_df = prices_df.filter(F.isnotnull("trade_date") & (close > 0) & (close < inf))
    daily_return = close / F.lag(close).over(symbol_window) - 1
    return valid_df.select(
        *KEY_COLUMNS, close, daily_return.alias("daily_return")
    ).withColumns(
        {
            f"average_{span}": aggregate_full_window(F.avg, "close_price"),
            f"volatility_{span}": aggregate_full_window(F.stddev_samp, "daily_return"),
            "drawdown": close / F.max(close).over(symbol_window) - 1,
        }
    )


def price_indicators_build(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Upsert the fetched prices, then publish `price_indicators` from the price table.

    The indicators are daily return, 20-bar moving average close, 20-bar sample standard deviation
    of returns, and drawdown from the running maximum close. Close prices are not adjusted for
    dividends or splits, and no indicator looks ahead to later dates.
    """
    warehouse = Warehouse(spark, schema)
    prices_df = price_incremental_upsert(spark, source, warehouse.schema)
    return warehouse.publish("price_indicators", compute_daily_indicators(prices_df))
