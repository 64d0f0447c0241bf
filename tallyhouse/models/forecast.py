"""Linear trend forecasts of monthly revenue per channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, month_index
from tallyhouse.scratch import materialize
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source


def channel_revenue_forecast(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Forecast each channel's gross revenue `months` ahead with a least-squares linear trend.

    All channels use the same date range, from the first month with a payment to the last. Months
    without payments count as 0. They contribute nothing to either regression sum, so no gap
    filling is needed. Forecasts may be negative.
    """
    if months < 1:
        raise ValueError("a forecast needs at least one month")
    raw = RawTables(spark, source)
    payer_totals = joins.compute_payer_totals(
        raw.sessions, joins.drop_null_timestamps(raw.times), raw.transactions
    )
    history = materialize(joins.sum_totals(payer_totals, "channel", "month"))
    month_bounds = history.agg(F.min("month"), F.max("month")).first()
    first_month, last_month = (F.lit(month).cast("date") for month in month_bounds)

    month_count = (month_index(last_month) - month_index(first_month) + 1).cast(
        "double"
    )
    centred_month = (
        month_index("month") - (month_index(first_month) + month_index(last_month)) / 2
    )
    sum_of_squares = month_count * (month_count * month_count - 1) / 12
    trends = history.groupBy("channel").agg(
        (F.sum("gross_revenue") / month_count).alias("level"),
        F.try_divide(
            F.sum(centred_month * F.col("gross_revenue")), sum_of_squares
        ).alias("slope"),
    )
    forecast_months = F.array(
        *(F.add_months(last_month, step + 1) for step in range(months))
    )
    return trends.withColumn("month", F.explode(forecast_months)).select(
        "channel",
        format_month("month").alias("year_month"),
        (F.col("level") + F.zeroifnull("slope") * centred_month).alias(
            "forecast_revenue"
        ),
    )
