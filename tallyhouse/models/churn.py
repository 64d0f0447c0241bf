"""Churn model: predict which of a month's active users will be inactive the next month.

The model is trained on all earlier months, whose labels are known by the end of the scored month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.models.classifier import Classifier
from tallyhouse.scratch import materialize, make_unique_name
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.warehouse import Warehouse

DEFAULT_MONTH = date(2023, 5, 1)

CLASSIFIER = Classifier(
    (
        "frequency",
        "silence",
        "missed_visits",
        "recent_frequency",
        "past_frequency",
        "is_new",
    ),
    "churned",
    "churn_probability",
)


def train_churn_model(
    spark: SparkSession, source: Source, model_path: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Train on months before `month`, save the model to a new path and return its coefficients."""
    return _train(_build_monthly_features(RawTables(spark, source)), model_path, month)


def score_churn(
    spark: SparkSession,
    source: Source,
    model_path: str,
    schema: str | None = None,
    month: date = DEFAULT_MONTH,
) -> DataFrame:
    """Score the users active in `month` with a saved model and publish `churn_scores`.

    `churned` is true if the user has no activity in the data available for the next month.
    `churn_quality` compares the model with a baseline that ranks users by fewest active days.
    """
    user_months = _build_monthly_features(RawTables(spark, source))
    return _score(user_months, model_path, month, Warehouse(spark, schema))


def user_churn_model(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    month: date = DEFAULT_MONTH,
) -> DataFrame:
    """Train on months before `month` and predict the churn probability of its active users.

    The model is saved under `_models` in the schema's folder.
    """
    warehouse = Warehouse(spark, schema)
    model_path = warehouse.folder(f"_models/{make_unique_name(f'churn_{month}')}")
    user_months = materialize(_build_monthly_features(RawTables(spark, source)))
    _train(user_months, model_path, month)
    return _score(user_months, model_path, month, warehouse)


def _train(user_months: DataFrame, model_path: str, month: date) -> DataFrame:
    return CLASSIFIER.train(
        user_months.filter(F.col("month") < month.replace(day=1)), model_path
    )


def _score(
    user_months: DataFrame, model_path: str, month: date, warehouse: Warehouse
) -> DataFrame:
    predictions = CLASSIFIER.score(
        user_months.filter(F.col("month") == month.replace(day=1)), model_path
    )
    scores = warehouse.publish("churn_scores", predictions.drop("month"))
    metrics = CLASSIFIER.quality(
        scores.withColumn("baseline", -F.col("active_days")), "baseline"
    )
    warehouse.publish("churn_quality", metrics)
    return scores


def _build_monthly_features(raw: RawTables) -> DataFrame:
    """Build features per user and active month. Only the `churned` label uses later data."""
    daily_visits = joins.visits(raw.sessions, raw.times, joins.session_day())
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.dayofmonth("day") - 1)
    )
    monthly_activity = daily_visits.groupBy(
        "userid", month_start("day").alias("month")
    ).agg(F.bit_count(day_bitmask).alias("active_days"), F.max("day").alias("last_day"))

    user_window = Window.partitionBy("userid").orderBy("month")
    history_window = user_window.rowsBetween(Window.unboundedPreceding, -1)

    def is_active_at(offset: int) -> Column:
        return (
            F.lead("month", offset)
            .over(user_window)
            .eqNullSafe(F.add_months("month", offset))
        )

    inactivity = F.datediff(F.last_day("month"), "last_day") / 30
    prev_month_active_days = F.when(
        is_active_at(-1), F.lag("active_days").over(user_window)
    ).otherwise(0)
    past_active_days = F.zeroifnull(F.sum("active_days").over(history_window))
    return monthly_activity.select(
        "userid",
        "month",
        "active_days",
        (~is_active_at(1)).alias("churned"),
        F.log("active_days").alias("frequency"),
        inactivity.alias("silence"),
        F.log1p(inactivity * F.col("active_days")).alias("missed_visits"),
        F.log1p(prev_month_active_days).alias("recent_frequency"),
        F.log1p(past_active_days).alias("past_frequency"),
        (past_active_days == 0).cast("double").alias("is_new"),
    )
