"""Predict a session's conversion probability from its channel, time and user history.

A saved model is a folder with the regression and two lookup tables built in training: `channels`
and `users`. Scoring needs no other history and never uses the payments it predicts as features.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.models.classifier import Classifier
from tallyhouse.operators.skew import salted_join, hot_key_condition, skew_aware_join
from tallyhouse.scratch import materialize, make_unique_name
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.warehouse import Warehouse

DEFAULT_CUTOFF = date(2023, 4, 1)

CLASSIFIER = Classifier(
    ("channel_lift", "user_lift", "weekend", "evening"), "paid", "paid_probability"
)

# Smoothing prior: a channel or user stays near average until it has about this many expected payments.
_PRIOR_PAYMENTS = 2.0
_EVENING_FROM_HOUR = 18


def train_conversion_model(
    spark: SparkSession, source: Source, model_path: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on touches before `cutoff`, save the model to a new path and return its coefficients."""
    raw = RawTables(spark, source)
    return _train(_build_touches(raw, raw.times.filter(_is_before(cutoff))), model_path)


def score_conversions(
    spark: SparkSession,
    source: Source,
    model_path: str,
    schema: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish `conversion_scores` for touches from `cutoff` on, using a model fit on earlier data.

    `conversion_quality` compares the model with a baseline of per-channel training conversion rates.
    """
    raw = RawTables(spark, source)
    scoring_touches = materialize(
        _build_touches(raw, raw.times.filter(~_is_before(cutoff)))
    )
    return _score(scoring_touches, model_path, Warehouse(spark, schema))


def conversion_propensity_model(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on touches before `cutoff` and predict the conversion probability of the rest.

    The model is saved under `_models` in the schema's folder.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    model_path = warehouse.folder(f"_models/{make_unique_name(f'conversion_{cutoff}')}")
    touches = materialize(_build_touches(raw, raw.times))
    _train(touches.filter(_is_before(cutoff)), model_path)
    return _score(touches.filter(~_is_before(cutoff)), model_path, warehouse)


def _train(touches: DataFrame, model_path: str) -> DataFrame:
    history = materialize(
        touches.groupBy(
            "userid", joins.session_day(), "channel", "weekend", "evening", "paid"
        ).agg(F.count("*").alias("weight"), F.count_if("paid").alias("payments"))
    )
    payments = F.sum("payments")
    weight = F.sum("weight")
    expected = F.sum("expected")
    base_rate = history.agg(payments / weight).first()[0] or 0.0
    channel_lifts = history.groupBy("channel").agg(
        _smoothed_log_lift(payments, weight * base_rate).alias("channel_lift"),
        (payments / weight - base_rate).alias("_baseline"),
    )
    history = skew_aware_join(
        history, _write_and_reload(channel_lifts, f"{model_path}/channels"), ["channel"]
    )
    history = history.withColumn(
        "expected", F.col("weight") * base_rate * F.exp("channel_lift")
    )
    user_lifts = history.groupBy("userid").agg(
        _smoothed_log_lift(payments, expected).alias("user_lift")
    )
    _write_and_reload(user_lifts, f"{model_path}/users")

    # Compute each touch's user lift from earlier days only, to avoid target leakage.
    # The window holds a few rows per day and channel, regardless of the user's session count.
    user_window = Window.partitionBy("userid").orderBy(F.unix_date("day"))
    history_window = user_window.rangeBetween(Window.unboundedPreceding, -1)
    cumulative_lift = F.zeroifnull(
        _smoothed_log_lift(payments.over(history_window), expected.over(history_window))
    )
    examples = history.withColumn("user_lift", cumulative_lift)
    return CLASSIFIER.train(examples, f"{model_path}/regression", F.col("weight"))


def _score(touches: DataFrame, model_path: str, warehouse: Warehouse) -> DataFrame:
    features_df = touches
    for table_name, join_key in (("users", "userid"), ("channels", "channel")):
        lifts = warehouse.spark.read.parquet(f"{model_path}/{table_name}")
        features_df = salted_join(
            features_df, lifts, [join_key], hot=hot_key_condition(touches, join_key)
        )
    features_df = features_df.fillna(0.0, [*CLASSIFIER.features, "_baseline"])
    scores = warehouse.published("conversion_scores")
    scores.replace(CLASSIFIER.score(features_df, f"{model_path}/regression"))
    warehouse.publish(
        "conversion_quality", CLASSIFIER.quality(scores.stored(), "_baseline")
    )
    return scores.read()


def _is_before(cutoff: date) -> Column:
    return F.col("ts") < timestamp_ntz_literal(cutoff)


def _build_touches(raw: RawTables, times: DataFrame) -> DataFrame:
    indicator_cols = {
        "paid": F.isnotnull("amount"),
        "weekend": (F.weekday("ts") >= 5).cast("double"),
        "evening": (F.hour("ts") >= _EVENING_FROM_HOUR).cast("double"),
    }
    return (
        joins.touches(raw.sessions, times, raw.transactions)
        .withColumns(indicator_cols)
        .drop("amount")
    )


def _smoothed_log_lift(payments: Column, expected: Column) -> Column:
    """Return the log ratio of observed to expected payments, shrunk towards 0."""
    return F.log((payments + _PRIOR_PAYMENTS) / (expected + _PRIOR_PAYMENTS))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
