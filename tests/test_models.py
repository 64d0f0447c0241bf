"""Models must outperform their baselines on held-out data without target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import churn, conversion
from tallyhouse.models.classifier import Classifier
from tallyhouse.models.forecast import channel_revenue_forecast
from tallyhouse.models.segments import user_value_segments
from tallyhouse.plans.intake import SESSION_TABLES
from tallyhouse.sources.raw import RawTables
from tests.comparing import assert_matches_sql, assert_rows, run_sql

SCORED_TOUCHES_SQL = """
SELECT userid, sessionid, channel, ts, paid FROM ${touches} WHERE ts >= '2023-04-01'
"""

CONVERSION_RATES_SQL = """
SELECT channel, avg(paid::INT) FROM ${touches} WHERE ts < '2023-04-01' GROUP BY channel
"""

MAY_ACTIVE_USERS_SQL = """
SELECT userid, count_if(month = '2023-05-01')::INT AS active_days,
       count_if(month = '2023-06-01') = 0 AS churned
FROM ${active_days}
GROUP BY userid
HAVING active_days > 0
"""

USER_VALUES_SQL = """
WITH sessions AS (SELECT userid, sessionid, max(ts)::DATE AS day FROM ${touches} GROUP BY ALL)
SELECT userid, (max(max(day)) OVER () - max(day))::INT AS recency_days,
       count(DISTINCT sessionid) AS sessions, coalesce(sum(amount), 0)::BIGINT AS revenue
FROM sessions LEFT JOIN session_transaction USING (sessionid)
GROUP BY userid
"""

# Model name -> (job, reference SQL for the non-prediction columns, valid prediction range).
MODELS = {
    "conversion": (conversion.conversion_propensity_model, SCORED_TOUCHES_SQL, (0, 1)),
    "churn": (churn.user_churn_model, MAY_ACTIVE_USERS_SQL, (0, 1)),
    "segments": (user_value_segments, USER_VALUES_SQL, (1, 5)),
}


def compute_roc_auc(scores, labels):
    """Return ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def run_and_validate_model(spark, model, source, schema=None):
    job, reference_sql, (lower_bound, upper_bound) = MODELS[model]
    result_df = job(spark, source, schema)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), source, reference_sql)
    rows = result_df.collect()
    assert all(lower_bound <= row[-1] <= upper_bound for row in rows)
    return pd.DataFrame(rows, columns=result_df.columns)


@pytest.mark.parametrize("source", ["awkward", "empty"])
@pytest.mark.parametrize("model", MODELS)
def test_model_scores_every_row_of_edge_case_input(
    spark, as_if_large, request, model, source
):
    run_and_validate_model(spark, model, request.getfixturevalue(source))


def test_conversion_model_outperforms_channel_baseline(spark, data_dir, warehouse):
    source = str(data_dir / "sf0.1")
    scores = run_and_validate_model(spark, "conversion", source, warehouse.schema)
    conversion_rates = dict(run_sql(source, CONVERSION_RATES_SQL).fetchall())
    baseline_scores = scores.channel.map(
        lambda channel: conversion_rates[None if pd.isna(channel) else channel]
    )
    model_auc = compute_roc_auc(scores.paid_probability, scores.paid)
    baseline_auc = compute_roc_auc(baseline_scores, scores.paid)
    assert model_auc > baseline_auc

    metrics_df = warehouse.published("conversion_quality").read()
    assert_rows(metrics_df, [(len(scores), scores.paid.sum(), model_auc, baseline_auc)])


def test_churn_model_outperforms_active_days_baseline(spark, data_dir, warehouse):
    scores = run_and_validate_model(
        spark, "churn", str(data_dir / "sf0.1"), warehouse.schema
    )
    model_auc = compute_roc_auc(scores.churn_probability, scores.churned)
    baseline_auc = compute_roc_auc(-scores.active_days, scores.churned)
    assert model_auc > baseline_auc

    metrics_df = warehouse.published("churn_quality").read()
    assert_rows(
        metrics_df, [(len(scores), scores.churned.sum(), model_auc, baseline_auc)]
    )


def test_saved_conversion_model_scores_do_not_depend_on_payments(
    spark, sample, tmp_path
):
    raw = RawTables(spark, sample)
    path = str(tmp_path / "model")
    conversion.train_conversion_model(spark, sample, path)
    unlabeled_source = {
        "user_session_channel": raw.sessions,
        "session_timestamp": raw.times,
        "session_transaction": raw.transactions.limit(0),
    }
    labeled_df, unlabeled_df = (
        conversion.score_conversions(spark, s, path) for s in (sample, unlabeled_source)
    )
    assert_rows(unlabeled_df.drop("paid"), labeled_df.drop("paid").collect())


def test_churn_probabilities_do_not_depend_on_following_month(spark, sample, tmp_path):
    raw = RawTables(spark, sample)
    path = str(tmp_path / "model")
    pre_june_source = {
        "user_session_channel": raw.sessions,
        "session_timestamp": raw.times.where(F.to_date("ts") < date(2023, 6, 1)),
    }
    churn.train_churn_model(spark, pre_june_source, path)
    pre_june_df = churn.score_churn(spark, pre_june_source, path).select(
        "userid", "churn_probability"
    )
    full_history_df = churn.user_churn_model(spark, sample).select(
        "userid", "churn_probability"
    )
    assert dict(pre_june_df.collect()) == pytest.approx(dict(full_history_df.collect()))


def test_segments_converge_with_lower_inertia_than_quantile_bins(
    spark, sample, warehouse
):
    users = run_and_validate_model(
        spark, "segments", sample, warehouse.schema
    ).sort_values("userid")
    features = pd.concat(
        [
            users.recency_days,
            np.log(users.sessions),
            np.log1p(users.revenue.clip(lower=0)),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(users.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.revenue.sort_values(ascending=False).index) == [1, 2, 3, 4, 5]
    assert np.mean(distances.argmin(axis=1) + 1 == users.segment) >= 0.95
    for feature in features:
        quantile_bins = pd.qcut(features[feature].rank(method="first"), 5, labels=False)
        assert compute_inertia(users.segment) <= compute_inertia(quantile_bins)

    profiles_df = warehouse.published("segment_profiles").read()
    expected = users.groupby("segment").revenue.agg(["size", "mean"]).itertuples()
    assert_rows(profiles_df.select("segment", "users", "mean_revenue"), expected)


@pytest.mark.parametrize(
    ("amounts", "forecast"), [({1: 10, 3: 50}, [60.0, 80.0]), ({3: 50}, [50.0, 50.0])]
)
def test_forecast_treats_month_without_payments_as_zero(spark, amounts, forecast):
    df = spark.createDataFrame(
        [
            (1, month, "ads", f"2023-0{month}-15", False, amount)
            for month, amount in amounts.items()
        ],
        ["userid", "sessionid", "channel", "ts", "refunded", "amount"],
    )
    source = dict.fromkeys(SESSION_TABLES, df)
    expected = [("ads", "2023-04", forecast[0]), ("ads", "2023-05", forecast[1])]
    assert_rows(channel_revenue_forecast(spark, source, months=2), expected)


def test_classifier_learns_from_small_feature_differences(spark, tmp_path):
    training_df = spark.range(200).selectExpr(
        "id % 2 = 1 AS label", "id % 2 / 1000 AS small"
    )
    classifier = Classifier(["small"], "label", "chance")
    path = str(tmp_path / "model")
    classifier.train(training_df, path)
    assert (
        classifier.score(training_df, path).where("label <> (chance > 0.5)").isEmpty()
    )
