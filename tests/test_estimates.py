"""Approximate counts must be within 5% or 2 users of exact counts; other columns must match."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.sessions import estimates
from tests.comparing import assert_rows, run_sql

EXACT_MONTHLY_USERS_SQL = """
SELECT strftime(ts, '%Y-%m'), count(*), count(DISTINCT userid)
FROM user_session_channel JOIN session_timestamp USING (sessionid)
GROUP BY ALL
"""

EXACT_REACH_SQL = """
SELECT period, channel, count(DISTINCT ts::DATE), count(DISTINCT userid)
FROM (
    SELECT *, unnest([strftime(ts, '%Y-%m'), year(ts) || '-Q' || quarter(ts), 'all']) AS period
    FROM ${timed_rows}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
)
GROUP BY ALL
"""

EXACT_YEARLY_REACH_SQL = """
SELECT year(ts), channel, count(DISTINCT ts::DATE), count(DISTINCT userid)
FROM ${timed_rows}
WHERE userid IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def source(request, data_dir):
    """Return each dataset. The largest sample is needed to push sketches out of exact mode."""
    if request.param == "sf0.1":
        return str(data_dir / "sf0.1")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def assert_estimates_close(result_df, source, exact_sql):
    """Assert that the last column is within tolerance of `exact_sql` and all others match."""
    actual = {row[:-1]: row[-1] for row in result_df.collect()}
    expected = {row[:-1]: row[-1] for row in run_sql(source, exact_sql).fetchall()}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_monthly_active_users(spark, source):
    result_df = estimates.approx_monthly_active_users(spark, source)
    assert_estimates_close(result_df, source, EXACT_MONTHLY_USERS_SQL)


def test_approx_channel_reach(spark, source):
    assert_estimates_close(
        estimates.approx_channel_reach(spark, source), source, EXACT_REACH_SQL
    )


def test_stored_sketches_roll_up_to_new_period(spark, sample, warehouse):
    estimates.approx_channel_reach(spark, sample, warehouse.schema)
    sketches_df = warehouse.published("daily_channel_reach").read()
    assert_estimates_close(
        estimates.estimate_reach(sketches_df, F.year("day")),
        sample,
        EXACT_YEARLY_REACH_SQL,
    )


def test_approx_heavy_users_detects_user_at_threshold(spark):
    user_id = (
        F.when(F.col("id") < 200, -1).when(F.col("id") < 399, -2).otherwise(F.col("id"))
    )
    sessions_df = spark.range(200_000).select(
        user_id.alias("userid"),
        F.lit("s").alias("sessionid"),
        F.lit("ads").alias("channel"),
    )
    heavy_users_df = estimates.approx_heavy_users(
        spark, {"user_session_channel": sessions_df}
    )
    assert_rows(heavy_users_df, [(-1, 200, 200_000)])
