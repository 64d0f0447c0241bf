"""Tests for the physical plan properties that determine the cost of a job at scale."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.jobs import JOBS
from tallyhouse.operators.windows import GroupWindow
from tallyhouse.plans.intake import bucket_session_tables
from tallyhouse.prices.bars import ingest_price_history
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    rows_in_files,
)
from tests.inputs import write_raw_tables

SESSION_SHUFFLE = re.compile(r"Exchange hashpartitioning\(sessionid#\d+, \d+\)")

# The number of session tables that each report joins.
JOINED_TABLES = {
    "first_last_channel": 2,
    "monthly_active_users": 2,
    "rolling_active_users": 2,
    "first_purchase_journey": 3,
    "monthly_channel_revenue": 3,
}


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)


@pytest.fixture
def with_guest(tmp_path, as_if_large):
    """Write 400 sessions: 100 for hot user 0 and 300 for other users, with one paid in each set."""
    start = datetime(2023, 1, 1)
    tables = {
        "user_session_channel": [
            (0 if n < 100 else n, f"s{n}", "ads") for n in range(400)
        ],
        "session_timestamp": [(f"s{n}", start + timedelta(days=n)) for n in range(400)],
        "session_transaction": [("s50", False, 10), ("s250", False, 20)],
    }
    return write_raw_tables(tmp_path, tables)


@pytest.fixture
def scanned_for_hot_groups(monkeypatch):
    """Record the number of rows each window scans to read its hot groups."""
    row_counts, original_cut = [], GroupWindow._cut

    def cut_spy(window, df, sort):
        row_counts.append(rows_in_files(df))
        return original_cut(window, df, sort)

    monkeypatch.setattr(GroupWindow, "_cut", cut_spy)
    return row_counts


@pytest.mark.parametrize("job", JOINED_TABLES)
def test_each_session_table_is_shuffled_once_and_not_broadcast(spark, sample, job):
    plan = get_physical_plan(JOBS[job](spark, sample))
    assert len(SESSION_SHUFFLE.findall(plan)) == JOINED_TABLES[job]
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_bucketed_tables_are_joined_without_a_shuffle(spark, sample, warehouse):
    bucket_session_tables(spark, sample, warehouse.schema)
    for job in JOINED_TABLES:
        report_df = JOBS[job](spark, f"catalog:{warehouse.schema}")
        assert not SESSION_SHUFFLE.search(get_physical_plan(report_df)), job
        assert_matches_sql(report_df, sample, load_definition(job))


def test_bucketing_isolates_hot_keys_in_separate_partition(
    spark, awkward, warehouse, as_if_large
):
    bucket_session_tables(spark, awkward, warehouse.schema, buckets=5)
    timestamp_table = warehouse.published("session_timestamp")
    count_plan = get_physical_plan(timestamp_table.read().groupBy("sessionid").count())
    assert not SESSION_SHUFFLE.search(count_plan)
    assert "SelectedBucketsCount: 5 out of 5" in count_plan
    non_skewed_df = timestamp_table.stored(["ordinary"])
    assert non_skewed_df.filter(
        "sessionid IS NULL OR sessionid = 'many times'"
    ).isEmpty()

    report_df = JOBS["first_last_channel"](spark, f"catalog:{warehouse.schema}")
    assert re.search(
        r"PushedFilters: .*Not\(In\(sessionid, .*many times",
        get_physical_plan(report_df),
    )
    assert_matches_sql(report_df, awkward, load_definition("first_last_channel"))


@pytest.mark.parametrize("job", ["first_last_channel", "monthly_channel_revenue"])
@pytest.mark.parametrize("nulls_are_hot", [False, True])
def test_each_session_table_is_scanned_once(spark, sample, request, job, nulls_are_hot):
    if nulls_are_hot:
        request.getfixturevalue("as_if_large")
    report_df = JOBS[job](spark, sample)
    assert get_physical_plan(report_df).count("FileScan") == JOINED_TABLES[job]
    assert ("SPARK_PARTITION_ID" in get_physical_plan(report_df)) == nulls_are_hot
    assert_matches_sql(report_df, sample, load_definition(job))


def test_revenue_join_filters_unpaid_sessions_with_semi_joins(spark, sample):
    assert (
        get_physical_plan(JOBS["user_gross_revenue"](spark, sample)).count("LeftSemi")
        == 2
    )


def test_attribution_scans_touches_once_per_running_sum(spark, sample):
    assert (
        get_physical_plan(JOBS["linear_touch_attribution"](spark, sample)).count(
            "FileScan"
        )
        == 2
    )


def test_attribution_scans_hot_user_separately(
    spark, with_guest, scanned_for_hot_groups
):
    attribution_df = JOBS["linear_touch_attribution"](spark, with_guest)
    count_scan_rows, credit_scan_rows = scanned_for_hot_groups
    assert count_scan_rows == 100
    assert credit_scan_rows <= 102
    assert_rows(attribution_df, [("ads", 400, 30.0)])


def test_purchase_journey_scans_hot_user_separately(
    spark, with_guest, scanned_for_hot_groups
):
    journeys_df = JOBS["first_purchase_journey"](spark, with_guest)
    assert scanned_for_hot_groups == [100]
    assert_matches_sql(
        journeys_df, with_guest, load_definition("first_purchase_journey")
    )


def test_partitioned_load_writes_one_file_per_small_partition(spark, sample, warehouse):
    JOBS["price_incremental_upsert"](spark, sample, warehouse.schema)
    files_df = (
        warehouse.published("stock_info")
        .stored()
        .selectExpr("input_file_name()")
        .distinct()
    )
    partition_dirs = [Path(row[0]).parent for row in files_df.collect()]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


def test_first_last_channel_uses_aggregation_instead_of_window(spark, sample):
    plan = get_physical_plan(JOBS["first_last_channel"](spark, sample))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_monthly_active_users_prunes_channel_column(spark, sample):
    assert "channel:string" not in get_physical_plan(
        JOBS["monthly_active_users"](spark, sample)
    )


def test_non_payers_are_ranked_only_when_limit_exceeds_payer_count(spark, sample):
    top_users_df = JOBS["top_users_by_revenue"](spark, sample)
    assert "FileScan" not in get_physical_plan(top_users_df)
    all_users_df = JOBS["top_users_by_revenue"](spark, sample, users=100_000)
    assert "TakeOrderedAndProject(limit=100000" in get_physical_plan(all_users_df)
    assert_rows(all_users_df.limit(10), top_users_df.collect(), ordered=True)


def test_old_price_versions_are_dropped_before_the_only_shuffle(spark, sample):
    _, pre_shuffle_plan = get_physical_plan(
        JOBS["price_table_as_of"](spark, sample)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "LessThanOrEqual(created_date" in pre_shuffle_plan
    assert "LessThanOrEqual(fetched_at" in pre_shuffle_plan


def test_symbol_filter_is_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(ingest_price_history(spark, sample, symbols=["A", "B"]))
    assert "In(symbol, [A,B])" in plan
    assert "Exchange" not in plan
    assert "dividends" not in plan
