"""Tests for session reports on hand-computed cases and on data too skewed for a naive join."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.definitions import load_definition
from tallyhouse.operators import joining
from tallyhouse.sessions import (
    activity,
    attribution,
    audits,
    breakdowns,
    channels,
    facts,
    revenue,
)
from tallyhouse.settings import MAX_BROADCAST_KEYS
from tallyhouse.sources.raw import RawTables
from tallyhouse.tables.layered import LayeredTable
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan
from tests.inputs import write_raw_tables

# s3 has a payment but no timestamp, s4 and s5 share a timestamp, s7 pays 0, and s9 has no user.
SHOP_TABLES = {
    "user_session_channel": [
        *[(1, "s1", "organic"), (1, "s2", "ads"), (1, "s3", "mail")],
        *[(2, "s4", "ads"), (2, "s5", "organic")],
        *[(3, "s6", "ads"), (4, "s7", "ads"), (5, "s8", "mail")],
    ],
    "session_timestamp": [
        ("s1", datetime(2023, 1, 5, 9)),
        ("s2", datetime(2023, 1, 31, 23, 59, 59)),
        ("s4", datetime(2023, 1, 10, 12)),
        ("s5", datetime(2023, 1, 10, 12)),
        ("s6", datetime(2023, 1, 20, 8)),
        ("s7", datetime(2023, 2, 1)),
        ("s8", datetime(2023, 2, 14, 10)),
        ("s9", datetime(2023, 3, 1)),
    ],
    "session_transaction": [
        *[("s1", False, 100), ("s2", True, 40), ("s3", False, 999)],
        *[("s4", None, 30), ("s7", False, 0)],
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


def test_undated_session_sorts_last_and_session_id_breaks_ties(spark, shop):
    expected = [(1, "organic", "mail"), (2, "ads", "organic")]
    expected += [(3, "ads", "ads"), (4, "ads", "ads"), (5, "mail", "mail")]
    assert_rows(channels.first_last_channel(spark, shop), expected)


def test_user_gross_revenue_sorts_non_payers_first(spark, shop):
    expected = [(3, None), (5, None), (1, 140), (2, 30), (4, 0)]
    assert_rows(revenue.user_gross_revenue(spark, shop), expected, ordered=True)


def test_top_users_ranks_non_payers_last(spark, shop):
    expected = [(1, 1, 140), (2, 2, 30), (3, 4, 0), (4, 3, None)]
    assert_rows(
        revenue.top_users_by_revenue(spark, shop, users=4), expected, ordered=True
    )


def test_any_amount_counts_as_paid_but_net_revenue_requires_refunded_false(spark, shop):
    expected = [
        ("2023-01", "ads", 3, 2, 0.67, 70, 0),
        ("2023-02", "ads", 1, 1, 1.0, 0, 0),
        ("2023-02", "mail", 1, 0, 0.0, None, 0),
        (None, "mail", 1, 0, 0.0, None, 0),
        ("2023-01", "organic", 2, 1, 0.5, 100, 100),
    ]
    assert_rows(revenue.monthly_channel_revenue(spark, shop), expected, ordered=True)


def test_active_users_require_session_and_timestamp_rows(spark, shop):
    assert_rows(
        activity.monthly_active_users(spark, shop), [("2023-01", 3), ("2023-02", 2)]
    )


def test_reconciliation_reports_payment_without_timestamp(spark, shop):
    expected = [("counted_once", 4, 170, 170, 0), ("no_timestamp", 1, 999, 0, -999)]
    assert_rows(audits.revenue_reconciliation(spark, shop), expected)


@pytest.mark.parametrize(
    ("days", "organic", "ads"), [(30, 135.0, 35.0), (7, 115.0, 55.0)]
)
def test_payment_is_split_across_touches_in_lookback_window(
    spark, shop, days, organic, ads
):
    attribution_df = attribution.linear_touch_attribution(
        spark, shop, lookback_days=days
    )
    assert_rows(
        attribution_df, [("organic", 2, organic), ("ads", 4, ads), ("mail", 1, 0.0)]
    )


@pytest.mark.parametrize("user_is_hot", [False, True])
def test_simultaneous_payments_are_each_attributed_once(
    spark, tmp_path, request, user_is_hot
):
    if user_is_hot:
        request.getfixturevalue("as_if_large")
    lookback_start = datetime(2023, 1, 1)
    paid_at = datetime(2023, 1, 31)
    tables = {
        "user_session_channel": [
            *[
                (1, "early", "old"),
                (1, "first", "mail"),
                (1, "a", "ads"),
                (1, "a", "ads"),
            ],
            *[(1, "b", None), (1, "c", "ads"), (1, "undated", "ads"), (1, None, "ads")],
            (None, "a", "ads"),
        ],
        "session_timestamp": [
            *[
                ("early", datetime(2022, 12, 31, 23, 59, 59)),
                ("first", lookback_start),
                ("undated", None),
            ],
            *[(session_id, paid_at) for session_id in ("a", "a", "b", "c", None)],
        ],
        "session_transaction": [
            *[("a", False, 30), ("a", False, 30), ("b", True, -20), ("c", False, None)],
            *[("undated", False, 999), (None, False, 999)],
        ],
    }
    attribution_df = attribution.linear_touch_attribution(
        spark, write_raw_tables(tmp_path, tables)
    )
    assert_rows(
        attribution_df,
        [("old", 1, 0.0), ("mail", 1, 10.0), ("ads", 2, 20.0), (None, 1, 10.0)],
    )


@pytest.mark.parametrize("ids_are_hot", [False, True])
def test_attribution_reuses_cached_key_sample(
    spark, awkward, request, monkeypatch, ids_are_hot
):
    if ids_are_hot:
        request.getfixturevalue("as_if_large")
    with joining.sampling_once():
        revenue.monthly_channel_revenue(spark, awkward)
        monkeypatch.setattr(
            joining, "_sample", lambda keys: pytest.fail("sampled again")
        )
        attribution_df = attribution.linear_touch_attribution(spark, awkward)
    assert_matches_sql(
        attribution_df, awkward, load_definition("linear_touch_attribution")
    )


@pytest.mark.parametrize("job", [facts.session_facts_table, facts.clean_sessions_table])
def test_rerun_overwrites_existing_table(spark, shop, awkward, warehouse, job):
    job(spark, awkward, warehouse.schema)
    assert_matches_sql(
        job(spark, shop, warehouse.schema), shop, load_definition(job.__name__)
    )


def test_mau_refresh_is_idempotent_and_does_not_rewrite_old_months(
    spark, awkward, warehouse
):
    first_run_rows = activity.mau_incremental_refresh(
        spark, awkward, warehouse.schema
    ).collect()
    members_table = activity.ActiveUserTables(warehouse).members
    january_files = (
        members_table.stored(["2023-01"]).select(F.input_file_name()).collect()
    )

    rerun_df = activity.mau_incremental_refresh(spark, awkward, warehouse.schema)
    assert_rows(
        rerun_df, [(row.month, row.mau, row.mau, row.rebuilt) for row in first_run_rows]
    )
    assert january_files
    assert_rows(
        members_table.stored(["2023-01"]).select(F.input_file_name()), january_files
    )


def test_incremental_merge_requires_only_new_sessions(spark, shop, tmp_path, warehouse):
    june = datetime(2023, 6, 1)
    new_rows = {
        "user_session_channel": [(3, "n1", "mail"), (6, "n2", "video")],
        "session_timestamp": [("n1", june), ("n2", june)],
    }
    incremental_source = write_raw_tables(tmp_path, new_rows)
    channels.channel_summary_merge(spark, shop, warehouse.schema)

    merged_df = channels.channel_summary_merge(
        spark, incremental_source, warehouse.schema
    )
    changed_df = merged_df.filter("change <> 'unchanged'")
    assert_rows(
        changed_df, [(3, "ads", "mail", "updated"), (6, "video", "video", "inserted")]
    )
    assert merged_df.count() == 6

    rerun_df = channels.channel_summary_merge(
        spark, incremental_source, warehouse.schema
    )
    assert_rows(rerun_df, [(*row[:-1], "unchanged") for row in merged_df.collect()])


def test_incremental_merge_filters_old_rows_before_aggregating(
    spark, shop, warehouse, monkeypatch
):
    channels.channel_summary_merge(spark, shop, warehouse.schema)
    appended_dfs = []
    monkeypatch.setattr(
        LayeredTable, "append", lambda table, df: appended_dfs.append(df)
    )
    channels.channel_summary_merge(spark, shop, warehouse.schema)
    (incremental_df,) = appended_dfs
    assert (
        "2023-05-15" in get_physical_plan(incremental_df).rpartition("partial_min")[2]
    )
    assert_rows(incremental_df.select("userid", "first_session.channel"), [(1, "mail")])


@pytest.mark.parametrize("kind", ["decimal(10, 2)", "double"])
@pytest.mark.parametrize("held_in", ["dataframes", "files"])
def test_reports_preserve_fractional_amounts(spark, shop, tmp_path, kind, held_in):
    raw_tables = RawTables(spark, shop)
    amount = Decimal("19.99") if kind != "double" else 19.99
    payment_df = spark.sql(
        f"SELECT 's2' sessionid, false refunded, CAST(19.99 AS {kind}) amount"
    )
    source = {
        "user_session_channel": raw_tables.sessions,
        "session_timestamp": raw_tables.times,
        "session_transaction": payment_df,
    }
    if held_in == "files":
        for table, df in source.items():
            df.write.parquet(f"{tmp_path}/{table}.parquet")
        source = str(tmp_path)
    assert_rows(revenue.top_users_by_revenue(spark, source, users=1), [(1, 1, amount)])
    monthly_df = revenue.monthly_channel_revenue(spark, source).filter("paid_users > 0")
    assert_rows(monthly_df.select("gross_revenue", "net_revenue"), [(amount, amount)])
    attribution_df = attribution.linear_touch_attribution(spark, source).drop("touches")
    assert_rows(attribution_df, [("organic", 9.995), ("ads", 9.995), ("mail", 0.0)])


def test_channel_case_and_whitespace_variants_sort_together(spark, tmp_path):
    channel_names = [
        "ads",
        " email",
        "Email",
        "email",
        "email\u00a0",
        "Organic",
        "Video",
        None,
    ]
    sessions = [(1, "s1", channel) for channel in reversed(channel_names)]
    directory_df = breakdowns.channel_directory(
        spark, write_raw_tables(tmp_path, {"user_session_channel": sessions})
    )
    assert [row.channel for row in directory_df.collect()] == channel_names


@pytest.mark.parametrize(
    "job",
    [
        revenue.monthly_channel_revenue,
        attribution.first_last_touch_revenue,
        attribution.first_purchase_journey,
    ],
)
def test_matches_sql_when_hot_keys_exceed_broadcast_limit(
    spark, awkward, as_if_large, configure, job
):
    configure(MAX_BROADCAST_KEYS.name, 1)
    assert_matches_sql(job(spark, awkward), awkward, load_definition(job.__name__))


def test_single_hot_session_id_does_not_cause_join_explosion(spark):
    num_rows = 100_000
    base_df = spark.range(num_rows).withColumn("sessionid", F.lit("stuck"))
    source = {
        "user_session_channel": base_df.selectExpr(
            "*", "id AS userid", "'ads' AS channel"
        ),
        "session_timestamp": base_df.selectExpr(
            "*", "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 1 SECOND AS ts"
        ),
        "session_transaction": base_df.selectExpr(
            "*", "false AS refunded", "2 AS amount"
        ),
    }
    expected = [
        ("2023-01", "ads", num_rows, num_rows, 1.0, 2 * num_rows**3, 2 * num_rows**3)
    ]
    assert_rows(revenue.monthly_channel_revenue(spark, source), expected)
    assert channels.first_last_channel(spark, source).count() == num_rows


def test_touch_sequence_spreads_user_with_hot_session_id_across_partitions(spark):
    source = {
        "user_session_channel": spark.sql(
            "SELECT 1 userid, 'stuck' sessionid, 'ads' channel"
        ),
        "session_timestamp": spark.range(100_000).selectExpr(
            "'stuck' AS sessionid",
            "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 1 SECOND AS ts",
        ),
    }
    sequence_df = channels.session_touch_sequence(spark, source)
    with_partition_id_df = sequence_df.withColumn("task", F.spark_partition_id())
    partition_count, seq_count = with_partition_id_df.agg(
        F.count_distinct("task"), F.count_distinct("seq")
    ).first()
    assert partition_count > 2
    assert seq_count == 100_000
