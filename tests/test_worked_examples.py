"""Tests for reports against hand-computed results and invariants. All data is synthetic."""

from collections import Counter
from datetime import date, datetime
from itertools import pairwise

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.prices import history, loads
from tallyhouse.sessions import (
    activity,
    audits,
    breakdowns,
    estimates,
    extracts,
    revenue,
)
from tallyhouse.sources.raw import RawTables
from tests.comparing import assert_rows
from tests.inputs import make_fetched_bar, write_raw_tables, make_stored_bar

JAN, FEB, APR = (datetime(2023, month, 10) for month in (1, 2, 4))
EARLY, NOON, LATE = (datetime(2023, 7, 5, hour) for hour in (6, 12, 18))

# March has no sessions. User 2's payment is refunded, and s7 has a payment but a null user ID.
SHOP_TABLES = {
    "user_session_channel": [
        *[(1, "s1", "ads"), (2, "s2", "ads"), (3, "s3", "ads")],
        *[(1, "s4", "mail"), (4, "s5", "mail"), (2, "s6", "ads"), (None, "s7", "ads")],
    ],
    "session_timestamp": [
        *[("s1", JAN), ("s2", JAN), ("s3", JAN)],
        *[("s4", FEB), ("s5", FEB), ("s6", APR), ("s7", APR)],
    ],
    "session_transaction": [
        *[("s1", False, 10), ("s2", True, 30), ("s3", False, 10)],
        *[("s4", False, 50), ("s7", False, 5)],
    ],
}

EXPECTED_METRICS = {
    breakdowns.channel_users: [("ads", 3), ("mail", 2)],
    breakdowns.channel_audiences: [
        ("ads", 1),
        ("ads", 2),
        ("ads", 3),
        ("mail", 1),
        ("mail", 4),
    ],
    breakdowns.visit_frequency: [(1, 2), (2, 2)],
    breakdowns.monthly_traffic: [("2023-01", 3), ("2023-02", 2), ("2023-04", 2)],
    breakdowns.monthly_channel_traffic: [
        ("2023-01", "ads", 3),
        ("2023-02", "mail", 2),
        ("2023-04", "ads", 2),
    ],
    breakdowns.session_revenue: [
        ("s1", 10),
        ("s2", 30),
        ("s3", 10),
        ("s4", 50),
        ("s7", 5),
    ],
    breakdowns.payment_states: [(True, True, 4), (True, False, 1)],
    breakdowns.channels_by_revenue: [("ads", 55), ("mail", 50)],
    breakdowns.monthly_net_revenue: [("2023-01", 20), ("2023-02", 50), ("2023-04", 5)],
    breakdowns.channel_revenue_kept: [("ads", 25 / 55), ("mail", 1.0)],
    breakdowns.monthly_payers: [
        ("2023-01", 3, 3),
        ("2023-02", 2, 1),
        ("2023-04", 1, 0),
    ],
    breakdowns.channel_conversion: [("ads", 1.0), ("mail", 0.5)],
    breakdowns.channel_prospects: [("ads", 3, 3, 0), ("mail", 2, 1, 1)],
    extracts.payment_ledger: [
        *[("s1", 10, 10), ("s2", 30, 0), ("s3", 10, 10)],
        *[("s4", 50, 50), ("s7", 5, 5)],
    ],
    extracts.first_sessions: [
        *[(1, "s1", "ads", JAN), (2, "s2", "ads", JAN), (3, "s3", "ads", JAN)],
        *[(4, "s5", "mail", FEB), (None, "s7", "ads", APR)],
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.mark.parametrize("job", EXPECTED_METRICS)
def test_metrics_match_expected_values(spark, shop, job):
    assert_rows(job(spark, shop), EXPECTED_METRICS[job])


def test_three_payers_fall_in_the_first_fourth_and_seventh_decile(spark, shop):
    expected = [
        (1, 1, 60, 60, 60, 0.6),
        (4, 1, 30, 30, 30, 0.9),
        (7, 1, 10, 10, 10, 1.0),
    ]
    assert_rows(revenue.revenue_deciles(spark, shop), expected)


def test_deciles_are_ordered_balanced_and_cover_total_revenue(spark, sample):
    deciles = sorted(revenue.revenue_deciles(spark, sample).collect())
    assert all(
        higher.min_revenue >= lower.max_revenue for higher, lower in pairwise(deciles)
    )
    assert max(row.users for row in deciles) - min(row.users for row in deciles) <= 1
    assert deciles[-1].cumulative_share == 1


def test_rollup_subtotals_count_distinct_users(spark, shop):
    expected = [
        ("month_channel", "2023-01", "ads", 3, 3, 50, 20),
        ("month_channel", "2023-02", "mail", 2, 1, 50, 50),
        ("month_channel", "2023-04", "ads", 1, 0, 5, 5),
        ("month", "2023-01", None, 3, 3, 50, 20),
        ("month", "2023-02", None, 2, 1, 50, 50),
        ("month", "2023-04", None, 1, 0, 5, 5),
        ("channel", None, "ads", 3, 3, 55, 25),
        ("channel", None, "mail", 2, 1, 50, 50),
        ("total", None, None, 4, 3, 105, 75),
    ]
    assert_rows(revenue.channel_revenue_rollup(spark, shop), expected)


def test_revenue_has_the_same_total_at_every_grain(spark, awkward):
    by_grain = revenue.channel_revenue_rollup(spark, awkward).groupBy("grain")
    totals = by_grain.sum("gross_revenue", "net_revenue").drop("grain").collect()
    assert list(Counter(totals).values()) == [4]


def test_monthly_top_users_breaks_ties_by_lowest_user_id(spark, shop):
    expected = [
        ("2023-01", "ads", 1, 2, 30),
        ("2023-01", "ads", 2, 1, 10),
        ("2023-02", "mail", 1, 1, 50),
    ]
    assert_rows(revenue.top_users_by_channel_month(spark, shop, users=2), expected)


def test_cohort_retention_continues_after_inactive_month(spark, shop):
    expected = [
        ("2023-01", 0, 3, 3, 1.0),
        ("2023-01", 1, 1, 3, 1 / 3),
        ("2023-01", 3, 1, 3, 1 / 3),
        ("2023-02", 0, 1, 1, 1.0),
    ]
    assert_rows(activity.cohort_retention(spark, shop), expected)


def test_retention_starts_at_one_and_never_exceeds_it(spark, awkward):
    rows = activity.cohort_retention(spark, awkward).collect()
    assert {row.retention for row in rows if row.months_since == 0} == {1}
    assert max(row.retention for row in rows) == 1


def test_growth_accounting_tracks_churn_and_reactivation_across_inactive_month(
    spark, shop
):
    expected = [
        ("2023-01", 3, 3, 0, 0, 0),
        ("2023-02", 2, 1, 1, 0, 2),
        ("2023-03", 0, 0, 0, 0, 2),
        ("2023-04", 1, 0, 0, 1, 0),
    ]
    assert_rows(activity.mau_growth_accounting(spark, shop), expected)


def test_growth_accounting_reconciles_with_mau(spark, awkward):
    months = sorted(activity.mau_growth_accounting(spark, awkward).collect())
    assert all(
        m.mau == m.new_users + m.retained_users + m.returning_users for m in months
    )
    assert all(
        m.retained_users + m.lost_users == prev.mau for prev, m in pairwise(months)
    )


def test_users_are_linked_transitively_but_not_through_nulls(spark, tmp_path):
    edges = [(7, "a"), (3, "a"), (7, "b"), (9, "b"), (None, "b"), (None, "c"), (1, "c")]
    sessions = [
        (user_id, session_id, "ads")
        for user_id, session_id in [*edges, (1, None), (2, None)] * 2
    ]
    source = write_raw_tables(tmp_path, {"user_session_channel": sessions})
    groups_df = audits.linked_user_groups(spark, source)
    assert_rows(groups_df, [(3, 3, 3), (7, 3, 3), (9, 3, 3), (1, 1, 1), (2, 2, 1)])


def test_users_sharing_a_session_are_in_same_group(spark, awkward):
    sessions_df = RawTables(spark, awkward).sessions.filter("sessionid IS NOT NULL")
    joined_df = sessions_df.join(audits.linked_user_groups(spark, awkward), "userid")
    session_groups = joined_df.select("sessionid", "group_id").distinct().collect()
    assert len(session_groups) == len(dict(session_groups))


def test_percentiles_use_nearest_rank(spark, shop):
    expected = [("ads", 4, 10, 30, 30), ("mail", 1, 50, 50, 50)]
    assert_rows(estimates.approx_amount_quantiles(spark, shop), expected)


def test_percentiles_are_monotonic(spark, awkward, as_if_large):
    rows = estimates.approx_amount_quantiles(spark, awkward).collect()
    assert all(row.p50 <= row.p90 <= row.p99 for row in rows)


def test_upsert_preview_reports_action_for_each_row(spark, tmp_path):
    new_day, changed_day, unchanged_day, corrected_day, null_ts_day = (
        date(2023, 6, day) for day in range(1, 6)
    )
    stored_bars = [
        (changed_day, 9, EARLY),
        (unchanged_day, 10, NOON),
        (corrected_day, 9, LATE),
        (null_ts_day, 9, None),
    ]
    days = (new_day, changed_day, unchanged_day, corrected_day, null_ts_day, "NaT")
    tables = {
        "stock_info": [make_stored_bar(*bar) for bar in stored_bars],
        "price_history": [make_fetched_bar(day, 10, NOON) for day in days],
    }
    expected = [
        (new_day, "insert", None, 10.0),
        (changed_day, "update", 9.0, 10.0),
        (unchanged_day, "restamp", 10.0, 10.0),
        (corrected_day, "ignore", 9.0, 10.0),
        (null_ts_day, "ignore", 9.0, 10.0),
    ]
    preview_df = loads.price_upsert_changes(spark, write_raw_tables(tmp_path, tables))
    assert_rows(preview_df.drop("symbol"), expected)


def test_gap_report_ignores_weekends_and_includes_fetched_bars(spark, tmp_path):
    friday, monday, thursday, next_tuesday = (
        date(2023, 6, day) for day in (2, 5, 8, 13)
    )
    tables = {
        "stock_info": [
            make_stored_bar(day, 10, NOON)
            for day in (friday, monday, next_tuesday, None)
        ],
        "price_history": [make_fetched_bar(thursday, 10, NOON)] * 2,
    }
    gaps_df = history.price_gap_report(spark, write_raw_tables(tmp_path, tables))
    assert_rows(
        gaps_df, [("ACME", monday, thursday, 2), ("ACME", thursday, next_tuesday, 2)]
    )


def test_monthly_return_is_null_without_previous_month(spark, tmp_path):
    closes = [(1, 2, 5, NOON), (1, 31, 99, EARLY), (1, 31, 10, NOON), (2, 1, 15, NOON)]
    closes += [(2, 28, 0, NOON), (4, 3, 20, NOON)]
    stored_bars = [
        make_stored_bar(date(2023, month, day), close, loaded_at)
        for month, day, close, loaded_at in closes
    ]
    expected = [
        ("ACME", "2023-01", 2, 1.0, 100.0, 1.0, 10.0, 1000, None),
        ("ACME", "2023-02", 1, 1.0, 100.0, 1.0, 15.0, 500, 0.5),
        ("ACME", "2023-04", 1, 1.0, 100.0, 1.0, 20.0, 500, None),
    ]
    source = write_raw_tables(tmp_path, {"stock_info": stored_bars})
    assert_rows(history.price_monthly_summary(spark, source), expected)


# s1 has two timestamps and two payments, s2 has a payment but no timestamp, and s3 has no user.
TABLES_WITH_GAPS = {
    "user_session_channel": [(1, "s1", "ads"), (1, "s2", "mail"), (2, None, "ads")],
    "session_timestamp": [("s1", JAN), ("s1", FEB), ("s3", APR)],
    "session_transaction": [("s1", False, 5), ("s1", True, 7), ("s2", False, 9)],
    "stock_info": [
        make_stored_bar(date(2023, 6, 1), 8, EARLY),
        make_stored_bar(date(2023, 6, 1), 9, None),
    ],
    "price_history": [
        make_fetched_bar("2023-06-02", 12, NOON),
        make_fetched_bar("2023-06-02", 18, LATE),
    ],
    "name_gender_files": [(1, "names.csv", NOON, 'name,gender\nAna,F\nJo"e,M')],
    "nps_responses": [(1, JAN, 3), (1, FEB, 9), (2, FEB, 8), (3, FEB, 6), (4, FEB, 11)],
}
STORED_BARS = TABLES_WITH_GAPS["stock_info"]
FETCHED_BARS = [
    make_stored_bar(date(2023, 6, 2), 12, NOON),
    make_stored_bar(date(2023, 6, 2), 18, LATE),
]
DATED_SESSIONS = [(1, "s1", "ads", JAN), (1, "s1", "ads", FEB)]
UNDATED_SESSIONS = [(1, "s2", "mail", None), (2, None, "ads", None)]

EXPECTED_RESULTS = {
    "timestamped_sessions": DATED_SESSIONS,
    "sessions_with_times": DATED_SESSIONS + UNDATED_SESSIONS,
    "sessions_with_payments": [
        *(
            (*row, *payment)
            for row in DATED_SESSIONS
            for payment in [(False, 5), (True, 7)]
        ),
        *((*row, None, None) for row in UNDATED_SESSIONS),
    ],
    "sessions_by_first_channel": [
        (*row, "ads") for row in DATED_SESSIONS + UNDATED_SESSIONS
    ],
    "sessions_by_last_channel": [
        (*row, last_channel)
        for row, last_channel in zip(
            DATED_SESSIONS + UNDATED_SESSIONS, ["mail", "mail", "mail", "ads"]
        )
    ],
    "session_times_as_text": [
        ("s1", "2023-01-10 00:00:00"),
        ("s1", "2023-02-10 00:00:00"),
        ("s3", "2023-04-10 00:00:00"),
    ],
    "channel_switch_matrix": [("ads", "mail", 1, 0.5), ("ads", "ads", 1, 0.5)],
    "channel_summary_build": [(1, "ads", "mail"), (2, "ads", "ads")],
    "session_key_audit": [
        ("one", "many", "many", 1, 4),
        ("one", "none", "one", 1, 1),
        ("none", "one", "none", 1, 0),
    ],
    "daily_bookings_build": [(JAN.date(), 2, 12), (None, 1, 9)],
    "month_pattern_guard": [
        (1, "yyyy-MM", "published", 2, 2, "2023-02"),
        (2, "yyyy-mm", "refused", 2, 2, "2023-02"),
        (3, "YYYY-MM", "refused", 2, 2, "2023-02"),
    ],
    "append_price_batch": FETCHED_BARS,
    "all_price_versions": STORED_BARS + FETCHED_BARS,
    "current_prices": STORED_BARS[1:],
    "numbered_price_versions": [(*STORED_BARS[1], 1), (*STORED_BARS[0], 2)],
    "snapshot_and_restore": STORED_BARS,
    "default_load_time": [("ACME", 2, 1, 0, EARLY)],
    "fetched_turnover": [
        ("ACME", date(2023, 6, 2), datetime(2023, 6, 2), turnover)
        for turnover in (6000.0, 9000.0)
    ],
    "close_price_drift": [
        ("ACME", date(2023, 6, 2), NOON, 12.0, 12.0, 18.0),
        ("ACME", date(2023, 6, 2), LATE, 18.0, 12.0, 18.0),
    ],
    "price_indicators_build": [
        ("ACME", date(2023, 6, 1), 9.0, None, None, None, 0.0),
        ("ACME", date(2023, 6, 2), 18.0, 1.0, None, None, 0.0),
    ],
    "malformed_csv_lines": [(1, "names.csv", 'Jo"e,M')],
    "nps_categories": [
        *[(1, FEB, 9, "promoter"), (2, FEB, 8, "passive")],
        *[(3, FEB, 6, "detractor"), (4, FEB, 11, None)],
    ],
    "nps_summary_build": [(FEB.date(), 3, 1, 1, 0.0)],
    "raw_row_counts": [(table, len(rows)) for table, rows in TABLES_WITH_GAPS.items()],
}


@pytest.fixture(scope="module")
def gapped(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("gapped"), TABLES_WITH_GAPS)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_extracts_and_summaries_handle_incomplete_data(spark, gapped, job):
    assert_rows(JOBS[job](spark, gapped), EXPECTED_RESULTS[job])


def test_cohort_lifetime_value_accumulates_monthly_net_revenue(spark, shop):
    ltv_df = activity.cohort_lifetime_value(spark, shop)
    revenue_df = ltv_df.select(
        "cohort_month", "months_since", "net_revenue", ltv_df.columns[-1]
    )
    expected = [
        ("2023-01", 0, 20, 20 / 3),
        ("2023-01", 1, 50, 70 / 3),
        ("2023-01", 3, 0, 70 / 3),
    ]
    assert_rows(revenue_df, [*expected, ("2023-02", 0, 0, 0.0)])
