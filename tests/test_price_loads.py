"""Test price bar version precedence within and across loads."""

import logging
from datetime import date, datetime

from tallyhouse.definitions import load_definition
from tallyhouse.prices import bars, history, indicators, loads
from tallyhouse.sources.raw import RawTables
from tallyhouse.streaming.loads import price_daily_stream_upsert
from tests.comparing import assert_matches_sql, assert_rows
from tests.inputs import make_fetched_bar, write_raw_tables, make_stored_bar

EARLY, NOON, LATE = (datetime(2023, 6, 5, hour) for hour in (6, 12, 18))


def select_close_prices(prices_df):
    return prices_df.select("trade_date", "close_price", "created_date")


def test_upsert_inserts_updates_and_preserves_rows(spark, tmp_path):
    unchanged = date(2023, 4, 28)
    updated = date(2023, 5, 31)
    inserted = date(2023, 6, 1)
    tables = {
        "stock_info": [
            make_stored_bar(unchanged, 10, EARLY),
            make_stored_bar(updated, 11, EARLY),
        ],
        "price_history": [
            make_fetched_bar(updated, 12, NOON),
            make_fetched_bar(inserted, 13, NOON),
        ],
    }
    prices_df = loads.price_incremental_upsert(
        spark, write_raw_tables(tmp_path, tables)
    )
    assert_rows(
        select_close_prices(prices_df),
        [(unchanged, 10.0, EARLY), (updated, 12.0, NOON), (inserted, 13.0, NOON)],
    )


def test_upsert_overwrites_equal_timestamp_but_not_later_or_null(spark, tmp_path):
    later_ts_day, equal_ts_day, null_ts_day = (date(2023, 5, day) for day in (1, 2, 3))
    timestamps = {later_ts_day: LATE, equal_ts_day: NOON, null_ts_day: None}
    tables = {
        "stock_info": [make_stored_bar(day, 99, ts) for day, ts in timestamps.items()],
        "price_history": [make_fetched_bar(day, 1, NOON) for day in timestamps],
    }
    prices_df = loads.price_incremental_upsert(
        spark, write_raw_tables(tmp_path, tables)
    )
    assert_rows(
        select_close_prices(prices_df),
        [
            (later_ts_day, 99.0, LATE),
            (equal_ts_day, 1.0, NOON),
            (null_ts_day, 99.0, None),
        ],
    )


def test_later_load_takes_precedence_on_equal_timestamps(spark, tmp_path, warehouse):
    day = date(2023, 6, 1)
    for close in (20, 10):
        source = write_raw_tables(
            tmp_path / str(close),
            {"price_history": [make_fetched_bar(day, close, NOON)]},
        )
        prices_df = loads.price_incremental_upsert(
            spark, source, warehouse.schema, "quotes"
        )
    assert_rows(select_close_prices(prices_df), [(day, 10.0, NOON)])


def test_loaded_at_overrides_timestamp_of_latest_fetch(spark, tmp_path):
    day = date(2023, 6, 1)
    fetched_bars = [make_fetched_bar(day, 30, EARLY), make_fetched_bar(day, 20, NOON)]
    source = write_raw_tables(tmp_path, {"price_history": fetched_bars})
    prices_df = loads.price_incremental_upsert(spark, source, loaded_at=LATE)
    assert_rows(select_close_prices(prices_df), [(day, 20.0, LATE)])


def test_upsert_is_idempotent_for_prices_and_quarantined_rows(
    spark, awkward, warehouse
):
    loads.price_incremental_upsert(spark, awkward, warehouse.schema)
    prices_df = loads.price_incremental_upsert(spark, awkward, warehouse.schema)
    assert_matches_sql(prices_df, awkward, load_definition("price_incremental_upsert"))
    quarantined_df = warehouse.published("stock_info_unreadable").read()
    assert_matches_sql(
        quarantined_df, awkward, load_definition("unreadable_price_rows")
    )


def test_quarantined_rows_are_retained_across_loads(spark, tmp_path, warehouse):
    invalid_source = write_raw_tables(
        tmp_path / "broken", {"price_history": [make_fetched_bar("NaT", 1, NOON)] * 2}
    )
    valid_source = write_raw_tables(
        tmp_path / "clean", {"price_history": [make_fetched_bar("2023-06-01", 1, NOON)]}
    )
    price_daily_stream_upsert(spark, invalid_source, warehouse.schema)
    for source in (valid_source, invalid_source):
        loads.price_incremental_upsert(spark, source, warehouse.schema)
        assert warehouse.published("stock_info_unreadable").read().count() == 2


def test_reload_distinguishes_inserted_from_replaced_bars(spark, tmp_path, warehouse):
    unchanged = date(2023, 4, 28)
    updated = date(2023, 5, 31)
    inserted = date(2023, 6, 1)
    tables = {
        "stock_info": [
            make_stored_bar(unchanged, 10, LATE),
            make_stored_bar(updated, 11, LATE),
        ],
        "price_history": [
            make_fetched_bar(updated, 12, NOON),
            make_fetched_bar(inserted, 13, NOON),
        ],
    }
    source = write_raw_tables(tmp_path, tables)
    for change_type in ("inserted", "replaced"):
        prices_df = loads.price_reload(spark, source, warehouse.schema)
        expected = [
            (unchanged, 10.0, "kept"),
            (updated, 12.0, "replaced"),
            (inserted, 13.0, change_type),
        ]
        assert_rows(prices_df.select("trade_date", "close_price", "change"), expected)


def test_version_check_is_idempotent(spark, awkward, warehouse):
    loads.price_version_check(spark, awkward, warehouse.schema)
    result_df = loads.price_version_check(spark, awkward, warehouse.schema)
    assert_matches_sql(result_df, awkward, load_definition("price_version_check"))


def test_indicators_skip_invalid_closes_and_require_full_window(spark, tmp_path):
    close_by_day = {1: 10, 2: 20, 3: 0, 4: float("nan"), 9: 10}
    stored_bars = [
        make_stored_bar(date(2023, 6, day), close, NOON)
        for day, close in close_by_day.items()
    ]
    prices_df = RawTables(
        spark, write_raw_tables(tmp_path, {"stock_info": stored_bars})
    ).stored_prices
    expected = [
        (10.0, None, None, None, 0.0),
        (20.0, 1.0, 15.0, None, 0.0),
        (10.0, -0.5, 15.0, 1.125**0.5, -0.5),
    ]
    assert_rows(
        indicators.compute_daily_indicators(prices_df, span=2).drop(*bars.KEY_COLUMNS),
        expected,
    )


def test_keep_latest_supports_custom_keys_and_appends_on_rerun(
    spark, tmp_path, warehouse
):
    latest_bar = make_stored_bar(date(2023, 6, 2), 1, EARLY)
    source = write_raw_tables(
        tmp_path,
        {"stock_info": [make_stored_bar(date(2023, 6, 1), 2, LATE), latest_bar]},
    )
    for _ in range(2):
        result_df = loads.price_keep_latest(
            spark, source, warehouse.schema, keys=["symbol"], version="trade_date"
        )
    assert_rows(result_df, [latest_bar, latest_bar])


def test_version_check_logs_each_append(spark, tmp_path, caplog):
    day = date(2023, 6, 1)
    source = write_raw_tables(
        tmp_path, {"price_history": [make_fetched_bar(day, 1, NOON)] * 2}
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        result_df = loads.price_version_check(spark, source, load_times=[LATE, EARLY])
    assert_rows(result_df.select("created_date", "stored_versions"), [(LATE, 4)])
    assert caplog.text.count("appended 2 rows") == 2


def test_ingestion_filters_to_requested_symbols(spark, awkward):
    reference_sql = "FROM ${ingest_price_history} WHERE symbol IN ('a', '')"
    assert_matches_sql(
        bars.ingest_price_history(spark, awkward, ["a", ""]), awkward, reference_sql
    )


def test_validation_routes_each_fetched_bar_to_exactly_one_table(
    spark, awkward, warehouse
):
    bars.price_bar_validation(spark, awkward, warehouse.schema)
    valid_df = warehouse.published("price_bars_valid").read()
    quarantined_df = warehouse.published("price_bars_quarantine").read()
    assert_rows(valid_df.select("status").distinct(), [("ok",)])
    assert quarantined_df.filter("status = 'ok'").isEmpty()
    fetched_df = RawTables(spark, awkward).fetches
    assert_rows(valid_df.union(quarantined_df).drop("status"), fetched_df.collect())


def test_reverting_to_earlier_values_creates_new_revision(spark, tmp_path):
    day = date(2023, 5, 31)
    times = [datetime(2023, 6, day_of_month) for day_of_month in range(1, 5)]
    fetched_bars = [
        make_fetched_bar(day, close, ts) for close, ts in zip([10, 10, 11, 10], times)
    ]
    source = write_raw_tables(
        tmp_path, {"price_history": fetched_bars, "stock_info": []}
    )

    revisions_df = history.price_revision_history(spark, source)
    assert_rows(
        revisions_df.select("revision", "close_price", "valid_from", "valid_to"),
        [
            (1, 10.0, times[0], times[2]),
            (2, 11.0, times[2], times[3]),
            (3, 10.0, times[3], None),
        ],
    )
    snapshot_df = history.price_table_as_of(spark, source, as_of=times[2])
    assert_rows(select_close_prices(snapshot_df), [(day, 11.0, times[2])])


def test_stock_split_marks_bars_stale_unless_restated(spark, tmp_path):
    stale_day = date(2023, 1, 2)
    restated_day = date(2023, 5, 31)
    split_day = date(2023, 6, 1)
    split_bar = (*make_fetched_bar(split_day, 5, NOON)[:-2], 2.0, NOON)
    tables = {
        "stock_info": [
            make_stored_bar(day, 10, datetime(2023, 5, 31, 18))
            for day in (stale_day, restated_day)
        ],
        "price_history": [make_fetched_bar(restated_day, 5, NOON), split_bar],
    }
    stale_df = history.stale_price_history(spark, write_raw_tables(tmp_path, tables))
    assert_rows(stale_df, [("ACME", split_day, 1, stale_day, stale_day)])
