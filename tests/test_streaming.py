"""Tests that streaming results match batch results regardless of batching, order or crashes."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.definitions import load_definition
from tallyhouse.jobs import JOBS
from tallyhouse.sessions import joins
from tallyhouse.streaming.loads import stream_name_gender_refresh, stream_nps_score
from tallyhouse.streaming.runs import MicroBatch, CheckpointMismatchError
from tallyhouse.tables import layered
from tallyhouse.tables.published import PublishedTable
from tallyhouse.tables.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows, rows_in_files
from tests.inputs import generate_edge_case_tables, write_raw_file, write_raw_tables

# Each job's streaming source tables and the last table it publishes in a micro-batch.
STREAMS = {
    "price_daily_stream_upsert": (["price_history"], "stock_info"),
    "stream_name_gender_refresh": (["name_gender_files"], "source_downloads_changes"),
    "stream_nps_score": (["nps_responses"], "nps_answers"),
    "stream_monthly_active_users": (["session_timestamp"], "monthly_active_users"),
    "stream_first_last_channel": (["user_session_channel"], "user_channels_changes"),
    "stream_monthly_channel_revenue": (["session_transaction"], "channel_revenue"),
    "stream_top_users": (["session_transaction"], "top_users"),
    "stream_paid_sessions": (
        ["user_session_channel", "session_timestamp", "session_transaction"],
        "paid_sessions",
    ),
}


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that injects a micro-batch failure right after a table's next publish."""
    tables_to_fail = set()
    original_replace = PublishedTable.replace

    def replace_then_crash(table, *args, **kwargs):
        partitions = original_replace(table, *args, **kwargs)
        if table.name in tables_to_fail:
            tables_to_fail.remove(table.name)
            raise RuntimeError("planted crash")
        return partitions

    monkeypatch.setattr(PublishedTable, "replace", replace_then_crash)
    return tables_to_fail.add


def generate_user_tables(num_rows):
    """Generate raw tables with `num_rows` rows each, one per user, source file or NPS response."""
    timestamps = [datetime(2020 + n % 4, 1 + n // 4 % 12, 1) for n in range(num_rows)]
    return {
        "user_session_channel": [(n, f"s{n}", "ads") for n in range(num_rows)],
        "session_timestamp": [(f"s{n}", ts) for n, ts in enumerate(timestamps)],
        "session_transaction": [(f"s{n}", False, n) for n in range(num_rows)],
        "name_gender_files": [
            (n, f"{n}.csv", ts, "header\nAna,F") for n, ts in enumerate(timestamps)
        ],
        "nps_responses": [(n, ts, n % 11) for n, ts in enumerate(timestamps)],
    }


INCREMENTAL_ROWS = {
    "stream_first_last_channel": (5, "s6", "mail"),
    "stream_top_users": ("s5", False, 10**6),
    "stream_name_gender_refresh": (
        10**6,
        "5.csv",
        datetime(2024, 1, 1),
        "header\nBo,M",
    ),
    "stream_paid_sessions": (5, "s6", "mail"),
    "stream_nps_score": (5, datetime(2024, 1, 1), 10),
}


def test_unchanged_user_enters_ranking_when_top_user_revenue_drops(
    spark, tmp_path, warehouse
):
    source = write_raw_tables(tmp_path, generate_user_tables(5))
    JOBS["stream_top_users"](spark, source, warehouse.schema, users=2)
    write_raw_file(source, "session_transaction", [("s4", False, -4)])
    top_users_df = JOBS["stream_top_users"](spark, source, warehouse.schema, users=2)
    assert_rows(top_users_df, [(1, 3, 3), (2, 2, 2)], ordered=True)


@pytest.mark.parametrize("job", ["stream_top_users", "stream_name_gender_refresh"])
def test_compaction_between_batches_preserves_results(spark, awkward, monkeypatch, job):
    monkeypatch.setattr(layered, "MAX_LOADS", 1)
    assert_matches_sql(
        JOBS[job](spark, awkward, files_per_batch=1), awkward, load_definition(job)
    )


def test_compaction_rewrites_base_only_after_many_changes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layered, "MAX_LOADS", 2)
    table = warehouse.layered("visits", "id", {"visits": "sum"})
    base_rewritten = []
    for num_users in (100, 1, 2, 50):
        table.append(
            spark.range(num_users).selectExpr("id", "1 AS visits"), {"users": num_users}
        )
        base_rewritten.append(table.fold_if_due())
    assert base_rewritten == [False, False, False, True]
    assert table.labels() == {"users": 50}
    assert_rows(
        table.read().groupBy("visits").count(), [(4, 1), (3, 1), (2, 48), (1, 50)]
    )


def test_invalid_rows_are_quarantined_once_despite_crash(
    spark, awkward, warehouse, crash_after
):
    crash_after("stock_info_unreadable")
    with pytest.raises(StreamingQueryException, match="planted crash"):
        JOBS["price_daily_stream_upsert"](spark, awkward, warehouse.schema)
    prices_df = JOBS["price_daily_stream_upsert"](spark, awkward, warehouse.schema)
    assert_matches_sql(prices_df, awkward, load_definition("price_incremental_upsert"))
    quarantined_df = warehouse.published("stock_info_unreadable").read()
    assert_matches_sql(
        quarantined_df, awkward, load_definition("unreadable_price_rows")
    )


def test_paid_sessions_joins_small_late_arriving_batch(
    spark, tmp_path, warehouse, as_if_large
):
    tables = dict(generate_edge_case_tables())
    timestamp_rows = tables.pop("session_timestamp")
    source = write_raw_tables(tmp_path, tables)
    for batch_rows in (timestamp_rows[10:], timestamp_rows[:10]):
        write_raw_file(source, "session_timestamp", batch_rows)
        paid_df = JOBS["stream_paid_sessions"](spark, source, warehouse.schema)
    assert_matches_sql(paid_df, source, load_definition("stream_paid_sessions"))


def test_each_side_of_the_paid_join_scans_only_its_own_stream(
    spark, tmp_path, monkeypatch
):
    scanned_row_counts = []
    original_paid_rows = joins.paid_rows

    def paid_rows_spy(*join_inputs):
        scanned_row_counts.extend(map(rows_in_files, join_inputs))
        return original_paid_rows(*join_inputs)

    monkeypatch.setattr(joins, "paid_rows", paid_rows_spy)
    tables = {
        "user_session_channel": 2 * [(None, "", None)]
        + [(1, "s", "ads"), (2, None, "ads")],
        "session_timestamp": [("", None), ("s", datetime(2023, 1, 1)), (None, None)],
        "session_transaction": [("", None, 0), ("s", False, None), (None, False, 5)],
    }
    paid_df = JOBS["stream_paid_sessions"](spark, write_raw_tables(tmp_path, tables))
    assert_rows(paid_df, 2 * [("", None, None, None, None, 0)])
    assert scanned_row_counts == [3, 2, 1]


def test_paid_sessions_resumes_from_unpartitioned_join_state(
    spark, awkward, warehouse, crash_after, monkeypatch
):
    def get_unpartitioned_table(self, name, partition_by=None, buckets=None):
        return PublishedTable(self.spark, self.schema, name, buckets=buckets)

    crash_after("session_arrivals")
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "published", get_unpartitioned_table)
        with pytest.raises(StreamingQueryException, match="planted crash"):
            JOBS["stream_paid_sessions"](
                spark, awkward, warehouse.schema, files_per_batch=2
            )
    paid_df = JOBS["stream_paid_sessions"](spark, awkward, warehouse.schema)
    assert_matches_sql(paid_df, awkward, load_definition("stream_paid_sessions"))


def test_superseded_nps_response_is_retracted_from_its_month(
    spark, tmp_path, warehouse
):
    responses = [
        (datetime(2023, 2, 1), 10),
        (datetime(2023, 3, 1), 0),
        (datetime(2023, 1, 1), 8),
    ]
    for answered_at, score in responses:
        write_raw_file(tmp_path, "nps_responses", [(1, answered_at, score)])
        scores_df = stream_nps_score(spark, str(tmp_path), warehouse.schema)
    assert_rows(scores_df, [("2023-03", 1, 0, 1, -100.0)])


def test_stale_download_does_not_restore_deleted_records(
    spark, tmp_path, warehouse, crash_after
):
    def ingest_download(file_id, day, body):
        write_raw_file(
            tmp_path,
            "name_gender_files",
            [(file_id, "names.csv", datetime(2023, 6, day), body)],
        )
        return stream_name_gender_refresh(spark, str(tmp_path), warehouse.schema)

    assert_rows(
        ingest_download(1, 1, "name,gender\nAna,F"), [("names.csv", "Ana", "F")]
    )
    crash_after("source_records")
    with pytest.raises(StreamingQueryException, match="planted crash"):
        ingest_download(2, 3, "name,gender")
    assert_rows(ingest_download(3, 2, "name,gender\nBo,M"), [])


def test_append_from_different_checkpoint_is_rejected(spark, warehouse):
    table = warehouse.published("totals")
    df = spark.range(1)
    MicroBatch(df, 0, "first checkpoint").append_once(table, df)
    with pytest.raises(CheckpointMismatchError):
        MicroBatch(df, 0, "second checkpoint").append_once(table, df)
