"""Tests that summaries built from specs are published only if all their checks pass."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.definitions import load_definition
from tallyhouse.plans import summaries
from tallyhouse.plans.specs import CountCheck, InvalidSpec, SummarySpec
from tallyhouse.tables.checks import CheckFailed
from tests.comparing import assert_matches_sql, assert_rows
from tests.inputs import write_raw_tables

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"

SPEC_CONFIG = {
    "table": "channels",
    "main_sql": "SELECT DISTINCT channel FROM {user_session_channel} WHERE channel RLIKE '.{5}';",
    "input_check": [{"sql": "SELECT count(1) FROM {user_session_channel}", "count": 1}],
    "output_check": [{"sql": "SELECT count(1) FROM {schema}.temp_{table}", "count": 1}],
}


def make_spec_with_min_rows(table, min_rows):
    """Build a spec that produces three rows and whose output check requires at least `min_rows`."""
    check = CountCheck("SELECT count(*) FROM {schema}.temp_{table}", min_rows)
    return SummarySpec(table, "SELECT * FROM range(3)", output_checks=[check])


@pytest.mark.parametrize(
    "table", ["channel_summary", "mau_summary", "nps_summary", "daily_bookings"]
)
def test_empty_input_fails_build_and_preserves_table(
    spark, awkward, empty, warehouse, table
):
    build = getattr(summaries, f"{table}_build")
    build(spark, awkward, warehouse.schema)
    with pytest.raises(CheckFailed, match="counts 0 but needs 1"):
        build(spark, empty, warehouse.schema)
    assert_matches_sql(
        warehouse.published(table).read(), awkward, load_definition(build.__name__)
    )


def test_empty_result_is_not_published_and_next_build_succeeds(
    spark, awkward, tmp_path, warehouse
):
    unmatched_tables = {
        "user_session_channel": [(1, "one", "ads")],
        "session_timestamp": [("other", datetime(2023, 1, 1))],
    }
    original_rows = summaries.mau_summary_build(
        spark, awkward, warehouse.schema
    ).collect()
    with pytest.raises(CheckFailed, match="temp_mau_summary counts 0"):
        summaries.mau_summary_build(
            spark, write_raw_tables(tmp_path, unmatched_tables), warehouse.schema
        )
    assert_rows(warehouse.published("mau_summary").read(), original_rows)
    assert not warehouse.table("temp_mau_summary").exists()
    assert_rows(
        summaries.mau_summary_build(spark, awkward, warehouse.schema), original_rows
    )


def test_count_check_passes_at_or_above_minimum(spark, empty, warehouse):
    specs = [
        make_spec_with_min_rows("short", 4),
        make_spec_with_min_rows("exact", 3),
        make_spec_with_min_rows("ample", 2),
    ]
    report_df = summaries.summary_spec_runner(spark, empty, warehouse.schema, specs)
    assert_rows(
        report_df.select("summary_name", "observed", "passed", "published"),
        [
            ("short", 3, False, False),
            ("exact", 3, True, True),
            ("ample", 3, True, True),
        ],
    )
    assert not warehouse.published("short").exists()


def test_strict_mode_raises_after_building_remaining_specs(spark, empty, warehouse):
    specs = [make_spec_with_min_rows("short", 4), make_spec_with_min_rows("exact", 3)]
    with pytest.raises(CheckFailed, match="short"):
        summaries.summary_spec_runner(
            spark, empty, warehouse.schema, specs, strict=True
        )
    assert warehouse.published("exact").exists()


def test_invalid_sql_raises_after_building_remaining_specs(spark, empty, warehouse):
    specs = [
        SummarySpec("broken", "SELECT * FROM no_such_table"),
        SummarySpec("vague", "SELECT 1 AS one", [CountCheck("SELECT * FROM range(2)")]),
        make_spec_with_min_rows("exact", 3),
    ]
    with pytest.raises(ExceptionGroup) as exc_info:
        summaries.summary_spec_runner(spark, empty, warehouse.schema, specs)
    missing_table_error, invalid_check_error = exc_info.value.exceptions
    assert isinstance(missing_table_error, AnalysisException)
    assert isinstance(invalid_check_error, InvalidSpec)
    assert warehouse.published("exact").exists()


def test_spec_can_set_schema_and_read_upstream_summary(spark, awkward, warehouse):
    specs = [
        SummarySpec.from_mapping(SPEC_CONFIG | {"schema": warehouse.schema}),
        SummarySpec(
            "total", "SELECT count(*) n FROM {schema}.channels", schema=warehouse.schema
        ),
    ]
    summaries.summary_spec_runner(spark, awkward, specs=specs, strict=True)
    assert_rows(warehouse.published("total").read(), [(3,)])


def test_duplicate_target_tables_are_rejected(spark, empty):
    with pytest.raises(InvalidSpec, match="same table"):
        summaries.summary_spec_runner(
            spark,
            empty,
            specs=[make_spec_with_min_rows("t", 1), make_spec_with_min_rows("T", 1)],
        )


def test_example_spec_builds(spark, awkward, warehouse):
    spec = SummarySpec.from_file(EXAMPLES_DIR / "sessions_per_channel.json")
    summaries.summary_spec_runner(spark, awkward, warehouse.schema, [spec], strict=True)
    summary_df = warehouse.published(spec.table).read()
    assert_matches_sql(summary_df, awkward, load_definition("channel_directory"))


@pytest.mark.parametrize(
    ("name", "write"), [("spec.json", json.dumps), ("spec.py", repr)]
)
def test_spec_loads_from_json_or_python_literal(tmp_path, name, write):
    (tmp_path / name).write_text(write(SPEC_CONFIG))
    assert SummarySpec.from_file(tmp_path / name) == SummarySpec.from_mapping(
        SPEC_CONFIG
    )


def test_spec_file_is_never_executed(tmp_path):
    (tmp_path / "spec.py").write_text(f"dict({SPEC_CONFIG!r})")
    with pytest.raises(InvalidSpec, match="spec.py"):
        SummarySpec.from_file(tmp_path / "spec.py")


@pytest.mark.parametrize(
    "change",
    [
        {"table": "two words"},
        {"schema": ""},
        {"main_sql": " "},
        {"input_checks": []},
        {"input_check": None},
        {"input_check": [{"sql": "SELECT 1"}]},
        {"input_check": ["SELECT 1"]},
        {"output_check": [{"sql": "SELECT 1", "count": "1"}]},
        {"output_check": [{"sql": "SELECT 1", "count": -1}]},
    ],
)
def test_invalid_spec_is_rejected(change):
    with pytest.raises(InvalidSpec):
        SummarySpec.from_mapping(SPEC_CONFIG | change)


@pytest.mark.parametrize(
    ("wrong", "right"),
    [("yyyy-mm", "yyyy-MM"), ("YYYY-MM", "yyyy-MM"), ("DD/MM/YYYY", "dd/MM/yyyy")],
)
def test_postgresql_date_pattern_is_rejected_with_suggested_fix(wrong, right):
    query = f"SELECT count(*) FROM t GROUP BY to_char(coalesce(ts, now()), '{wrong}')"
    with pytest.raises(InvalidSpec, match=f"'{wrong}' .* write '{right}'"):
        SummarySpec.from_mapping(SPEC_CONFIG | {"main_sql": query})
    with pytest.raises(InvalidSpec, match=f"write '{right}'"):
        CountCheck(query)


@pytest.mark.parametrize(
    "query",
    [
        "SELECT date_format(ts, 'yyyy-MM-dd HH:mm:ss'), to_char(ts, 'yyyyMMddHHmm') FROM t",
        "SELECT to_char(ts, 'yyyy-MM') FROM t -- was to_char(ts, 'YYYY-MM')",
        "SELECT date_trunc('YYYY', ts), to_char(ts, 'mm'), concat(a, 'yymmy') FROM t",
    ],
)
def test_spark_patterns_and_comments_are_accepted(query):
    assert SummarySpec("months", query).query == query
