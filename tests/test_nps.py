"""Test primary key enforcement on the `nps` table across loads."""

from datetime import datetime

import pytest

from tallyhouse.nps import load
from tallyhouse.nps.load import nps_key_check, nps_keyed_load
from tallyhouse.tables.checks import CheckFailed
from tests.comparing import assert_rows, get_physical_plan
from tests.inputs import write_raw_tables

MAY = datetime(2023, 5, 1)
INVALID_RESPONSES = [
    (1, MAY, 9),
    (1, MAY, 9),
    (2, MAY, 3),
    (2, MAY, None),
    (None, MAY, 5),
    (3, None, 99),
]


def write_nps_responses(directory, rows):
    return write_raw_tables(directory, {"nps_responses": rows})


def test_rejected_rows_are_stored_once_with_reason(spark, tmp_path, warehouse):
    source = write_nps_responses(tmp_path, INVALID_RESPONSES)
    for _ in range(2):
        assert_rows(
            nps_keyed_load(spark, source, warehouse.schema),
            [(1, MAY, 9), (3, None, 99)],
        )
        assert_rows(
            warehouse.published("nps_rejected").read().drop("created_at"),
            [
                (2, 3, "key_contested"),
                (2, None, "key_contested"),
                (None, 5, "missing_key"),
            ],
        )


def test_incremental_load_inserts_new_ids_without_overwriting(
    spark, tmp_path, warehouse
):
    nps_keyed_load(
        spark, write_nps_responses(tmp_path / "first", [(1, MAY, 9)]), warehouse.schema
    )
    second_source = write_nps_responses(tmp_path / "second", [(1, MAY, 0), (2, MAY, 7)])
    assert_rows(
        nps_keyed_load(spark, second_source, warehouse.schema),
        [(1, MAY, 9), (2, MAY, 7)],
    )
    assert_rows(warehouse.published("nps_rejected").read(), [(1, MAY, 0, "key_taken")])


def test_conflicting_id_is_still_rejected_in_later_loads(spark, tmp_path, warehouse):
    for index, scores in enumerate([(9, 3), (9,), (5,)]):
        source = write_nps_responses(
            tmp_path / str(index), [(1, MAY, score) for score in scores]
        )
        assert_rows(nps_keyed_load(spark, source, warehouse.schema), [])
    rejected_df = warehouse.published("nps_rejected").read()
    assert_rows(rejected_df, [(1, MAY, score, "key_contested") for score in (9, 3, 5)])


def test_small_load_does_not_shuffle_existing_rows(
    spark, tmp_path, warehouse, monkeypatch
):
    existing_rows = [(response_id, MAY, 9) for response_id in range(1000)]
    nps_keyed_load(
        spark, write_nps_responses(tmp_path / "first", existing_rows), warehouse.schema
    )
    plans, materialize = [], load.materialize
    monkeypatch.setattr(
        load,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    nps_keyed_load(
        spark, write_nps_responses(tmp_path / "second", [(1, MAY, 0)]), warehouse.schema
    )
    (target_scan_plan,) = [plan for plan in plans if "nps__rows" in plan]
    assert "LeftSemi" in target_scan_plan
    assert "hashpartitioning" not in target_scan_plan


@pytest.mark.parametrize("fault", [(None, MAY, 5), (2, MAY, 7), (1, MAY, 0)])
def test_strict_load_writes_nothing_on_key_violation(spark, tmp_path, warehouse, fault):
    valid_source = write_nps_responses(tmp_path / "sound", [(1, MAY, 9)])
    invalid_source = write_nps_responses(tmp_path / "faulty", [(2, MAY, 7), fault])
    nps_keyed_load(spark, valid_source, warehouse.schema, strict=True)
    with pytest.raises(CheckFailed):
        nps_keyed_load(spark, invalid_source, warehouse.schema, strict=True)
    assert_rows(warehouse.published("nps").read(), [(1, MAY, 9)])


def test_key_check_supports_composite_keys(spark, tmp_path):
    violations_df = nps_key_check(
        spark, write_nps_responses(tmp_path, INVALID_RESPONSES), keys=["id", "score"]
    )
    expected = [
        (1, 9, "duplicate", 2, 1),
        (2, None, "missing", 1, 1),
        (None, 5, "missing", 1, 1),
    ]
    assert_rows(violations_df, expected)


def test_strict_key_check_reports_violation_in_error(spark, tmp_path):
    with pytest.raises(CheckFailed, match="'id': 1, 'violation': 'duplicate'"):
        nps_key_check(
            spark, write_nps_responses(tmp_path, INVALID_RESPONSES[:2]), strict=True
        )
