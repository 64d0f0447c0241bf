"""Test that writes to published tables are atomic."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.plans import upkeep
from tallyhouse.tables.checks import CheckFailed, validate_and_publish
from tallyhouse.tables.published import ConcurrentWriteError
from tallyhouse.tables.relation import RelationTypeError
from tests.comparing import assert_rows

OLD_ROWS = [(0,), (1,)]


@pytest.fixture
def report(spark, warehouse):
    table = warehouse.published("report")
    table.replace(spark.range(2))
    return table


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "part string, value int")


def test_failed_write_leaves_table_unchanged(spark, report):
    failing_predicate = F.assert_true(F.col("id") < 99_999, "planted fault").isNull()
    with pytest.raises(PySparkException, match="planted fault"):
        report.replace(spark.range(100_000).filter(failing_predicate))
    assert_rows(report.read(), OLD_ROWS)
    report.replace(spark.range(7, 8))
    assert_rows(report.read(), [(7,)])


@pytest.mark.parametrize("size", [0, 4])
def test_failed_row_count_check_preserves_existing_rows(spark, report, size):
    with pytest.raises(CheckFailed, match=f"{size} rows were staged"):
        validate_and_publish(report, spark.range(size), at_most=3)
    assert_rows(report.read(), OLD_ROWS)
    assert report.cleanup_statements() == []


def test_failed_first_publish_does_not_create_table(spark, warehouse):
    table = warehouse.published("new")
    with pytest.raises(CheckFailed):
        validate_and_publish(table, spark.range(0))
    assert not table.exists()


def test_staged_rows_are_not_visible_until_commit(spark, report):
    with report.staging(spark.range(5, 6)) as staged:
        assert_rows(staged.rows, [(5,)])
        assert_rows(report.read(), OLD_ROWS)
    assert_rows(report.read(), [(5,)])


def test_stale_writer_does_not_overwrite_concurrent_commit(spark, report):
    with pytest.raises(ConcurrentWriteError), report.staging(
        spark.range(5, 6), parts=[]
    ):
        report.append(spark.range(7, 8))
    assert_rows(report.read(), [*OLD_ROWS, (7,)])


def test_reader_has_snapshot_isolation(spark, report):
    snapshot_df = report.read()
    report.replace(spark.range(50))
    assert_rows(snapshot_df, OLD_ROWS)


def test_commits_are_visible_to_other_sessions(spark, report):
    other_session = spark.newSession()
    assert_rows(other_session.table(report.identifier), OLD_ROWS)
    report.append(spark.range(1))
    assert_rows(other_session.table(report.identifier), [(0,), *OLD_ROWS])


def test_table_can_be_rebuilt_from_itself_with_new_schema(report):
    report.replace(report.read().select(F.col("id").cast("string").alias("two words")))
    assert report.read().dtypes == [("two words", "string")]
    assert_rows(report.read(), [("0",), ("1",)])


def test_underscore_prefixed_columns_are_stored_but_hidden(spark, report):
    report.replace(spark.range(1).withColumn("_origin", F.lit("feed")))
    assert_rows(report.read(), [(0,)])
    assert_rows(report.stored(), [(0, "feed")])


def test_labels_with_special_characters_round_trip(spark, report):
    labels = {"note": "*/ ' \\ ${env:HOME} {rows}\n", "batch": 3}
    report.append(spark.range(0), labels)
    report.append(spark.range(0), {"batch": 4})
    assert report.labels() == labels | {"batch": 4}
    assert_rows(report.read(), OLD_ROWS)


def test_merge_rewrites_only_affected_partitions(warehouse, pairs):
    table = warehouse.published("parted", F.col("part"))
    table.merge(pairs(("old", 1), ("both", 1), (None, 1)), DataFrame.distinct)
    old_files = table.stored(["old"]).select(F.input_file_name()).collect()

    written_partitions = table.merge(
        pairs(("both", 1), ("both", 2), ("new", 1)), DataFrame.distinct
    )
    assert written_partitions == ["both", "new"]
    assert_rows(
        table.read(), [("old", 1), (None, 1), ("both", 1), ("both", 2), ("new", 1)]
    )
    assert_rows(table.stored(["old"]).select(F.input_file_name()), old_files)


def test_merge_can_keep_latest_version_per_key(spark, warehouse):
    may, june = date(2023, 5, 1), date(2023, 6, 1)
    orders = warehouse.published("orders", partition_by=format_month("placed_on"))
    for batch in (
        [(1, may, 1), (2, june, 5), (3, june, 1)],
        [(2, june, 4), (3, june, 2)],
    ):
        new_orders_df = spark.createDataFrame(
            batch, "order_id int, placed_on date, revision int"
        )
        orders.merge(
            new_orders_df, lambda df: keep_latest(df, ["order_id"], version="revision")
        )
    assert_rows(orders.read(), [(1, may, 1), (2, june, 5), (3, june, 2)])


def test_partition_values_can_be_arbitrary_strings(warehouse, pairs):
    partition_values = [
        None,
        "",
        "none",
        "it's",
        "a/b=c",
        "50%",
        "a\\b",
        "*/",
        "${env:HOME}",
        "x y",
        "007",
    ]
    rows = [(value, 1) for value in partition_values]
    table = warehouse.published("parted", F.col("part"))
    for _ in range(2):
        table.merge(pairs(*rows), DataFrame.distinct)
        assert_rows(table.read(), rows)


def test_partition_can_be_overwritten_with_empty_dataframe(warehouse, pairs):
    table = warehouse.published("parted", F.col("part"))
    table.replace(pairs(("kept", 1), ("emptied", 1)))
    table.replace(pairs(), ["emptied"])
    assert_rows(table.read(), [("kept", 1)])


def test_compaction_reduces_files_and_preserves_rows_partitions_and_labels(
    spark, warehouse, pairs
):
    table = warehouse.published("parted", F.col("part"))
    for batch in range(3):
        table.append(pairs(("a", batch), (None, batch)), {"batch": batch})
    rows_before = table.read().collect()

    assert_rows(upkeep.compact_table(spark, warehouse.schema, "parted"), [(True, 6, 2)])
    assert_rows(table.read(), rows_before)
    assert table.stored(["a"]).count() == 3
    assert table.labels() == {"batch": 2}
    assert table.read().select(F.input_file_name()).distinct().count() == 2


def test_cleanup_removes_only_superseded_rows(spark, warehouse, pairs):
    table = warehouse.published("parted", F.col("part"))
    table.replace(pairs(("a", 0)).withColumn("dropped_later", F.lit(0)))
    table.replace(pairs(("a", 1), ("b", 1)))
    table.replace(pairs(("b", 2)), ["b"])

    statements = upkeep.cleanup_statements(spark, warehouse.schema, "parted").collect()
    assert len(statements) == 2
    for row in statements:
        spark.sql(row.statement)
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    assert table.cleanup_statements() == []


def test_publish_does_not_replace_regular_table_or_unmanaged_view(spark, warehouse):
    warehouse.table("plain").ensure("id bigint")
    spark.sql(f"CREATE VIEW {warehouse.schema}.handmade AS SELECT 1 AS id")
    for name in ("plain", "handmade"):
        with pytest.raises(RelationTypeError):
            warehouse.publish(name, spark.range(1))


def test_append_rejects_decimals_for_integer_column(spark, warehouse):
    table = warehouse.published("payments")
    table.append(spark.sql("SELECT 20 AS amount"))
    with pytest.raises(TypeError, match="fractions off amount"):
        table.append(spark.sql("SELECT 19.99 AS amount"))
    assert_rows(table.read(), [(20,)])
