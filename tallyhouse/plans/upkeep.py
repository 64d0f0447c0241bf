"""Command-line table maintenance jobs for any schema and table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.literal import create_literal_df
from tallyhouse.tables.plain import Table
from tallyhouse.tables.published import PublishedTable
from tallyhouse.tables.relation import Relation
from tallyhouse.tables.warehouse import Warehouse

TABLE_STATS_SCHEMA = "table_exists boolean, row_count bigint, column_count int"


def get_table_stats(table: Relation) -> tuple[bool, int | None, int | None]:
    """Return the table's current statistics as a tuple matching `TABLE_STATS_SCHEMA`."""
    if not table.exists():
        return False, None, None
    df = table.read()
    return True, df.count(), len(df.columns)


def ensure_table(
    spark: SparkSession, schema: str, table: str, columns: str, drop_first: bool = False
) -> DataFrame:
    """Create a plain table with `columns` if missing. With `drop_first`, drop and recreate it."""
    target = Warehouse(spark, schema).table(table)
    if drop_first:
        target.drop()
    target.ensure(columns)
    return _build_stats_report(target)


def clear_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Truncate a plain table, preserving its schema."""
    target = Table(spark, schema, table)
    target.clear()
    return _build_stats_report(target)


def drop_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Drop a plain table if it exists."""
    target = Table(spark, schema, table)
    target.drop()
    return _build_stats_report(target)


def snapshot_table(
    spark: SparkSession, schema: str, table: str, snapshot: str
) -> DataFrame:
    """Copy the current rows of any table to a new plain table named `snapshot`."""
    return _build_stats_report(Table(spark, schema, table).snapshot(snapshot))


def restore_table(
    spark: SparkSession, schema: str, table: str, snapshot: str
) -> DataFrame:
    """Overwrite a plain table with the rows of `snapshot`."""
    target = Table(spark, schema, table)
    target.restore(Table(spark, schema, snapshot))
    return _build_stats_report(target)


def compact_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Compact the small files left by appends to a published table, without changing its data."""
    target = PublishedTable(spark, schema, table)
    target.compact()
    return _build_stats_report(target)


def cleanup_statements(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Return the SQL to delete a published table's superseded data, without executing it."""
    statements = PublishedTable(spark, schema, table).cleanup_statements()
    return create_literal_df(
        spark, [(statement,) for statement in statements], "statement string"
    )


def _build_stats_report(table: Relation) -> DataFrame:
    return create_literal_df(table.spark, [get_table_stats(table)], TABLE_STATS_SCHEMA)
