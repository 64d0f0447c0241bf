"""Ingestion jobs that validate new raw tables and register them in the catalog."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joining import JoinInputs
from tallyhouse.operators.keys import profile_keys
from tallyhouse.scratch import materialize
from tallyhouse.settings import SHUFFLE_PARTITIONS
from tallyhouse.sources.literal import create_literal_df
from tallyhouse.sources.raw import SCHEMAS, RawTables, Source
from tallyhouse.tables.checks import require, count_table_rows
from tallyhouse.tables.published import BucketSpec
from tallyhouse.tables.relation import quote_name
from tallyhouse.tables.warehouse import Warehouse

SESSION_TABLES = ("user_session_channel", "session_timestamp", "session_transaction")

EXPECTED_KEYS = {
    "user_session_channel": ("sessionid",),
    "session_timestamp": ("sessionid",),
    "session_transaction": ("sessionid",),
    "price_history": ("symbol", "bar_time", "fetched_at"),
    "stock_info": ("symbol", "trade_date"),
    "name_gender_files": ("file_id",),
    "nps_responses": ("id",),
}

TIME_COLUMNS = {
    "session_timestamp": "ts",
    "price_history": "fetched_at",
    "name_gender_files": "fetched_at",
    "nps_responses": "created_at",
}


def raw_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw table's row count. Unlike `source_table_checks`, this reads no columns."""
    raw = RawTables(spark, source)
    return count_table_rows({table: raw.read(table) for table in SCHEMAS})


def source_table_checks(
    spark: SparkSession, source: Source, minimum: int = 1, strict: bool = False
) -> DataFrame:
    """Check that every raw table has at least `minimum` rows, and count null and duplicate keys.

    A missing table counts as empty. Key violations are reported but never fail the job. If
    `strict`, a table with too few rows fails the job once all tables have been counted.
    """
    raw = RawTables(spark, source)

    def check_table(table: str) -> DataFrame:
        df = (
            raw.read(table)
            if raw.has(table)
            else create_literal_df(spark, [], SCHEMAS[table])
        )
        return profile_keys(df, EXPECTED_KEYS[table]).select(
            F.lit(table).alias("table_name"),
            "observed",
            F.lit(minimum).cast("long").alias("minimum"),
            (F.col("observed") >= minimum).alias("passed"),
            "null_key_rows",
            "distinct_keys",
            "surplus_rows",
        )

    report_df = reduce(DataFrame.unionByName, map(check_table, EXPECTED_KEYS))
    if strict:
        report_df = materialize(report_df)
        failures = [
            f"{r.table_name} has {r.observed}"
            for r in report_df.filter("NOT passed").collect()
        ]
        require(
            not failures,
            f"each raw table needs {minimum} rows, but {', '.join(sorted(failures))}",
        )
    return report_df


def daily_volume_check(
    spark: SparkSession, source: Source, factor: int = 2, through: date | None = None
) -> DataFrame:
    """Compare the daily row counts of each timestamped raw table with its rolling median.

    A minimum row count cannot detect a missing or duplicated daily load. This check flags a day as
    `low` or `high` if it is at least `factor` times smaller or larger than the median of the
    previous seven non-empty days. Empty days are included, from a table's first day to `through`,
    the last day on which data is expected (by default the latest day in any table).
    """
    raw = RawTables(spark, source)
    date_dfs = (
        raw.read(table).select(
            F.lit(table).alias("table_name"), F.to_date(column).alias("day")
        )
        for table, column in TIME_COLUMNS.items()
    )
    daily_counts = (
        reduce(DataFrame.union, date_dfs).dropna().groupBy("table_name", "day").count()
    )

    date_window = Window.partitionBy("table_name").orderBy("day")
    last_day = (
        F.max("day").over(Window.partitionBy()) if through is None else F.lit(through)
    )
    range_end = F.coalesce(
        F.date_sub(F.lead("day").over(date_window), 1), F.greatest("day", last_day)
    )
    median = F.percentile("count", 0.5)
    date_ranges = daily_counts.withColumns(
        {
            "until": range_end,
            "usual_before": median.over(date_window.rowsBetween(-7, -1)),
            "usual_after": median.over(date_window.rowsBetween(-6, 0)),
        }
    )
    has_rows = F.col("listed") == F.col("day")
    gap_filled_df = date_ranges.withColumn(
        "listed", F.explode(F.sequence("day", "until"))
    ).select(
        "table_name",
        F.col("listed").alias("day"),
        F.when(has_rows, F.col("count")).otherwise(0).alias("row_count"),
        F.when(has_rows, F.col("usual_before"))
        .otherwise(F.col("usual_after"))
        .alias("usual_rows"),
    )

    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when((row_count < baseline) & (row_count * factor <= baseline), "low")
        .when((row_count > baseline) & (row_count >= baseline * factor), "high")
        .otherwise("ok")
    )
    return gap_filled_df.withColumn("status", status)


def register_raw_tables(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    tables: Sequence[str] = tuple(SCHEMAS),
) -> DataFrame:
    """Register a directory's raw tables as views in a catalog schema, and return the first view.

    SQL queries and `catalog:<schema>` sources can then read them. Using views ensures that no
    statement can modify the source files.
    """
    raw = RawTables(spark, source)
    target_schema = Warehouse(spark, schema).schema
    for table in tables:
        columns = ", ".join(map(quote_name, raw.read(table).columns))
        parquet_source = quote_name("parquet", raw.path(table))
        view = quote_name(target_schema, table)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {parquet_source}"
        )
    return spark.table(quote_name(target_schema, tables[0]))


def bucket_session_tables(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the three session tables bucketed by session ID, and return their row counts.

    Reports that read them as `catalog:<schema>` join them without a shuffle, so each report's
    largest shuffle runs only once, at write time. `buckets` defaults to the number of shuffle
    partitions. Hot and null IDs are stored in a separate partition whose files the per-bucket tasks
    skip; reports distribute those rows across all tasks instead.
    """
    raw = RawTables(spark, source)
    warehouse = Warehouse(spark, schema)
    tables = {name: raw.read(name) for name in SESSION_TABLES}
    join_inputs = JoinInputs("sessionid", **tables)
    bucket_spec = BucketSpec("sessionid", buckets or SHUFFLE_PARTITIONS.get(spark))
    is_hot_or_null = F.isnull("sessionid") | F.col("sessionid").isin(
        join_inputs.hottest
    )
    partition_expr = F.when(is_hot_or_null, "crowded").otherwise("ordinary")
    for name, df in tables.items():
        warehouse.published(name, partition_expr, bucket_spec).replace(df)
    return count_table_rows({name: warehouse.published(name).read() for name in tables})
