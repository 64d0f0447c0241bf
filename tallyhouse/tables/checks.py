"""Data quality checks and the exception raised when they fail."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.tables.published import PublishedTable


class CheckFailed(Exception):
    """Raised when a data quality check fails. The target it protects is left unchanged."""


def require(condition: bool, message: str) -> None:
    """Raise `CheckFailed` with `message` if `condition` is false."""
    if not condition:
        raise CheckFailed(message)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, computed in a single query."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def validate_and_publish(
    table: PublishedTable, df: DataFrame, at_least: int = 1, at_most: int | None = None
) -> None:
    """Overwrite `table` with `df` only if the row count read back from staging is within bounds."""
    with table.staging(df) as staged:
        row_count = staged.rows.count()
        require(
            row_count >= at_least,
            f"{table}: {row_count} rows were staged, fewer than {at_least}",
        )
        if at_most is not None:
            require(
                row_count <= at_most,
                f"{table}: {row_count} rows were staged, more than {at_most}",
            )
