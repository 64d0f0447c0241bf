"""Helpers for comparing Spark results with reference SQL and expected rows."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.definitions import expand_references

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(source_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run `query` in DuckDB against the Parquet tables in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(path.stem)
    return connection.sql(expand_references(query))


def assert_matches_sql(
    result: DataFrame, source_dir: str, query: str, ordered=False
) -> None:
    """Assert that `result` has the same columns, types and rows as `query` run in DuckDB."""
    expected = run_sql(source_dir, query)
    types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_rows(result, expected.fetchall(), ordered)


def assert_rows(result: DataFrame, expected: Iterable[tuple], ordered=False) -> None:
    """Assert that `result` equals `expected`, including duplicates, with a 1e-9 float tolerance."""
    actual_rows = [tuple(row) for row in result.collect()]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan of `result` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain()
    return output.getvalue()


def rows_in_files(result: DataFrame) -> int:
    """Count the rows in the files that `result` scans, counting each file once per scan."""
    leaves = result._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    partition_iterators = (
        scan.selectedPartitions().filePartitionIterator() for scan in scans
    )
    row_count = 0
    for partitions in partition_iterators:
        while partitions.hasNext():
            files = partitions.next().files()
            while files.hasNext():
                row_count += pq.read_metadata(
                    files.next().getPath().toUri().getPath()
                ).num_rows
    return row_count


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> list[str]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats + [
        f"{value:.9g}" if isinstance(value, float) else "" for value in row
    ]
