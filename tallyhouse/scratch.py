"""Scratch storage in a directory shared by all cluster nodes.

Intermediate results are written there instead of cached, so they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import make_temporary_folder, temporary_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# A task that reaches the concurrent writer limit falls back to sorting its remaining rows, so two
# writers need a limit of three. Halving the Parquet row group size keeps total buffer use unchanged.
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 3
_HALF_ROW_GROUP_BYTES = 64 * 2**20

_scoped_scratch_dir: ContextVar[str] = ContextVar("block_folder")


def make_unique_name(prefix: str) -> str:
    """Return a name that starts with `prefix` and is unique across calls and runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is valid until the Spark application ends."""
    return f"{_get_scratch_root(spark)}/{make_unique_name(prefix)}"


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back to truncate lineage.

    The files are deleted when the enclosing `short_lived` block exits. Outside such a block, or if
    `lasting` is set, they are kept until the application ends.
    """
    spark = rows.sparkSession
    scratch_dir = (
        _get_scratch_root(spark)
        if lasting
        else _scoped_scratch_dir.get(None) or _get_scratch_root(spark)
    )
    path = f"{scratch_dir}/{make_unique_name('rows')}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, flag_column: str) -> DataFrame:
    """Materialize `rows` partitioned by the boolean `flag_column` to enable partition pruning."""
    spark = rows.sparkSession
    path = f"{_scoped_scratch_dir.get(None) or _get_scratch_root(spark)}/{make_unique_name('rows')}"
    original_limit = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, _MAX_FILE_WRITERS)
    try:
        rows.write.option("parquet.block.size", _HALF_ROW_GROUP_BYTES).parquet(
            path, partitionBy=flag_column
        )
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, original_limit)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data materialized in this block, e.g. for one streaming micro-batch."""
    with temporary_folder(spark.sparkContext, _get_scratch_root(spark)) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def get_fallback_dir(master: str) -> str:
    """Return the system temp directory when no shared one is configured. Requires local mode."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_scratch_root(spark: SparkSession) -> str:
    return _get_application_dir(
        spark.sparkContext, spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    )


@cache
def _get_application_dir(context: SparkContext, shared: str | None) -> str:
    parent_dir = (
        shared or context.getCheckpointDir() or get_fallback_dir(context.master)
    )
    return make_temporary_folder(context, parent_dir)
