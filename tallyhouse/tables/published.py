"""Tables with atomic writes.

Parquet tables have no transactions, and a failed overwrite destroys the existing data, so readers
query a view instead. Each write goes to new partitions of an underlying storage table and is
committed by a single `ALTER VIEW`. Data files are immutable, so a running query sees a consistent
snapshot. A table must have only one writer at a time: concurrent writes are almost always detected,
but the catalog provides no lock to guarantee it.
"""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructType

from tallyhouse.scratch import materialize, make_unique_name
from tallyhouse.tables.plain import build_columns_ddl
from tallyhouse.tables.relation import (
    Relation,
    RelationTypeError,
    insert_by_name,
    quote_name,
    quote_text,
)

Labels = Mapping[str, str | int]

# Partition columns of the storage table. Unlike other hidden columns, they have no underscore
# prefix, because the Hive metastore cannot filter on names that start with one.
_LOAD, _PART = "release_load", "release_part"
_UNPARTITIONED = "all"
_RELEASE_COMMENT = re.compile(r"/\* release (.*?) \*/")


class ConcurrentWriteError(Exception):
    """Raised when another writer publishes during a write. The other writer's data is kept."""


@dataclass(frozen=True)
class Release:
    """Manifest of a table version, stored in a SQL comment in the view to commit with the data."""

    storage: str
    """Identifier of the storage table, partitioned by load ID and partition value."""

    loads: dict[str, list[str]]
    """Active partitions by load ID."""

    labels: dict[str, str | int]

    def comment(self) -> str:
        """Serialize the release as a SQL comment."""
        # Escape characters that could close the comment or trigger SQL variable substitution.
        payload = (
            json.dumps(asdict(self)).replace("/", r"\u002f").replace("$", r"\u0024")
        )
        return f"/* release {payload} */"

    def from_clause(self) -> str:
        """Build the `FROM` and `WHERE` clauses that select the release's partitions."""
        loads_by_parts = defaultdict(list)
        for load_id, parts in self.loads.items():
            loads_by_parts[tuple(parts)].append(load_id)
        predicates = [
            f"({_LOAD} IN ({_format_sql_string_list(load_ids)}) AND {_PART} IN ({_format_sql_string_list(parts)}))"
            for parts, load_ids in loads_by_parts.items()
        ]
        return f"FROM {self.storage} WHERE {' OR '.join(predicates) or 'false'}"

    def without(self, parts: Collection[str]) -> dict[str, list[str]]:
        """Return each load's active partitions excluding `parts`, omitting loads left empty."""
        remaining = {
            load_id: [p for p in active if p not in parts]
            for load_id, active in self.loads.items()
        }
        return {load_id: active for load_id, active in remaining.items() if active}


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing by `key` into `count` sorted buckets, so joins on that column avoid a shuffle."""

    key: str
    count: int


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write: its rows as a DataFrame and a SQL query, and the partitions written."""

    rows: DataFrame
    query: str
    parts: list[str]


class PublishedTable(Relation):
    """A table whose readers never see a partial or unvalidated write.

    `partition_by` is a low-cardinality expression, such as a month. It lets a load rewrite only
    the affected partitions, and must not change for the lifetime of the table. Columns prefixed
    with an underscore are stored for later loads but hidden from readers. `labels` are committed
    atomically with the data, which lets a stream detect batches it has already written.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        name: str,
        partition_by: Column | None = None,
        buckets: BucketSpec | None = None,
    ):
        super().__init__(spark, schema, name)
        self._partition_by = partition_by
        self._buckets = buckets

    def stored(self, parts: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, including hidden columns, optionally limited to `parts`."""
        df = self._current_partitions()
        if parts is not None:
            df = df.filter(F.col(_PART).isin(list(parts)))
        return df.drop(_LOAD, _PART)

    def labels(self) -> Labels:
        """Return the latest value of each label set since the last full overwrite."""
        release = self._release()
        return release.labels if release else {}

    def loads(self) -> int:
        """Return the number of loads (separate writes) in the current release."""
        release = self._release()
        return len(release.loads) if release else 0

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `rows`."""
        if self._partition_by is None:
            return [_UNPARTITIONED]
        return sorted(row[0] for row in rows.select(self._part()).distinct().collect())

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        labels: Labels | None = None,
    ) -> list[str]:
        """Overwrite the table, or only `parts`, with `rows` and return the partitions written."""
        with self.staging(rows, parts, labels) as staged:
            return staged.parts

    def append(self, rows: DataFrame, labels: Labels | None = None) -> None:
        """Atomically append `rows` to the table."""
        self.replace(rows, parts=[], labels=labels)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        labels: Labels | None = None,
    ) -> list[str]:
        """Upsert `changes_df`, using `combine` to merge it into the affected partitions.

        `combine` reduces rows by key, for example by summing or keeping the latest record, and must
        give the same result when applied incrementally. Returns the partitions written.
        """
        merged_df, parts = combine(changes_df), None
        if self.exists():
            if self._partition_by is not None:
                merged_df = materialize(merged_df)
            parts = self.parts_of(merged_df)
            merged_df = combine(self.stored(parts).unionByName(merged_df))
        return self.replace(merged_df, parts, labels)

    @contextmanager
    def staging(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        labels: Labels | None = None,
    ) -> Iterator[StagedWrite]:
        """Stage a `replace` for validation and publish it when the `with` block exits.

        If the write or the block fails, the exception propagates and readers still see the old data.
        """
        current = self._release()
        if current is None or parts is None:
            base = Release(self._ensure_storage(rows), {}, {})
        else:
            base = Release(current.storage, current.without(parts), current.labels)
        target_schema = self.spark.table(base.storage).drop(_LOAD, _PART).schema
        if lossy_columns := _get_columns_by_type(
            rows.schema, FractionalType
        ) & _get_columns_by_type(target_schema, IntegralType):
            raise TypeError(
                f"{self} would cut the fractions off {', '.join(sorted(lossy_columns))}"
            )
        staged = self._write(rows, base.storage)
        select_list = ", ".join(
            quote_name(c) for c in target_schema.names if not c.startswith("_")
        )
        query = f"SELECT {select_list} {staged.from_clause()}"
        try:
            yield StagedWrite(
                self.spark.sql(query), query, sorted(chain(*staged.loads.values()))
            )
            if self._release() != current:
                raise ConcurrentWriteError(
                    f"{self} changed while new rows were being staged"
                )
        except Exception:
            for load_id, written_parts in staged.loads.items():
                self.spark.sql(
                    _build_drop_partitions_sql(staged.storage, load_id, written_parts)
                )
            raise
        release = Release(
            base.storage, base.loads | staged.loads, base.labels | dict(labels or {})
        )
        # CREATE OR REPLACE VIEW is not atomic: the view would briefly not exist.
        self.spark.sql(
            f"{'ALTER' if current else 'CREATE'} VIEW {self.identifier} AS "
            f"SELECT {release.comment()} {select_list} {release.from_clause()}"
        )

    def compact(self) -> None:
        """Rewrite the table as one load of well-sized files, preserving partitions and labels.

        Each append adds files and grows the view's filter, so frequent appends require compaction.
        """
        df = self._current_partitions()
        release = self._release()
        partitioned_table = PublishedTable(
            self.spark, self.schema, self.name, F.col(_PART)
        )
        parts = set(chain(*release.loads.values()))
        partitioned_table.replace(df.drop(_LOAD), parts)

    def cleanup_statements(self) -> list[str]:
        """Return SQL statements that drop stale storage tables and partitions.

        They are not executed, because only the table's owner knows when older queries have finished.
        """
        release = self._release()
        if release is None:
            return []
        statements = [
            f"DROP TABLE {table}"
            for table in self._storages()
            if table != release.storage
        ]
        for load_id, parts in self._partitions(release.storage).items():
            stale_parts = [
                part for part in parts if part not in release.loads.get(load_id, [])
            ]
            if stale_parts:
                statements.append(
                    _build_drop_partitions_sql(release.storage, load_id, stale_parts)
                )
        return statements

    def _release(self) -> Release | None:
        if not self.exists():
            return None
        match = _RELEASE_COMMENT.search(self.view_text() or "")
        if match is None:
            raise RelationTypeError(f"{self} exists, but not as a published table")
        return Release(**json.loads(match[1]))

    def _current_partitions(self) -> DataFrame:
        release = self._release()
        if release is None:
            raise LookupError(f"{self} has not been published yet")
        return self.spark.sql(f"SELECT * {release.from_clause()}")

    def _part(self) -> Column:
        partition_value = self._partition_by.cast("string")
        return F.when(partition_value != "", partition_value).otherwise("none")

    def _ensure_storage(self, rows: DataFrame) -> str:
        """Create the storage table for the schema of `rows` if needed, and return its identifier.

        Each schema and layout has its own storage table, so a full overwrite can change columns.
        """
        layout = f"PARTITIONED BY ({_LOAD} string, {_PART} string)"
        if self._buckets is not None:
            key = quote_name(self._buckets.key)
            num_buckets = self._buckets.count
            layout += (
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
            )
        table_ddl = f"{build_columns_ddl(rows.schema)} USING parquet {layout}"
        digest = hashlib.sha256(table_ddl.encode()).hexdigest()[:8]
        storage = quote_name(self.schema, f"{self.name}__rows_{digest}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {storage} {table_ddl}")
        return storage

    def _storages(self) -> list[str]:
        pattern = re.compile(
            re.escape(self.name) + "(__rows_[0-9a-f]{8})", re.IGNORECASE
        )
        tables = self.spark.sql(f"SHOW TABLES IN {quote_name(self.schema)}").collect()
        matches = filter(None, (pattern.fullmatch(row.tableName) for row in tables))
        return [quote_name(self.schema, self.name + match[1]) for match in matches]

    def _write(self, rows: DataFrame, storage: str) -> Release:
        load_spec = f"{_LOAD} = " + quote_text(
            make_unique_name(f"{datetime.now(UTC):%Y%m%d_%H%M%S}")
        )
        if self._partition_by is None:
            part_spec = f"{_PART} = {quote_text(_UNPARTITIONED)}"
        else:
            part_spec = _PART
            rows = rows.withColumn(_PART, self._part())
        # Rebalance to avoid small files: otherwise each task would write to every partition or
        # bucket. Spark splits oversized partitions.
        if self._buckets is not None:
            bucket = F.pmod(F.hash(self._buckets.key), self._buckets.count)
            rows = (
                rows.withColumn("_bucket", bucket)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
        elif self._partition_by is not None:
            rows = rows.hint("rebalance", _PART)
        insert_by_name(rows, f"{storage} PARTITION ({load_spec}, {part_spec})")
        return Release(
            storage, self._partitions(f"{storage} PARTITION ({load_spec})"), {}
        )

    def _partitions(self, target: str) -> dict[str, list[str]]:
        parts_by_load: dict[str, list[str]] = {}
        for row in self.spark.sql(f"SHOW PARTITIONS {target}").collect():
            load_id, part = (
                unquote(segment.partition("=")[2]) for segment in row[0].split("/")
            )
            parts_by_load.setdefault(load_id, []).append(part)
        return parts_by_load


def _get_columns_by_type(schema: StructType, data_type: type) -> set[str]:
    return {field.name for field in schema if isinstance(field.dataType, data_type)}


def _build_drop_partitions_sql(
    storage: str, load_id: str, parts: Collection[str]
) -> str:
    specs = (
        f"PARTITION ({_LOAD} = {quote_text(load_id)}, {_PART} = {quote_text(p)})"
        for p in parts
    )
    return f"ALTER TABLE {storage} DROP {', '.join(specs)}"


def _format_sql_string_list(values: Collection[str]) -> str:
    return ", ".join(map(quote_text, values))
