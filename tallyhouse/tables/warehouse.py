"""Access to the tables in a job's target schema."""

from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.scratch import make_scratch_path, make_unique_name
from tallyhouse.tables.layered import LayeredTable
from tallyhouse.tables.plain import Table
from tallyhouse.tables.published import BucketSpec, PublishedTable
from tallyhouse.tables.relation import quote_name, quote_text

_scratch_schemas: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


class Warehouse:
    """A catalog schema, created if it does not exist.

    If `schema` is omitted, a scratch schema is created whose files last until the application
    ends. This allows a dry run of any job: it runs in full without modifying real tables.
    """

    def __init__(self, spark: SparkSession, schema: str | None = None):
        self.spark = spark
        self.schema = schema or make_unique_name("scratch")
        location = (
            ""
            if schema
            else f"LOCATION {quote_text(make_scratch_path(spark, 'schema'))}"
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_name(self.schema)} {location}")
        if not schema:
            _scratch_schemas.setdefault(spark, []).append(self.schema)

    def table(self, name: str) -> Table:
        """Return a reference to the plain table `name`."""
        return Table(self.spark, self.schema, name)

    def published(
        self,
        name: str,
        partition_by: Column | None = None,
        buckets: BucketSpec | None = None,
    ) -> PublishedTable:
        """Return a reference to the published table `name`."""
        return PublishedTable(self.spark, self.schema, name, partition_by, buckets)

    def layered(
        self,
        name: str,
        key: str,
        aggregations: Mapping[str, str],
        select_exprs: Sequence[str] = (),
    ) -> LayeredTable:
        """Return a reference to the merge-on-read table `name`."""
        return LayeredTable(
            self.spark, self.schema, name, key, aggregations, select_exprs
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the published table `name` with `df` and read it back."""
        table = self.published(name)
        table.replace(df)
        return table.read()

    def folder(self, name: str) -> str:
        """Return a path under the schema location, for files that must last as long as its tables."""
        location = self.spark.catalog.getDatabase(quote_name(self.schema)).locationUri
        return f"{location.rstrip('/')}/{name}"


def drop_scratch_schemas(spark: SparkSession) -> None:
    """Drop this session's scratch schemas so they do not accumulate in a persistent catalog."""
    for schema in _scratch_schemas.pop(spark, []):
        spark.sql(f"DROP SCHEMA IF EXISTS {quote_name(schema)} CASCADE")
