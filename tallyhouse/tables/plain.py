"""Plain managed Parquet tables, modified in place with SQL statements."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.scratch import make_unique_name
from tallyhouse.tables.relation import Relation, RelationTypeError, insert_by_name

LOAD_TIME_SQL = "localtimestamp()"
"""Column default that records the wall-clock time at which a row is inserted."""


def get_load_time(spark: SparkSession) -> datetime:
    """Return the current time from the clock used for load timestamps."""
    return spark.sql(f"SELECT {LOAD_TIME_SQL}").first()[0]


def build_columns_ddl(
    columns: StructType | str, defaults: Mapping[str, str] | None = None
) -> str:
    """Build the parenthesised column definitions for `CREATE TABLE`, with all columns nullable."""
    fields = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    definitions = {
        f.name: StructType([StructField(f.name, f.dataType)]).toDDL() for f in fields
    }
    for name, expression in (defaults or {}).items():
        definitions[name] += f" DEFAULT {expression}"
    return f"({', '.join(definitions.values())})"


class Table(Relation):
    """A table for logs and working copies. All operations except `append` are idempotent."""

    def ensure(
        self, columns: StructType | str, defaults: Mapping[str, str] | None = None
    ) -> None:
        """Create the table if it does not exist, leaving any existing rows intact.

        `defaults` maps columns to the SQL expressions used when an append omits them.
        """
        self._refuse_view()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} {build_columns_ddl(columns, defaults)} "
            "USING parquet"
        )

    def append(self, df: DataFrame) -> int:
        """Append `df`, matching columns by name, and return the number of rows written."""
        self._refuse_view()
        observation = Observation()
        insert_by_name(
            df.observe(observation, F.count("*").alias("rows")), self.identifier
        )
        return observation.get["rows"]

    def clear(self) -> None:
        """Truncate the table. Spark does not allow this for external tables."""
        self._refuse_view()
        self.spark.sql(f"TRUNCATE TABLE {self.identifier}")

    def drop(self) -> None:
        """Drop the table if it exists."""
        self._refuse_view()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")

    def recreate(
        self, columns: StructType | str, defaults: Mapping[str, str] | None = None
    ) -> None:
        """Drop the table and recreate it empty."""
        self.drop()
        self.ensure(columns, defaults)

    def snapshot(self, name: str) -> "Table":
        """Copy the current rows to a new table `name` that shares no files with this one."""
        snapshot_table = Table(self.spark, self.schema, name)
        self.read().write.saveAsTable(snapshot_table.identifier, format="parquet")
        return snapshot_table

    def restore(self, snapshot: "Table") -> None:
        """Replace the table's rows with those of `snapshot`, recreating it if it was dropped.

        The rows are copied to a staging table, which is swapped in only if the copy succeeds.
        """
        if snapshot.identifier.lower() == self.identifier.lower():
            raise ValueError(f"{self} cannot be restored from itself")
        snapshot_df = snapshot.read()
        self.ensure(snapshot_df.schema)
        if self.read().dtypes != snapshot_df.dtypes:
            raise ValueError(f"{self} and {snapshot} have different columns")
        staging, backup = (
            Table(self.spark, self.schema, make_unique_name(n))
            for n in ("restored", "retired")
        )
        self.spark.sql(f"CREATE TABLE {staging.identifier} LIKE {self.identifier}")
        try:
            staging.append(snapshot_df)
            self._rename(backup)
            staging._rename(self)
        except Exception:
            if backup.exists():
                backup._rename(self)
            staging.drop()
            raise
        backup.drop()

    def _rename(self, target: "Table") -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} RENAME TO {target.identifier}")

    def _refuse_view(self) -> None:
        if self.exists() and self.view_text() is not None:
            raise RelationTypeError(
                f"{self} is a view or a published table, not a plain table"
            )
