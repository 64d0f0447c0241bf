"""Base class and SQL helpers shared by plain and published tables."""

import json
import re

from pyspark.sql import DataFrame, SparkSession


class RelationTypeError(Exception):
    """Raised when an existing relation is the wrong type for the requested operation."""


def quote_name(*parts: str) -> str:
    """Escape and backtick-quote `parts`, and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_text(text: str) -> str:
    """Quote `text` as a SQL string literal, for DDL statements that do not accept parameters."""
    # Escape `{` too, because Spark substitutes `${name}` variables even inside literals.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def insert_by_name(df: DataFrame, target: str) -> None:
    """Insert `df` into `target`, matching columns by name. Omitted columns use their defaults."""
    escaped_target = target.replace("{", "{{").replace("}", "}}")
    df.sparkSession.sql(
        f"INSERT INTO {escaped_target} BY NAME SELECT * FROM {{rows}}", rows=df
    )


class Relation:
    """A reference to the table or view `schema.name`, which may not exist yet."""

    def __init__(self, spark: SparkSession, schema: str, name: str):
        self.spark = spark
        self.schema = schema
        self.name = name
        self.identifier = quote_name(schema, name)

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    def exists(self) -> bool:
        """Return whether the relation exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Read the table or view as a DataFrame."""
        return self.spark.table(self.identifier)

    def ensure_view(self, query: str) -> None:
        """Create the relation as a view of `query` if it does not exist."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.identifier} AS {query}")

    def view_text(self) -> str | None:
        """Return the view's SQL definition, or None if the relation is a table."""
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier} AS JSON"
        ).collect()
        return json.loads(description[0][0]).get("view_text")
