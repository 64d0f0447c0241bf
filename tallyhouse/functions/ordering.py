"""Sort key expressions that let `min` and `max` select rows before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(**fields: Column) -> Column:
    """Build a struct sort key that orders by `fields` in turn, ascending with nulls last."""
    key_columns = []
    for name, value in fields.items():
        key_columns += [value.isNull().alias(f"no_{name}"), value.alias(name)]
    return F.struct(*key_columns)
