"""Build small DataFrames from data assembled on the driver, such as check results."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few `rows` of numbers, strings and structs of those types.

    Unlike `createDataFrame`, this does not need Python workers on the executors.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_factory = Row(*struct_type.names)
    rows_json = json.dumps(
        [row_factory(*row).asDict(recursive=True) for row in rows], default=str
    )
    records = F.from_json(
        F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
