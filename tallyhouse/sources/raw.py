"""Declared schemas and readers for the seven raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, NullType, StructType

from tallyhouse.filesystem import exists, is_file

_OHLCV_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"

SCHEMAS = {
    "user_session_channel": "userid bigint, sessionid string, channel string",
    "session_timestamp": "sessionid string, ts timestamp_ntz",
    "session_transaction": "sessionid string, refunded boolean, amount bigint",
    "price_history": (
        f"symbol string, bar_time string, {_OHLCV_SCHEMA}, "
        "dividends double, stock_splits double, fetched_at timestamp_ntz"
    ),
    "stock_info": f"symbol string, trade_date date, {_OHLCV_SCHEMA}, created_date timestamp_ntz",
    "name_gender_files": (
        "file_id bigint, source_path string, fetched_at timestamp_ntz, body string"
    ),
    "nps_responses": "id bigint, created_at timestamp_ntz, score smallint",
}

CATALOG_PREFIX = "catalog:"

_TABLE_WITH_AMOUNTS = "session_transaction"

# By default, Spark's file source ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

Source = str | Mapping[str, DataFrame]


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables in a source, which can be:

    * a directory URI containing a Parquet file or directory `<table>.parquet` for each table,
    * `catalog:<schema>`, for tables in the session catalog,
    * a mapping from table names to DataFrames.

    Only the tables that a job reads need to exist.
    """

    spark: SparkSession
    source: Source

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema, preserving the type of a fractional `amount`."""
        if isinstance(self.source, Mapping):
            return _cast_to_schema(self.source[table], table)
        if self.source.startswith(CATALOG_PREFIX):
            return _cast_to_schema(self.spark.table(self._catalog_name(table)), table)
        return self.spark.read.schema(self._file_schema(table)).parquet(
            self.path(table)
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists in the source."""
        if isinstance(self.source, Mapping):
            return table in self.source
        if self.source.startswith(CATALOG_PREFIX):
            return self.spark.catalog.tableExists(self._catalog_name(table))
        return exists(self.spark.sparkContext, self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of incoming files."""
        if isinstance(self.source, Mapping):
            return self.read(table)
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.source.startswith(CATALOG_PREFIX):
            return _cast_to_schema(reader.table(self._catalog_name(table)), table)
        path = self.path(table)
        if is_file(self.spark.sparkContext, path):
            # The file source requires a directory or glob, so match the single file with a glob.
            path = path.removesuffix("parquet") + "{parquet}"
        return reader.schema(self._file_schema(table)).parquet(path)

    def path(self, table: str) -> str:
        """Return the table's path. Applies only to directory sources."""
        return f"{self.source.rstrip('/')}/{table}.parquet"

    @property
    def sessions(self) -> DataFrame:
        """`user_session_channel`: the user and marketing channel of each session."""
        return self.read("user_session_channel")

    @property
    def times(self) -> DataFrame:
        """`session_timestamp`: session start times."""
        return self.read("session_timestamp")

    @property
    def transactions(self) -> DataFrame:
        """`session_transaction`: the payments made in a session."""
        return self.read("session_transaction")

    @property
    def fetches(self) -> DataFrame:
        """`price_history`: fetched daily price bars, staged for loading."""
        return self.read("price_history")

    @property
    def stored_prices(self) -> DataFrame:
        """`stock_info`: the versioned price table before `price_history` is loaded."""
        return self.read("stock_info")

    @property
    def downloads(self) -> DataFrame:
        """`name_gender_files`: CSV lists of first names, one whole file per row."""
        return self.read("name_gender_files")

    @property
    def answers(self) -> DataFrame:
        """`nps_responses`: Net Promoter Score (NPS) survey responses."""
        return self.read("nps_responses")

    def _file_schema(self, table: str) -> StructType | str:
        """Return the read schema for a table's files. Only `amount` needs schema inference."""
        if table != _TABLE_WITH_AMOUNTS:
            return SCHEMAS[table]
        try:
            return _resolve_schema(
                table, self.spark.read.parquet(self.path(table)).schema
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return SCHEMAS[table]

    def _catalog_name(self, table: str) -> str:
        return f"{self.source.removeprefix(CATALOG_PREFIX)}.{table}"


def _resolve_schema(table: str, source_schema: StructType) -> StructType:
    """Return the declared schema, keeping a fractional source `amount` type to avoid truncation."""
    target_schema = StructType.fromDDL(SCHEMAS[table])
    amount_type = next(
        (field.dataType for field in source_schema if field.name.lower() == "amount"),
        NullType(),
    )
    if table == _TABLE_WITH_AMOUNTS and not isinstance(
        amount_type, IntegralType | NullType
    ):
        if not isinstance(amount_type, FractionalType):
            raise TypeError(
                f"amount must be a number, not {amount_type.simpleString()}"
            )
        target_schema["amount"].dataType = amount_type
    return target_schema


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    target_schema = _resolve_schema(table, df.schema)
    return df.select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema)
    )
