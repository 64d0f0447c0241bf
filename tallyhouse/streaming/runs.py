"""Run a stream over the available data with exactly-once semantics for each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.joining import sampling_once
from tallyhouse.scratch import short_lived
from tallyhouse.sources.literal import create_literal_df
from tallyhouse.tables.layered import LayeredTable
from tallyhouse.tables.published import Labels, PublishedTable
from tallyhouse.tables.relation import Relation
from tallyhouse.tables.warehouse import Warehouse

_STREAM_ID_PROPERTY = "sql.streaming.queryId"


class CheckpointMismatchError(Exception):
    """Raised when a table was built with another checkpoint, so this stream would duplicate rows."""


@dataclass(frozen=True)
class MicroBatch:
    """A batch of new rows. After a crash, Spark replays the last batch with the same number.

    Idempotent writes need no special handling. All others must use `append_once` or `merge_once`,
    which commit the batch number atomically with the rows.
    """

    rows: DataFrame
    number: int
    stream_id: str

    def append_once(self, table: PublishedTable | LayeredTable, df: DataFrame) -> None:
        """Append `df` to `table` unless this batch is already committed to it."""
        if not self._is_in(table):
            table.append(df, self._labels())

    def merge_once(
        self,
        table: PublishedTable,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Merge `changes` into `table` unless this batch is already committed to it.

        Return the affected partitions in either case.
        """
        if self._is_in(table):
            return table.parts_of(changes)
        return table.merge(changes, merge_fn, self._labels())

    def _labels(self) -> Labels:
        return {"stream": self.stream_id, "batch": self.number}

    def _is_in(self, table: PublishedTable | LayeredTable) -> bool:
        labels = table.labels()
        if "stream" not in labels:
            return False
        if labels["stream"] != self.stream_id:
            raise CheckpointMismatchError(
                f"{table} was not built under this stream's checkpoint"
            )
        return labels["batch"] >= self.number


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    target: Relation,
    process_batch: Callable[[MicroBatch], None],
) -> DataFrame:
    """Call `process_batch` on each available batch in `stream`, then read and return `target`.

    The checkpoint is stored in the warehouse directory, so it has the same lifetime as the tables
    it tracks. If no data has ever arrived, an empty batch is processed to create the tables.
    """
    spark, sample_cache = warehouse.spark, {}

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sampling_once(sample_cache), short_lived(spark):
            process_batch(
                MicroBatch(
                    batch_df,
                    batch_id,
                    spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY),
                )
            )

    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", warehouse.folder(f"_checkpoints/{target.name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        process_batch(
            MicroBatch(create_literal_df(spark, [], stream.schema), -1, query.id)
        )
    return target.read()
