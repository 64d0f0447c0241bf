"""Skew-aware window functions for groups of any size.

Spark evaluates a window partition in one task, which fails for a guest account that holds a third
of all sessions. `GroupWindow` uses a standard window for regular groups. Hot groups are range
partitioned into blocks; each block is evaluated as its own window and gets cross-block state (such
as the preceding row count or the previous value) from a table of per-block aggregates.
The partition count is fixed because a hot group's rows compress so well that adaptive query
execution would coalesce its blocks again.

    by_user = GroupWindow.sized_by(sessions, "userid")
    by_user.apply(rows, ["ts"], seq=row_number(), previous_channel=lag("channel"))
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.skew import hot_key_condition
from tallyhouse.scratch import materialize, materialize_partitioned
from tallyhouse.settings import SHUFFLE_PARTITIONS

_BLOCK = "_block"
_HOT = "_hot"
_POSITION = "_position"


@dataclass(frozen=True)
class WindowValue:
    """A window function decomposed into three steps for block-wise evaluation."""

    summary: Column
    """The aggregate expression computed for each block."""

    carry: Callable[[Column, WindowSpec], Column]
    """Compute a block's carry-in from the summary column and the window over its group's blocks."""

    value: Callable[[Column, WindowSpec], Column]
    """Compute a row's result from the carry-in (null in unsplit groups) and its block's window."""


@dataclass(frozen=True)
class GroupWindow:
    """A window partitioned by `keys`, nulls included, that splits `hot` groups into blocks."""

    keys: Sequence[str]
    hot: Column | None

    @classmethod
    def sized_by(cls, reference_df: DataFrame, *keys: str) -> Self:
        """Create a window using the hot keys of `reference_df`, a cheap proxy for the input."""
        return cls(keys, hot_key_condition(reference_df, *keys))

    def prepared(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive `rows` if there are hot groups, since `apply` then rereads them.

        The output is partitioned by the same flag as in `separated`, so other groups are read once.
        """
        if self.hot is None:
            return rows
        return materialize_partitioned(rows.withColumn(_HOT, self.hot), _HOT)

    def separated(self, stored_df: DataFrame) -> DataFrame:
        """Materialize the hot groups of `stored_df` separately for reuse across `apply` calls.

        They are marked by a flag column that `apply` drops. Derived DataFrames benefit too, as long
        as they retain that column.
        """
        if self.hot is None:
            return stored_df
        hot_df = materialize(stored_df.filter(self.hot)).withColumn(_HOT, F.lit(True))
        return (
            stored_df.filter(~self.hot)
            .withColumn(_HOT, F.lit(False))
            .unionByName(hot_df)
        )

    def apply(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        **window_values: WindowValue
    ) -> DataFrame:
        """Add `window_values` as columns. Column names in `order_by` sort ascending, nulls last.

        The order of tied rows is nondeterministic.
        """
        sort_exprs = [
            F.asc_nulls_last(expr) if isinstance(expr, str) else expr
            for expr in order_by
        ]
        if self.hot is None:
            return self._whole(rows, sort_exprs, window_values)
        blocks_df = self._cut(self._groups(rows, hot=True), sort_exprs)
        regular_df = self._whole(
            self._groups(rows, hot=False), sort_exprs, window_values
        )
        return regular_df.unionByName(self._by_block(blocks_df, window_values))

    def _groups(self, rows: DataFrame, hot: bool) -> DataFrame:
        if _HOT in rows.columns:
            # This filter prunes the other groups' files. Rows added by a union have a null flag.
            rows = rows.filter(F.isnull(_HOT) | (F.col(_HOT) == hot)).drop(_HOT)
        return rows.filter(self.hot if hot else ~self.hot)

    def _whole(
        self,
        rows: DataFrame,
        sort_exprs: Sequence[Column],
        window_values: Mapping[str, WindowValue],
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*sort_exprs)
        return rows.withColumns(
            {name: v.value(F.lit(None), window) for name, v in window_values.items()}
        )

    def _cut(self, rows: DataFrame, sort_exprs: Sequence[Column]) -> DataFrame:
        # The source partition ID distributes exact duplicates and is stable across task retries.
        # Materialize the blocks because each evaluation would sample new range boundaries.
        partitioned_df = rows.withColumn(
            _BLOCK, F.spark_partition_id()
        ).repartitionByRange(
            SHUFFLE_PARTITIONS.get(rows.sparkSession), *self.keys, *sort_exprs, _BLOCK
        )
        block_id = F.struct(*self.keys, F.spark_partition_id().alias("_range"))
        block_columns = {_BLOCK: block_id, _POSITION: F.monotonically_increasing_id()}
        return materialize(
            partitioned_df.sortWithinPartitions(*self.keys, *sort_exprs).withColumns(
                block_columns
            )
        )

    def _by_block(
        self, blocks_df: DataFrame, window_values: Mapping[str, WindowValue]
    ) -> DataFrame:
        summary_df = blocks_df.groupBy(_BLOCK).agg(
            *(v.summary.alias(n) for n, v in window_values.items())
        )
        # Blocks are ranges, so a group has at most one summary per shuffle partition.
        across_blocks = Window.partitionBy(
            *(F.col(_BLOCK)[key] for key in self.keys)
        ).orderBy(_BLOCK)
        carry_df = summary_df.withColumns(
            {n: v.carry(F.col(n), across_blocks) for n, v in window_values.items()}
        )
        partitioned_df = blocks_df.repartition(
            SHUFFLE_PARTITIONS.get(blocks_df.sparkSession), _BLOCK
        )
        within_block = Window.partitionBy(_BLOCK, *self.keys).orderBy(_POSITION)
        result_columns = {
            n: v.value(F.col(n), within_block) for n, v in window_values.items()
        }
        return (
            partitioned_df.join(carry_df, _BLOCK)
            .withColumns(result_columns)
            .drop(_BLOCK, _POSITION)
        )


def row_number() -> WindowValue:
    """Return the 1-based row number within the group, as a bigint."""
    return WindowValue(
        F.count("*"),
        lambda block_count, window: F.sum(block_count).over(_preceding_frame(window)),
        lambda offset, window: F.row_number().over(window).cast("long")
        + F.zeroifnull(offset),
    )


def running_sum(column: Column | str) -> WindowValue:
    """Return the cumulative sum of `column` through the current row, or 0 if all null so far."""
    return WindowValue(
        F.sum(column),
        lambda block_sum, window: F.sum(block_sum).over(_preceding_frame(window)),
        lambda offset, window: _null_safe_add(
            offset, F.sum(column).over(_cumulative_frame(window))
        ),
    )


def group_sum(column: Column | str) -> WindowValue:
    """Return the sum of `column` over the entire group."""
    return WindowValue(
        F.sum(column),
        lambda block_sum, window: F.sum(block_sum).over(_unbounded_frame(window)),
        lambda total, window: F.coalesce(
            total, F.sum(column).over(_unbounded_frame(window))
        ),
    )


def lag(column: Column | str) -> WindowValue:
    """Return the previous row's value, or null for the group's first row."""
    return WindowValue(
        F.max_by(column, _POSITION),
        lambda block_last, window: F.lag(block_last).over(window),
        lambda carry, window: _shift_across_blocks(F.lag, column, carry, window),
    )


def lead(column: Column | str) -> WindowValue:
    """Return the next row's value, or null for the group's last row."""
    return WindowValue(
        F.min_by(column, _POSITION),
        lambda block_first, window: F.lead(block_first).over(window),
        lambda carry, window: _shift_across_blocks(F.lead, column, carry, window),
    )


def first(column: Column | str) -> WindowValue:
    """Return the value in the group's first row, even if it is null."""
    return _boundary_value(column, F.min_by, F.first)


def last_value(column: Column | str) -> WindowValue:
    """Return the value in the group's last row, even if it is null."""
    return _boundary_value(column, F.max_by, F.last)


def _boundary_value(
    column: Column | str, agg_fn: Callable, window_fn: Callable
) -> WindowValue:
    # Wrap the carry-in in an array to distinguish a null value from a missing carry-in.
    return WindowValue(
        agg_fn(F.array(column), _POSITION),
        lambda block_value, window: window_fn(block_value).over(
            _unbounded_frame(window)
        ),
        lambda carry, window: F.coalesce(
            carry, F.array(window_fn(column).over(_unbounded_frame(window)))
        )[0],
    )


def _shift_across_blocks(
    shift_fn: Callable, column: Column | str, carry: Column, window: WindowSpec
) -> Column:
    is_block_boundary = shift_fn(F.lit(False), 1, True).over(window)
    return F.when(is_block_boundary, carry).otherwise(shift_fn(column).over(window))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
