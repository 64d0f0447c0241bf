"""Merge-on-read tables with one row per key, where write cost scales with the size of the change.

Changes are appended to a published table, and readers query a view that aggregates them by key.
After enough appends, the recent changes are compacted into a single load. They are merged into the
base layer only once they reach `MAX_UNCOMPACTED_RATIO` of its size, so a large table is rewritten
only after it has changed by that fraction.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import salted_join
from tallyhouse.tables.published import Labels, PublishedTable
from tallyhouse.tables.relation import Relation, RelationTypeError

MAX_LOADS = 16
MAX_UNCOMPACTED_RATIO = 0.25

_LAYER = "_layer"
_BASE = "base"
_RECENT = "recent"


class LayeredTable(Relation):
    """A view `name` that aggregates the rows appended to `<name>_changes` by key.

    `combine` maps each non-key column to a SQL aggregate function, such as `sum` or `max`, which
    must be commutative and associative. `shown` lists the SQL expressions over the aggregated
    columns that the view exposes, and defaults to the columns themselves.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        name: str,
        key: str,
        combine: Mapping[str, str],
        shown: Sequence[str] = (),
    ):
        super().__init__(spark, schema, name)
        self._changes = PublishedTable(spark, schema, f"{name}_changes", F.col(_LAYER))
        self._key = key
        self._aggregates = [
            f"{func}({column}) AS {column}" for column, func in combine.items()
        ]
        self._shown = [key, *(shown or combine)]

    def labels(self) -> Labels:
        """Return the latest value of each appended label."""
        return self._changes.labels()

    def append(self, rows: DataFrame, labels: Labels | None = None) -> None:
        """Atomically append `rows`, to be merged with the existing rows on read."""
        changes_df = self._layer(rows, _RECENT if self._changes.loads() else _BASE)
        if not self._changes.exists():
            if self.exists():
                raise RelationTypeError(f"{self} exists, but not as a layered table")
            self._changes.replace(changes_df.limit(0))
        self.ensure_view(
            f"SELECT {', '.join(self._shown)} FROM (SELECT {self._key}, "
            f"{', '.join(self._aggregates)} FROM {self._changes.identifier} GROUP BY {self._key})"
        )
        self._changes.append(changes_df, labels)

    def has_rows(self) -> bool:
        """Return whether any rows have been appended, using metadata only."""
        return self._changes.loads() > 0

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the merged rows for the distinct `keys`, filtering before the shuffle."""
        matched_df = salted_join(self._changes.read(), keys, [self._key], "left_semi")
        return self._combined(matched_df).selectExpr(*self._shown)

    def fold_if_due(self) -> bool:
        """Compact the changes if there are more than `MAX_LOADS` loads.

        Query results are unaffected. Returns whether the base layer was rewritten.
        """
        if self._changes.loads() <= MAX_LOADS:
            return False
        base_count, recent_count = (
            self._changes.stored([layer]).count() for layer in (_BASE, _RECENT)
        )
        layers = (
            [_BASE, _RECENT]
            if recent_count >= MAX_UNCOMPACTED_RATIO * base_count
            else [_RECENT]
        )
        self._changes.replace(
            self._layer(self._changes.stored(layers), layers[0]), layers
        )
        return _BASE in layers

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self._key).agg(*map(F.expr, self._aggregates))

    def _layer(self, rows: DataFrame, layer: str) -> DataFrame:
        return self._combined(rows).withColumn(_LAYER, F.lit(layer))
