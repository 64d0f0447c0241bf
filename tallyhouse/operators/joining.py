"""Joins of large tables on a key that may be duplicated, skewed or null in any of them."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property, reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.skew import explode_salts, assign_salt, sample_fraction
from tallyhouse.scratch import materialize
from tallyhouse.settings import MAX_BROADCAST_KEYS, MIN_HOT_KEY_ROWS, SHUFFLE_PARTITIONS

_SKEW_PEER_THRESHOLD = 10
_MIN_PREFILTER_GAIN = 3

# Minimum sampled row counts, per key and overall, below which estimates may be sampling noise.
_MIN_SAMPLED_ROWS_PER_KEY = 5
_MIN_SAMPLE_SIZE = 200

Join = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class _KeyProfile:
    """Sample-based statistics for the single-column DataFrame `keys`.

    `skewed` is true if the average row shares its non-null key with more than ten other rows.
    Joining unskewed tables produces at most a few times as many rows as the inputs.
    """

    keys: DataFrame
    rows: float = 0
    nulls: float = 0
    skewed: bool = False

    @cached_property
    def large_keys(self) -> DataFrame:
        """Keys that are frequent in the sample, with their estimated row count in `rows`."""
        key_counts = _sample(self.keys).dropna().groupBy(*self.keys.columns).count()
        estimated_rows = F.col("count") / sample_fraction(self.keys.sparkSession)
        frequent_keys = key_counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS_PER_KEY)
        return materialize(
            frequent_keys.select(*self.keys.columns, estimated_rows.alias("rows")),
            lasting=True,
        )


_profile_cache: ContextVar[dict[int, _KeyProfile]] = ContextVar("known_profiles")


@contextmanager
def sampling_once(known: dict | None = None) -> Iterator[None]:
    """Cache key profiles so each table's keys are sampled once for all joins in this context.

    Pass the same `known` dictionary to share the cache across contexts, such as micro-batches.
    """
    token = _profile_cache.set(_profile_cache.get({}) if known is None else known)
    try:
        yield
    finally:
        _profile_cache.reset(token)


def inherit_sample(key: str, subset_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Reuse any cached `key` profile of `parent_df` for `subset_df`, and return `subset_df`.

    No key has more rows in the subset than in its parent, so the same skew handling covers both.
    """
    cache = _profile_cache.get({})
    if profile := cache.get(_plan_hash(parent_df.select(key))):
        cache.setdefault(_plan_hash(subset_df.select(key)), profile)
    return subset_df


class JoinInputs:
    """Named tables to be joined on `key`, together with their sampled key profiles.

    Sampling only affects how rows are distributed, never the join result.
    """

    def __init__(self, key: str, **tables: DataFrame):
        self._key = key
        self._tables = tables
        self._spark = next(iter(tables.values())).sparkSession
        self._profiles = _profiles(
            {name: df.select(key) for name, df in tables.items()}
        )
        self._skewed = [
            name for name, profile in self._profiles.items() if profile.skewed
        ]
        self.skewed = bool(self._skewed)

    @cached_property
    def hottest(self) -> list:
        """The largest hot keys, limited to the number of shuffle partitions.

        This covers every key that could cause an oversized partition.
        """
        if not self.skewed:
            return []
        max_rows = F.array_max(F.map_values("_rows"))
        ranked_keys = self._hot_keys.filter(
            max_rows > MIN_HOT_KEY_ROWS.get(self._spark)
        ).orderBy(max_rows.desc())
        return [
            row[self._key]
            for row in ranked_keys.take(SHUFFLE_PARTITIONS.get(self._spark))
        ]

    def narrowed(self, table_name: str) -> DataFrame:
        """Prefilter a table, keeping at least the rows whose key occurs in all other tables.

        If another input is much smaller, such as a micro-batch, a semi-join on its keys lets Spark
        drop most unmatched rows before any shuffle. Null keys are always dropped.
        """
        df = self._tables[table_name].filter(F.isnotnull(self._key))
        profile = self._profiles[table_name]
        smallest_table = min(self._profiles, key=lambda name: self._profiles[name].rows)
        min_rows = self._profiles[smallest_table].rows
        if profile.rows <= _MIN_PREFILTER_GAIN * min_rows:
            return df
        keys_df = self._tables[smallest_table].select(self._key).distinct()
        if profile.skewed:
            # A shuffled semi-join would send all rows of a hot key to one partition.
            if min_rows > MAX_BROADCAST_KEYS.get(self._spark):
                return df
            keys_df = F.broadcast(keys_df)
        return df.join(keys_df, self._key, "left_semi").select(*df.columns)

    def join(
        self, left: DataFrame, right: DataFrame, how: str, left_table: str
    ) -> DataFrame:
        """Run an `inner` or `left` join. A left join salts null keys if `left_table` has many."""
        if how == "inner" or self._profiles[left_table].nulls <= MIN_HOT_KEY_ROWS.get(
            self._spark
        ):
            return left.join(right, self._key, how)
        key = F.col(self._key)
        num_salts = F.lit(SHUFFLE_PARTITIONS.get(self._spark))
        null_key_salt = assign_salt(left, num_salts).cast(
            left.schema[self._key].dataType
        )
        join_condition = key.isNotNull() & (F.col("_left_key") == F.col("_right_key"))
        joined_df = left.select(key, *left.drop(self._key).columns).withColumn(
            "_left_key", F.coalesce(key, null_key_salt)
        )
        joined_df = joined_df.join(
            right.withColumnRenamed(self._key, "_right_key"), join_condition, how
        )
        return joined_df.drop("_left_key", "_right_key")

    def route(
        self, left: DataFrame, right: DataFrame, regular_join: Join, skew_join: Join
    ) -> DataFrame:
        """Join hot-key rows with `skew_join` and all other rows with `regular_join`."""
        if not self.skewed:
            return regular_join(left, right)
        # Unlike the anti-join, this filter is pushed down, so scans skip files with only these keys.
        not_hottest = F.isnull(self._key) | ~F.col(self._key).isin(self.hottest)
        regular_dfs = (
            self._against_hot(df.filter(not_hottest), "left_anti")
            for df in (left, right)
        )
        hot_dfs = (self._against_hot(df, "left_semi") for df in (left, right))
        return regular_join(*regular_dfs).unionByName(skew_join(*hot_dfs))

    def salted_join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str,
        left_table: str,
        right_tables: Sequence[str] = (),
    ) -> DataFrame:
        """Run an `inner` or `left` join, salting each hot key in proportion to its row count.

        `left_table` and `right_tables` name the inputs that determine each side's key frequencies.
        Each key gets a 2D salt grid in which every left/right row pair matches in exactly one cell.
        """
        if not {left_table, *right_tables} & set(self._skewed):
            return self.join(left, right, how, left_table)
        left, right = (
            self._with_grid(df, left_table, right_tables) for df in (left, right)
        )
        height = F.col("_height")
        width = F.col("_width")
        grid_columns = ("_height", "_width")
        salted_left = left.withColumn("_row", assign_salt(left, height))
        salted_right = right.withColumn(
            "_column", assign_salt(right, width)
        ).withColumn("_found", F.lit(True))
        salted_right = salted_right.withColumn("_row", explode_salts(height))
        grid_df = salted_left.withColumn("_column", explode_salts(width)).join(
            salted_right.drop(*grid_columns), [self._key, "_row", "_column"], how
        )
        joined_df = grid_df.filter(F.col("_found") | (width == 1))
        if how == "left" and set(right_tables) & set(self._skewed):
            # A replicated left row may match in another cell, so find unmatched rows by anti-join.
            right_keys = (
                salted_right.filter(width > 1).select(self._key, "_row").distinct()
            )
            unmatched_df = salted_left.filter(width > 1).join(
                right_keys, right_keys.columns, "left_anti"
            )
            joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        return joined_df.drop(*grid_columns, "_row", "_column", "_found")

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Frequent keys of the skewed tables, with a `_rows` map of estimated counts per table."""
        key_counts = (
            self._profiles[n].large_keys.withColumn("table", F.lit(n))
            for n in self._skewed
        )
        rows_by_table = F.map_from_entries(
            F.collect_list(F.struct("table", "rows"))
        ).alias("_rows")
        return materialize(
            reduce(DataFrame.union, key_counts).groupBy(self._key).agg(rows_by_table)
        )

    @cached_property
    def _few_are_hot(self) -> bool:
        return self._hot_keys.count() <= MAX_BROADCAST_KEYS.get(self._spark)

    def _against_hot(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys = self._hot_keys
        return rows.join(
            F.broadcast(hot_keys) if self._few_are_hot else hot_keys, self._key, how
        )

    def _with_grid(
        self, rows: DataFrame, left_table: str, right_tables: Sequence[str]
    ) -> DataFrame:
        """Add the salt grid's `_height` and `_width`, sized so each cell's output fits one task."""

        def estimate_rows(*table_names: str) -> Column:
            one = F.lit(1.0)
            return prod(
                (F.coalesce(F.col("_rows")[name], one) for name in table_names),
                start=one,
            )

        left_count = estimate_rows(left_table)
        right_count = estimate_rows(*right_tables)
        num_partitions = F.lit(SHUFFLE_PARTITIONS.get(self._spark))
        num_cells = F.least(
            F.ceil(left_count * right_count / MIN_HOT_KEY_ROWS.get(self._spark)),
            num_partitions,
        )
        height = F.least(
            F.ceil(F.sqrt(num_cells * left_count / right_count)), num_cells
        )
        grid_columns = {
            "_height": F.when(F.isnull(self._key), num_partitions)
            .otherwise(height)
            .cast("int"),
            "_width": F.ceil(num_cells / height).cast("int"),
        }
        return self._against_hot(rows, "left").withColumns(grid_columns).drop("_rows")


def _sample(keys: DataFrame) -> DataFrame:
    return keys.sample(fraction=sample_fraction(keys.sparkSession), seed=0)


def _plan_hash(keys: DataFrame) -> int:
    # After column pruning, a table's key projection has the same plan whatever its other columns.
    return keys._jdf.queryExecution().optimizedPlan().semanticHash()


def _profiles(tables: Mapping[str, DataFrame]) -> dict[str, _KeyProfile]:
    """Return each single-column table's key profile, sampling all uncached tables in one query."""
    cache = _profile_cache.get({})
    plan_hashes = {name: _plan_hash(keys_df) for name, keys_df in tables.items()}
    new_profiles = {
        plan_hash: _KeyProfile(tables[name])
        for name, plan_hash in plan_hashes.items()
        if plan_hash not in cache
    }
    if new_profiles:
        samples = (
            _sample(p.keys).select("*", F.lit(plan_hash))
            for plan_hash, p in new_profiles.items()
        )
        sample_df = reduce(DataFrame.union, samples).toDF("key", "plan")
        count = F.col("count")
        fraction = sample_fraction(sample_df.sparkSession)
        counts_by_plan = sample_df.groupBy("plan", "key").count().groupBy("plan")
        for plan_hash, row_count, null_count, pair_count in counts_by_plan.agg(
            F.sum(count),
            sum_or_zero(F.when(F.isnull("key"), count)),
            sum_or_zero(F.when(F.isnotnull("key"), count * (count - 1.0))),
        ).collect():
            is_skewed = pair_count > _SKEW_PEER_THRESHOLD * fraction * max(
                row_count, _MIN_SAMPLE_SIZE
            )
            new_profiles[plan_hash] = _KeyProfile(
                new_profiles[plan_hash].keys,
                row_count / fraction,
                null_count / fraction,
                is_skewed,
            )
        cache.update(new_profiles)
    return {name: cache[plan_hash] for name, plan_hash in plan_hashes.items()}
