"""Query-based enforcement of primary key constraints, which Parquet tables cannot declare."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.skew import salted_join, hot_key_condition
from tallyhouse.scratch import materialize


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of `columns` is null."""
    return reduce(or_, map(F.isnull, columns))


def profile_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting all rows, null-key rows, distinct keys and surplus duplicates."""
    has_null_key = any_null(keys)
    row_count = F.col("copies")
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("copies"))
    return key_counts.agg(
        sum_or_zero(row_count).alias("observed"),
        sum_or_zero(F.when(has_null_key, row_count)).alias("null_key_rows"),
        F.count_if(~has_null_key).alias("distinct_keys"),
        sum_or_zero(F.when(~has_null_key, row_count - 1)).alias("surplus_rows"),
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key that contains a null (`missing`) or is not unique (`duplicate`).

    Identical rows also count as duplicates.
    """
    has_null_key = any_null(keys)
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_stats = row_counts.groupBy(*keys).agg(
        F.when(has_null_key, "missing").otherwise("duplicate").alias("violation"),
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )
    return key_stats.filter(has_null_key | (F.col("row_count") > 1))


def find_conflict_candidates(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows that may equal an incoming row or share its fully non-null key.

    Only one hash per incoming key is needed, so a small load does not shuffle the existing rows.
    """
    lookup_hash = F.when(any_null(keys), F.xxhash64(*incoming_df.columns)).otherwise(
        F.xxhash64(*keys)
    )
    incoming_hashes = materialize(
        incoming_df.select(lookup_hash.alias("_probe")).distinct()
    )
    return existing_df.join(
        incoming_hashes, lookup_hash == F.col("_probe"), "left_semi"
    )


def validate_inserts(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return distinct incoming rows not seen in previous loads, with a rejection `reason`.

    `existing_df` holds previously processed rows and their `reason`. The reason is `missing_key`
    if a key column is null, `key_taken` if a loaded row has the key, `key_contested` if another
    incoming or rejected row has it, and null for an accepted row.
    """
    new_df = salted_join(
        incoming_df.distinct(), existing_df, incoming_df.columns, "left_anti"
    )
    key_counts = (
        new_df.select(*keys, F.lit(False).alias("_taken"))
        .unionByName(existing_df.select(*keys, F.isnull("reason").alias("_taken")))
        .groupBy(*keys)
        .agg(F.count("*").alias("_claims"), F.bool_or("_taken").alias("_taken"))
    )
    conflicting_keys = key_counts.filter(F.col("_claims") > 1)
    reason = (
        F.when(any_null(keys), "missing_key")
        .when(F.col("_taken"), "key_taken")
        .when(F.col("_claims").isNotNull(), "key_contested")
    )
    joined_df = salted_join(
        new_df, conflicting_keys, keys, hot=hot_key_condition(incoming_df, *keys)
    )
    return joined_df.select(*incoming_df.columns, reason.alias("reason"))
