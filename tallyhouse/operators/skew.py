"""Hot key detection and salted joins for skewed data.

Skew handling costs at least one shuffle, so it is applied only when a sample shows skew. Sampling
only affects how rows are distributed, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.settings import MIN_HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Expected sample size for a key at the hot threshold, which estimates its row count to about 7%.
_SAMPLED_ROWS_PER_HOT_KEY = 200
_SALT = "_salt"


def sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect every hot key (1% by default)."""
    return _SAMPLED_ROWS_PER_HOT_KEY / max(
        MIN_HOT_KEY_ROWS.get(spark), _SAMPLED_ROWS_PER_HOT_KEY
    )


def find_hot_values(df: DataFrame, key: Column) -> list:
    """Return the values of `key` that would each cause an oversized shuffle partition.

    A value is hot if its row count exceeds both the total divided by `spark.sql.shuffle.partitions`
    and `spark.tallyhouse.minHotKeyRows`, so there are fewer hot values than partitions.
    """
    spark = df.sparkSession
    fraction = sample_fraction(spark)
    sample_df = df.sample(fraction=fraction, seed=0)
    key_counts = sample_df.groupBy(key.alias("value")).agg(F.count("*").alias("size"))
    avg_partition_rows = key_counts.agg(
        F.sum("size") / SHUFFLE_PARTITIONS.get(spark)
    ).scalar()
    threshold = F.greatest(
        avg_partition_rows, F.lit(MIN_HOT_KEY_ROWS.get(spark) * fraction)
    )
    return [row.value for row in key_counts.filter(F.col("size") > threshold).collect()]


def can_have_hot_keys(df: DataFrame, row_count: int) -> bool:
    """Return whether `df`, given its known `row_count`, is large enough to sample for hot keys."""
    return row_count > MIN_HOT_KEY_ROWS.get(df.sparkSession)


def hot_key_condition(df: DataFrame, *keys: str) -> Column | None:
    """Return a non-nullable condition matching the hot keys of `df`, or None if there are none."""
    key_hash = F.xxhash64(*keys)
    hot_hashes = find_hot_values(df, key_hash)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Column | None = None,
) -> DataFrame:
    """Join `df` to `summary_df`, which has few rows per key, using null-safe equality.

    Rows matching `hot` are salted across all partitions, with their summary replicated per salt.
    """
    if hot is not None:
        num_salts = F.when(hot, SHUFFLE_PARTITIONS.get(df.sparkSession)).otherwise(1)
        df = df.withColumn(_SALT, assign_salt(df, num_salts))
        summary_df = summary_df.withColumn(_SALT, explode_salts(num_salts))
        return salted_join(df, summary_df, [*keys, _SALT], how).drop(_SALT)
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def skew_aware_join(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `salted_join` with the hot keys detected in `df`, which should be cheap to read twice."""
    return salted_join(df, summary_df, keys, how, hot_key_condition(df, *keys))


def salted_join_by_counts(
    df: DataFrame, summary_df: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Run an inner `salted_join`, taking hot keys from the counts in a materialized `summary_df`.

    `count_column` holds each key's row count in `df`, so no sampling is needed. With N partitions,
    fewer than N keys can exceed the average partition size, so salting the N largest is enough.
    """
    spark, key_hash = df.sparkSession, F.xxhash64(key)
    ranked_keys = summary_df.filter(
        F.col(count_column) > MIN_HOT_KEY_ROWS.get(spark)
    ).orderBy(F.desc(count_column))
    hot_hashes = [
        row[0]
        for row in ranked_keys.select(key_hash).take(SHUFFLE_PARTITIONS.get(spark))
    ]
    return salted_join(
        df,
        summary_df.drop(count_column),
        [key],
        "inner",
        key_hash.isin(hot_hashes) if hot_hashes else None,
    )


def assign_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt in `[0, num_salts)` for each row, deterministic across task retries.

    The salt hashes the row's values and its partition ID, so exact duplicates are distributed too.
    """
    row_hash = F.hash(F.spark_partition_id(), *df.columns)
    return F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row once for each salt in `[0, num_salts)`."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))
