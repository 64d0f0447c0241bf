"""Salting and semi-join pruning may change data distribution but must not change join results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joining
from tallyhouse.operators.joining import JoinInputs, sampling_once
from tallyhouse.operators.skew import salted_join, find_hot_values, skew_aware_join
from tallyhouse.settings import MAX_BROADCAST_KEYS, MIN_HOT_KEY_ROWS
from tests.comparing import assert_rows, get_physical_plan


def make_skewed_df(spark, num_rows, hot_rows=0):
    """Build `num_rows` rows where the first `hot_rows` share key -1 and the rest have unique keys."""
    key = F.when(F.col("id") < hot_rows, -1).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=24).select(key.alias("key"))


def test_sampling_detects_hot_key_with_default_settings(spark):
    assert find_hot_values(
        make_skewed_df(spark, 150_000, hot_rows=50_000), F.col("key")
    ) == [-1]
    assert (
        find_hot_values(make_skewed_df(spark, 150_000, hot_rows=5_000), F.col("key"))
        == []
    )


def test_identically_ordered_tables_are_not_flagged_as_skewed(spark):
    uniform_df = make_skewed_df(spark, 150_000)
    skewed_df = make_skewed_df(spark, 150_000, hot_rows=5_000)
    assert not JoinInputs("key", left=uniform_df, right=uniform_df).skewed
    assert JoinInputs("key", left=uniform_df, right=skewed_df).skewed


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark, 3000, hot_rows=2000)
    joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row["count"] for row in rows) == [1] * 1000 + [2000] * 2000
    assert len({row.task for row in rows if row.key == -1}) > 2


def test_salted_lookup_join_is_null_safe(spark):
    df = spark.createDataFrame([(None,), (1,), (2,)], "key int")
    summary_df = spark.createDataFrame(
        [(None, "unknown"), (1, "one")], "key int, label string"
    )
    assert_rows(
        salted_join(df, summary_df, ["key"]), [(None, "unknown"), (1, "one"), (2, None)]
    )


@pytest.fixture
def sides(spark):
    """Return two DataFrames with matched and unmatched keys, hot on either or both sides."""

    def make_df(column_name, row_counts):
        rows = [
            (key, i // 2) for key, count in row_counts.items() for i in range(count)
        ]
        return spark.createDataFrame(rows, ["key", column_name])

    return (
        make_df(
            "left",
            {"both": 60, "left": 60, "right": 1, "left only": 60, "one": 1, "lone": 1},
        ),
        make_df(
            "right", {"both": 60, "left": 1, "right": 60, "right only": 60, "one": 1}
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("withheld", ["nothing", "right"])
def test_salted_join_matches_unsalted_join(sides, as_if_large, how, withheld):
    left, right = sides
    inputs = JoinInputs("key", left=left, right=right)
    right = right.filter(F.col("key") != withheld)
    joined_df = inputs.salted_join(left, right, how, "left", ["right"])
    assert_rows(joined_df, left.join(right, "key", how).collect())


def test_salted_join_distributes_hot_keys_from_either_side(sides, as_if_large):
    left, right = sides
    inputs = JoinInputs("key", left=left, right=right)
    joined_df = inputs.salted_join(left, right, "inner", "left", ["right"])
    partition_counts = Counter(
        key for key, _ in set(joined_df.select("key", F.spark_partition_id()).collect())
    )
    assert (
        min(
            partition_counts["both"],
            partition_counts["left"],
            partition_counts["right"],
        )
        > 2
    )


def test_route_applies_skew_handling_only_to_hot_keys(sides, as_if_large):
    def make_flagged_join(is_guarded):
        return lambda left, right: left.join(right, "key").withColumn(
            "guarded", F.lit(is_guarded)
        )

    left, right = sides
    inputs = JoinInputs("key", left=left, right=right)
    joined_df = inputs.route(
        left, right, make_flagged_join(False), make_flagged_join(True)
    )
    assert_rows(joined_df.drop("guarded"), left.join(right, "key").collect())
    hot_keys_df = joined_df.filter("guarded").select("key").distinct()
    assert_rows(hot_keys_df, [("both",), ("left",), ("right",)])


def test_many_hot_keys_are_salted_in_proportion_to_row_count(
    spark, as_if_large, configure
):
    configure(MIN_HOT_KEY_ROWS.name, 20)
    key = F.when(F.col("id") < 100_000, F.col("id") % 1000).otherwise(
        F.col("id") % 50 + 1000
    )
    left = spark.range(100_750).select(key.alias("key"), "id")
    right = spark.range(1050).select(F.col("id").alias("key"))
    joined_df = JoinInputs("key", left=left, right=right).salted_join(
        left, right, "inner", "left"
    )
    rows = joined_df.select("key", F.spark_partition_id()).collect()
    partition_counts = Counter(key for key, _ in set(rows))
    assert len(rows) == 100_750
    assert sum(partition_counts[key] > 1 for key in range(1000)) > 990
    assert max(partition_counts.values()) == 5
    assert {partition_counts[key] for key in range(1000, 1050)} == {1}


def test_hot_keys_are_not_broadcast_above_limit(sides, as_if_large, configure):
    configure(MAX_BROADCAST_KEYS.name, 2)
    left, right = sides
    inputs = JoinInputs("key", left=left, right=right)
    joined_df = inputs.salted_join(left, right, "left", "left", ["right"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_rows(joined_df, left.join(right, "key", "left").collect())


@pytest.mark.parametrize("hot_rows", [0, 500])
def test_null_join_keys_are_distributed_and_unmatched(spark, as_if_large, hot_rows):
    right = make_skewed_df(spark, 1000)
    null_keys_df = spark.range(500, numPartitions=24).select(F.lit(None).cast("long"))
    left = make_skewed_df(spark, 1000, hot_rows).union(null_keys_df)
    inputs = JoinInputs("key", left=left, right=right)
    joined_df = inputs.salted_join(
        left, right.withColumn("found", F.lit(1)), "left", "left"
    )
    rows = joined_df.select("*", F.spark_partition_id()).collect()
    unmatched = [row for row in rows if row.key is None]
    assert [row.found for row in unmatched] == [None] * 500
    assert len(set(unmatched)) > 2


def test_only_much_larger_table_is_pruned(spark, as_if_large):
    small_df = make_skewed_df(spark, 100)
    similar_df = make_skewed_df(spark, 200)
    large_df = make_skewed_df(spark, 5000)
    inputs = JoinInputs("key", small=small_df, similar=similar_df, large=large_df)
    for name, expected_count in (("small", 100), ("similar", 200)):
        assert "Join" not in get_physical_plan(inputs.narrowed(name))
        assert inputs.narrowed(name).count() == expected_count
    assert inputs.narrowed("large").count() == 100


def test_skewed_table_is_pruned_only_by_broadcast_join(spark, as_if_large, configure):
    inputs = JoinInputs(
        "key",
        small=make_skewed_df(spark, 100),
        large=make_skewed_df(spark, 5000, hot_rows=2000),
    )
    assert "BroadcastHashJoin" in get_physical_plan(inputs.narrowed("large"))
    configure(MAX_BROADCAST_KEYS.name, 99)
    assert "Join" not in get_physical_plan(inputs.narrowed("large"))


def test_each_table_is_sampled_once_per_run(spark, sample, monkeypatch):
    sample_calls = []
    original_sample = joining._sample
    monkeypatch.setattr(
        joining, "_sample", lambda keys: sample_calls.append(1) or original_sample(keys)
    )
    path = f"{sample}/user_session_channel.parquet"
    with sampling_once():
        JoinInputs("sessionid", sessions=spark.read.parquet(path))
        JoinInputs("sessionid", users=spark.read.parquet(path).drop("channel"))
    assert len(sample_calls) == 1
    JoinInputs("sessionid", sessions=spark.read.parquet(path))
    assert len(sample_calls) == 2
