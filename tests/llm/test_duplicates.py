"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.definitions import load_definition
from tallyhouse.llm import duplicates
from tallyhouse.llm.duplicates import drop_near_duplicates, group_near_duplicates
from tallyhouse.llm.minmax import MinMaxHasher
from tallyhouse.settings import MAX_BROADCAST_KEYS
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)


def find_duplicates_brute_force(texts, width):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus of deduplication edge cases.

    It includes a large group near the similarity threshold, a long chain of transitive matches,
    exact duplicates, documents sharing boilerplate, and `EDGE_CASE_TEXTS`.
    """
    rng = random.Random(0)
    chain_words = prose(1, 400).split()
    long_text = prose(5, 60_000)
    texts = [
        apply_random_edits(prose(0, 60), rng.randint(1, 5), rng) for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        prose(2).upper(),
        *[prose(2)] * 60,
        long_text,
        f"{long_text} end",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [f"{prose(3, 60)} {prose(100 + n, rng.randint(5, 30))}" for n in range(60)]
    texts += ["p q r s t", "p q r s t u", "k l m n", "k l m n o"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "block_documents"), [(2, 8), (5, 512)])
def test_matches_brute_force_regardless_of_tile_size(
    spark, as_if_large, width, block_documents
):
    texts = make_edge_case_corpus()
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "size", "group", "kept", "digest"
    )
    grouped_df = group_near_duplicates(
        documents_df, MinMaxHasher(width), block_documents
    )
    assert_rows(grouped_df, find_duplicates_brute_force(texts, width))


def test_sample_documents_match_reference_sql(spark, sample):
    grouped_df = duplicates.near_duplicates(spark, sample)
    assert_matches_sql(grouped_df, sample, load_definition("near_duplicates"))


def test_shuffle_volume_is_linear_for_large_group_and_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(0)
    shuffle_counts = []
    original_merges = duplicates._merges

    def spy_on_merges(tiles_df, *args):
        shuffle_counts.append(tiles_df.count())
        return original_merges(tiles_df, *args)

    monkeypatch.setattr(duplicates, "_merges", spy_on_merges)
    texts = [f"{apply_random_edits(prose(0, 200), 1, rng)} {n}" for n in range(1000)]
    texts += [f"{prose(1, 70)} {prose(100 + n, 30)}" for n in range(1000)]
    grouped_df = group_near_duplicates(
        make_documents_df(spark, texts), block_documents=32
    )
    assert grouped_df.filter("kept").count() == 1001
    assert sum(shuffle_counts) < 1.2 * len(texts)


def test_outliers_do_not_reshuffle_large_group_for_every_band(spark, monkeypatch):
    rng = random.Random(0)
    shuffle_counts = []
    original_merges = duplicates._merges

    def spy_on_merges(tiles_df, *args):
        shuffle_counts.append(tiles_df.count())
        return original_merges(tiles_df, *args)

    monkeypatch.setattr(duplicates, "_merges", spy_on_merges)
    # The lowest IDs are outliers just below the similarity threshold with the main group. Some are
    # distinct, and others are near duplicates of each other.
    prefix = " ".join(prose(0, 200).split()[:174])
    texts = [f"{prefix} {prose(100 + n, 26)}" for n in range(100)]
    texts += [f"{prefix} {prose(1, 26)} {n}" for n in range(5)]
    texts += [f"{apply_random_edits(prose(0, 200), 1, rng)} {n}" for n in range(500)]
    grouped_df = group_near_duplicates(
        make_documents_df(spark, texts), MinMaxHasher(2), 32
    )
    assert_rows(grouped_df, find_duplicates_brute_force(texts, 2))
    assert sum(shuffle_counts) < 2.5 * len(texts)


def test_shingle_counts_have_one_row_per_tile_and_shingle(spark):
    rows = [(n, n % 2, [*range(100), 1000 + n, 2000 + n // 2]) for n in range(50)]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, tile long, shingles array<long>"
    )
    assert duplicates._count_documents_per_shingle(shingles_df).count() == 2 * (
        100 + 25 + 25
    )
    assert_rows(
        duplicates._count_exclusive_shingles(shingles_df), [(n, 1) for n in range(50)]
    )


def test_filters_by_doc_id_without_shuffling(spark, as_if_large):
    documents_df = make_documents_df(spark, ["text"] * 200).withColumn(
        "task", F.spark_partition_id()
    )
    filtered_df = duplicates._filter_by_doc_ids(
        documents_df, spark.range(0, 200, 10).toDF("doc_id")
    )
    same_partition_df = filtered_df.select(
        "doc_id", F.col("task") == F.spark_partition_id()
    )
    assert_rows(same_partition_df, [(n, True) for n in range(0, 200, 10)])


def test_matches_brute_force_with_small_batches_and_ids_over_broadcast_limit(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    configure(MAX_BROADCAST_KEYS.name, 0)
    texts = make_edge_case_corpus()
    grouped_df = group_near_duplicates(
        make_documents_df(spark, texts), MinMaxHasher(2), 16
    )
    assert_rows(grouped_df, find_duplicates_brute_force(texts, 2))


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (3, prose(0)),
        (1, prose(0)),
        (1, prose(0)),
        (None, prose(1)),
        (4, None),
        (5, None),
    ]
    rows += [(6, "a"), (6, prose(2))]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "row", "kept"
    )
    expected = [(1, prose(0)), (4, None), (5, None), (6, prose(2))]
    assert_rows(
        drop_near_duplicates(documents_df), [(*row, "mine", "mine") for row in expected]
    )


def test_empty_input_has_no_groups(spark):
    assert (
        group_near_duplicates(make_documents_df(spark, []))
        .select("component_id")
        .isEmpty()
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHasher(shingle_words=1, bands=1000, band_size=8)
    texts = [" ".join(map(str, range(start, start + 300))) for start in (0, 100)]
    left_signature, right_signature = hasher.signatures(hasher.sets(pa.array(texts)))
    min_matches, max_matches = np.split(left_signature == right_signature, 2)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.03
    )
    assert (min_matches & max_matches).mean() == pytest.approx(0.25, abs=0.03)


@pytest.mark.parametrize("size", [5, 100])
def test_pairs_at_similarity_threshold_collide_in_at_least_one_band(size):
    hasher = MinMaxHasher(shingle_words=1)
    subset_texts, superset_texts = (
        pa.array(
            [" ".join(f"{pair}.{n}" for n in range(num_words)) for pair in range(3000)]
        )
        for num_words in (size * 4 // 5, size)
    )
    collisions = hasher.buckets(hasher.sets(subset_texts)) == hasher.buckets(
        hasher.sets(superset_texts)
    )
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
