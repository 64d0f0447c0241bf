"""Test that the mixing exponent meets its target and that sampling fills each source's quota."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import MixTarget, mix_sources, source_mixing
from tests.comparing import assert_rows
from tests.llm.texts import prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SIZES = np.array([100.0, 900.0, 9000.0])
ONE_EACH = np.ones(3)


def compute_mixing_weights(exponent, sizes=SIZES):
    return sizes**exponent / (sizes**exponent).sum()


@pytest.fixture
def skewed(spark):
    """Return documents of 1 to 9 tokens from a large, a medium and a small (null) source."""
    source = F.when(F.col("id") < 5000, "hot").when(F.col("id") < 5800, "middling")
    return spark.range(6000).select(
        F.col("id").alias("doc_id"),
        source.alias("source"),
        (F.col("id") % 9 + 1).alias("size"),
    )


def test_exponent_matches_target_entropy():
    weights = compute_mixing_weights(
        MixTarget(entropy=0.8, max_epochs=100).exponent(SIZES, ONE_EACH)
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(3))


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = compute_mixing_weights(
        MixTarget(max_epochs=3, budget=0.5).exponent(SIZES, ONE_EACH)
    )
    assert weights[0] * 0.5 * SIZES.sum() / SIZES[0] == pytest.approx(3)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert MixTarget(entropy=0.1).exponent(SIZES, ONE_EACH) == 1


def test_grouping_equal_sized_sources_gives_same_exponent():
    target = MixTarget(entropy=0.9, max_epochs=100)
    sizes = np.array([100.0, 100.0, 9000.0])
    grouped_exponent = target.exponent(sizes[1:], np.array([2.0, 1.0]))
    assert grouped_exponent == pytest.approx(target.exponent(sizes, ONE_EACH))


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=2, budget=3)


def test_each_source_fills_quota_with_evenly_spread_epochs(
    skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "_BLOCKS_PER_RANGE", 8)
    target = MixTarget(entropy=0.9, max_epochs=10, budget=1.5)
    sampled_rows = mix_sources(
        skewed, target, F.col("size"), block_documents=16
    ).collect()
    sizes = dict(skewed.groupBy("source").sum("size").collect())
    weights = dict(
        zip(
            sizes,
            compute_mixing_weights(
                sampled_rows[0].exponent, np.array(list(sizes.values()))
            ),
        )
    )

    for source, weight in weights.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        quota = weight * 1.5 * sum(sizes.values())
        assert source_rows[0].weight == pytest.approx(weight)
        assert 0 <= round(quota) - sum(row.size for row in source_rows) < 9
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        full_epochs = int(quota // sizes[source])
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
        first_quarter_tokens = sum(
            row.size for row in source_rows if row.position < 0.25
        )
        assert first_quarter_tokens == pytest.approx(quota / 4, rel=0.1)


def test_each_epoch_reshuffles_whole_blocks(skewed):
    two_epoch_target = MixTarget(entropy=0, budget=2)
    sampled_rows = (
        mix_sources(skewed, two_epoch_target, F.col("size"), 16)
        .filter("source = 'hot'")
        .collect()
    )
    first_epoch, second_epoch = (
        {r.doc_id: r.position for r in sampled_rows if r.epoch == epoch}
        for epoch in (0, 1)
    )
    blocks = sorted(
        {(first_epoch[doc_id], second_epoch[doc_id]) for doc_id in first_epoch}
    )
    assert (
        len(blocks) == len(set(first_epoch.values())) == len(set(second_epoch.values()))
    )
    assert max(first_epoch.values()) < min(second_epoch.values())
    assert blocks != sorted(blocks, key=lambda positions: positions[1])


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    def sample_doc_ids(df, seed):
        sampled_df = mix_sources(
            df, MixTarget(max_epochs=1, budget=0.5), F.col("size"), seed=seed
        )
        return sorted(row.doc_id for row in sampled_df.collect())

    baseline_ids = sample_doc_ids(skewed, 0)
    assert len(set(baseline_ids)) == len(baseline_ids)
    assert (
        sample_doc_ids(skewed.repartition(5), 0)
        == baseline_ids
        != sample_doc_ids(skewed, 1)
    )


def test_proportional_mix_preserves_edge_case_rows(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, None, "x"), (2, "a", None)]
    rows += [(3, "", prose(0, 100_000))]
    documents_df = spark.createDataFrame([*rows, (4, "no words", " ")], DOCUMENT_SCHEMA)
    conflicting_df = with_conflicting_columns(
        documents_df, "weight", "draw", "tokens", "row", "passes"
    )
    sampled_df = mix_sources(conflicting_df, MixTarget(entropy=0))
    actual_df = sampled_df.select("doc_id", "source", "text", "draw", "row", "epoch")
    assert_rows(actual_df, [(*row, "mine", "mine", 0) for row in rows])
    assert dict(sampled_df.dtypes)["weight"] == "double"


def test_empty_input_returns_empty_sample(spark):
    assert (
        mix_sources(spark.createDataFrame([], DOCUMENT_SCHEMA))
        .select("epoch")
        .isEmpty()
    )


def test_flattens_source_distribution_of_sample_data(spark, sample):
    sampled_df = source_mixing(spark, sample)
    weights = sampled_df.select("source", "weight", "exponent").distinct().collect()
    assert 0 < weights[0].exponent < 1
    assert sum(row.weight for row in weights) == pytest.approx(1)
