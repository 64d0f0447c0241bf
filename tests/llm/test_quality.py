"""Test statistics against plain Python, and learned rules against known rules and held-out labels."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sample_labelled_texts, read_table
from tallyhouse.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tallyhouse.llm.quality import evaluate_quality, learn_quality_rules, quality_rules
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)

NO_RULES = DecisionList()


def expected_row(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, failed, not failed, None


def test_statistics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, prose(1, 49), prose(1, 50), prose(2, 200_000, "abc")]
    texts += [
        f"{prose(3, 25)} {prose(3, 25)} {prose(4, length)}" for length in (49, 50)
    ]
    texts += ["".join(rng.choices("ab#  \n", k=rng.randrange(200))) for _ in range(200)]
    evaluated_df = evaluate_quality(make_documents_df(spark, texts), NO_RULES)
    assert_rows(
        evaluated_df.drop("text"), [expected_row(*pair) for pair in enumerate(texts)]
    )


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    documents_df = spark.createDataFrame(
        [(None, "a b")] * 2, "doc_id long, text string"
    )
    evaluated_df = evaluate_quality(
        with_conflicting_columns(documents_df, "counts", "n_words", "KEPT"), NO_RULES
    )
    expected = [(None, "mine", 2, False)] * 2
    assert_rows(evaluated_df.select("doc_id", "counts", "n_words", "kept"), expected)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, 0)], [(0, None), (None, 0)]]
)
def test_learns_no_rules_without_both_classes(spark, labels):
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    assert (
        learn_quality_rules(make_documents_df(spark, [prose(0), prose(1)]), labels_df)
        == NO_RULES
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(make_documents_df(spark, []), NO_RULES)
        .select("kept")
        .isEmpty()
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    documents_df = make_documents_df(spark, map(prose, range(30)))
    labels_df = documents_df.select("doc_id", F.lit(1).alias("quality"))
    sampled_df = sample_labelled_texts(
        documents_df.union(documents_df), labels_df.union(labels_df), 10
    )
    assert len({row.doc_id for row in sampled_df.collect()}) == sampled_df.count() == 10


def test_sequential_covering_recovers_known_conjunctions_from_noisy_labels(spark):
    def hash_to_uniform(salt):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1000)) / 1000

    statistics = F.struct(
        *(hash_to_uniform(name).alias(name) for name in ("x", "y", "z", "noise"))
    )
    true_label = ((statistics.x > 0.6) & (statistics.y <= 0.5)) | (statistics.z <= 0.1)
    rules = learn_decision_list(
        spark.range(4000), statistics, true_label != (hash_to_uniform("flip") < 0.02)
    )

    used_statistics = {
        frozenset(c.statistic for c in rule.conditions) for rule in rules.rules[:2]
    }
    assert used_statistics == {frozenset("xy"), frozenset("z")}
    is_misclassified = rules.first_match(statistics).isNotNull() != true_label
    assert spark.range(4000, 8000).where(is_misclassified).count() < 80


def test_returns_first_matching_rule_and_null_for_missing_values(spark):
    rules = DecisionList(
        tuple(Rule((Condition("x", True, threshold),)) for threshold in (5.0, 1.0))
    )
    input_df = spark.createDataFrame(
        [(9.0,), (2.0,), (1.0,), (None,), (float("nan"),)], "x double"
    )
    matches_df = input_df.select(rules.first_match(F.struct("x")))
    assert_rows(
        matches_df, [("x > 5",), ("x > 1",), (None,), (None,), (None,)], ordered=True
    )


def test_rejects_junk_and_keeps_clean_held_out_documents(spark, data_dir):
    documents_df, labels_df = (
        read_table(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels")
    )
    rules = learn_quality_rules(documents_df, labels_df.where("doc_id % 2 = 0"))
    evaluated_df = evaluate_quality(
        documents_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        evaluated_df.where("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[0, False] > 30 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]


def test_evaluation_uses_single_scan_without_shuffle_or_python_udfs(spark, sample):
    plan = get_physical_plan(quality_rules(spark, sample).where("kept"))
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Pandas"))
