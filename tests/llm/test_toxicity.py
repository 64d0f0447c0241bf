"""Test classifier chains against held-out labels. The insults in these tests are made-up words."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.linear_chains import TermPresence, fit_chain, predict_chain
from tallyhouse.llm.toxicity import learn_from_labels, learn_toxicity, score_toxicity
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, insult int, threat int"


@pytest.fixture(scope="module")
def chain(spark):
    flags = [(n % 5 == 0, n % 7 == 0) for n in range(400)]
    texts = [
        prose(n, 40) + " Zorgles!" * insult + " krump" * threat
        for n, (insult, threat) in enumerate(flags)
    ]
    labels = [
        (n, int(insult), None if n % 11 == 0 else int(threat))
        for n, (insult, threat) in enumerate(flags)
    ]
    labels_df = spark.createDataFrame(
        [*labels, labels[0], (None, 1, 1), (400, 0, 0)], LABEL_SCHEMA
    )
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None]), "labels", "insult"
    )
    return learn_toxicity(
        documents_df, with_conflicting_columns(labels_df, "text"), ["insult", "threat"]
    )


def test_detects_insults_regardless_of_case_punctuation_and_position(spark, chain):
    expected = dict.fromkeys([*EDGE_CASE_TEXTS, prose(999, 300_000)], (False, False))
    expected |= {"“ZORGLES”!": (True, False), "krump, zorgles!": (True, True)}
    expected[f"{prose(999, 300_000)} krump"] = (False, True)
    documents_df = with_conflicting_columns(
        make_documents_df(spark, expected), "p_insult", "threat"
    )
    scored_df = score_toxicity(documents_df.union(documents_df), chain)
    assert_rows(
        scored_df.select("insult", "threat"), [*expected.values()] * 2, ordered=True
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_later_classifier_uses_earlier_predictions():
    # Each of 20 terms is frequent among all texts, but too rare among those with a second label.
    num_texts = 2000
    row_indices = np.arange(0, num_texts, 4)
    first_labels = (np.arange(num_texts) % 4 == 0).astype(int)
    labels = np.column_stack(
        [first_labels, np.where(np.arange(num_texts) < 160, first_labels, -1)]
    )
    features = TermPresence(
        num_texts, row_indices, row_indices // 4 % 20, np.ones(len(row_indices))
    )
    classifiers = fit_chain(features, 20, labels, np.arange(num_texts) % 3)
    assert not classifiers[1].term_weights.any()
    assert ((predict_chain(classifiers, features)[:, 1] > 0.5) == first_labels).all()


def test_later_classifier_does_not_rely_on_overfitted_predictions():
    # Each term marks one fold's positives, so it fits training perfectly but does not generalize.
    num_texts = 900
    folds = np.arange(num_texts) % 3
    y_true = (np.arange(num_texts) % 4 == 0).astype(int)
    features = TermPresence(
        num_texts, np.flatnonzero(y_true), folds[y_true == 1], np.ones(y_true.sum())
    )
    labels = np.column_stack([y_true, np.where(np.arange(num_texts) < 24, y_true, -1)])
    probabilities = predict_chain(fit_chain(features, 3, labels, folds), features)
    assert probabilities[y_true == 1, 0].min() > 0.9
    assert probabilities[:, 1].max() < 0.5


@pytest.mark.parametrize(
    ("labels", "expected"), [([], (0.0, 0.0)), ([(0, 0, 1), (1, None, 1)], (0.0, 1.0))]
)
def test_single_class_category_has_constant_score(spark, labels, expected):
    documents_df = make_documents_df(spark, ["", "some words"])
    chain = learn_toxicity(
        documents_df, spark.createDataFrame(labels, LABEL_SCHEMA), ["insult", "threat"]
    )
    assert_rows(
        score_toxicity(documents_df, chain).select("p_insult", "p_threat"),
        [expected] * 2,
    )


def test_empty_input_returns_no_scores(spark, chain):
    assert score_toxicity(make_documents_df(spark, []), chain).collect() == []


def test_separates_toxic_from_clean_held_out_documents(spark, data_dir):
    documents_df, labels_df = (
        read_table(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels")
    )
    chain = learn_from_labels(documents_df, labels_df.filter("doc_id % 4 > 0"))
    held_out_df = labels_df.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "truth")
    scored_df = score_toxicity(documents_df.join(held_out_df, "doc_id"), chain)
    rows = scored_df.select("truth", "toxic", "quality").collect()
    confusion_matrix = Counter((row.truth, row.toxic) for row in rows)
    assert confusion_matrix[0, False] > 200 * confusion_matrix[0, True]
    # Some junk is labelled toxic although garbling has removed every insult from it.
    assert confusion_matrix[1, True] > 15 * confusion_matrix[1, False]
    high_quality_predictions = Counter(
        row.toxic for row in rows if row.truth and row.quality
    )
    assert high_quality_predictions[True] > 30 * high_quality_predictions[False]


def test_benign_terms_in_duplicated_toxic_text_get_zero_weight():
    y_true = (np.arange(3000) < 300).astype(int)
    row_indices = np.append(np.arange(300), np.arange(30))
    term_indices = np.repeat([0, 1], [300, 30])
    (classifier,) = fit_chain(
        TermPresence(3000, row_indices, term_indices, np.ones(330)),
        2,
        y_true[:, None],
        y_true,
    )
    assert classifier.term_weights[0] > 0 == classifier.term_weights[1]


def test_long_near_duplicates_do_not_displace_rare_insults_from_vocabulary(spark):
    long_text = prose(0, 1500, "klmnopqrst")
    rare_insults = ["vuzzle", "wuxxy", "yuzzwy"]
    near_duplicates = [f"{long_text} zorgles {prose(n, 3)}" for n in range(300)]
    toxic_texts = near_duplicates + [
        f"{prose(n, 40)} {rare_insults[n % 3]}" for n in range(300, 360)
    ]
    texts = toxic_texts + [prose(n, 40) for n in range(360, 1000)]
    labels = [(n, int(n < len(toxic_texts)), None) for n in range(len(texts))]
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    chain = learn_toxicity(make_documents_df(spark, texts), labels_df, ["insult"])
    assert set(rare_insults) <= set(chain.vocabulary)
    expected = {
        f"{prose(2000, 40)} {word}": word in rare_insults
        for word in [*rare_insults, "hello"]
    }
    expected[long_text] = False
    scored_df = score_toxicity(make_documents_df(spark, expected), chain)
    assert dict(scored_df.select("text", "insult").collect()) == expected


def test_retains_all_predictive_terms_regardless_of_count(spark):
    insults = sorted(set(prose(0, 2000, "klmnopqrst").split()))[:1200]
    texts = [
        " ".join([prose(n, 40), *insults[n % 60 :: 60] * (n < 600)])
        for n in range(2400)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 600), None) for n in range(2400)], LABEL_SCHEMA
    )
    chain = learn_toxicity(make_documents_df(spark, texts), labels_df, ["insult"])
    weights = dict(zip(chain.vocabulary, chain.links[0].term_weights))
    assert len(insults) == sum(weights.get(word, 0) > 0 for word in insults) == 1200
