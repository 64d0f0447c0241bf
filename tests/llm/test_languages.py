"""Test code lengths against a reference PPM coder and predictions against held-out labels."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import context_trees
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.languages import identify_languages, language_id, learn_languages
from tests.comparing import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

MODEL_ORDER = 3
LETTERS = {"aa": "abcdé", "bb": "cdefß"}
TRAINING_DATA = [
    (lang, prose(n, 60, LETTERS[lang])) for lang in LETTERS for n in range(8)
]


def get_byte_contexts(text):
    """Return a (longest context, byte) pair for each byte of the normalized `text`."""
    padded = b"\xff" * MODEL_ORDER + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    )
    return [
        (padded[i - MODEL_ORDER : i], padded[i])
        for i in range(MODEL_ORDER, len(padded))
    ]


@cache
def textbook_tree(language, training):
    tree = defaultdict(Counter)
    for context, byte in (
        pair
        for lang, t in training
        if lang == language
        for pair in get_byte_contexts(t)
    ):
        for start in range(MODEL_ORDER + 1):
            tree[context[start:]][byte] += 1
    return tree


def compute_reference_bits(language, text, training=TRAINING_DATA):
    tree = textbook_tree(language, tuple(training))
    bits = 0.0
    for context, byte in get_byte_contexts(text):
        excluded = set()
        for counts in filter(
            None, (tree[context[start:]] for start in range(MODEL_ORDER + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples(spark):
    invalid_rows = [(None, "zzz"), ("aa", None), ("cc", "")]
    return spark.createDataFrame(
        TRAINING_DATA + invalid_rows, "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(examples):
    return learn_languages(
        with_conflicting_columns(examples, "gram", "count"), MODEL_ORDER
    )


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_code_lengths_match_reference_for_any_window_size(model, monkeypatch, window):
    monkeypatch.setattr(context_trees, "_WINDOW_BYTES", window)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(99, 50, "abcdefé"),
        TRAINING_DATA[0][1].upper(),
    ]
    expected = [
        [compute_reference_bits(language, text) for language in LETTERS]
        for text in texts
    ]
    assert list(model.trees) == list(LETTERS)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"abc", b"zzz", b"zab", b"\xff\xff\xff"])
def test_context_tree_probabilities_sum_to_one(model, context):
    tree = model.trees["aa"]
    ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
    assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_grams": 0}], ids=["broadcast", "joined"]
)
def test_rare_ngrams_in_large_corpus_have_exact_code_lengths(spark, options):
    training = [
        (lang, prose(n, 6000, LETTERS[lang])) for lang in LETTERS for n in range(8)
    ]
    training += [("aa", "quixotry"), ("bb", "jumpy")]
    assert all(
        sum(len(t) for lang, t in training if lang == language) > 200_000
        for language in LETTERS
    )
    training_df = spark.createDataFrame(training, "lang string, text string")
    texts = [*EDGE_CASE_TEXTS, "quixotry", "jumpy", prose(99, 50, "abcdefé")] * 2
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "bits", "key"
    )
    predictions_df = identify_languages(
        documents_df, learn_languages(training_df, MODEL_ORDER, **options)
    )

    def compute_expected_prediction(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0, 0.0
        bits = {
            language: compute_reference_bits(language, text, training)
            for language in LETTERS
        }
        best = min(bits, key=bits.get)
        return (
            best,
            1 / sum(2 ** (bits[best] - other) for other in bits.values()),
            bits[best],
        )

    expected = [
        (doc_id, "mine", *compute_expected_prediction(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        predictions_df.select("doc_id", "key", "lang_pred", "score", "bits"), expected
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = f"{prose(0, 5000, LETTERS['aa'])} {prose(0, 500_000, LETTERS['bb'])}"
    expected = {
        None: "und",
        "": "und",
        "12 …\U0001f514": "und",
        "ABBA": "aa",
        mixed_text: "bb",
    }
    documents_df = with_conflicting_columns(
        make_documents_df(spark, expected), "score", "lang"
    )
    predictions = (
        identify_languages(documents_df.union(documents_df), model)
        .drop("text")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [*expected.values()] * 2
    assert all(
        0.5 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in predictions
    )


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_df = spark.createDataFrame(
        [("yy", "same"), ("xx", "same")], "lang string, text string"
    )
    predictions_df = identify_languages(tied_df, learn_languages(tied_df))
    assert_rows(predictions_df.select("lang_pred", "score"), [("xx", 0.5)] * 2)
    with pytest.raises(ValueError, match="more than 1"):
        learn_languages(tied_df, max_languages=1)


def test_handles_empty_inputs(spark, examples, model):
    predictions_df = identify_languages(
        make_documents_df(spark, ["abc"]), learn_languages(examples.limit(0))
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_predicts_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    documents_df = read_table(spark, sample, "documents")
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 4 = 2")
    mislabelled_df = documents_df.withColumn(
        "lang", F.when(is_held_out, "leaked").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        language_id(spark, str(tmp_path))
        .join(documents_df, "doc_id")
        .filter("held_out")
    )
    outcomes = Counter(row.lang_pred == row.lang for row in predictions_df.collect())
    assert outcomes.total() == documents_df.filter(is_held_out).count()
    assert outcomes[True] >= 0.98 * outcomes.total()
