"""Toxicity scoring with a chain of linear classifiers trained on labelled documents.

Spark extracts terms, counts them by label and selects the informative ones. The chain is fitted on
those features of a bounded sample. Scoring a corpus takes a single scan without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import linear_chains
from tallyhouse.llm.corpus import sample_labelled_texts, read_table
from tallyhouse.llm.duplicates import group_near_duplicates
from tallyhouse.llm.linear_chains import ChainClassifier, TermPresence
from tallyhouse.llm.tasks import (
    map_texts,
    broadcast_model,
    iter_slices,
    split_words,
    sanitize_text,
)
from tallyhouse.scratch import materialize, make_unique_name
from tallyhouse.shipping import ship_library

_STEM_LETTERS = (4, 6)

# Term density is occurrences per passage of this many words. The passage count is incremented by
# one so that every text counts as at least one passage.
_PASSAGE_WORDS = 200


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for junk and then for toxicity, and flag the toxic ones."""
    docs_df = read_table(spark, source, "documents")
    chain = learn_from_labels(docs_df, read_table(spark, source, "labels"))
    scored_df = score_toxicity(docs_df, chain)
    return scored_df.select(
        "doc_id", "toxic", "p_toxic", "p_junk", (~F.col("toxic")).alias("kept")
    )


@dataclass(frozen=True)
class ToxicityChain:
    """Classifier chain over `vocabulary`, with one classifier per category, in order."""

    categories: list[str]
    vocabulary: list[str]
    links: list[ChainClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a list of per-category probabilities for each text."""
        probs = linear_chains.predict_chain(
            self.links, _extract_term_presence(texts, self.vocabulary)[1]
        )
        return pa.array(list(probs), pa.list_(pa.float64()))


def learn_from_labels(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityChain:
    """Train a chain that predicts `junk`, then `toxic`, from `quality` and `toxic` labels."""
    is_junk = (~F.col("quality").cast("boolean")).alias("junk")
    return learn_toxicity(
        docs_df, labels_df.select("doc_id", is_junk, "toxic"), ["junk", "toxic"]
    )


def learn_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    n_folds: int = 4,
) -> ToxicityChain:
    """Train a classifier chain on the binary `categories` columns of `labels_df`, in that order.

    Training uses at most `max_examples` labelled documents (see `sample_labelled_texts`) and all
    informative terms for each category. Identical texts are deduplicated. Near-duplicates share a
    fold, and those with identical labels have a combined weight of one. A null label excludes the
    example from that category only. A category with no positive examples gets probability 0; one
    with only positive examples gets probability 1.
    """
    ship_library(docs_df.sparkSession)
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_exprs = (
        F.col(category).cast("boolean").cast("int") for category in categories
    )
    sample_df = sample_labelled_texts(
        docs_df,
        labels_df.select("doc_id", *label_exprs).toDF("doc_id", *label_cols),
        max_examples,
    )
    labels_agg = F.array(*(F.coalesce(F.max(c), F.lit(-1)) for c in label_cols)).alias(
        "labels"
    )
    examples_df = _with_sample_weights(
        sample_df.groupBy(sanitize_text("text").alias("text")).agg(labels_agg)
    )
    vocabulary = _select_informative_terms(examples_df, len(categories))

    def vectorize(texts: pa.Array) -> pa.Array:
        presence = _extract_term_presence(texts, vocabulary)[1]
        offsets = np.searchsorted(presence.rows, np.arange(presence.size + 1))
        pairs = pa.StructArray.from_arrays(
            [presence.terms, presence.densities], ["term", "density"]
        )
        return pa.ListArray.from_arrays(offsets, pairs)

    terms = map_texts("text", "array<struct<term: long, density: double>>", vectorize)
    features_df = examples_df.select(
        "doc_id", "component_id", "share", "labels", terms.alias("terms")
    )
    table = features_df.toArrow().sort_by("doc_id")
    columns = (
        pc.list_parent_indices(table["terms"]),
        *pc.list_flatten(table["terms"]).flatten(),
    )
    features = TermPresence(len(table), *(column.to_numpy() for column in columns))
    labels = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    fold_ids = table["component_id"].to_numpy() % n_folds
    sample_weights = table["share"].to_numpy()
    classifiers = linear_chains.fit_chain(
        features, len(vocabulary), labels, fold_ids, sample_weights
    )
    return ToxicityChain(list(categories), vocabulary, classifiers)


def score_toxicity(
    docs_df: DataFrame,
    chain: ToxicityChain,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a `p_<category>` probability column and a `<category>` flag for each category.

    A category is flagged when its probability is at least `threshold`. Null or empty text is scored
    as having no informative terms. Long texts are scored in full, without truncation.

    Rows are scored independently, including duplicates and null IDs. Empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten; others are kept.
    """
    chain_bc = broadcast_model(docs_df.sparkSession, chain)
    probs_col = make_unique_name("probabilities")
    probs = map_texts(
        text_col, "array<double>", lambda texts: chain_bc.value.predict(texts)
    )
    new_cols = {}
    for i, category in enumerate(chain.categories):
        new_cols |= {
            f"p_{category}": F.col(probs_col)[i],
            category: F.col(probs_col)[i] >= threshold,
        }
    return docs_df.withColumn(probs_col, probs).withColumns(new_cols).drop(probs_col)


def _extract_term_presence(
    texts: pa.Array, vocabulary: list[str] | None = None
) -> tuple[pa.Array, TermPresence]:
    """Return the terms and a sparse document-term matrix, sorted by row.

    Terms are lowercased runs of letters or runs of other visible characters. All observed terms are
    used unless `vocabulary` is given. Long terms also yield prefix stems, such as `insult…`,
    which let the chain generalise to unseen word forms.
    """
    words, word_indices, word_counts = split_words(texts)
    token_lists = pc.utf8_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", r" \0 ")
    )
    tokens, word_ids = (
        token_lists.flatten().cast(pa.string()),
        pc.list_parent_indices(token_lists).to_numpy(),
    )
    lengths = pc.utf8_length(tokens).to_numpy()
    stems = (
        pc.utf8_replace_slice(tokens.filter(lengths > n), n, 2**31, "…")
        for n in _STEM_LETTERS
    )
    all_terms = pa.concat_arrays([tokens.filter(lengths > 0), *stems])
    word_ids = np.concatenate([word_ids[lengths > n] for n in (0, *_STEM_LETTERS)])

    terms = (
        all_terms.unique() if vocabulary is None else pa.array(vocabulary, pa.string())
    )
    term_ids = pc.index_in(all_terms, terms).fill_null(-1).to_numpy()
    word_ids, term_ids = word_ids[term_ids >= 0], term_ids[term_ids >= 0]
    offsets = np.append(0, np.cumsum(np.bincount(word_ids, minlength=len(words))))
    word_terms = pa.ListArray.from_arrays(
        offsets, term_ids[np.argsort(word_ids, kind="stable")]
    ).take(word_indices)
    rows = np.repeat(np.arange(len(texts)), word_counts)[
        pc.list_parent_indices(word_terms).to_numpy()
    ]
    packed_keys, term_counts = np.unique(
        rows << 32 | word_terms.flatten().to_numpy(), return_counts=True
    )
    densities = term_counts / (1 + word_counts[packed_keys >> 32] / _PASSAGE_WORDS)
    return terms, TermPresence(
        len(texts), packed_keys >> 32, packed_keys & 0xFFFFFFFF, densities
    )


def _with_sample_weights(examples_df: DataFrame) -> DataFrame:
    """Add each example's near-duplicate group (`component_id`) and sample weight (`share`).

    Near-duplicates with identical labels split a total weight of one. Without weighting, copies of
    a toxic text would make all of its harmless words look informative.
    """
    keyed_df = materialize(examples_df.withColumn("doc_id", F.xxhash64("text")))
    components_df = materialize(
        group_near_duplicates(keyed_df).select("doc_id", "component_id")
    )
    joined_df = keyed_df.join(F.broadcast(components_df), "doc_id")
    group_keys = ["component_id", "labels"]
    weights_df = joined_df.groupBy(group_keys).agg((1 / F.count("*")).alias("share"))
    return materialize(joined_df.join(F.broadcast(weights_df), group_keys))


def _select_informative_terms(examples_df: DataFrame, n_categories: int) -> list[str]:
    """Select the terms positively associated with any category, using a G-test.

    The threshold is half the one each classifier applies to its own training examples. This step
    sees all folds, but the looser threshold keeps leakage from the held-out fold negligible.
    """

    def count_terms_by_label(batches):
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                terms, presence = _extract_term_presence(batch["text"][row_slice])
                labels = (
                    batch["labels"][row_slice]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, n_categories)
                )
                weights = batch["share"][row_slice].to_numpy()[presence.rows]
                counts = {
                    f"{prefix}_{i}": pa.array(
                        np.bincount(presence.terms, weights * (y == label), len(terms)),
                        pa.float64(),
                    )
                    for i, y in enumerate(labels[presence.rows].T)
                    for prefix, label in (("positive", 1), ("negative", 0))
                }
                yield pa.record_batch({"term": terms, **counts})

    conditions = {
        f"{prefix}_{i}": F.col("labels")[i] == label
        for i in range(n_categories)
        for prefix, label in (("positive", 1), ("negative", 0))
    }
    sums = (
        F.sum(F.when(cond, F.col("share"))).alias(name)
        for name, cond in conditions.items()
    )
    totals = examples_df.agg(*sums).fillna(0).first()
    schema = ", ".join(["term string", *(f"{name} double" for name in conditions)])
    partial_df = examples_df.mapInArrow(count_terms_by_label, schema)
    counts_df = materialize(
        partial_df.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in conditions)
        )
    )
    vocabulary = set()
    for i in range(n_categories):
        pos_count = F.col(f"positive_{i}")
        neg_count = F.col(f"negative_{i}")
        pos_total = totals[f"positive_{i}"]
        neg_total = totals[f"negative_{i}"]
        g_stat = linear_chains.g_statistic(
            pos_count, neg_count, pos_total, neg_total, F.log
        )
        informative_df = counts_df.filter(
            pos_count * neg_total > neg_count * pos_total
        ).filter(g_stat >= linear_chains.MIN_EVIDENCE / 2)
        vocabulary |= {row.term for row in informative_df.select("term").collect()}
    return sorted(vocabulary)
