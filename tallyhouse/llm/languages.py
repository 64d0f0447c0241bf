"""Language identification: predict the language whose context tree gives the shortest encoding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.context_trees import (
    MAX_ORDER,
    ContextTree,
    iter_ngram_windows,
    truncate_contexts,
)
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.stored_trees import StoredTrees
from tallyhouse.llm.tasks import map_texts, broadcast_model, iter_slices, sanitize_text
from tallyhouse.scratch import materialize, make_unique_name
from tallyhouse.shipping import ship_library

UNDETERMINED = "und"


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on 75% of them and marking the rest `held_out`."""
    documents = read_table(spark, source, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(
        documents, learn_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


@dataclass(frozen=True)
class LanguageModel:
    """A frozen context tree of the given `order` for each language."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, row_indices in iter_ngram_windows(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy()
            for lang_index, tree in enumerate(self.trees.values()):
                ngram_bits = tree.code_lengths(unique_ngrams).take(ngram_indices)
                bits[:, lang_index] += np.bincount(row_indices, ngram_bits, len(texts))
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred`, `score` and `bits` for each text."""
        if not self.trees:
            unknown = {"lang_pred": UNDETERMINED, "score": 0.0, "bits": 0.0}
            return pa.array([unknown] * len(texts))
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        labels = pa.array([*self.trees, UNDETERMINED])
        lang_pred = labels.take(
            np.where(has_letter, bits.argmin(axis=1), len(self.trees))
        )
        columns = [lang_pred, posterior * has_letter, min_bits * has_letter]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits"])


def learn_languages(
    documents: DataFrame,
    order: int = 3,
    broadcast_grams: int = 2_000_000,
    max_languages: int = 500,
) -> LanguageModel | StoredTrees:
    """Train a context tree per language on the n-grams of rows with non-null `text` and `lang`.

    Duplicate rows count each time, and no n-grams are pruned. Trees with more than
    `broadcast_grams` n-grams in total stay in Spark as tables, which changes how code lengths are
    computed but not their values. Raises `ValueError` for more than `max_languages` labels.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    ship_library(documents.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_slices(texts):
                    for ngrams, _ in iter_ngram_windows(texts[chunk], order):
                        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                        lang_values = pa.repeat(language, len(unique_ngrams))
                        yield pa.record_batch(
                            {
                                "lang": lang_values,
                                "gram": unique_ngrams,
                                "count": counts,
                            }
                        )

    examples = documents.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts = examples.dropna().mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    total_count = F.sum("count").alias("count")
    ngram_counts = materialize(partial_counts.groupBy("lang", "gram").agg(total_count))
    labels = ngram_counts.select("lang").distinct().take(max_languages + 1)
    languages = sorted(row.lang for row in labels)
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    suffixes = F.array(
        *(truncate_contexts(F.col("gram"), length) for length in range(order + 1))
    )
    nodes = materialize(
        ngram_counts.withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(total_count)
    )
    if nodes.count() > broadcast_grams:
        return StoredTrees(nodes, languages, order)
    node_table, trees = nodes.toArrow(), {}
    for language in languages:
        lang_nodes = node_table.filter(pc.equal(node_table["lang"], language))
        trees[language] = ContextTree(
            lang_nodes["gram"].to_numpy(), lang_nodes["count"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def identify_languages(
    documents: DataFrame, model: LanguageModel | StoredTrees, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its code length `bits` and its posterior `score` (0 to 1) to `documents`.

    Languages have a uniform prior, and ties are broken alphabetically. A text that is null or has
    no letters gets `und` with 0 bits and score, as does every text if the model has no languages.

    Long texts are not truncated. Each row is scored on its text alone, including duplicates and
    rows with null ids. Empty input gives empty output. Existing output columns are overwritten.
    """
    if isinstance(model, StoredTrees):
        return _identify_by_joins(documents, model, text_col)
    model_broadcast = broadcast_model(documents.sparkSession, model)
    temp_col = make_unique_name("language")
    return_type = "struct<lang_pred: string, score: double, bits: double>"
    prediction = map_texts(
        text_col, return_type, lambda texts: model_broadcast.value.predict(texts)
    )
    fields = {field: F.col(temp_col)[field] for field in ("lang_pred", "score", "bits")}
    return documents.withColumn(temp_col, prediction).withColumns(fields).drop(temp_col)


def _identify_by_joins(
    documents: DataFrame, trees: StoredTrees, text_col: str
) -> DataFrame:
    """Score each distinct text once using joins, for trees too large to broadcast."""
    order = trees.order
    key_col = make_unique_name("key")
    bits_col = make_unique_name("bits")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with_letters = batch.filter(_has_letter(batch["text"]))
            for chunk in iter_slices(with_letters["text"]):
                for ngrams, row_indices in iter_ngram_windows(
                    with_letters["text"][chunk], order
                ):
                    unique_ngrams, ngram_indices = np.unique(
                        ngrams, return_inverse=True
                    )
                    pairs, counts = np.unique(
                        row_indices << 32 | ngram_indices, return_counts=True
                    )
                    keys = with_letters["key"][chunk].take(pairs >> 32)
                    pair_ngrams = unique_ngrams[pairs & 0xFFFFFFFF]
                    yield pa.record_batch(
                        {"key": keys, "gram": pair_ngrams, "count": counts}
                    )

    keyed_docs = documents.withColumn(
        key_col, F.unhex(F.sha2(sanitize_text(text_col), 256))
    )
    texts = keyed_docs.select(
        F.col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    ).distinct()
    counts = materialize(
        texts.mapInArrow(count_ngrams, "key binary, gram long, count long")
    )
    code_lengths = materialize(trees.code_lengths(counts)).toDF(key_col, bits_col)

    min_bits = F.array_min(bits_col)
    lang_pred = F.get(
        F.lit(trees.languages), (F.array_position(bits_col, min_bits) - 1).cast("int")
    )
    normalizer = F.aggregate(
        bits_col, F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    fields = {
        "lang_pred": F.coalesce(lang_pred, F.lit(UNDETERMINED)),
        "score": F.coalesce(1 / normalizer, F.lit(0.0)),
        "bits": F.coalesce(min_bits, F.lit(0.0)),
    }
    return (
        keyed_docs.join(code_lengths, key_col, "left")
        .withColumns(fields)
        .drop(key_col, bits_col)
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")
