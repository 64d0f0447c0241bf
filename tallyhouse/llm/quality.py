"""Quality filtering by two fixed rules and a decision list learned from labelled documents.

Statistics, training and rule evaluation are all Spark expressions. No Python runs on the
executors, and evaluating a corpus takes a single scan with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    sample_labelled_texts,
    read_table,
    extract_words,
)
from tallyhouse.llm.decision_lists import DecisionList, learn_decision_list
from tallyhouse.scratch import make_unique_name

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# A trigram's sort key holds its position in the low 31 bits and its hash in the remaining bits.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every document against rules learned from the quality labels."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    rules = learn_quality_rules(documents, read_table(spark, source, "labels"))
    return evaluate_quality(documents, rules).drop("text")


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules to flag documents that pass the fixed rules but have `quality` 0 in `labels`.

    Trains on at most `max_examples` labelled documents; see `sample_labelled_texts`. Returns no
    rules unless both classes are present.
    """
    examples = sample_labelled_texts(
        documents, labels.select("doc_id", "quality"), max_examples
    )
    counts = F.col("counts")
    train_df = _with_counts(examples, "text", "counts").filter(
        ~_fails_fixed_rules(counts)
    )
    return learn_decision_list(
        train_df, _compute_ratios(counts), ~F.col("quality").cast("boolean")
    )


def evaluate_quality(
    documents: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add text statistics and quality filter results to `documents`.

    * `n_words`, `word_chars`: number of words, and of code points in those words.
    * `n_symbols`: number of characters from `#*$%&|<>`.
    * `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    * `n_repeat_words`: number of words covered by a word trigram that occurs more than once.
    * `base_failed`: true if there are fewer than 50 words, or more than half of them are repeats.
    * `kept`: true if `base_failed` is false and none of `rules` matches.
    * `rule`: the first of `rules` that matches, or null.

    A null or empty text has zero counts and so is not kept; long texts are not truncated. A value
    equal to a threshold does not exceed it. Rows are evaluated independently, including duplicates
    and null ids, and empty input gives empty output. Input columns with these names are replaced;
    all others are preserved.
    """
    tmp_col = make_unique_name("counts")
    counts = F.col(tmp_col)
    failed = _fails_fixed_rules(counts)
    rule = rules.first_match(_compute_ratios(counts))
    results = {"base_failed": failed, "kept": ~failed & rule.isNull(), "rule": rule}
    stats = {name: counts[name] for name in REPORTED_COUNTS}
    return (
        _with_counts(documents, text_col, tmp_col)
        .withColumns(stats | results)
        .drop(tmp_col)
    )


def _fails_fixed_rules(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive


def _compute_ratios(counts: Column) -> Column:
    """Compute the features used by the learned rules. A ratio is null if its divisor is zero."""
    return F.struct(
        F.try_divide(counts.n_symbols, counts.n_words).alias("symbols_per_word"),
        F.try_divide(counts.n_capitals, counts.word_chars).alias("capital_share"),
        F.try_divide(counts.n_repeat_words, counts.n_words).alias("repeat_word_share"),
        F.try_divide(counts.n_dup_lines, counts.n_lines).alias("repeat_line_share"),
        F.try_divide(counts.n_distinct_words, counts.n_words).alias(
            "distinct_word_share"
        ),
        F.try_divide(counts.n_digits, counts.word_chars).alias("digit_share"),
        F.try_divide(counts.word_chars, counts.n_words).alias("mean_word_length"),
        F.try_divide(counts.n_words, counts.n_lines).alias("words_per_line"),
        counts.n_words.alias("n_words"),
    )


def _with_counts(documents: DataFrame, text_col: str, output_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("[0-9]"),
        }
        return F.struct(
            *(value.cast("long").alias(key) for key, value in values.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Use a generator (explode) so the counts are computed once, however many filters use them.
    counts = F.explode(
        F.zip_with(F.array(extract_words(text)), F.array(lines), build_counts)
    )
    return documents.withColumn(output_col, counts)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting by hash finds the few candidate duplicates; only those are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_key)
    candidates = _find_duplicates(keys, lambda key: F.shiftright(key, _POSITION_BITS))
    duplicates = _find_duplicates(
        F.transform(candidates, decode_key), lambda trigram: trigram.text
    )
    covered = F.flatten(
        F.transform(duplicates.start, lambda i: F.array(i, i + 1, i + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _find_duplicates(items: Column, key_func: Callable[[Column], Column]) -> Column:
    """Return the `items` with a duplicate key. Sorting `items` must order them by `key_func`."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key_func(item) == key_func(F.get(sorted_items, i - 1)))
            | (key_func(item) == key_func(F.get(sorted_items, i + 1))),
        )

    # Bind the sorted array to a lambda argument so it is not re-sorted for every element.
    return F.transform(F.array(F.sort_array(items)), keep_duplicates)[0]
