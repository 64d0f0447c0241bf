"""Temperature mixing: flatten the token distribution across sources and sample a corpus to match.

A source with token share `p` gets a weight proportional to `p ** exponent`, so an exponent of 1
keeps the natural mix and 0 weights all sources equally. Each source's documents are hashed into
blocks, and its token quota is filled by passes over those blocks, each in a different permutation.
The cutoff for the last pass is computed from per-block token counts, after which any task can
determine how many times a document is sampled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import int_div
from tallyhouse.llm.corpus import read_table, extract_words
from tallyhouse.operators.skew import salted_join, salted_join_by_counts
from tallyhouse.scratch import materialize

_BISECTION_STEPS = 50
_BLOCKS_PER_RANGE = 1 << 12
_MAX_BLOCK_BITS = 30


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Resample the documents with near-uniform source weights, targeting the same word count."""
    documents = read_table(spark, source, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("n_tokens"))
    )
    return mix_sources(sizes, MixTarget(entropy=0.999, max_epochs=4), F.col("n_tokens"))


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, as a tokenizer-free proxy for the token count."""
    return F.size(extract_words(F.col(text))).cast("long")


@dataclass(frozen=True)
class MixTarget:
    """Constraints on a source mix.

    * `entropy`: minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    * `max_epochs`: maximum number of passes over any source. Takes precedence over `entropy`.
    * `budget`: number of tokens to sample, as a multiple of the total token count.
    """

    entropy: float = 1.0
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy must be from 0 to 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and at most max_epochs")

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the exponent, given `source_counts[i]` sources of positive size `sizes[i]`.

        Takes the largest exponent that meets the entropy target, then increases it until the
        smallest source, which is repeated most often, stays within `max_epochs`.
        """
        shares = sizes / (sizes * source_counts).sum()

        def weights(exponent: float) -> np.ndarray:
            return shares**exponent / (source_counts * shares**exponent).sum()

        def meets_entropy(exponent: float) -> bool:
            entropy = -(
                source_counts * weights(exponent) * np.log(weights(exponent))
            ).sum()
            return entropy >= self.entropy * np.log(source_counts.sum())

        def within_max_epochs(exponent: float) -> bool:
            return (self.budget * weights(exponent) / shares).max() <= self.max_epochs

        return max(
            _bisect_feasible(meets_entropy, 0.0, 1.0),
            _bisect_feasible(within_max_epochs, 1.0, 0.0),
        )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_documents: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `documents` once for every pass over its `source` that samples it.

    `tokens` is the size of a row and defaults to its word count. Adds the columns `epoch` (the
    zero-based pass), `position` (a sort key from 0 to 1 that evenly interleaves the blocks of all
    sources), the source's `weight`, and `exponent`. No source exceeds its quota or falls short of
    it by more than one document.

    A null source is treated as a regular source. Null or negative sizes count as 0, and a source
    with no tokens has no weight and is not sampled. Rows of a source that share a `doc_id`
    (including null) are all counted and are sampled together. Sources of equal size get equal
    weights, documents are never truncated, and empty input gives empty output. Input columns with
    the same names as the added ones are replaced; all others are preserved.
    """
    size = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        "source",
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        size.alias("tokens"),
    )
    sizes = materialize(rows.drop("row"))
    quotas = materialize(_compute_quotas(sizes, target, block_documents))
    plans = materialize(
        salted_join(quotas, _find_cutoffs(sizes, quotas, seed), ["source"])
    )

    epoch, passes = F.col("epoch"), F.col("passes")
    in_last_pass = F.coalesce(
        _sampling_order_key(passes, seed) < F.col("stop"), F.lit(False)
    )
    num_copies = passes + in_last_pass.cast("int")
    sampled = (
        salted_join_by_counts(rows.drop("tokens"), plans, "source", "documents")
        .filter(num_copies > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_copies - 1)))
    )
    blocks_read = passes * F.col("blocks") + F.coalesce(
        F.col("stop.slot") + 1, F.lit(0)
    )
    position = (
        epoch * F.col("blocks") + _sampling_order_key(epoch, seed).slot + 0.5
    ) / blocks_read
    added_cols = ("epoch", "position", "weight", "exponent")
    input_cols = (
        F.col("row")[name].alias(name) for name in documents.drop(*added_cols).columns
    )
    return sampled.withColumn("position", position).select(*input_cols, *added_cols)


def _bisect_feasible(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect for the point nearest `target` that satisfies `predicate`, given a `feasible` one."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _compute_quotas(
    sizes: DataFrame, target: MixTarget, block_documents: int
) -> DataFrame:
    """Compute each source's `weight`, `blocks`, full `passes` and remaining quota (`left`)."""
    tokens = F.col("tokens")
    totals = sizes.groupBy("source").agg(
        F.sum(tokens).alias("tokens"), F.count("*").alias("rows")
    )
    totals = totals.filter(tokens > 0)
    # Safe to collect for any number of sources: distinct sizes number under sqrt(2 * total tokens).
    histogram = sorted(totals.groupBy("tokens").count().collect()) or [(1, 1)]
    distinct_sizes, source_counts = np.array(histogram, float).T
    exponent = target.exponent(distinct_sizes, source_counts)

    weight = F.pow(tokens, exponent) / float(
        (source_counts * distinct_sizes**exponent).sum()
    )
    budget = target.budget * float((source_counts * distinct_sizes).sum())
    quota = F.least(
        F.round(weight * budget).cast("long"), F.floor(tokens * target.max_epochs)
    )
    bits = F.ceil(F.log2(F.greatest(F.col("rows") / block_documents, F.lit(1.0))))
    return totals.select(
        "source",
        F.col("rows").alias("documents"),
        weight.alias("weight"),
        F.lit(exponent).alias("exponent"),
        F.pow(F.lit(2), F.least(bits, F.lit(_MAX_BLOCK_BITS)))
        .cast("long")
        .alias("blocks"),
        int_div(quota, tokens).cast("int").alias("passes"),
        (quota % tokens).alias("left"),
    )


def _sampling_order_key(epoch: Column, seed: int) -> Column:
    """Build a document's sort key within an epoch: its block's `slot`, then its hash (`draw`).

    The block count is a power of two, so any odd multiplier and any shift give a permutation.
    """
    blocks, doc_hash = F.col("blocks"), F.col("draw")
    multiplier, shift = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "source", epoch), blocks)
        for salt in (0, 1)
    )
    slot = (F.pmod(doc_hash, blocks) * multiplier.bitwiseOR(1) + shift) % blocks
    return F.struct(slot.alias("slot"), doc_hash.alias("draw"))


def _find_cutoffs(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Find each source's `stop`: the sort key of the first document over quota in its last pass.

    The search narrows from a range of blocks to a block to a document, so that no running total
    spans a whole source.
    """
    last_pass = salted_join_by_counts(
        sizes, quotas.filter(F.col("left") > 0), "source", "documents"
    )
    keyed = last_pass.withColumn("turn", _sampling_order_key(F.col("passes"), seed))
    rows = keyed.select("source", "left", "tokens", "turn.*")
    rows = rows.withColumn("range", int_div(F.col("slot"), _BLOCKS_PER_RANGE))

    blocks = rows.groupBy("source", "left", "range", "slot").agg(
        F.sum("tokens").alias("tokens")
    )
    ranges = _find_first_over_budget(blocks, "range")
    slots = _find_first_over_budget(
        salted_join(blocks.drop("left"), ranges, ["source", "range"], "inner"), "slot"
    )
    block_rows = salted_join(
        rows.drop("left"), materialize(slots), ["source", "slot"], "inner"
    )
    cutoff = F.struct("slot", "draw").alias("stop")
    return _find_first_over_budget(block_rows, "slot", "draw").select("source", cutoff)


def _find_first_over_budget(rows: DataFrame, *order_by: str) -> DataFrame:
    """Find each source's first `order_by` group whose running token total exceeds `left`.

    In the result, `left` is the budget remaining at the start of that group.
    """
    groups = rows.groupBy("source", "left", *order_by).agg(
        F.sum("tokens").alias("tokens")
    )
    used = F.sum("tokens").over(
        Window.partitionBy("source").orderBy(*order_by)
    ) - F.col("tokens")
    remaining = groups.withColumn("left", F.col("left") - used)
    return remaining.filter(F.col("left").between(0, F.col("tokens") - 1)).drop(
        "tokens"
    )
