"""Compute `context_trees` code lengths from Spark tables, for trees too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.context_trees import truncate_contexts
from tallyhouse.scratch import materialize


class StoredTrees:
    """One context tree per language, built from `nodes` with `lang`, `gram` and `count` columns.

    `languages` must be sorted. For each n-gram of order 0 to `order`, `nodes` must also contain
    its lower-order suffix.
    """

    def __init__(self, nodes: DataFrame, languages: list[str], order: int):
        self.languages, self.order = languages, order
        count = F.col("count")
        total = F.col("total")
        gram = F.col("gram")
        grams = nodes.withColumn("context", F.shiftright(gram, 8))
        totals = grams.groupBy("lang", "context").agg(F.sum(count + 1).alias("total"))
        grams = materialize(grams.join(totals, ["lang", "context"]))
        self._grams = grams.select(
            "lang", "gram", F.log2(total / count).alias("gram_bits")
        )

        suffixes = (
            F.when(
                F.shiftright(gram, 8 * (length + 1)) == 1,
                truncate_contexts(gram, length - 1),
            )
            for length in range(1, order + 1)
        )
        backoff = grams.select(
            "lang", gram.alias("suffix"), count, total.alias("shorter_total")
        )
        pairs = grams.select(
            "lang", "context", total, F.coalesce(*suffixes).alias("suffix")
        )
        # The empty context backs off to a uniform distribution: a count of 1 for all 256 bytes.
        pairs = pairs.join(backoff, ["lang", "suffix"], "left").fillna(
            {"count": 1, "shorter_total": 256}
        )
        remaining_mass = 1 - F.sum(count) / F.max("shorter_total")
        escape_bits = F.log2(F.max(total) / F.count("*") * remaining_mass).alias(
            "escape_bits"
        )
        self._contexts = materialize(pairs.groupBy("lang", "context").agg(escape_bits))

    def code_lengths(self, counts: DataFrame) -> DataFrame:
        """Compute `bits` per language for each `key`, from the `count` of each longest `gram`."""
        costs = materialize(
            self._costs(counts.select(F.col("gram").alias("longest")).distinct())
        )
        sums = (
            F.sum(F.col("count") * F.col("bits")[i]) for i in range(len(self.languages))
        )
        return (
            counts.join(costs, "gram").groupBy("key").agg(F.array(*sums).alias("bits"))
        )

    def _costs(self, grams: DataFrame) -> DataFrame:
        """Compute the `bits` per language needed to encode each `longest` n-gram's last byte."""
        bits, seen = F.col("bits"), F.col("seen")
        costs = grams.select(
            "longest", F.posexplode(F.lit(self.languages)).alias("at", "lang")
        )
        costs = costs.withColumns({"bits": F.lit(0.0), "seen": F.lit(False)})
        for length in range(self.order, -1, -1):
            suffix = truncate_contexts(F.col("longest"), length)
            cost = F.when(seen, 0.0).otherwise(
                F.coalesce("gram_bits", "escape_bits", F.lit(0.0))
            )
            costs = (
                costs.withColumns({"gram": suffix, "context": F.shiftright(suffix, 8)})
                .join(self._grams, ["lang", "gram"], "left")
                .join(self._contexts, ["lang", "context"], "left")
                .withColumns(
                    {"bits": bits + cost, "seen": seen | F.isnotnull("gram_bits")}
                )
                .select(costs.columns)
            )
        indexed_bits = F.struct(
            "at", F.when(seen, bits).otherwise(bits + 8).alias("bits")
        )
        bits_by_language = F.sort_array(F.collect_list(indexed_bits))["bits"]
        return costs.groupBy(F.col("longest").alias("gram")).agg(
            bits_by_language.alias("bits")
        )
