"""Frequent itemset mining for baskets of any size, and an inverted index for matching itemsets.

Spark's FP-growth has no length limit: it enumerates all `2 ** n` subsets of a frequent basket of
`n` items. The rare wide baskets are therefore mined separately, one length at a time. A globally
frequent itemset is frequent in at least one of the two partitions (Savasere, Omiecinski and
Navathe, 1995).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize


def find_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_length: int, max_narrow_items: int = 12
) -> list[frozenset[str]]:
    """Find all itemsets of up to `max_length` items that occur in at least `min_count` baskets.

    The result may include rarer itemsets, but none with support below half of `min_count`. The
    `items` arrays must be sorted and deduplicated. `max_narrow_items` controls how a basket is
    mined and does not affect which frequent itemsets are found.
    """
    is_wide = F.size("items") > max_narrow_items
    narrow_count, wide_count = baskets.agg(
        F.count_if(~is_wide), F.count_if(is_wide)
    ).first()
    # A frequent itemset either occurs in more than this many wide baskets or gets the rest of its
    # support from narrow baskets.
    wide_threshold = min(wide_count, min_count // 2)
    itemset_dfs = []
    if narrow_count >= min_count - wide_threshold:
        # Spark rounds the count up, so subtract 0.5 to stop floating-point error from raising it.
        fp_growth = FPGrowth(
            minSupport=(min_count - wide_threshold - 0.5) / narrow_count
        )
        narrow_itemsets = fp_growth.fit(
            baskets.filter(~is_wide).select("items")
        ).freqItemsets
        itemset_dfs.append(narrow_itemsets.filter(F.size("items") <= max_length))
    if wide_count > wide_threshold:
        itemset_dfs.extend(
            _mine_itemsets_by_length(
                baskets.filter(is_wide), wide_threshold + 1, max_length
            )
        )
    return sorted(
        {frozenset(row["items"]) for df in itemset_dfs for row in df.collect()},
        key=sorted,
    )


def extend_itemsets(itemsets: set[frozenset[str]]) -> list[frozenset[str]]:
    """Generate Apriori candidates: sets whose subsets with one item fewer are all in `itemsets`."""
    suffixes_by_prefix = defaultdict(list)
    for *prefix, last in sorted(map(sorted, itemsets)):
        suffixes_by_prefix[frozenset(prefix)].append(last)
    candidates = (
        base.union(pair)
        for base, suffixes in suffixes_by_prefix.items()
        for pair in combinations(suffixes, 2)
    )
    return [
        items
        for items in candidates
        if all(items - {item} in itemsets for item in items)
    ]


class ItemsetIndex:
    """An inverted index that checks a basket only against itemsets sharing an item with it.

    Each itemset is indexed once, under its item that appears in the fewest itemsets.
    """

    def __init__(self, itemsets: Sequence[frozenset[str]]):
        item_counts = Counter(item for items in itemsets for item in items)
        self._postings = defaultdict(list)
        for index, items in enumerate(itemsets):
            self._postings[min(sorted(items), key=item_counts.get)].append(
                (index, items)
            )

    def within(self, basket: Iterable[str]) -> list[int]:
        """Return the indices of the itemsets contained in `basket`, in no particular order."""
        basket = frozenset(basket)
        candidates = (
            entry for item in basket for entry in self._postings.get(item, ())
        )
        return [index for index, items in candidates if items <= basket]


def _mine_itemsets_by_length(
    baskets: DataFrame, min_count: int, max_length: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets by length, extending only frequent ones with each later item."""
    basket_counts = baskets.groupBy(F.col("items").alias("basket")).agg(
        F.count("*").alias("copies")
    )
    candidates = materialize(basket_counts).withColumns(
        {"items": F.array().cast("array<string>"), "used": F.lit(0)}
    )
    for _ in range(max_length):
        remaining_items = F.posexplode(
            F.slice("basket", F.col("used") + 1, F.size("basket"))
        )
        candidates = candidates.select(
            "*", remaining_items.alias("skipped", "item")
        ).select(
            "basket",
            "copies",
            F.array_append("items", F.col("item")).alias("items"),
            (F.col("used") + F.col("skipped") + 1).alias("used"),
        )
        support_counts = candidates.groupBy("items").agg(F.sum("copies").alias("held"))
        frequent = materialize(support_counts.filter(F.col("held") >= min_count))
        yield frequent
        candidates = candidates.join(frequent, "items", "left_semi")
