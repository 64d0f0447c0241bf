"""URL filtering with a host and path allow/block list, falling back to association rules.

FP-growth finds itemsets of URL tokens that are frequent among blocked URLs. Itemsets that rarely
occur in allowed URLs become rules, which generalise the labels to unseen hosts.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import pushdown_barrier
from tallyhouse.functions.text import lower_ascii
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.itemsets import (
    ItemsetIndex,
    find_candidate_itemsets,
    extend_itemsets,
)
from tallyhouse.llm.tasks import broadcast_model
from tallyhouse.scratch import materialize, make_unique_name

ALLOW, BLOCK = "allow", "block"

# Maps each token itemset to the (blocked, total) counts of the URLs that contain it.
_Counts = dict[frozenset[str], tuple[int, int]]

# Frequent itemsets are enumerated up to this length. Longer ones are built by extending them.
_SEED_LENGTH = 3


@dataclass(frozen=True)
class ListedRule:
    """Rule that allows or blocks URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


SITE_LIST = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


@dataclass(frozen=True)
class MinedRule:
    """Association rule that blocks URLs containing all of `tokens`.

    `support` is the fraction of all examples that contain the tokens and are blocked. `confidence`
    is the fraction of examples containing the tokens that are blocked.
    """

    tokens: frozenset[str]
    support: float
    confidence: float

    def __str__(self) -> str:
        return " & ".join(sorted(self.tokens))


def url_filter(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL, using site list matches as labels for rule mining."""
    pages_df = read_table(spark, source, "pages").select("page_id", "url")
    labelled_df = apply_site_list(pages_df, SITE_LIST)
    mined_rules = mine_url_rules(
        labelled_df, F.col("verdict") == BLOCK, max_length=None
    )
    return filter_urls(pages_df, SITE_LIST, mined_rules).drop("url")


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct tokens, each a run of lowercased letters or of digits.

    Each token is prefixed with its URL component: `host:`, `path:` or `query:`.
    """

    def tokenize_part(part: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_parse_url(url)[part]), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(F.concat(*map(tokenize_part, ("host", "path", "query"))))


def apply_site_list(pages_df: DataFrame, site_rules: Sequence[ListedRule]) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the longest matching `rule` and its `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`. Ties
    in rule length are broken by list order. `rule` and `verdict` are null if no rule matches.
    """
    parts_col = make_unique_name("parts")
    host = F.col(parts_col).host
    path = F.col(parts_col).path
    rule = verdict = F.when(F.lit(False), F.lit(""))
    for entry in sorted(site_rules, key=lambda entry: -len(str(entry))):
        host_matches = (host == entry.host) | host.endswith(f".{entry.host}")
        is_match = host_matches & path.startswith(entry.path)
        rule = rule.when(is_match, str(entry))
        verdict = verdict.when(is_match, entry.verdict)
    new_cols = {"host": host, "path": path, "rule": rule, "verdict": verdict}
    return (
        pages_df.withColumn(parts_col, pushdown_barrier(_parse_url(F.col("url"))))
        .withColumns(new_cols)
        .drop(parts_col)
    )


def mine_url_rules(
    examples_df: DataFrame,
    is_blocked: Column,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_count: int = 5,
    max_length: int | None = 3,
) -> list[MinedRule]:
    """Mine minimal association rules that predict `is_blocked` from `url` tokens, best first.

    A rule has at most `max_length` tokens (unlimited if None). It must meet `min_support` and
    `min_confidence` and match at least `min_count` blocked URLs, counted over every token of every
    example. Tokens that occur in exactly the same examples, such as those of one long path, are
    mined as a single item and then expanded into separate rules.

    Examples are deduplicated by URL, and a URL is blocked if any of its rows is. Null URLs and
    labels are ignored. Only frequent itemsets and their one-token extensions are collected to the
    driver, so their number depends on `min_support` and URL length, not on the number of examples.
    """
    deduped_df = (
        examples_df.select("url", is_blocked.alias("blocked"))
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    tokens = tokenize_url(F.col("url")).alias("tokens")
    url_hash = F.xxhash64("url").alias("key")
    urls_df = materialize(deduped_df.select(tokens, url_hash, "blocked"))
    n_urls = urls_df.count()
    min_blocked = max(min_count, math.ceil(round(min_support * n_urls, 6)), 1)

    counts, equivalent_tokens = _find_frequent_tokens(urls_df, min_blocked)
    # A token that forms a rule on its own cannot be part of any other minimal rule.
    low_conf_tokens = [
        token
        for (token,), (n_blocked, n_matched) in counts.items()
        if n_blocked / n_matched < min_confidence
    ]
    length_limit = (
        len(low_conf_tokens)
        if max_length is None
        else min(max_length, len(low_conf_tokens))
    )
    if length_limit > 1:
        items = F.filter("tokens", lambda token: token.isin(low_conf_tokens))
        baskets_df = materialize(
            urls_df.select(F.sort_array(items).alias("items"), "blocked")
        )
        candidates = find_candidate_itemsets(
            baskets_df.filter("blocked"), min_blocked, min(length_limit, _SEED_LENGTH)
        )
        counts |= _count_candidates(
            baskets_df, [itemset for itemset in candidates if len(itemset) > 1]
        )
        for length in range(_SEED_LENGTH, length_limit):
            candidates = extend_itemsets(
                _find_extendable_itemsets(counts, length, min_blocked, min_confidence)
            )
            if not candidates:
                break
            counts |= _count_candidates(baskets_df, candidates)

    rule_metrics = {
        itemset: (n_blocked / n_urls, n_blocked / n_matched)
        for itemset, (n_blocked, n_matched) in counts.items()
        if n_blocked >= min_blocked and n_blocked / n_matched >= min_confidence
    }
    index = ItemsetIndex(list(rule_metrics))
    minimal_rules = (
        MinedRule(frozenset(antecedent), *metrics)
        for itemset, metrics in rule_metrics.items()
        if len(index.within(itemset)) == 1
        for antecedent in product(*(equivalent_tokens[token] for token in itemset))
    )
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, str(rule))
    )


class RuleIndex:
    """Inverted index for looking up rules by token, in order of precedence."""

    def __init__(self, rules: Sequence[MinedRule]):
        self._rules = list(rules)
        self._index = ItemsetIndex([rule.tokens for rule in rules])

    def first_match(self, tokens: Iterable[str]) -> MinedRule | None:
        """Return the first rule whose tokens are a subset of `tokens`, or None."""
        matches = self._index.within(tokens)
        return self._rules[min(matches)] if matches else None


def filter_urls(
    pages_df: DataFrame,
    site_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Extend `apply_site_list` with a `verdict` for every row, in a single scan without a shuffle.

    A URL that matches no site rule is blocked if it contains all the tokens of any mined rule, and
    the first such rule is recorded in `mined_rule`. Remaining URLs are allowed, including null and
    empty ones. Long URLs are matched in full, without truncation.

    Rows are evaluated independently, including duplicates and null IDs. Empty input returns no
    rows. Existing columns with the same names as the output columns are overwritten; others are
    kept.
    """
    index_bc = broadcast_model(pages_df.sparkSession, RuleIndex(mined_rules))

    @F.arrow_udf("string")
    def find_first_match(baskets: pa.Array) -> pa.Array:
        matches = (
            index_bc.value.first_match(tokens or ()) for tokens in baskets.to_pylist()
        )
        return pa.array([rule and str(rule) for rule in matches], pa.string())

    unlisted_tokens = F.when(F.isnull("rule"), tokenize_url(F.col("url")))
    matched_df = apply_site_list(pages_df, site_rules).withColumn(
        "mined_rule", find_first_match(unlisted_tokens)
    )
    fallback_verdict = F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    return matched_df.withColumn("verdict", F.coalesce("verdict", fallback_verdict))


def _find_frequent_tokens(
    urls_df: DataFrame, min_blocked: int
) -> tuple[_Counts, dict[str, list[str]]]:
    """Find the tokens that occur in at least `min_blocked` blocked URLs.

    Tokens that occur in exactly the same URLs are grouped under one representative. Return the
    counts for each representative and a mapping from it to all the tokens in its group.
    """
    by_token = urls_df.withColumn("token", F.explode("tokens")).groupBy("token")
    frequent_df = by_token.agg(
        *_count_aggregates(), F.bit_xor("key").alias("cover")
    ).filter(F.col("hits") >= min_blocked)
    equivalent_tokens = F.sort_array(F.collect_list("token")).alias("alike")
    rows = frequent_df.groupBy("hits", "held", "cover").agg(equivalent_tokens).collect()
    counts = {frozenset(row.alike[:1]): (row.hits, row.held) for row in rows}
    return counts, {row.alike[0]: row.alike for row in rows}


def _find_extendable_itemsets(
    counts: _Counts, length: int, min_blocked: int, min_confidence: float
) -> set[frozenset[str]]:
    """Return the itemsets of `length` tokens that can be part of a longer minimal rule.

    Each token must exclude at least one more allowed URL; otherwise it is redundant.
    """
    allowed_counts = {
        itemset: n_matched - n_blocked
        for itemset, (n_blocked, n_matched) in counts.items()
        if n_blocked >= min_blocked and n_blocked / n_matched < min_confidence
    }
    return {
        itemset
        for itemset, n_allowed in allowed_counts.items()
        if len(itemset) == length
        and all(allowed_counts.get(itemset - {t}, 0) > n_allowed for t in itemset)
    }


def _count_candidates(
    baskets_df: DataFrame, candidates: list[frozenset[str]]
) -> _Counts:
    """Compute exact counts for `candidates`, matching each distinct basket only once."""
    index_bc = broadcast_model(baskets_df.sparkSession, ItemsetIndex(candidates))

    @F.arrow_udf("array<int>")
    def match_itemsets(baskets: pa.Array) -> pa.Array:
        return pa.array(
            map(index_bc.value.within, baskets.to_pylist()), pa.list_(pa.int32())
        )

    matches_df = (
        baskets_df.groupBy("items")
        .agg(*_count_aggregates())
        .withColumn("at", F.explode(match_itemsets("items")))
    )
    totals_df = matches_df.groupBy("at").sum("hits", "held")
    return {
        candidates[i]: (n_blocked, n_matched)
        for i, n_blocked, n_matched in totals_df.collect()
    }


def _count_aggregates() -> list[Column]:
    return [F.count_if("blocked").alias("hits"), F.count("*").alias("held")]


def _parse_url(url: Column) -> Column:
    host, path, query = (
        F.regexp_extract(
            F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group
        )
        for group in (1, 2, 3)
    )
    return F.struct(
        lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")
    )
