"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each pass merges every vertex into the lowest-hash vertex among itself and its
neighbours. The graph shrinks by a constant factor on average, so the number of passes is
logarithmic even for a long chain. Neighbours are only ever aggregated, so the cost of a
high-degree vertex (hub) is linear in its degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import salted_join, can_have_hot_keys, find_hot_values
from tallyhouse.scratch import materialize

# A hub inherits the lowest hash in its neighbourhood. Reusing the seed for a few passes lets it then
# absorb all its neighbours at once, whereas reseeding on every pass would merge only half of them.
_PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `vertex` and `component` for each vertex linked to another in the two-column `edges`.

    Each component is labelled with one of its vertices, not necessarily the smallest.
    """
    graph = _deduplicate_edges(edges.toDF("left", "right"))
    contractions = []
    while edge_count := graph.count():
        endpoints = _prioritise_endpoints(
            graph, seed=len(contractions) // _PASSES_PER_SEED
        )
        hot_keys = (
            find_hot_values(endpoints, F.col("vertex"))
            if can_have_hot_keys(graph, edge_count)
            else []
        )
        representative = F.min_by("neighbour", "priority").alias("component")
        mapping = materialize(endpoints.groupBy("vertex").agg(representative))
        contractions.append((mapping, edge_count))
        graph = _deduplicate_edges(
            _relabel_vertices(
                _relabel_vertices(graph, "left", mapping, hot_keys),
                "right",
                mapping,
                hot_keys,
            )
        )

    components = (
        contractions.pop()[0] if contractions else graph.toDF("vertex", "component")
    )
    for mapping, edge_count in reversed(contractions):
        hot_keys = (
            find_hot_values(mapping, F.col("component"))
            if can_have_hot_keys(mapping, edge_count)
            else []
        )
        components = _relabel_vertices(mapping, "component", components, hot_keys)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("left") != F.col("right"))
    canonical_edges = non_loop_edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(canonical_edges.distinct())


def _prioritise_endpoints(graph: DataFrame, seed: int) -> DataFrame:
    """Return one row per `vertex` and incident edge, with the edge's lower-`priority` endpoint."""
    left_hash = F.xxhash64(F.lit(seed), "left")
    right_hash = F.xxhash64(F.lit(seed), "right")
    return graph.select(
        F.explode(F.array("left", "right")).alias("vertex"),
        F.when(left_hash < right_hash, F.col("left"))
        .otherwise(F.col("right"))
        .alias("neighbour"),
        F.least(left_hash, right_hash).alias("priority"),
    )


def _relabel_vertices(
    df: DataFrame, column: str, mapping: DataFrame, hot_keys: list
) -> DataFrame:
    """Replace each vertex in `column` with its representative from `mapping`, if any."""
    is_hot_key = F.col(column).isin(hot_keys) if hot_keys else None
    joined = salted_join(df, mapping.toDF(column, "_merged"), [column], hot=is_hot_key)
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
