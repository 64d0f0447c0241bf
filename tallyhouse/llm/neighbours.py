"""Exact top-k search by inner product, as a join over Voronoi cells.

The algorithm follows Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins
using MapReduce" (VLDB 2012). Vectors and queries are partitioned by their nearest pivot. Per-cell
statistics give an upper bound on the scores in a cell, and a few of its members give a lower bound
on a query's k-th score. A cell is replicated only to the query groups that cannot prune it, and
each task scores its partition by matrix multiplication. The choice of pivots affects the number of
comparisons, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import int_div
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.tasks import broadcast_model
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.skew import explode_salts
from tallyhouse.scratch import materialize

_SAMPLE_PER_PIVOT = 32
_LLOYD_STEPS = 5
_MAX_SCORES_PER_BATCH = 1 << 21

# Keeping squared norms below this limit prevents inner products from overflowing 64 bits.
_MAX_SQUARED_NORM = 2.0**62

# Bounds are widened by this fraction of the largest possible score, well above any rounding error.
_TOLERANCE = 1e-9

_NO_SCORE = np.iinfo(np.int64).min
_MATCH_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def top_k_search(spark: SparkSession, source: str) -> DataFrame:
    """Find the five highest-scoring neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Map each component to `floor(scale * x)`, or to null if it is non-finite or too large."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(embedding, quantise_component)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    num_pivots: int = 64,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, `rank` (from 1), `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. A query
    never matches its own id, and gets fewer than `k` rows if there are too few other vectors. Ties
    go to the lower id. Shorter vectors are zero-padded, and duplicate ids keep the greatest vector.
    A row is dropped if its id, its vector or any component is null, or if its norm is at least
    2 ** 31. The result is empty if either input is empty.

    The `num_pivots` pivots are fitted on 32 sampled vectors each. A task holds about `block_rows`
    queries and as many vectors, regardless of skew in cell sizes.
    """
    if min(k, num_pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be positive")
    spark = vectors.sparkSession
    valid_vectors = materialize(_clean_vectors(vectors))
    pivots = broadcast_model(spark, _fit_pivots(valid_vectors, num_pivots))
    assigned = materialize(_assign_cells(valid_vectors, pivots))
    summary = _summarise_cells(assigned, pivots.value, k)
    routed = materialize(
        _route_queries(
            _assign_cells(_clean_vectors(queries), pivots),
            broadcast_model(spark, summary),
        )
    )

    num_shards = _lookup_by_index(-(-summary.sizes // block_rows), "cell")
    probes = (
        routed.withColumn("group", _query_group(routed, len(summary.sizes), block_rows))
        .select("group", "vec_id", "vector", F.explode("needs").alias("cell"))
        .withColumn("shard", explode_salts(num_shards))
    )
    keys = ("group", "cell", "shard")
    sharded = assigned.withColumn("shard", F.pmod(F.xxhash64("vec_id"), num_shards))
    candidates = sharded.join(
        materialize(probes.select(*keys).distinct()), ["cell", "shard"]
    )
    cogrouped = probes.groupBy(*keys).cogroup(
        candidates.select(*keys, "vec_id", "vector").groupBy(*keys)
    )
    matches = cogrouped.applyInArrow(
        lambda left, right: _find_top_k_matches(left, right, k),
        "query_id long, vec_id long, score long",
    )
    top_k = top_per_group(
        matches, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _CellSummary:
    """Per-cell pivot, size, radius and maximum norm, plus the members nearest to each pivot."""

    k: int
    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    witness_ids: np.ndarray
    witnesses: np.ndarray

    def needs(self, query_ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return a query-by-cell mask of the cells that may contain a top-`k` match."""
        if len(self.witness_ids) < self.k:
            return np.tile(self.sizes > 0, (len(query_ids), 1))
        witness_scores = _compute_scores(
            query_ids, queries, self.witness_ids, self.witnesses
        )
        threshold = np.partition(witness_scores, -self.k, axis=1)[:, [-self.k]]
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        ball_bound = (
            _inner_products(queries.astype(float), self.pivots) + norms * self.radii
        )
        slack = _TOLERANCE * norms * (self.norms + self.radii)
        return (self.sizes > 0) & (
            np.minimum(ball_bound, norms * self.norms) + slack >= threshold
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = df.filter(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    )
    key = F.col("vec_id").cast("long").alias("vec_id")
    return valid_vectors.groupBy(key).agg(F.max(vector).alias("vector"))


def _fit_pivots(vectors: DataFrame, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations on the vectors whose ids have the lowest hashes."""
    sample_df = vectors.orderBy(F.xxhash64("vec_id")).limit(
        num_pivots * _SAMPLE_PER_PIVOT
    )
    sample = _to_matrix(sample_df.toArrow()["vector"]).astype(float)
    pivots = sample[:num_pivots].copy() if len(sample) else np.zeros((1, 0))
    for _ in range(_LLOYD_STEPS):
        cells = _find_nearest_pivots(sample, pivots)
        for cell in np.unique(cells):
            pivots[cell] = sample[cells == cell].mean(axis=0)
    return pivots


def _assign_cells(df: DataFrame, pivots: Broadcast) -> DataFrame:
    """Add each vector's nearest pivot (`cell`), its `distance` to that pivot, and its `norm`."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(pivots.value)):
            vectors = _to_matrix(batch["vector"], pivots.value.shape[1]).astype(float)
            cells = _find_nearest_pivots(vectors, pivots.value)
            norms = np.linalg.norm(vectors, axis=1)
            vectors[:, : pivots.value.shape[1]] -= pivots.value[cells]
            added = {
                "cell": cells,
                "distance": np.linalg.norm(vectors, axis=1),
                "norm": norms,
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **added}
            )

    return df.mapInArrow(
        assign,
        "vec_id long, vector array<long>, cell long, distance double, norm double",
    )


def _summarise_cells(df: DataFrame, pivots: np.ndarray, k: int) -> _CellSummary:
    """Collect statistics and `k + 1` members per cell, since one member may be the query itself."""
    sizes, radii, norms = np.zeros(len(pivots), np.int64), *np.zeros((2, len(pivots)))
    cell_stats = df.groupBy("cell").agg(F.count("*"), F.max("distance"), F.max("norm"))
    for cell, *stats in cell_stats.collect():
        sizes[cell], radii[cell], norms[cell] = stats
    nearest = top_per_group(
        df, ["cell"], [F.asc("distance"), F.asc("vec_id")], k + 1, "place"
    )
    witnesses = nearest.select("vec_id", "vector").toArrow()
    ids = witnesses["vec_id"].to_numpy()
    vectors = _to_matrix(witnesses["vector"])
    return _CellSummary(k, pivots, sizes, radii, norms, ids, vectors)


def _route_queries(queries: DataFrame, summary: Broadcast) -> DataFrame:
    """Return each query with its assigned cell (`home`) and the cells to search (`needs`)."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, len(summary.value.witness_ids)):
            mask = summary.value.needs(
                batch["vec_id"].to_numpy(), _to_matrix(batch["vector"])
            )
            candidate_cells = pa.array(
                [np.flatnonzero(row) for row in mask], pa.list_(pa.int64())
            )
            columns = {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "home": batch["cell"],
            }
            yield pa.record_batch({**columns, "needs": candidate_cells})

    return queries.mapInArrow(
        route, "vec_id long, vector array<long>, home long, needs array<long>"
    )


def _query_group(routed: DataFrame, num_cells: int, block_rows: int) -> Column:
    """Bucket queries, ordered by home cell, into groups of about `block_rows`."""
    sizes = np.zeros(num_cells, np.int64)
    for cell, size in routed.groupBy("home").count().collect():
        sizes[cell] = size
    offset = F.pmod(F.xxhash64("vec_id"), _lookup_by_index(sizes, "home"))
    return int_div(
        _lookup_by_index(np.cumsum(sizes) - sizes, "home") + offset, block_rows
    )


def _find_top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query, breaking ties by lowest id."""
    candidates = candidates.sort_by("vec_id")
    results = []
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    for batch in _split_batches(queries.to_batches(), len(ids)):
        query_ids = batch["vec_id"].to_numpy()
        rows = np.arange(len(batch))
        scores = _compute_scores(query_ids, _to_matrix(batch["vector"]), ids, vectors)
        for _ in range(min(k, len(ids))):
            best = scores.argmax(axis=1)
            matches = pa.record_batch(
                [query_ids, ids[best], scores[rows, best]], _MATCH_SCHEMA
            )
            results.append(matches.filter(scores[rows, best] != _NO_SCORE))
            scores[rows, best] = _NO_SCORE
    return pa.Table.from_batches(results, _MATCH_SCHEMA)


def _compute_scores(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, masking self-matches.

    Doubles are faster than integers, and exact as long as no partial sum reaches 2 ** 53.
    """
    bound = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max(
        initial=0
    )
    dtype = float if bound < 2.0**52 else np.int64
    scores = _inner_products(queries.astype(dtype), vectors.astype(dtype)).astype(
        np.int64
    )
    scores[query_ids[:, None] == ids] = _NO_SCORE
    return scores


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * _inner_products(vectors, pivots)).argmin(
        axis=1
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _split_batches(
    batches: Iterator[pa.RecordBatch], num_vectors: int
) -> Iterator[pa.RecordBatch]:
    """Split `batches` so that each slice's scores against `num_vectors` vectors fit in memory."""
    step = max(_MAX_SCORES_PER_BATCH // max(num_vectors, 1), 1)
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _lookup_by_index(values: np.ndarray, index_col: str) -> Column:
    return F.lit(values)[F.col(index_col)]
