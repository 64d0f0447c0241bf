"""Near-duplicate document clustering using LSH banding of min-max signatures.

Documents that share a band are candidates, and every candidate pair that meets the similarity
threshold ends up in the same group. Pairs are never materialized as rows. Instead, shingle sets
are partitioned into *tiles* of bounded size, where a task compares all pairs exactly and returns
only the group merges.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further cost.
2. Assign each candidate to one primary tile, keyed by the most central document in any of its
   buckets. This resolves nearly all matches, even in a skewed group, and shuffles each set once.
3. A bucket is unresolved if its members still span multiple groups and multiple tiles. Prune
   members with too many exclusive shingles to match any other. This empties buckets caused by
   shared boilerplate and removes the distant variants from a skewed group.
4. Pool unresolved buckets by their largest group, so a set is not shuffled once per band. Compare
   each pool on a grid of tiles, skipping comparisons within that largest group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.minmax import MinMaxHasher, set_digest
from tallyhouse.llm.tasks import iter_groups, iter_slices, sanitize_text
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import salted_join_by_counts, explode_salts
from tallyhouse.scratch import materialize
from tallyhouse.settings import MAX_BROADCAST_KEYS, SHUFFLE_PARTITIONS
from tallyhouse.shipping import ship_library

# When sizing blocks, a set counts as one document per this many shingles, rounded up.
_SHINGLES_PER_DOCUMENT = 1024


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 80%."""
    documents = read_table(spark, source, "documents")
    return group_near_duplicates(documents, MinMaxHasher(shingle_words=2))


def group_near_duplicates(
    documents: DataFrame,
    hasher: MinMaxHasher = MinMaxHasher(),
    block_documents: int = 512,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    `component_id` is the lowest id in the connected component, and that document is marked `kept`.
    A null or blank `text` has no shingles and no matches. Rows with a null id are dropped, and rows
    that share an id count as one document with their largest shingle set. Other columns are ignored.
    A task compares two blocks of about `block_documents` sets at a time, fewer if they are large.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    texts = texts.filter(F.isnotnull("doc_id"))
    sketches = materialize(_compute_sketches(texts, hasher))
    first_doc = F.min(F.struct("doc_id", "size", "buckets")).alias("first")
    digest_counts = sketches.groupBy("digest").agg(
        first_doc, F.count("*").alias("copies")
    )
    distinct_docs = materialize(digest_counts.select("digest", "copies", "first.*"))

    members = materialize(_find_bucket_members(distinct_docs))
    candidates = materialize(_assign_primary_tiles(members, block_documents))
    tile_members = materialize(
        _build_tile_members(candidates.join(distinct_docs, "doc_id"))
    )
    primary_tiles = materialize(_attach_shingles(tile_members, texts, hasher))
    shingle_sets = primary_tiles.filter("at_home").select("doc_id", "tile", "shingles")

    initial_groups = materialize(
        _group_within_primary_tiles(candidates, primary_tiles, hasher)
    )
    grid = materialize(
        _build_grid_tiles(
            _find_unresolved_members(members, initial_groups, shingle_sets, hasher),
            block_documents,
        )
    )
    grid_with_shingles = grid.join(
        _filter_by_doc_ids(shingle_sets.drop("tile"), grid), "doc_id"
    )
    components = _assign_component_ids(
        initial_groups, _merges(grid_with_shingles, hasher)
    )

    digest_components = distinct_docs.join(components, "doc_id", "left").select(
        "digest", "copies", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    grouped = salted_join_by_counts(
        sketches, materialize(digest_components), "digest", "copies"
    )
    size, doc_id = F.col("size"), F.col("doc_id")
    component_id = (
        F.when(size > 0, F.col("component_id")).otherwise(doc_id).alias("component_id")
    )
    is_kept = (doc_id == component_id).alias("kept")
    return grouped.select(doc_id, size.alias("n_shingles"), component_id, is_kept)


def drop_near_duplicates(
    documents: DataFrame, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Deduplicate `documents`, keeping the full row with the lowest `doc_id` in each group.

    Rows with a null id are dropped. If rows share an id, the one whose text sorts last is kept.
    """
    kept_ids = group_near_duplicates(documents, hasher).filter("kept").select("doc_id")
    kept_rows = documents.join(kept_ids, "doc_id", "left_semi")
    full_row = F.max_by(F.struct(*documents.columns), sanitize_text("text")).alias(
        "row"
    )
    return kept_rows.groupBy("doc_id").agg(full_row).select("row.*")


def _compute_sketches(texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Compute the `size`, `digest` and LSH `buckets` of each document's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                shingle_sets = hasher.sets(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "size": [len(shingles) for shingles in shingle_sets],
                        "digest": [set_digest(shingles) for shingles in shingle_sets],
                        "buckets": list(hasher.buckets(shingle_sets)),
                    }
                )

    sketches = texts.mapInArrow(
        sketch_batches, "doc_id long, size long, digest string, buckets array<long>"
    )
    largest = F.max(F.struct("size", "digest", "buckets")).alias("largest")
    return sketches.groupBy("doc_id").agg(largest).select("doc_id", "largest.*")


def _find_bucket_members(distinct_docs: DataFrame) -> DataFrame:
    """Return the members of each non-singleton `bucket`; `peers` counts the other members."""

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_ids = batch["bucket"].to_numpy()
            # Keep the first and last buckets, since they may continue in another batch.
            same_as_prev = np.concatenate(
                [[True], bucket_ids[1:] == bucket_ids[:-1], [True]]
            )
            yield batch.filter(same_as_prev[:-1] | same_as_prev[1:])

    entries = distinct_docs.filter(F.col("size") > 0).select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    sorted_entries = _partition_by_range(
        entries, "bucket", "doc_id"
    ).sortWithinPartitions("bucket")
    entries = materialize(sorted_entries.mapInArrow(drop_singletons, entries.schema))
    bucket_counts = entries.groupBy("bucket").agg(F.count("*").alias("members"))
    shared_buckets = bucket_counts.withColumn("peers", F.col("members") - 1).filter(
        F.col("peers") > 0
    )
    return salted_join_by_counts(
        entries, materialize(shared_buckets), "bucket", "members"
    )


def _assign_primary_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Assign each candidate an `anchor` and one primary `tile` belonging to that anchor.

    Among the documents in the candidate's buckets, the anchor has the highest total peer count.
    This puts it near the centre of a skewed group, whose tiles an outlier would fail to connect.
    """
    ranks = members.groupBy("doc_id").agg((-F.sum("peers")).alias("rank"))
    ranked = members.join(ranks, "doc_id")
    bucket_stats = ranked.groupBy("bucket").agg(
        F.min(F.struct("rank", "doc_id")).alias("best"), F.count("*").alias("members")
    )
    anchor_options = salted_join_by_counts(
        members, materialize(bucket_stats), "bucket", "members"
    )
    candidates = anchor_options.groupBy("doc_id", "size").agg(
        F.min("best")["doc_id"].alias("anchor")
    )
    candidates = materialize(candidates)
    anchor_stats = candidates.groupBy("anchor").agg(
        F.ceil(F.sum(_document_weight()) / block_documents).alias("blocks"),
        F.count("*").alias("members"),
    )
    with_block_counts = salted_join_by_counts(
        candidates, materialize(anchor_stats), "anchor", "members"
    )
    tile = F.xxhash64("anchor", _block(F.col("blocks")))
    return with_block_counts.select("doc_id", "anchor", tile.alias("tile"))


def _build_tile_members(candidates: DataFrame) -> DataFrame:
    """Return the candidates and anchor of each `tile`; `at_home` flags a member's primary tile."""
    memberships = candidates.select(
        "tile", "anchor", F.explode(F.array("doc_id", "anchor")).alias("doc_id")
    )
    primary_tiles = candidates.select("doc_id", "digest", F.col("tile").alias("home"))
    tile_members = memberships.distinct().join(primary_tiles, "doc_id")
    return tile_members.withColumn("at_home", F.col("tile") == F.col("home")).drop(
        "home"
    )


def _attach_shingles(
    tile_members: DataFrame, texts: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Add `shingles` to each tile member from one text with the same `doc_id` and `digest`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                shingle_sets = hasher.sets(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "digest": [set_digest(shingles) for shingles in shingle_sets],
                        "shingles": [
                            shingles.view(np.int64) for shingles in shingle_sets
                        ],
                    }
                )

    member_texts = _filter_by_doc_ids(texts, tile_members)
    shingled = member_texts.mapInArrow(
        shingle_batches, "doc_id long, digest string, shingles array<long>"
    )
    return tile_members.join(
        shingled.dropDuplicates(["doc_id", "digest"]), ["doc_id", "digest"]
    )


def _filter_by_doc_ids(rows: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Semi-join `rows` to the materialized `selected_docs` on `doc_id`.

    The ids are broadcast to avoid a shuffle if there are few enough.
    """
    ids = selected_docs.select("doc_id").distinct()
    can_broadcast = ids.count() <= MAX_BROADCAST_KEYS.get(rows.sparkSession)
    return rows.join(F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi")


def _group_within_primary_tiles(
    candidates: DataFrame, primary_tiles: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Return each candidate's primary `tile` and the `group` it is assigned to within that tile.

    An anchor is replicated to all its tiles. Its id is used as the group id there, so a replica
    never changes the anchor's own group.
    """
    merges = _merges(primary_tiles.withColumn("group", F.col("doc_id")), hasher)
    merged = candidates.join(merges.toDF("doc_id", "into"), "doc_id", "left")
    return merged.select("doc_id", "tile", F.coalesce("into", "doc_id").alias("group"))


def _find_unresolved_members(
    members: DataFrame,
    initial_groups: DataFrame,
    shingle_sets: DataFrame,
    hasher: MinMaxHasher,
) -> DataFrame:
    """Return the bucket members, with their `group`, that may still match another group."""
    grouped_members = members.join(initial_groups, "doc_id")
    is_unresolved = (F.min("group") < F.max("group")) & (F.min("tile") < F.max("tile"))
    bucket_stats = grouped_members.groupBy("bucket").agg(
        is_unresolved.alias("open"),
        F.min("size").alias("smallest"),
        F.count("*").alias("members"),
    )
    unresolved = salted_join_by_counts(
        grouped_members, materialize(bucket_stats.filter("open")), "bucket", "members"
    )
    unresolved = materialize(
        unresolved.select("bucket", "doc_id", "size", "group", "smallest")
    )

    exclusive_counts = _count_exclusive_shingles(
        _filter_by_doc_ids(shingle_sets, unresolved)
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    # Jaccard upper bound: the best possible match contains every non-exclusive shingle, plus only
    # enough others to reach the smallest set size in the bucket.
    min_union = F.col("size") + F.greatest(F.col("smallest") - max_overlap, F.lit(0))
    can_match = 100 * max_overlap >= hasher.min_percent * min_union
    matchable = unresolved.join(exclusive_counts, "doc_id", "left").filter(can_match)
    return materialize(matchable.drop("own", "smallest"))


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles exclusive to each `doc_id` as `own`, omitting documents with none."""
    by_shingle = _count_documents_per_shingle(shingle_sets).groupBy("shingle")
    totals = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
    )
    return (
        totals.filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )


def _count_documents_per_shingle(shingle_sets: DataFrame) -> DataFrame:
    """Return the document count (`holders`) and one sample `doc_id` per tile and `shingle`."""

    def count_documents(tile: pa.RecordBatch) -> dict[str, np.ndarray]:
        doc_ids = np.repeat(
            tile["doc_id"].to_numpy(), tile["shingles"].value_lengths().to_numpy()
        )
        all_shingles = tile["shingles"].flatten().to_numpy()
        shingles, first_indices, doc_counts = np.unique(
            all_shingles, return_index=True, return_counts=True
        )
        return {
            "shingle": shingles,
            "doc_id": doc_ids[first_indices],
            "holders": doc_counts,
        }

    return _map_tiles(
        shingle_sets, count_documents, "shingle long, doc_id long, holders long"
    )


def _build_grid_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest group.

    The largest group is the `anchor`. Buckets with the same anchor are pooled and their members
    deduplicated. Members outside the anchor group fill the first blocks, and each tile pairs one
    of these non-anchor blocks with a later block.
    """
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum(_document_weight()).alias("weight"), F.count("*").alias("members")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.max(F.struct("weight", "group"))["group"].alias("anchor"),
        (F.count("*") > 1).alias("mixed"),
        F.sum("members").alias("members"),
    )
    mixed_members = salted_join_by_counts(
        members, materialize(bucket_stats.filter("mixed")), "bucket", "members"
    )
    pooled = materialize(
        mixed_members.select("anchor", "doc_id", "size", "group").distinct()
    )

    is_non_anchor = F.col("group") != F.col("anchor")
    pool_stats = pooled.groupBy("anchor").agg(
        F.ceil(
            F.sum(F.when(~is_non_anchor, _document_weight())) / block_documents
        ).alias("largest_blocks"),
        F.ceil(
            F.sum(F.when(is_non_anchor, _document_weight())) / block_documents
        ).alias("stray_blocks"),
        F.count("*").alias("members"),
    )
    non_anchor_blocks = F.col("stray_blocks")
    anchor_blocks = F.col("largest_blocks")
    block = F.col("block")
    block_pairs = (
        salted_join_by_counts(pooled, materialize(pool_stats), "anchor", "members")
        .withColumn(
            "block",
            F.when(is_non_anchor, _block(non_anchor_blocks)).otherwise(
                non_anchor_blocks + _block(anchor_blocks)
            ),
        )
        .withColumn(
            "other",
            explode_salts(
                F.when(is_non_anchor, non_anchor_blocks + anchor_blocks).otherwise(
                    non_anchor_blocks
                )
            ),
        )
        .filter(block != F.col("other"))
    )
    tile = F.xxhash64("anchor", F.least(block, "other"), F.greatest(block, "other"))
    return block_pairs.select(tile.alias("tile"), "anchor", "doc_id", "group")


def _merges(tiles: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Return the (`group`, `into`) merges found in each tile.

    Connected groups merge into the anchor if it is among them, otherwise into the lowest group id.
    """

    def find_tile_merges(tile: pa.RecordBatch) -> dict[str, np.ndarray]:
        old_groups = tile["group"].to_numpy()
        adjacency = hasher.links(
            [shingles.values.to_numpy() for shingles in tile["shingles"]]
        )
        order = np.lexsort([old_groups, old_groups != tile["anchor"].to_numpy()])
        new_groups = _find_first_reachable(
            adjacency | (old_groups[:, None] == old_groups), old_groups, order
        )
        _, first_indices = np.unique(old_groups, return_index=True)
        changed_indices = first_indices[
            old_groups[first_indices] != new_groups[first_indices]
        ]
        return {
            "group": old_groups[changed_indices],
            "into": new_groups[changed_indices],
        }

    projected = tiles.select("tile", "anchor", "group", "shingles")
    return _map_tiles(projected, find_tile_merges, "group long, into long")


def _map_tiles(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Group `rows` by `tile` and apply `func` to each group to produce the output columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (pa.record_batch(func(tile)) for tile in iter_groups(batches, "tile"))
        return (result for result in results if result.num_rows)

    return (
        _partition_by_range(rows, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(map_partition, schema)
    )


def _partition_by_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition to balance row counts; hashing could put several large keys in one task."""
    return rows.repartitionByRange(SHUFFLE_PARTITIONS.get(rows.sparkSession), *keys)


def _find_first_reachable(
    adjacency: np.ndarray, labels: np.ndarray, order: np.ndarray
) -> np.ndarray:
    root_labels = labels.copy()
    unvisited = adjacency.sum(axis=1) > 1
    for start in order:
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            root_labels[frontier], unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return root_labels


def _assign_component_ids(initial_groups: DataFrame, merges: DataFrame) -> DataFrame:
    """Assign each candidate a `component_id`, computed on the much smaller graph of groups."""
    group_stats = initial_groups.groupBy("group").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    # A group's id may come from an anchor that joined another group in its own primary tile.
    group_roots = initial_groups.join(
        group_stats.select(F.col("group").alias("doc_id")), "doc_id", "left_semi"
    )
    edges = merges.union(group_roots.select("doc_id", "group"))
    connected = group_stats.join(
        connected_components(edges).toDF("group", "component"), "group", "left"
    )
    connected = materialize(
        connected.withColumn("component", F.coalesce("component", "group"))
    )
    component_ids = connected.groupBy("component").agg(
        F.min("first").alias("component_id"), F.count("*").alias("groups")
    )
    group_components = materialize(
        salted_join_by_counts(
            connected, materialize(component_ids), "component", "groups"
        )
    )
    return salted_join_by_counts(
        initial_groups, group_components, "group", "members"
    ).select("doc_id", "component_id")


def _document_weight() -> Column:
    return F.ceil(F.col("size") / _SHINGLES_PER_DOCUMENT)


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)
