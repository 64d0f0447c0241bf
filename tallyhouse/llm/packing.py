"""Pack documents into training sequences, splitting only those longer than one sequence.

Spark tokenizes the documents, then counts and ranks the pieces of each length. The packing plan is
built from the length histogram alone and assigns a position to the n-th piece of each length.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import int_div
from tallyhouse.llm.configurations import Plan, plan_sequences
from tallyhouse.llm.corpus import read_table, tokenizer_path
from tallyhouse.llm.encoding import ID_TYPE, Encoder
from tallyhouse.llm.tasks import broadcast_model, iter_slices, sanitize_text
from tallyhouse.scratch import materialize
from tallyhouse.settings import SHUFFLE_PARTITIONS

CAPACITY = 4096
END_OF_DOCUMENT = 1

_SLICE_BYTES = 1 << 22
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "at",
)


def sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document piece a position in a sequence of at most 4,096 tokens."""
    return build_packing_manifest(
        read_table(spark, source, "documents"), default_encoder(tokenizer_dir)
    )


def default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Return the tokenizer used by this library's packing jobs."""
    return Encoder(tokenizer_path("word_bpe_49k.json", tokenizer_dir))


def build_packing_manifest(
    documents: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Split and pack `documents`, replacing token ids with `ids_crc32` to avoid shuffling them."""
    pieces = split_into_pieces(documents, encoder, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def split_into_pieces(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each `text`, append `eod_id`, and split it into pieces of `capacity` tokens.

    The last piece may be shorter. Returns `doc_id`, `piece` (from 0), `start`, `length`, and `ids`
    as little-endian 32-bit integers. A null or empty text yields only `eod_id`. Every row is
    processed, even if its `doc_id` is null or duplicated, and empty input gives empty output.
    Other columns are ignored.
    """
    encoder_bc = broadcast_model(documents.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_slices(batch["text"], _SLICE_BYTES):
                pieces = []
                for row, encoded in enumerate(
                    encoder_bc.value.encode(batch["text"][span]), span.start
                ):
                    ids = np.concatenate(
                        [encoded, np.array([eod_id], ID_TYPE)], dtype=ID_TYPE
                    )
                    starts = range(0, len(ids), capacity)
                    pieces += [
                        (row, pos, ids[pos : pos + capacity].tobytes())
                        for pos in starts
                    ]
                rows, starts, ids = map(pa.array, zip(*pieces))
                doc_ids = batch["doc_id"].take(rows)
                yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": ids})

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split, "doc_id long, start long, ids binary"
    ).select(
        "doc_id",
        int_div(F.col("start"), capacity).cast("int").alias("piece"),
        "start",
        int_div(F.octet_length("ids"), ID_TYPE.itemsize).alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack `pieces` by `length`, adding a zero-based `sequence_id` and an `offset`.

    A sequence holds at most `capacity` tokens, contiguous from offset 0. Every row gets its own
    position, including duplicates. Pieces of equal length are ordered by row hash. A length that
    is null or outside 1 to `capacity` raises `ValueError`, and empty input gives empty output.
    Input columns with the same names as the added ones are replaced; all others are preserved.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset")
    staged = materialize(
        input_df.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: the capacity and solver steps bound the plan's size for any input.
    slots = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(histogram, capacity)))
    )
    rank = F.col("rank")
    per_sequence = F.col("per_sequence")
    joined = _rank_within_length(staged).join(slots, "length")
    rank_in_slot = rank - F.col("first_rank")
    return joined.filter((rank_in_slot >= 0) & (rank < F.col("end_rank"))).select(
        "row.*",
        (F.col("first_sequence") + int_div(rank_in_slot, per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("at") + rank_in_slot % per_sequence * F.col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Assign a zero-based `rank` within each length, sharding to avoid skew on common lengths."""
    row_hash = F.xxhash64("row")
    sharded = df.withColumn(
        "shard", F.pmod(row_hash, SHUFFLE_PARTITIONS.get(df.sparkSession))
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("length").orderBy("shard")
    )
    offsets = sharded.groupBy("length", "shard").agg(
        (running_count - F.count("*")).alias("before")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy(row_hash)
    )
    return sharded.join(offsets, ["length", "shard"]).select(
        "row", "length", (F.col("before") + rank_in_shard - 1).alias("rank")
    )


def _build_slot_table(plan: Plan) -> pa.Table:
    """Build a table of the rank range and start position for each length in each configuration."""
    slots, next_rank, sequence_id = [], {}, 0
    for lengths, num_sequences in plan:
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
