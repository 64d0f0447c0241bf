"""Test pieces against `tokenizers`, and packing plans against bounds and best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.configurations import plan_sequences, solve_relaxation
from tallyhouse.llm.corpus import read_table, tokenizer_path
from tallyhouse.llm.encoding import Encoder
from tests.comparing import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        "word",
        "Word",
        "ΟΔΟΣ",
        "İ",
        "e",
        "\u0301",
        "\u0338",
        "'",
        "s",
        "ll",
        "12",
        ".",
        ",",
        "!",
    ),
    *(
        "=",
        " ",
        "\n",
        "\v",
        "\u00a0",
        "\x1c",
        "\0",
        "日本",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ),
]


def make_reference_encoder(name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_count_sequences(plan, histogram, capacity):
    """Assert that `plan` packs each piece exactly once and return the number of sequences."""
    packed_counts = Counter()
    for lengths, count in plan:
        assert 0 < sum(lengths) <= capacity and count > 0
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == Counter(histogram)
    return sum(count for _, count in plan)


def validate_and_count_tokens(rows, capacity):
    """Assert that pieces are contiguous and return the token count of each sequence."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_fragments_match_reference_token_ids(name):
    rng = random.Random(0)
    encode = make_reference_encoder(name)
    encoder = Encoder(tokenizer_path(name), max_fragments=900)
    for _ in range(5):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(400)
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
            map(encode, texts)
        )


def test_lp_relaxation_reaches_known_optimum():
    # A piece of 3 does not fit with two of 4, so the optimum is 30 x (4, 3, 3) and 35 x (4, 4).
    solution = solve_relaxation(np.array([0, 0, 0, 60, 100, 0, 0, 0, 0, 0, 0]))
    assert solution.lower_bound <= 65
    assert (solution.lower_bound, sum(solution.amounts.values())) == pytest.approx(
        (65, 65), rel=0.01
    )


def test_planner_beats_best_fit_decreasing_worst_case():
    # On this input, best-fit decreasing uses 11 sequences for every 9 in the optimal packing.
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert (
        validate_and_count_sequences(plan_sequences(histogram, 100), histogram, 100)
        < 9.05 * 10**9
    )


@pytest.mark.parametrize("copies", [1, 10**6])
def test_swapping_pieces_fills_gaps_from_length_bucketing(copies):
    lengths = (
        np.random.default_rng(0).lognormal(6, 0.8, 60_000).clip(64, 4096).astype(int)
    )
    histogram = {
        length: copies * count for length, count in Counter(lengths.tolist()).items()
    }
    num_sequences = validate_and_count_sequences(
        plan_sequences(histogram, 4096), histogram, 4096
    )
    assert num_sequences <= 1.0005 * copies * lengths.sum() / 4096


def test_rounding_wastes_no_capacity_on_tiny_pieces():
    histogram = {1: 409_600, 5: 409_600}
    assert (
        validate_and_count_sequences(plan_sequences(histogram, 4096), histogram, 4096)
        == 600
    )


@pytest.mark.parametrize("seed", range(12))
def test_packs_each_piece_exactly_once_for_random_histograms(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 1001])
    counts = [1, 1, 2, 5, 10**7]
    histogram = {rng.randint(1, capacity): rng.choice(counts) for _ in range(seed * 4)}
    validate_and_count_sequences(
        plan_sequences(histogram, capacity, classes=64), histogram, capacity
    )


def test_packs_sample_documents_with_high_utilization(spark, sample):
    encode, expected = make_reference_encoder(), []
    for row in read_table(spark, sample, "documents").collect():
        ids = np.array([*encode(row.text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    row.doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed_df = packing.sequence_packing(spark, sample)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    token_counts = validate_and_count_tokens(packed_df.collect(), 4096)
    assert len(token_counts) <= 1.01 * sum(token_counts) / 4096


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, prose(0, 20_000)]
    encode = make_reference_encoder()
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "length", "ids", "start"
    )
    pieces_df = packing.split_into_pieces(documents_df, packing.default_encoder(), 16)
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "rank", "row", "shard"), 16
    )
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    restored = defaultdict(list)
    for row in packed_df.orderBy("start").collect():
        sequence = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += sequence[row.offset : row.offset + row.length].tolist()
    assert restored == {doc_id: [*encode(text), 1] for doc_id, text in enumerate(texts)}


def test_packs_duplicate_rows_and_null_ids(spark):
    documents_df = spark.createDataFrame(
        [(None, "a b"), (1, None)] * 50, "doc_id long, text string"
    )
    packed_rows = packing.build_packing_manifest(
        documents_df, packing.default_encoder(), 4
    ).collect()
    assert validate_and_count_tokens(packed_rows, 4) == [4] * 50


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    manifest_df = packing.build_packing_manifest(
        make_documents_df(spark, []), packing.default_encoder()
    )
    assert manifest_df.select("sequence_id").isEmpty()
    for length in (None, 0, 5):
        with pytest.raises(ValueError, match="from 1 to 4"):
            packing.pack_pieces(
                spark.range(1).select(F.lit(length).cast("int").alias("length")), 4
            )
