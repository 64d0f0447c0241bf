"""Test that transducer token counts exactly match the `tokenizers` library."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import transducers
from tallyhouse.llm.corpus import read_table, tokenizer_path
from tallyhouse.llm.tokens import TokenCounter, count_tokens, token_counts
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        "'",
        "s",
        "re",
        "l",
        "ll",
        "v",
        "e",
        "S",
        "the",
        "1",
        "٣",
        "é",
        "日本",
        "\U0001f514",
        "!",
        "-",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x1c",
        "\x85",
        "\0",
        "<|endoftext|>",
        "<|",
    ),
    *("=" * 40, "a" * 300),
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


def test_counts_match_library_for_contractions_whitespace_and_special_tokens(
    counter, library_counts
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_match_library_across_unicode_range(counter, library_counts):
    code_points = [
        *range(0x250),
        *range(0x250, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 211),
    ]
    texts = [f"a{chr(cp)} {chr(cp)}1{chr(cp)}'s" for cp in code_points]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_match_library_for_pretokens_spanning_many_chunks(
    counter, library_counts
):
    texts = [
        "b" + "a" * 20_001,
        " " * 3000 + "x",
        "-" * 2501,
        prose(0, 1000).replace(" ", ""),
    ]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


@pytest.mark.parametrize("period", ["a", "-", "0", "ha", "abc"])
def test_periodic_text_requires_few_passes(
    counter, library_counts, monkeypatch, period
):
    calls, original_run = [], transducers.run
    monkeypatch.setattr(
        transducers, "run", lambda *args: calls.append(1) or original_run(*args)
    )
    texts = [prefix + period * 60_000 for prefix in ("", "b", "x y", "So: ")]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)
    assert len(calls) < 40


def test_state_cache_reset_does_not_change_counts(library_counts):
    small_cache_counter = TokenCounter(
        tokenizer_path("byte_bpe_50k.json"), max_states=10
    )
    for texts in ([prose(1)], [prose(2)], [prose(1)]):
        assert small_cache_counter.count(pa.array(texts)).to_pylist() == library_counts(
            texts
        )


def test_scan_matches_sequential_run_for_non_synchronizing_transducer():
    class ModuloTransducer:
        start, midway = 1, 0

        def step(self, states, symbols):
            return (2 * states + symbols) % 5, states

    chunks = np.random.default_rng(0).integers(0, 9, (37, transducers.CHUNK_SIZE))
    _, states = transducers.run(
        ModuloTransducer(), np.array([1]), chunks.reshape(1, -1)
    )
    entry_states, totals = transducers.scan(ModuloTransducer(), chunks)
    assert entry_states.tolist() == states.reshape(chunks.shape)[:, 0].tolist()
    assert totals.tolist() == states.reshape(chunks.shape).sum(axis=1).cumsum().tolist()


def test_counts_tokens_in_edge_case_duplicate_and_long_rows(
    spark, counter, library_counts
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 250_000, "abcd")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens", "doc_id"
    )
    counts_df = count_tokens(documents_df.union(documents_df), counter)
    byte_counts = [len((text or "").encode()) for text in texts]
    assert_rows(
        counts_df.select("n_bytes", "n_tokens"),
        list(zip(byte_counts, library_counts(texts))) * 2,
    )
    assert count_tokens(make_documents_df(spark, []), counter).collect() == []


def test_counts_tokens_in_sample_documents_in_one_pass(spark, sample, library_counts):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    counts_df = token_counts(spark, sample)
    expected = [
        (doc_id, n, n > 512) for doc_id, n in zip(texts, library_counts(texts.values()))
    ]
    assert_rows(counts_df.drop("n_bytes"), expected)
    assert get_physical_plan(counts_df).count("over_slices") == 1
    assert "Exchange" not in get_physical_plan(counts_df)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_path("word_bpe_49k.json"))
