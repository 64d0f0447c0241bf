"""Exact token counts using a tokenizer compiled into finite-state transducers."""

import json
import re
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm import transducers
from tallyhouse.llm.corpus import read_table, tokenizer_path
from tallyhouse.llm.tasks import map_texts, broadcast_model, sanitize_text
from tallyhouse.llm.transducers import (
    CHUNK_SIZE,
    GAP,
    SPECIAL,
    Kind,
    BpeMerger,
    PreTokenizer,
)

_SLICE_BYTES = 1 << 19

# Unicode has no letters, numbers or whitespace beyond its first four planes.
_CLASSIFIED_CODE_POINTS = 0x40000
_SURROGATES = range(0xD800, 0xE000)


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those exceeding `limit` tokens."""
    counter = TokenCounter(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    counts_df = count_tokens(read_table(spark, source, "documents"), counter)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def count_tokens(
    docs_df: DataFrame, counter: "TokenCounter", text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns in a single scan without a shuffle.

    No special tokens are inserted, and no padding or truncation is applied. A special token that
    appears literally in the text counts as one token. Null or empty text has zero bytes and tokens.

    Rows are counted independently, including duplicates and null IDs. Empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten; others are kept.
    """
    counter_bc = broadcast_model(docs_df.sparkSession, counter)
    n_tokens = map_texts(
        text_col, "long", lambda texts: counter_bc.value.count(texts), _SLICE_BYTES
    )
    n_bytes = F.octet_length(sanitize_text(text_col)).cast("long")
    return docs_df.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


class TokenCounter:
    """Byte-level BPE token counter compiled from a `tokenizers` JSON file.

    Each process caches its compiled states and clears the cache once it exceeds `max_states`.
    Files with settings that the transducers do not support are rejected.
    """

    def __init__(self, path: str | Path, max_states: int = 300_000):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        alphabet = _build_byte_alphabet()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            tuple(bytes(map(alphabet.get, token)) for token in pair) for pair in pairs
        ]
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._specials = re.compile(b"|".join(special_patterns) or b"(?!)")
        self._kinds = _classify_code_points()
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(merges)
        self._max_states = max_states

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. `texts` must not contain nulls."""
        if len(self._merger) > self._max_states:
            self._merger.forget()
        padded = [
            self._padded(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        symbols = self._marked(b"".join(padded))
        _, running_totals = transducers.scan(
            self._merger, symbols.reshape(-1, CHUNK_SIZE)
        )
        last_chunk_indices = np.cumsum([len(text) // CHUNK_SIZE for text in padded]) - 1
        return pa.array(np.diff(running_totals[last_chunk_indices], prepend=0))

    def _padded(self, text: bytes) -> bytes:
        text = self._specials.sub(bytes([SPECIAL]), text)
        return text + bytes([GAP]) * (CHUNK_SIZE - len(text) % CHUNK_SIZE)

    def _marked(self, stream: bytes) -> np.ndarray:
        """Return the bytes of `stream` with the first byte of each pre-token flagged."""
        utf32_bytes = stream.decode(errors="surrogateescape").encode(
            "utf-32-le", "surrogatepass"
        )
        kinds = self._kinds.take(np.frombuffer(utf32_bytes, "<u4"))
        chunks = np.pad(kinds, (0, CHUNK_SIZE - len(kinds) % CHUNK_SIZE)).reshape(
            -1, CHUNK_SIZE
        )
        entry_states, _ = transducers.scan(self._splitter, chunks)
        flags = transducers.run(self._splitter, entry_states, chunks)[1].ravel()[
            : len(kinds) + 1
        ]
        is_start = (
            flags[:-1] & transducers.CUT_HERE | flags[1:] & transducers.CUT_BEFORE
        ) > 0

        symbols = np.frombuffer(stream, np.uint8).astype(np.int16)
        char_offsets = np.flatnonzero(symbols & 0xC0 != 0x80)
        symbols[char_offsets[is_start]] += transducers.BEGINS_PIECE
        return symbols


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    bpe_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip")
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in bpe_options)
        and _build_byte_alphabet().keys() <= model["vocab"].keys()
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag] for token in config["added_tokens"] for flag in match_flags
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE without a normalizer can be compiled"
        )


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to byte values.

    Visible bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {
        chr(0x100 + i): b for i, b in enumerate(remapped)
    }


@cache
def _classify_code_points() -> np.ndarray:
    """Return the `Kind` of each code point, using the tokenizer library's Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probe_kinds = {
        "a": Kind.LETTER,
        "1": Kind.NUMBER,
        "!": Kind.OTHER,
        "\n": Kind.BLANK,
    }
    kinds = np.full(sys.maxunicode + 1, Kind.OTHER, np.uint8)
    bounds = [*range(0x81), *range(0x800, _CLASSIFIED_CODE_POINTS + 1, 0x800)]
    for block in map(range, bounds, bounds[1:]):
        if block != _SURROGATES:
            for _, (start, end) in pre_tokenize("".join(map(chr, block))):
                matches = (
                    c
                    for c in probe_kinds
                    if len(pre_tokenize(c + chr(block[start]))) == 1
                )
                kinds[block.start + start : block.start + end] = probe_kinds[
                    next(matches)
                ]
    overrides = {
        " ": Kind.SPACE,
        "'": Kind.APOSTROPHE,
        "stmd": Kind.STMD,
        "rv": Kind.RV,
    }
    for characters, kind in (overrides | {"e": Kind.E, "l": Kind.L}).items():
        kinds[list(map(ord, characters))] = kind
    kinds[_SURROGATES] = Kind.EDGE
    return kinds
