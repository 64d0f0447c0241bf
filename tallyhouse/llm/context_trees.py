"""Static context trees for prediction by partial matching (PPM) with escape method C and exclusion.

A byte is encoded in the longest context in which it was observed. Each longer context first emits
an escape, whose count is the number of distinct bytes observed in that context. Those bytes are
then excluded from shorter contexts (Moffat, "Implementing the PPM data compression scheme", 1990).

Each tree node is an n-gram: a context and the following byte, packed into an integer after a
leading sentinel 1. Shifting out the last byte gives the context, and the empty context is 1.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ORDER = 6

# Pads the context at the start of each text. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF

_WINDOW_BYTES = 1 << 21
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)


def iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the highest-order n-gram and row index for each byte of `texts`, one window at a time.

    Texts are lowercased and each run of non-letter ASCII characters is collapsed to one space, so
    that markup, numbers and capitalization are not mistaken for language features.
    """
    padding = bytes([_PADDING_BYTE]) * order
    joined = padding + padding.join(
        pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    )
    stream = np.frombuffer(joined.translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    stream = stream[np.append(True, (stream[1:] != 0x20) | (stream[:-1] != 0x20))]
    prev_padding_count = order
    for start in range(order, len(stream), _WINDOW_BYTES):
        window = stream[start - order : start + _WINDOW_BYTES]
        ngrams = np.ones(len(window) - order, np.int64)
        for offset in range(order + 1):
            ngrams <<= 8
            ngrams |= window[offset : offset + len(ngrams)]
        is_padding = window[order:] == _PADDING_BYTE
        padding_counts = prev_padding_count + np.cumsum(is_padding)
        prev_padding_count = padding_counts[-1]
        yield ngrams[~is_padding], padding_counts[~is_padding] // order - 1


def truncate_contexts(ngrams, order: int):
    """Truncate the context of each n-gram to its last `order` bytes."""
    return ngrams % 256 ** (order + 1) + 256 ** (order + 1)


class ContextTree:
    """PPM code length model built from the `counts` of distinct `ngrams` of orders 0 to `order`.

    For each n-gram, `ngrams` must also contain its next lower-order suffix.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_indices]
        counts = counts[sort_indices].astype(float)
        self._contexts, first_indices, parents, escape_counts = np.unique(
            self._grams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        totals = np.bincount(parents, counts) + escape_counts
        self._gram_bits = np.log2(totals[parents] / counts)

        # Exclusion rescales all probabilities in the shorter context equally, so it is folded into
        # the escape cost. At order -1, each of the 256 byte values has a count of one.
        suffix_counts = np.ones(len(counts))
        suffix_totals = np.full(len(counts), 256.0)
        for length in range(1, order + 1):
            nodes = np.flatnonzero(self._grams >> 8 * (length + 1) == 1)
            suffixes = np.searchsorted(
                self._grams, truncate_contexts(self._grams[nodes], length - 1)
            )
            suffix_counts[nodes], suffix_totals[nodes] = (
                counts[suffixes],
                totals[parents[suffixes]],
            )
        remaining_mass = (
            1 - np.bincount(parents, suffix_counts) / suffix_totals[first_indices]
        )
        self._escape_bits = np.log2(totals / escape_counts * remaining_mass)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each highest-order n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self._order, -1, -1):
            queries = truncate_contexts(ngrams[pending], length)
            found, cost = _lookup(self._grams, self._gram_bits, queries)
            bits[pending] += cost
            pending = pending[~found]
            bits[pending] += _lookup(
                self._contexts, self._escape_bits, queries[~found] >> 8
            )[1]
        bits[pending] += 8
        return bits


def _lookup(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, ...]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[indices] == queries
    return found, np.where(found, values[indices], 0.0)
