"""Tokenization with the `tokenizers` library, cached to avoid re-encoding frequent words."""

import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import split_words

ID_TYPE = np.dtype("<u4")

_PROBE_TEXT = (
    " One  word,\ttwo\n\nWords... it's 12 é! " + " x".join(string.punctuation) + " "
)


class Encoder:
    """Encodes texts using a tokenizer file, without special tokens, padding or truncation.

    Some tokenizers drop whitespace and never merge a letter with a following punctuation mark, so
    a text's ids are the concatenated ids of its fragments. For these, each process caches the ids
    of up to about `max_fragments` fragments. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, path: str | Path, max_fragments: int = 2_000_000):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_fragments = max_fragments
        added_chars = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = "".join(
            rf"\x{ord(mark):02x}"
            for mark in string.punctuation
            if mark not in added_chars
        )
        self._letter_and_mark = f"([a-z])([{punctuation}])"
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._by_fragments = not re.search(r"\s", added_chars) and np.array_equal(
            self._assembled(probe)[0], self._encoded(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if self._by_fragments:
            return self._assembled(texts)
        return [ids.values.to_numpy() for ids in self._encoded(texts)]

    def _assembled(self, texts: pa.Array) -> list[np.ndarray]:
        separated = pc.replace_substring_regex(texts, self._letter_and_mark, r"\1 \2")
        fragments, indices, counts = split_words(separated)
        ids = self._remembered(fragments.cast(pa.large_string())).take(indices)
        return np.split(
            ids.flatten().to_numpy(), ids.offsets.to_numpy()[np.cumsum(counts)[:-1]]
        )

    def _remembered(self, fragments: pa.Array) -> pa.Array:
        if len(self._fragments) > self._max_fragments:
            self._forget()
        input_indices = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        self._fragments = pa.concat_arrays([self._fragments, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encoded(cache_misses)])
        return self._ids.take(cache_indices)

    def _encoded(self, texts: pa.Array, batch_size: int = 4096) -> pa.Array:
        # Disable parallelism: a task has one core, and each thread would keep its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = [pa.array([], pa.large_list(pa.uint32()))]
        for start in range(0, len(texts), batch_size):
            batch_texts = texts[start : start + batch_size].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch_texts, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_string())
        self._ids = self._encoded(self._fragments)
