"""Helpers for running NumPy and Arrow code in Spark tasks on slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.shipping import ship_library

SLICE_BYTES = 1 << 21

# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 64


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a `model` of bounded size and ship the code it needs to the executors."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def sanitize_text(column: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of `texts`, each covering at most `slice_bytes` bytes plus one text.

    Releases unused Arrow memory after each slice; the pool would otherwise hold it for the
    lifetime of the process.
    """
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    for run in _iter_runs((np.cumsum(row_sizes) - row_sizes) // slice_bytes):
        yield run
        pa.default_memory_pool().release_unused()


def map_texts(
    column: str,
    return_type: str,
    func: Callable[[pa.Array], pa.Array],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column slice by slice, producing one `return_type` value per text."""

    @F.arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[span]) for span in iter_slices(texts, slice_bytes)]
        )

    return map_slices(sanitize_text(column))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of `texts`, each word's index in it, and the word count per text."""
    fields = pc.ascii_split_whitespace(texts)
    encoded = fields.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return (
        encoded.dictionary,
        indices[is_word],
        np.diff(word_offsets[fields.offsets.to_numpy()]),
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column `key`. `batches` must be sorted by `key`.

    For many small groups, this is much cheaper than having Spark send each as a separate stream.
    """
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for run in _iter_runs(keys):
            if buffer and keys[run.start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[run])
            current_key = keys[run.start]
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_runs(values: np.ndarray) -> Iterator[slice]:
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(values)])
        )
