"""Shingling, min-max signatures, and exact Jaccard matching for a bounded number of sets.

Min-max hashing (Ji, Li, Yan, Tian and Zhang, ICDM 2013) keeps both the minimum and the maximum
value of a set under each permutation. Each collides between two sets with a probability equal to
their Jaccard similarity, so a signature needs half as many hash functions. The two are sampled
without replacement, which gives the estimate slightly lower variance than plain MinHash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.tasks import split_words

# Size limits for temporary arrays: permuted values per chunk, and cells per incidence matrix.
_PERMUTED_VALUES = 1 << 17
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinMaxHasher:
    """Shingles texts, assigns the sets to LSH buckets, and checks their Jaccard similarity.

    Two sets of similarity `s` share no band with probability `(1 - s ** band_size) ** bands`. With
    the defaults, that is 5 in a million at 0.8 and less than 1 in 10 ** 13 at 0.9.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_size) < 1 or self.bands % 2:
            raise ValueError("sizes must be positive, and the number of bands even")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes.

        A text shorter than `shingle_words` forms a single shingle; a text with no words has none.
        """
        vocab, word_indices, word_counts = split_words(pc.ascii_lower(texts))
        vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )

        # Zero-pad each text so that shingles do not cross text boundaries.
        width = self.shingle_words
        text_indices = np.arange(len(word_counts))
        padded = np.zeros(len(word_indices) + width * (len(word_counts) + 1), np.uint64)
        padded[
            np.arange(len(word_indices)) + width * np.repeat(text_indices, word_counts)
        ] = word_hashes[word_indices]
        shingles = _combine_hashes(
            [padded[offset : offset - width] for offset in range(width)]
        )
        starts = np.cumsum(word_counts) - word_counts + width * text_indices
        ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
        return [_distinct(shingles[start:end]) for start, end in zip(starts, ends)]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, followed by its maxima."""
        num_perms = self.bands * self.band_size // 2
        random_bits = _mix64(
            np.arange(1, 2 * num_perms + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        masks, multipliers = random_bits.astype(np.uint32).reshape(2, num_perms, 1)
        multipliers = multipliers | 1
        minima = np.full(
            (len(shingle_sets), num_perms), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        chunk_size = max(_PERMUTED_VALUES // num_perms, 1)
        for shingles, min_row, max_row in zip(shingle_sets, minima, maxima):
            for start in range(0, len(shingles), chunk_size):
                permuted = (
                    shingles[start : start + chunk_size].astype(np.uint32) ^ masks
                )
                permuted *= multipliers
                np.minimum(min_row, permuted.min(axis=1), out=min_row)
                np.maximum(max_row, permuted.max(axis=1), out=max_row)
        return np.hstack([minima, maxima])

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of band hashes per set. No band uses the same permutation twice."""
        bands = (
            self.signatures(shingle_sets)
            .astype(np.uint64)
            .reshape(len(shingle_sets), self.bands, -1)
        )
        band_seeds = _mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        return _combine_hashes([band_seeds, *np.moveaxis(bands, 2, 0)]).view(np.int64)

    def links(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _count_pairwise_intersections(shingle_sets, sizes)
        return 100 * intersections >= self.min_percent * (
            sizes[:, None] + sizes - intersections
        )


def set_digest(shingles: np.ndarray) -> str:
    """Return a 128-bit hex digest that identifies a shingle set."""
    return xxhash.xxh3_128_hexdigest(shingles.tobytes())


def _count_pairwise_intersections(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying the incidence matrix by its transpose.

    Shingles that occur in only one set are excluded from the matrix.
    """
    values = np.concatenate(shingle_sets)
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    same_as_prev = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = same_as_prev[:-1] | same_as_prev[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~same_as_prev[:-1][is_shared]) - 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine `hash_arrays` element-wise into order-dependent hashes."""
    combined = hash_arrays[0]
    for hashes in hash_arrays[1:]:
        combined = _mix64(combined) + hashes
    return combined


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
