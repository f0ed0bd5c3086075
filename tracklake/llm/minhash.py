"""Shingle sets, min-max hash signatures and Jaccard similarity checks."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tracklake.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    run_slices,
    sorted_distinct,
)

_BITMAP_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each text is ASCII-lowercased and represented by the 64-bit hashes of its distinct shingles of
    ``shingle_words`` words. A shorter text forms a single shingle, and a text with no words has
    none. Two sets match if their Jaccard similarity is at least ``threshold``. The number of bands
    is chosen so that a pair exactly at the threshold shares no bucket with probability at most
    ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive and the threshold above 0 and at most 1"
            )

    @property
    def bands(self) -> int:
        """The LSH band count; even because the same permutations give a min band and a max band."""
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return 2 * math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate) / 2)

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]

    words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_hashes))
    shingles = splitmix64(word_hashes)
    for shift in range(1, shingle_size):
        shingles[:-shift] += word_hashes[shift:] * (words_left[:-shift] > shift)
        shingles = splitmix64(shingles)
    return [
        sorted_distinct(
            shingles[start : min(end, max(start + 1, end - shingle_size + 1))]
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]


def compute_signatures(sets: Sequence[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return a signature per non-empty set: its minimum under each permutation, then its maxima.

    Two sets share a maximum with the same probability as a minimum, namely their Jaccard
    similarity, so each permutation gives two unbiased estimates whose errors tend to cancel (Ji et
    al., "Min-max hash for Jaccard similarity", 2013).
    """
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    values = np.concatenate(sets).astype(np.uint32)
    seeds = splitmix64(np.arange(1, num_permutations + 1, dtype=np.uint64))
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    increments = seeds.astype(np.uint32)
    signatures = np.empty((2, num_permutations, len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for i, (multiplier, increment) in enumerate(zip(multipliers, increments)):
        np.multiply(values, multiplier, out=permuted)
        permuted += increment
        signatures[0, i] = np.minimum.reduceat(permuted, starts)
        signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(-1, len(sets)).T


def compute_lsh_buckets(
    sets: Sequence[np.ndarray], config: SimilarityConfig
) -> pa.Array:
    """Return each set's LSH buckets, one per band. An empty set has no buckets."""
    non_empty = [shingles for shingles in sets if len(shingles)]
    buckets = np.tile(
        splitmix64(np.arange(1, config.bands + 1, dtype=np.uint64)), (len(non_empty), 1)
    )
    if non_empty:
        signatures = compute_signatures(non_empty, config.bands * config.band_rows // 2)
        for row in range(config.band_rows):
            buckets = splitmix64(buckets + signatures[:, row :: config.band_rows])
    offsets = lengths_to_offsets(
        [config.bands if len(shingles) else 0 for shingles in sets]
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), buckets.ravel().view(np.int64)
    )


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, ratio: tuple[int, int]
) -> bool:
    """Check whether the exact Jaccard similarity of two full sorted sets is at least ``ratio``."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return ratio[1] * intersection_size >= ratio[0] * (len(merged) - intersection_size)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with a few bits per shingle, each set if an odd number of shingles map to it.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Widths are powers of two, so a
    wider bitmap can be XOR-folded to the width of a narrower one.
    """
    width = max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length())
    counts = np.bincount((shingles % width).astype(np.int64), minlength=width)
    return np.packbits(counts & 1).tobytes()


def find_candidate_pairs(
    sizes: np.ndarray,
    bitmaps: Sequence[bytes],
    labels: np.ndarray,
    ratio: tuple[int, int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the indices of later candidate matches that have another label.

    The sets must be sorted by size. Size and bitmap filters prune nearly all non-matching pairs,
    with no false negatives. ``labels`` is re-read for every set, so the caller may merge labels
    while iterating.
    """
    numerator, denominator = ratio
    window_ends = np.searchsorted(sizes * numerator, sizes * denominator, side="right")
    bitmap_words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    for width_group in run_slices(np.array([len(bitmap) for bitmap in bitmap_words])):
        start, width = width_group.start, len(bitmap_words[width_group.start])
        window_bitmaps = bitmap_words[start : window_ends[width_group.stop - 1]]
        folded = np.array(
            [np.bitwise_xor.reduce(row.reshape(-1, width)) for row in window_bitmaps]
        )
        for i in range(start, width_group.stop):
            others = i + 1 + np.flatnonzero(labels[i + 1 : window_ends[i]] != labels[i])
            if len(others):
                distances = np.bitwise_count(
                    folded[others - start] ^ folded[i - start]
                ).sum(1)
                max_distances = (
                    (sizes[i] + sizes[others])
                    * (denominator - numerator)
                    // (denominator + numerator)
                )
                if len(candidates := others[distances <= max_distances]):
                    yield i, candidates
