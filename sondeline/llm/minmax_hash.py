"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

The probability that two sets have the same minimum under a random permutation equals their Jaccard similarity,
and the same holds for the maximum. Keeping both gives two unbiased signature values per hash evaluation. The
two are negatively correlated, so the estimate has lower variance than one based on minima alone.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from sondeline.llm.arrays import (
    GOLDEN_GAMMA,
    offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)
from sondeline.llm.words import NON_SPACE, Words

PERMUTATIONS_PER_BAND = 3


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text shorter than ``shingle_words`` yields one shingle of all its words. A text with no words yields none.
    """
    words = Words.split(texts, NON_SPACE)
    # Zero-pad each text so that shingles never cross text boundaries and a short text still fills one shingle.
    starts = words.bounds + np.arange(len(words.bounds)) * (shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words - 1, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    combined = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        combined = combined * GOLDEN_GAMMA + padded[offset : offset + len(combined)]
    shingles = mix64(combined)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return each set's minimum and maximum under each permutation, with shape (permutation, 2, set).

    All sets must be non-empty.
    """
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    starts = offsets(np.array([len(shingles) for shingles in shingle_sets]))[:-1]
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.empty((n_permutations, 2, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(hashes)
    for multiplier, (minima, maxima) in zip(multipliers, signatures):
        np.multiply(hashes, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    return signatures


def compute_band_keys(
    shingle_sets: Sequence[np.ndarray], n_bands: int
) -> list[np.ndarray]:
    """Return one 64-bit key per LSH band of each set's signature. Empty sets have no keys."""
    non_empty = [shingles for shingles in shingle_sets if len(shingles)]
    keys = np.repeat(
        np.arange(1, n_bands + 1, dtype=np.uint64)[:, None], len(non_empty), axis=1
    )
    if non_empty:
        bands = compute_signatures(non_empty, n_bands * PERMUTATIONS_PER_BAND).reshape(
            n_bands, -1, len(non_empty)
        )
        for values in bands.swapaxes(0, 1):
            keys = mix64(keys * GOLDEN_GAMMA + values)
    flat_keys = keys.T.ravel().view(np.int64)
    return [
        flat_keys[start:end]
        for start, end in pairwise(
            offsets([n_bands if len(shingles) else 0 for shingles in shingle_sets])
        )
    ]


def compute_min_bands(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands that give a false negative rate of at most ``miss_rate`` at ``similarity``."""
    collision_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )
