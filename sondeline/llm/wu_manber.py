"""Multi-pattern search (Wu and Manber, 1994) over words instead of characters.

A cursor hashes the last block of words in its search window. The shift table gives the distance it can advance
without missing a match. When the shift is zero, the suffix hash selects a bucket of candidate patterns, the
prefix hash filters them, and an exact comparison verifies the rest. Many cursors advance together, each over
its own segment of the texts, so that every step is vectorized.
"""

from collections.abc import Iterator

import numpy as np

from sondeline.llm.arrays import GOLDEN_GAMMA, offsets, concat_ranges
from sondeline.llm.words import Words

_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 128
_COMPARISON_BATCH_SIZE = 8_192


class PatternTable:
    """Index of patterns of ``length`` words each. Pattern ``p`` starts at word ``pattern_starts[p]`` of ``source``."""

    def __init__(
        self, source: Words, hashes: np.ndarray, pattern_starts: np.ndarray, length: int
    ):
        self.length = length
        self._source = source
        self._firsts = pattern_starts
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._last_block = length - self._block
        # Keep the load factor low so that most text blocks get the maximum shift.
        self._bits = max(16, (32 * len(pattern_starts)).bit_length())
        self._shifts = np.full(
            1 << self._bits, min(self._last_block + 1, 255), np.uint8
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(hashes, pattern_starts + offset)] = min(
                self._last_block - offset, 255
            )
        keys = self._bucket_keys(hashes, pattern_starts)
        self._patterns = np.argsort(keys)
        self._keys = keys[self._patterns]

    def search(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start word indices, pattern indices) for all matches that lie within a single text."""
        starts = self._stops(hashes)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = self._bucket_keys(hashes, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bounds = offsets(
            np.searchsorted(self._keys, keys, side="right") - bucket_starts
        )
        for batch_start in range(0, bounds[-1], _COMPARISON_BATCH_SIZE):
            pair_indices = np.arange(
                batch_start, min(batch_start + _COMPARISON_BATCH_SIZE, bounds[-1])
            )
            candidates = np.searchsorted(bounds, pair_indices, side="right") - 1
            patterns = self._patterns[
                bucket_starts[candidates] + pair_indices - bounds[candidates]
            ]
            matches = self._equal(words, starts[candidates], self._firsts[patterns])
            yield starts[candidates][matches], patterns[matches]

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        limit = len(hashes) - self.length + 1
        cursors = np.arange(0, limit, _WORDS_PER_CURSOR)
        ends = np.minimum(cursors + _WORDS_PER_CURSOR, limit)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors + self._last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates)

    def _equal(
        self, words: Words, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidate-pattern pairs whose words match byte for byte."""
        text_positions, pattern_positions = (
            start[:, None] + np.arange(self.length)
            for start in (starts, pattern_starts)
        )
        length_matches = np.flatnonzero(
            (
                words.lengths[text_positions] == self._source.lengths[pattern_positions]
            ).all(axis=1)
        )
        lengths = words.lengths[text_positions[length_matches]]
        text_bytes, pattern_bytes = (
            np.frombuffer(tokens.data, np.uint8)[
                concat_ranges(
                    tokens.starts[positions[length_matches]].ravel(), lengths.ravel()
                )
            ]
            for tokens, positions in (
                (words, text_positions),
                (self._source, pattern_positions),
            )
        )
        return length_matches[
            np.logical_and.reduceat(
                text_bytes == pattern_bytes, offsets(lengths.sum(axis=1))[:-1]
            )
        ]

    def _block_hashes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        combined = hashes[starts] * GOLDEN_GAMMA
        for offset in range(1, self._block):
            combined = (combined + hashes[starts + offset]) * GOLDEN_GAMMA
        return combined

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(hashes, starts) >> (64 - self._bits)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix block hash into the high 32 bits and the prefix block hash into the low 32 bits."""
        suffix, prefix = (
            self._block_hashes(hashes, starts + offset) >> 32
            for offset in (self._last_block, 0)
        )
        return suffix << 32 | prefix
