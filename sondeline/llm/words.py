"""Vectorized word tokenization for batches of texts. The only normalization is ASCII lowercasing."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from sondeline.llm.arrays import GOLDEN_GAMMA, offsets, concat_ranges, mix64


def _build_word_byte_mask(separators: Iterable[int]) -> bytes:
    excluded = set(separators)
    return bytes(byte not in excluded for byte in range(256))


# Lookup tables of word bytes for two tokenization modes. Both treat all non-ASCII characters as word characters.
NON_SPACE = _build_word_byte_mask(b" \t\n\v\f\r")
ALPHANUMERIC = _build_word_byte_mask(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts backed by a single byte buffer.

    Word ``i`` spans ``lengths[i]`` bytes of ``data`` from ``starts[i]``. Text ``t`` starts at word ``bounds[t]``.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], word_byte_mask: bytes) -> "Words":
        """Tokenize UTF-8 texts into maximal runs of the bytes selected by ``word_byte_mask``."""
        data = b" ".join([b"", *texts, b" " * 8]).lower()
        is_word_byte = np.frombuffer(data.translate(word_byte_mask), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        text_starts = offsets(np.array([len(text) + 1 for text in texts], np.int64))
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        hashes = self.prefix_hashes(8)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._read(
            self.starts[word_indices] + byte_offsets,
            np.minimum(self.lengths[word_indices] - byte_offsets, 8),
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            offsets(extra_chunk_counts)[:-1],
        )
        return hashes + self.lengths.astype(np.uint64) * GOLDEN_GAMMA

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``size`` bytes. ``size`` must be at most 8."""
        return mix64(self._read(self.starts, np.minimum(self.lengths, size)))

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[sizes]
