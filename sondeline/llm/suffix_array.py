"""Suffix arrays built by prefix doubling, and longest previous factor (LPF) arrays (Crochemore and Ilie, 2008).

Only matches up to a given depth are needed, so suffixes are sorted only to that depth.
"""

import numpy as np

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_BYTES = (1 << _RANK_BITS) - 1


def build_suffix_array(
    data: bytes, is_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for the positions flagged in ``is_start``.

    LCP values are capped at ``depth`` bytes, and every flagged suffix must be at least that long.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a suffix array holds at most {MAX_BYTES} bytes")
    positions = np.arange(size, dtype=np.uint64)
    # Level k ranks the first 2^k bytes of each suffix; rank 0 is the sentinel for positions past the end.
    ranks = np.zeros(size + 2 * depth + 2, np.uint32)
    ranks[:size] = np.frombuffer(data, np.uint8) + np.uint32(1)
    levels = [ranks]
    for level in range(max(1, (depth - 1).bit_length())):
        step = 1 << level
        keys = (
            ranks[:size].astype(np.uint64) << _RANK_BITS | ranks[step : step + size]
        ) << _RANK_BITS | positions
        keys.sort()
        suffixes = (keys & MAX_BYTES).view(np.int64)
        ranks = np.zeros_like(ranks)
        ranks[suffixes] = np.cumsum(
            np.diff(keys >> _RANK_BITS, prepend=np.uint64(0)) != 0, dtype=np.uint32
        )
        levels.append(ranks)

    suffixes = suffixes[is_start[suffixes]]
    left = suffixes[:-1].copy()
    right = suffixes[1:].copy()
    for level, ranks in reversed(list(enumerate(levels))):
        advance = (ranks[left] == ranks[right]) * (1 << level)
        left += advance
        right += advance
    lcp = np.zeros(len(suffixes), np.int64)
    lcp[1:] = np.minimum(right - suffixes[1:], depth)
    return suffixes, lcp


def longest_previous_factors(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, or 0 if below ``min_length``.

    That match is with the previous or next smaller value in the suffix array.
    """
    prev_lcp = _match_with_previous_smaller(suffixes, lcp, min_length)
    next_lcp = _match_with_previous_smaller(
        suffixes[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(prev_lcp, next_lcp)


def _match_with_previous_smaller(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with its previous smaller value, skipping larger ones by vectorized pointer jumping."""
    pointers = np.arange(len(suffixes)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(suffixes))
    while len(active):
        active = active[
            (match_lengths[active] >= min_length)
            & (suffixes[pointers[active]] > suffixes[active])
        ]
        targets = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[targets]
        )
        pointers[active] = pointers[targets]
    return np.where(match_lengths >= min_length, match_lengths, 0)
