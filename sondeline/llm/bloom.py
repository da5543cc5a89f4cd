"""A size-bounded, blocked Bloom filter over 64-bit keys, built with Spark and queried inside tasks.

All bits of a key lie in one block, so a lookup is one memory access (Putze, Sanders and Singler, WEA 2007).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline.llm.arrays import mix64

_KEYS_PER_BLOCK = 4
# Caps the filter at 32 MB. Beyond its capacity the false positive rate rises, but there are no false negatives.
_MAX_BLOCKS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as an array of 64-bit blocks."""

    blocks: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, expected_count: int) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized for about ``expected_count`` values."""
        num_blocks = min(expected_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)

        @F.arrow_udf("block int, bits long")
        def hash_keys(values: pa.Array) -> pa.Array:
            block_idx, masks = _compute_blocks_and_masks(values.to_numpy(), num_blocks)
            return pa.StructArray.from_arrays(
                [block_idx.astype(np.int32), masks.view(np.int64)], ["block", "bits"]
            )

        key_masks = keys.select(hash_keys("key").alias("place")).select("place.*")
        block_masks = (
            key_masks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with no false negatives and a false positive rate of about 1%."""
        block_idx, masks = _compute_blocks_and_masks(keys, len(self.blocks))
        return self.blocks[block_idx] & masks == masks


def _compute_blocks_and_masks(
    keys: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Derive each key's block index from the upper half of its hash and three mask bits from the lower half."""
    hashes = mix64(keys.view(np.uint64))
    bit1, bit2, bit3 = (np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12))
    return ((hashes >> 32) * num_blocks >> 32).view(np.int64), bit1 | bit2 | bit3
