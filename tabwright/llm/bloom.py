"""A size-bounded blocked Bloom filter, built in Spark and probed in NumPy."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftrightunsigned

# Cap the filter at 32 MiB. Additional keys only increase the false positive rate.
MAX_BLOCKS = 1 << 22

# Offsets of the 6-bit fields in a key that select which bits to set in its 64-bit block.
_BIT_SHIFTS = (0, 6, 12, 18)


class BloomFilter(NamedTuple):
    """Membership filter for 64-bit hashes, with no false negatives and few false positives."""

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> "BloomFilter":
        """Build the filter from a column of hashes."""
        num_blocks = min(1 << (2 * df.count()).bit_length(), MAX_BLOCKS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {s}) & 63))" for s in _BIT_SHIFTS
        )
        block_masks = (
            df.select(col(hash_col).alias("key"))
            .groupBy(shiftrightunsigned("key", 32).bitwiseAND(num_blocks - 1))
            .agg(bit_or(expr(mask_sql)))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(blocks.view(np.uint64))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the unsigned hashes that may be in the set."""
        blocks = self.blocks[((keys >> 32) & (len(self.blocks) - 1)).view(np.int64)]
        might_contain = np.ones(len(keys), np.uint64)
        for shift in _BIT_SHIFTS:
            might_contain &= blocks >> ((keys >> shift) & 63)
        return might_contain.astype(bool)
