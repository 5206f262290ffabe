"""Left join a sparse lookup table to a corpus without shuffling the text of unmatched documents."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookup import LookupTable
from shelfcast.session import get_broadcast_threshold
from shelfcast.sources.scratch import checkpoint

# The Bloom filter is a table of 64-bit blocks and their indices. Each key sets three bits in one block.
# The false positive rate is about 1% at 4 keys per block and 16% at 16.
_BLOCK_BYTES = 16
_BITS_PER_KEY = 3
_TARGET_LOAD_FACTOR = 4
_MAX_LOAD_FACTOR = 16


class SparseLookup(LookupTable):
    """A lookup table that few rows are expected to match, such as leaks, secrets or new content.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast within the same threshold,
    and only rows that pass the filter are shuffled. If the filter is also too large, all rows are shuffled.
    The result is the same either way. Join keys must have the same types on both sides.
    """

    def attach(self, df: DataFrame) -> DataFrame:
        n_blocks = min(
            math.ceil(self.n_rows / _TARGET_LOAD_FACTOR),
            get_broadcast_threshold(df.sparkSession) // _BLOCK_BYTES,
        )
        if self.fits_broadcast or self.n_rows > n_blocks * _MAX_LOAD_FACTOR:
            return super().attach(df)
        candidates, unmatched = self.sieve(df, n_blocks)
        return (
            super().attach(candidates).unionByName(unmatched, allowMissingColumns=True)
        )

    def sieve(self, df: DataFrame, n_blocks: int) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using a Bloom filter of the table's keys."""
        key_hash = F.xxhash64(*self.keys)
        block_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_blocks
        bit_positions = [
            F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            for index in range(_BITS_PER_KEY)
        ]
        bitmask = reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", F.expr("1L"), position)
                for position in bit_positions
            ),
        )
        bloom_filter = checkpoint(
            self.frame.groupBy(block_index.alias("_block")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )
        joined = df.join(
            F.broadcast(bloom_filter), block_index == F.col("_block"), "left"
        )
        might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.filter(might_contain).drop(*bloom_filter.columns), joined.filter(
            ~might_contain
        ).drop(*bloom_filter.columns)
